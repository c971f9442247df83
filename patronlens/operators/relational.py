"""Small relational building blocks used across the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, exprs: Iterable[str | Column]) -> DataFrame:
    """Select, compute and rename columns; strings are SQL expressions."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])


def derive_columns(df: DataFrame, exprs: Mapping[str, str | Column]) -> DataFrame:
    """Add columns or replace them in place."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in exprs.items()})


def has_rows(df: DataFrame) -> bool:
    """Whether the frame holds at least one row; reads at most one."""
    return not df.isEmpty()


def count_rows(df: DataFrame) -> DataFrame:
    """The global row count as one row, ``total_rows``."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def sum_values(df: DataFrame, col: str) -> DataFrame:
    """The global sum of ``col`` as one row; 0 for empty input."""
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).alias("total"))


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, repeatable when an order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def describe_schema(df: DataFrame) -> DataFrame:
    """Column names, types and nullability as rows."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name STRING, data_type STRING, nullable BOOLEAN")


Stage = Callable[[DataFrame], DataFrame] | Transformer


def text_pipeline(df: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    """Apply text stages in order; a stage is a frame function or a fitted ML transformer."""
    for stage in stages:
        df = stage.transform(df) if isinstance(stage, Transformer) else df.transform(stage)
    return df
