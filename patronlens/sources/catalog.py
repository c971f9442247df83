"""Catalog tables: creation from field specs, truncation, refresh and time-partitioned layouts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from patronlens.functions.dates import wall_clock_lit
from patronlens.session import fresh_dir
from patronlens.sources import fs

# Warehouse field types and the Spark types they are stored as.
FIELD_TYPES = {
    "INTEGER": "bigint",
    "INT64": "bigint",
    "STRING": "string",
    "DATE": "date",
    "DECIMAL": "decimal(38,9)",
    "NUMERIC": "decimal(38,9)",
    "FLOAT": "double",
    "FLOAT64": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATETIME": "timestamp_ntz",
}
# Metadata key of columns that hold no NULL.
REQUIRED = "required"


def ensure_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}{where}")


def ensure_table(spark: SparkSession, name: str, ddl: str, location: str | None = None, partitioned_by: str | None = None) -> None:
    parts = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{parts}{where}")


def clear_table(spark: SparkSession, name: str) -> None:
    """Delete every row and keep the definition.

    An overwrite with no rows works for tables over external folders too, where
    ``TRUNCATE TABLE`` is refused.
    """
    spark.createDataFrame([], spark.table(name).schema).write.insertInto(name, overwrite=True)


def required_columns(spark: SparkSession, name: str) -> list[str]:
    """Columns of a table that its declaration calls required."""
    return [f.name for f in spark.table(name).schema if f.metadata.get(REQUIRED)]


def refresh_table(df: DataFrame, name: str) -> int:
    """Replace all rows of ``name`` with ``df`` (columns by position); return their number.

    A NULL in a required column fails the job.  The new rows are complete in a folder of their
    own before the table changes, so a failure leaves its old rows.
    """
    spark = df.sparkSession
    table = spark.table(name)
    required = required_columns(spark, name)
    rows = df.toDF(*table.columns)
    for c in required:
        missing = F.raise_error(F.lit(f"NULL in required column {name}.{c}"))
        rows = rows.withColumn(c, F.when(F.col(c).isNull(), missing).otherwise(F.col(c)))
    staged = fresh_dir(spark, "refresh")
    try:
        rows.write.parquet(staged)
        complete = spark.read.schema(rows.schema).parquet(staged)
        complete.write.insertInto(name, overwrite=True)
        return complete.count()
    finally:
        fs.remove_own(spark, staged)


def schema_from_fields(fields: list[dict]) -> StructType:
    """A Spark schema from warehouse field specs (name, type, mode).

    Parquet tables do not keep NOT NULL, so a required field carries it as metadata too.
    """
    out = []
    for f in fields:
        spark_type = FIELD_TYPES.get(f["type"].upper(), f["type"].lower())
        required = f.get("mode", "NULLABLE").upper() == "REQUIRED"
        out.append(StructField(f["name"], DataType.fromDDL(spark_type), not required, {REQUIRED: True} if required else None))
    return StructType(out)


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Declared type and mode, rows, NULLs and distinct values of every column of the tables."""
    out = None
    for name in names:
        table = spark.table(name)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        columns = []
        for i, f in enumerate(table.schema, 1):
            aggs += [F.count_if(F.col(f.name).isNull()).alias(f"nulls{i}"), F.countDistinct(f.name).alias(f"distinct{i}")]
            facts = {"column_name": F.lit(f.name), "position": F.lit(i), "data_type": F.lit(f.dataType.simpleString()), "required": F.lit(bool(f.metadata.get(REQUIRED)))}
            facts |= {"nulls": F.col(f"nulls{i}"), "distinct_values": F.col(f"distinct{i}")}
            columns.append(F.struct(*(v.alias(k) for k, v in facts.items())))
        rows = table.agg(*aggs).select(F.lit(name.split(".")[-1]).alias("table_name"), "row_count", F.explode(F.array(*columns)).alias("c"))
        rows = rows.select("table_name", "c.column_name", "c.position", "c.data_type", "c.required", "row_count", "c.nulls", "c.distinct_values")
        out = rows if out is None else out.unionByName(rows)
    return out


def create_warehouse(spark: SparkSession, spec: dict | str, root: str) -> list[str]:
    """Create every dataset and table of a JSON spec ``{dataset: {table: [fields]}}``."""
    spec = json.loads(spec) if isinstance(spec, str) else spec
    made = []
    for dataset, tables in spec.items():
        ensure_schema(spark, dataset, f"{root}/{dataset}.db")
        for table, fields in tables.items():
            name = f"{dataset}.{table}"
            if not spark.catalog.tableExists(name):
                spark.catalog.createTable(name, path=f"{root}/{dataset}.db/{table}", source="parquet", schema=schema_from_fields(fields))
            made.append(name)
    return made


def write_partitioned(df: DataFrame, path: str, field: str, grain: str = "month", column: str | None = None) -> None:
    """Write ``df`` partitioned on ``field`` truncated to ``grain`` (a date column)."""
    column = column or f"{field}_{grain}"
    part = F.to_date(F.date_trunc(grain, F.col(field)))
    df.withColumn(column, part).hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def write_clustered(df: DataFrame, path: str, cols: list[str], files: int) -> None:
    """Range-cluster rows on ``cols`` into ``files`` files, sorted within each."""
    keys: list[Column] = [F.col(c).asc_nulls_first() for c in cols]
    df.repartitionByRange(files, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def scan_partitions(spark: SparkSession, path: str, schema: str, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows whose partition value lies in [start, end); both bounds are required."""
    if start is None or end is None:
        raise ValueError("a partitioned read needs both start and end")
    df = spark.read.schema(schema).parquet(path)
    return df.where((F.col(column) >= wall_clock_lit(start)) & (F.col(column) < wall_clock_lit(end)))
