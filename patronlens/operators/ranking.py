"""Exact positions of rows in a total order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  Here the
rows are range-partitioned on the order keys and sorted within each partition; a row's
position is its index inside its partition plus the number of rows in all earlier
partitions.  The per-partition counts form a table with one row per partition, the only
thing that is gathered and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.session import checkpointed

_PID = "_rank_pid"
_LOCAL = "_rank_local"
_COUNT = "_rank_count"
_OFFSET = "_rank_offset"
_TOTAL = "_rank_total"


def _cols(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _with_local_index(df: DataFrame) -> DataFrame:
    # monotonically_increasing_id keeps the partition index in its upper 31 bits and the
    # row's index inside the partition in the lower 33 bits
    return df.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    )


def _attach_offsets(indexed: DataFrame, name: str, total: str | None) -> DataFrame:
    # materialized once, so that counts and rows see the same layout
    indexed = checkpointed(indexed)
    counts = indexed.groupBy(_PID).agg((F.max(_LOCAL) + 1).alias(_COUNT))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET),
        F.sum(_COUNT).over(Window.partitionBy()).alias(_TOTAL),
    )
    out = indexed.join(F.broadcast(offsets), _PID).withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + 1)
    if total:
        out = out.withColumn(total, F.col(_TOTAL))
    return out.drop(_PID, _LOCAL, _OFFSET, _TOTAL)


def global_positions(
    df: DataFrame,
    order_cols: list[str | Column],
    name: str = "position",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ascending ``order_cols`` order.

    With ``total`` set, that column carries the number of rows.  Ties get distinct,
    arbitrary positions, so order on a unique key when positions must be repeatable.
    """
    order = _cols(order_cols)
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    return _attach_offsets(_with_local_index(ranged), name, total)


def file_positions(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Add the 1-based position of each row in the table: files by path, then row order.

    ``df`` must be a file scan with row-wise projections only.  Spark packs file splits
    into tasks by size, so positions come from the file and row that the scan reports; the
    rows per file come from a scan that reads no columns.
    """
    path = F.col("_metadata.file_path")
    counts = df.select(path.alias("_file")).groupBy("_file").agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    rows = df.select("*", path.alias("_file"), F.col("_metadata.row_index").alias(_LOCAL))
    # one row per file
    out = rows.join(F.broadcast(offsets), "_file").withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + 1)
    return out.drop("_file", _LOCAL, _OFFSET)


def value_keys(values: DataFrame, value_col: str, key_col: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct non-NULL, non-empty values of ``value_col`` from 1 in code point order."""
    distinct = values.select(value_col).where(F.col(value_col).isNotNull() & (F.col(value_col) != "")).distinct()
    keyed = global_positions(distinct, [value_col], name=key_col, partitions=partitions)
    return keyed.select(F.col(key_col).cast("bigint").alias(key_col), value_col)


def group_positions(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str) -> DataFrame:
    """1-based position of each row within its group in ``order_cols`` order."""
    ranked = global_positions(df, [*group_cols, *order_cols], name="_global_pos")
    firsts = ranked.groupBy(*group_cols).agg(F.min("_global_pos").alias("_first_pos"))
    return (
        ranked.join(firsts, group_cols, "inner")
        .withColumn(name, F.col("_global_pos") - F.col("_first_pos") + 1)
        .drop("_global_pos", "_first_pos")
    )
