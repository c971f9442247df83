"""Shared pieces of the corpus operators: tables, intermediate results, components."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table below a tables folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialized(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    The result survives lost executors, cuts the lineage, and tells the planner its size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trim(cache: dict, size: int) -> None:
    """Halve a worker's cache that has outgrown ``size``: entries that came early stay,
    as frequent words do."""
    if len(cache) > size:
        early = dict(islice(cache.items(), size // 2))
        cache.clear()
        cache.update(early)


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """Connected components of an undirected graph: rows (``node``, ``component``).

    ``edges`` has two columns ``a`` and ``b`` of one ordered type; self-loops and repeats
    are allowed, rows with a null end are ignored.  ``component`` is the smallest node
    reachable, and every node that has an edge to another one gets a row.

    Two star steps alternate until nothing changes: each node hands its larger, then its
    smaller neighbours to the smallest one.  Both are one aggregation and one join, so a
    node with very many neighbours is pre-aggregated and its join partition can be split;
    the number of edges never grows.
    """
    links = (
        edges.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    links = materialized(links, label)
    before = _digest(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        small = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        links = materialized(small.where("a <> b").distinct(), label)
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
