"""Per-file quality of landed review and log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.logs import flag_logs
from patronlens.sources.manifest import usable_file


def _per_file(rows: DataFrame, kind: str, bad: F.Column) -> DataFrame:
    """Rows, ids, ids first seen in another file and bad rows per source file.

    The first arrival of an id is its earliest (landed_at, source_file); it is found with
    a combinable ``min`` per id, so a redelivered id costs one row per task.
    """
    tagged = rows.select("id_review", "source_file", "landed_at", bad.alias("bad"))
    first = tagged.groupBy("id_review").agg(F.min(F.struct("landed_at", "source_file")).alias("first"))
    ids = tagged.select("id_review", "source_file").distinct().join(first, "id_review")
    redelivered = ids.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("first.source_file") != F.col("source_file")).alias("redelivered_ids"),
    )
    counts = tagged.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if("bad").alias("quarantined"))
    return counts.join(redelivered, "source_file").withColumn("kind", F.lit(kind))


def landing_file_quality(listing: DataFrame, reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per landed review or log data file, with what it delivered.

    Files that delivered no rows report zeros.
    """
    per_file = _per_file(reviews, "movie_review", F.lit(False)).unionByName(
        _per_file(flag_logs(logs), "log_reviews", F.col("quarantined"))
    )
    files = listing.where(usable_file(F.col("path"), F.col("size_bytes")) & F.col("kind").isin("movie_review", "log_reviews"))
    joined = files.join(per_file.withColumnRenamed("source_file", "path").drop("kind"), "path", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "path",
        "kind",
        "landed_at",
        "size_bytes",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("ids", zero).alias("ids"),
        F.coalesce("redelivered_ids", zero).alias("redelivered_ids"),
        F.coalesce("quarantined", zero).alias("quarantined"),
    )
