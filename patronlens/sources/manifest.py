"""The landing-folder listing as a manifest of expected inputs per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Input kinds expected every landing day.
EXPECTED_KINDS = ["movie_review", "log_reviews", "user_purchase"]


def usable_file(path, size):
    """A data file: a '.csv' object with at least one byte."""
    return path.endswith(".csv") & (size > 0)


def input_manifest(listing: DataFrame, kinds: list[str] = EXPECTED_KINDS) -> DataFrame:
    """One row per (landing day, expected kind): present, files, empty files and bytes.

    Days are the distinct landing dates of all listed objects; each day row is expanded
    to the expected kinds with ``explode``, not a join.
    """
    listed = listing.select(
        F.to_date("landed_at").alias("day"),
        "kind",
        usable_file(F.col("path"), F.col("size_bytes")).alias("usable"),
        (F.col("size_bytes") == 0).alias("empty"),
        "size_bytes",
    )
    stats = listed.groupBy("day", "kind").agg(
        F.count_if("usable").alias("files"),
        F.count_if("empty").alias("empty_files"),
        F.sum(F.when(F.col("usable"), F.col("size_bytes"))).alias("bytes"),
    )
    days = listed.select("day").distinct()
    grid = days.select("day", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
    out = grid.join(stats, ["day", "kind"], "left")
    files = F.coalesce(F.col("files"), F.lit(0)).cast("bigint")
    return out.select(
        "day",
        "kind",
        (files > 0).alias("present"),
        files.alias("files"),
        F.coalesce(F.col("empty_files"), F.lit(0)).cast("bigint").alias("empty_files"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
