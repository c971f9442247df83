"""The raw input tables, one Parquet dataset each below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the project.
MOVIE_REVIEW = "movie_review"
LOG_REVIEWS = "log_reviews"
USER_PURCHASE = "user_purchase"
LANDING_FILES = "landing_files"
PRIOR_DIMS = "prior_dims"
STOP_WORDS = "stop_words"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def stop_word_list(spark: SparkSession, root: str) -> list[str]:
    """The stop list, which is configuration: its distinct words."""
    return [r.word for r in read_table(spark, root, STOP_WORDS).select("word").distinct().collect()]
