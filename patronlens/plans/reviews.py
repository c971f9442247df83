"""Review jobs over the raw ``movie_review`` table."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators import reviews as ops
from patronlens.sources.tables import MOVIE_REVIEW, read_table, stop_word_list


def tokenize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review split into lower-cased tokens, as the classifier sees it."""
    return ops.tokenize_reviews(read_table(spark, root, MOVIE_REVIEW))


def review_words(spark: SparkSession, root: str) -> DataFrame:
    """Every review's tokens without stop words (from the ``stop_words`` table)."""
    return ops.review_words(read_table(spark, root, MOVIE_REVIEW), stop_word_list(spark, root))


def latest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One current version per review from rows with redeliveries, repeats and edits."""
    return ops.latest_reviews(read_table(spark, root, MOVIE_REVIEW))


def review_score_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and positive reviews per reviewing customer over current reviews."""
    return ops.review_score_by_customer(latest_reviews(spark, root))


def review_term_idf(spark: SparkSession, root: str) -> DataFrame:
    """Inverse document frequency of review words: ln((N + 1) / (doc_freq + 1)).

    Each review contributes its distinct non-empty words once; document frequencies are
    a partially aggregated count per word.
    """
    current = latest_reviews(spark, root).where(F.col("review_str").isNotNull())
    words = ops.review_words(
        current.select(F.col("review_id").alias("id_review"), "review_str"), stop_word_list(spark, root)
    )
    docs = words.select("review_id", F.explode(F.array_distinct("words")).alias("word")).where(F.col("word") != "")
    n = current.count()
    g = docs.groupBy("word").agg(F.count(F.lit(1)).alias("doc_freq"))
    return g.select("word", "doc_freq", F.log((F.lit(n) + 1) / (F.col("doc_freq") + 1)).alias("idf"))


