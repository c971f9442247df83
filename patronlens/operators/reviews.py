"""Review operators: classification, tokens, stop-word removal and current versions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.text import normalize_stop_words, positive_flag, remove_stop_words, tokenize

KEYWORD = "good"


def review_flag(text, keyword: str = KEYWORD, stop_words: Iterable[str] | None = None):
    """The positive flag; a keyword that is itself a stop word never survives removal."""
    if stop_words is not None and keyword.lower() in normalize_stop_words(stop_words):
        return F.lit(0)
    return positive_flag(text, keyword)


def classify_reviews(
    raw: DataFrame, keyword: str = KEYWORD, stop_words: Iterable[str] | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """Raw reviews to ``user_id, positive_review, review_id``, one row per input row.

    One projection, no shuffle: the flag is a single scan of the lower-cased text.
    Columns named in ``keep`` are carried along after those three.
    """
    return raw.select(
        F.col("cid").alias("user_id"),
        review_flag(F.col("review_str"), keyword, stop_words).alias("positive_review"),
        F.col("id_review").alias("review_id"),
        *keep,
    )


def tokenize_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id_review").alias("review_id"),
        F.col("cid").alias("user_id"),
        tokenize(F.col("review_str")).alias("tokens"),
    )


def review_words(raw: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Tokens without stop words, with the sizes of both arrays (NULL for NULL text)."""
    tokens = tokenize(F.col("review_str"))
    with_tokens = raw.select(F.col("id_review").alias("review_id"), tokens.alias("tokens"))
    with_words = with_tokens.select("review_id", "tokens", remove_stop_words(F.col("tokens"), stop_words).alias("words"))
    return with_words.select(
        "review_id",
        "words",
        F.when(F.col("tokens").isNotNull(), F.size("tokens")).alias("n_tokens"),
        F.when(F.col("words").isNotNull(), F.size("words")).alias("n_words"),
    )


def latest_reviews(raw: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """One current version per review id.

    The current row has the latest ``landed_at``, then the greatest ``source_file``,
    ``review_str`` and ``cid`` (NULL lowest).  A ``max`` over a struct of those keys is an
    ordinary aggregate, so each task combines its rows before the shuffle and a review
    delivered many times costs one row per task.
    """
    version = F.struct("landed_at", "source_file", "review_str", "cid")
    g = raw.groupBy("id_review").agg(F.max(version).alias("w"), F.count(F.lit(1)).alias("versions"))
    return g.select(
        F.col("id_review").alias("review_id"),
        F.col("w.cid").alias("user_id"),
        F.col("w.review_str").alias("review_str"),
        positive_flag(F.col("w.review_str"), keyword).alias("positive_review"),
        F.col("w.landed_at").alias("landed_at"),
        "versions",
    )


def review_score_by_customer(current: DataFrame) -> DataFrame:
    """Reviews and positive reviews per reviewing customer."""
    g = current.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("positive_review").cast("bigint").alias("review_score"),
    )
    return g.withColumn("positive_share", F.col("review_score") / F.col("review_count"))
