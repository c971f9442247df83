"""Log jobs and the review-log joins built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators import logs as ops
from patronlens.operators import sentiment
from patronlens.plans.reviews import latest_reviews
from patronlens.session import fresh_dir
from patronlens.sources.tables import LOG_REVIEWS, MOVIE_REVIEW, PRIOR_DIMS, read_table

# Logs landing more than this many days after their log date are late.
MAX_LATE_DAYS = 7


def _raw_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_REVIEWS)


def log_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the raw log rows that cannot be parsed or whose date text is unusable, with the
    reason, and read them back."""
    path = path or fresh_dir(spark, "log_quarantine")
    ops.log_quarantine(ops.parse_logs(_raw_logs(spark, root))).write.parquet(path)
    return spark.read.parquet(path)


def latest_logs(spark: SparkSession, root: str) -> DataFrame:
    """One current parsed log per review id."""
    return ops.latest_logs(_raw_logs(spark, root))


def stage_review_logs_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Logs flattened with one lenient XML parse per row, including the browser."""
    return ops.lenient_logs(_raw_logs(spark, root))


def late_log_arrivals(spark: SparkSession, root: str, max_days: int = MAX_LATE_DAYS) -> DataFrame:
    """Current logs that landed more than ``max_days`` calendar days after their log date."""
    cur = latest_logs(spark, root).where(F.col("log_date").isNotNull())
    late = F.datediff(F.to_date("landed_at"), F.col("log_date"))
    return cur.select("log_id", "log_date", "landed_at", late.alias("lateness_days")).where(F.col("lateness_days") > max_days)


def approx_distinct_ips_by_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client addresses and exact log rows per log date."""
    parsed = ops.parse_logs(_raw_logs(spark, root)).where(~F.col("quarantined") & F.col("log_date").isNotNull())
    ip = F.when(F.col("ip_address") != "", F.col("ip_address"))
    return parsed.groupBy("log_date").agg(
        F.approx_count_distinct(ip, rsd).cast("double").alias("ips_est"), F.count(F.lit(1)).alias("logs")
    )


def reviews_with_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each current review with its current log; reviews without a log kept."""
    return sentiment.reviews_with_logs(latest_reviews(spark, root), latest_logs(spark, root))


def reviews_without_log(spark: SparkSession, root: str) -> DataFrame:
    """Current reviews that no usable log row belongs to."""
    usable = ops.log_usability(_raw_logs(spark, root))
    cur = latest_reviews(spark, root).select("review_id", "user_id", "landed_at")
    joined = cur.join(usable.withColumnRenamed("id_review", "review_id"), "review_id", "left")
    return joined.where(~F.coalesce(F.col("usable"), F.lit(False))).select(
        "review_id", "user_id", "landed_at", F.coalesce(F.col("quarantined"), F.lit(False)).alias("quarantined")
    )


def logs_without_review(spark: SparkSession, root: str) -> DataFrame:
    """Current logs whose review id has no review row at all."""
    ids = read_table(spark, root, MOVIE_REVIEW).select(F.col("id_review").alias("log_id"))
    cur = latest_logs(spark, root).select("log_id", "log_date", "location", "landed_at")
    return cur.join(ids, "log_id", "left_anti")


def sentiment_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Review volume and positive share per reported location."""
    return sentiment.sentiment_by(reviews_with_logs(spark, root), ["location"])


def sentiment_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Review volume and positive share per reported device."""
    return sentiment.sentiment_by(reviews_with_logs(spark, root), ["device"])


def sentiment_by_os_browser(spark: SparkSession, root: str) -> DataFrame:
    """Review volume and positive share per operating system and browser."""
    return sentiment.sentiment_by(reviews_with_logs(spark, root), ["os", "browser"], with_customers=False)


def sentiment_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Review volume and positive share per season of the log date."""
    return sentiment.sentiment_by_season(reviews_with_logs(spark, root))


def daily_review_activity(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per log date with positives, reviewers and a trailing seven-day total."""
    return sentiment.daily_review_activity(reviews_with_logs(spark, root))


def unmatched_dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Log values that the existing dimension members cannot resolve."""
    return sentiment.unmatched_dimension_values(reviews_with_logs(spark, root), read_table(spark, root, PRIOR_DIMS))
