"""Reviews joined to their activity logs, and sentiment summaries over that join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.dates import season, season_year

# Dimension name and the log field that feeds it.
DIMENSION_FIELDS = {"device": "device", "location": "location", "os": "os", "browser": "browser"}


def reviews_with_logs(current_reviews: DataFrame, current_logs: DataFrame) -> DataFrame:
    """Every current review with its current log's fields; ``has_log`` false when none."""
    logs = current_logs.select(
        F.col("log_id").alias("review_id"), "log_date", "device", "location", "os", "browser", F.lit(True).alias("_has")
    )
    joined = current_reviews.select("review_id", "user_id", "positive_review").join(logs, "review_id", "left")
    return joined.select(
        "review_id",
        "user_id",
        "positive_review",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_log"),
        "log_date",
        "device",
        "location",
        "os",
        "browser",
    )


def _blank_to_null(c):
    return F.when(F.col(c) != "", F.col(c))


def sentiment_by(paired: DataFrame, keys: list[str], with_customers: bool = True) -> DataFrame:
    """Reviews, positive reviews, [distinct customers] and positive share per key group."""
    grouped = paired.select(*[_blank_to_null(k).alias(k) for k in keys], "positive_review", "user_id")
    aggs = [F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").cast("bigint").alias("positive")]
    if with_customers:
        aggs.append(F.countDistinct("user_id").alias("customers"))
    g = grouped.groupBy(*keys).agg(*aggs)
    return g.withColumn("positive_share", F.col("positive") / F.col("reviews"))


def sentiment_by_season(paired: DataFrame) -> DataFrame:
    d = F.col("log_date")
    keyed = paired.select(season(d).alias("season"), season_year(d).cast("int").alias("season_year"), "positive_review")
    g = keyed.groupBy("season", "season_year").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").cast("bigint").alias("positive")
    )
    return g.withColumn("positive_share", F.col("positive") / F.col("reviews"))


def daily_review_activity(paired: DataFrame, days: int = 7) -> DataFrame:
    """Per log date: reviews, positive, distinct reviewers and a trailing ``days`` total.

    The trailing total spreads each day's count onto the ``days`` dates it contributes to
    and sums by date, a shuffle over daily totals rather than a window over all dates.
    """
    dated = paired.where(F.col("log_date").isNotNull())
    daily = dated.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("positive_review").cast("bigint").alias("positive"),
        F.countDistinct("user_id").alias("customers"),
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "log_date", "reviews"
    ).select(F.date_add("log_date", F.col("k")).alias("log_date"), "reviews")
    trailing = spread.groupBy("log_date").agg(F.sum("reviews").cast("bigint").alias("reviews_7d"))
    return daily.join(trailing, "log_date", "left")


def unmatched_dimension_values(paired: DataFrame, members: DataFrame) -> DataFrame:
    """Non-empty log values that no existing member of their dimension equals."""
    pairs = ", ".join(f"'{d}', {c}" for d, c in DIMENSION_FIELDS.items())
    long = paired.selectExpr("user_id", f"stack({len(DIMENSION_FIELDS)}, {pairs}) AS (dim_name, value)")
    long = long.where(F.col("value").isNotNull() & (F.col("value") != ""))
    known = members.select("dim_name", F.col("member_value").alias("value")).distinct()
    missing = long.join(known, ["dim_name", "value"], "left_anti")
    return missing.groupBy("dim_name", "value").agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("user_id").alias("customers")
    )

