"""Star schema of customer spend and review sentiment.

Dimensions number their distinct non-empty values from 1 in code point order and carry
an unknown member with key 0; NULL, empty and unmatched values map to it.  The fact has
one row per (customer, log date, location, os, browser) with reviews, positive reviews
and the customer's total spend, which repeats on each of the customer's rows and so is
not additive across rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.dates import date_key, date_parts
from patronlens.functions.purchases import MONEY_TYPE
from patronlens.operators.ranking import group_positions, value_keys
from patronlens.session import checkpointed

FACT_COLUMNS = [
    "id_customer",
    "id_insert_date",
    "id_location",
    "id_os",
    "id_browser",
    "amount_spent",
    "review_score",
    "review_count",
]
# Dimension name, key column and attribute column of the four keyed dimensions.
VALUE_DIMENSIONS = [
    ("dim_device", "id_device", "device"),
    ("dim_location", "id_location", "location"),
    ("dim_os", "id_os", "os"),
    ("dim_browser", "id_browser", "browser"),
]


def _with_unknown(spark: SparkSession, keyed: DataFrame, key: str, attr: str) -> DataFrame:
    unknown = spark.createDataFrame([(0, None)], f"{key} BIGINT, {attr} STRING")
    return unknown.unionByName(keyed.select(key, attr))


def build_value_dimension(logs: DataFrame, key: str, attr: str) -> DataFrame:
    """Keys for the distinct non-empty values of ``attr`` plus the unknown member."""
    keyed = value_keys(logs.select(attr), attr, key)
    return _with_unknown(logs.sparkSession, keyed, key, attr)


def build_value_dimensions(logs: DataFrame) -> dict[str, DataFrame]:
    """All keyed dimensions from one distinct-and-rank job over (dimension, value) pairs."""
    pairs = ", ".join(f"'{name}', {attr}" for name, _, attr in VALUE_DIMENSIONS)
    values = logs.selectExpr(f"stack({len(VALUE_DIMENSIONS)}, {pairs}) AS (dim_name, value)")
    values = values.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    # materialized once: every dimension below reads its own slice of it
    ranked = checkpointed(group_positions(values, ["dim_name"], ["value"], "key"))
    out = {}
    for name, key, attr in VALUE_DIMENSIONS:
        keyed = ranked.where(F.col("dim_name") == name).select(F.col("key").cast("bigint").alias(key), F.col("value").alias(attr))
        out[name] = _with_unknown(logs.sparkSession, keyed, key, attr)
    return out


def build_dim_date(logs: DataFrame) -> DataFrame:
    dates = logs.select("log_date").where(F.col("log_date").isNotNull()).distinct()
    keyed = dates.select(date_key(F.col("log_date")).alias("id_date"), "log_date", *date_parts(F.col("log_date")))
    unknown = logs.sparkSession.createDataFrame(
        [(0, None, None, None, None, None)],
        "id_date BIGINT, log_date DATE, day STRING, month STRING, year STRING, season STRING",
    )
    return unknown.unionByName(keyed)


def lookup_key(df: DataFrame, dim: DataFrame, key: str, attr: str) -> DataFrame:
    """Replace ``attr`` by the dimension key; no match gives 0."""
    known = dim.where(F.col(key) != 0).select(key, F.col(attr).alias("_attr"))
    joined = df.join(known, df[attr] == known["_attr"], "left")
    return joined.withColumn(key, F.coalesce(F.col(key), F.lit(0).cast("bigint"))).drop("_attr")


def build_fact(
    current_reviews: DataFrame,
    current_logs: DataFrame,
    spend: DataFrame,
    dims: dict[str, DataFrame],
) -> DataFrame:
    """The eight-column fact from current reviews, their logs and customer spend.

    Reviews are aggregated to the fact grain before the spend is joined, so the join
    sees one row per fact row, not per review.
    """
    reviews = current_reviews.where(F.col("user_id").isNotNull()).select(
        F.col("review_id"), F.col("user_id").alias("id_customer"), "positive_review"
    )
    logs = current_logs.select(F.col("log_id").alias("review_id"), "log_date", "location", "os", "browser")
    paired = reviews.join(logs, "review_id", "left").withColumn("id_insert_date", date_key(F.col("log_date")))
    for name, key, attr in VALUE_DIMENSIONS:
        if name == "dim_device":
            continue
        paired = lookup_key(paired, dims[name], key, attr)
    keys = ["id_customer", "id_insert_date", "id_location", "id_os", "id_browser"]
    grain = paired.groupBy(*keys).agg(
        F.sum("positive_review").cast("bigint").alias("review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )
    spent = spend.select("id_customer", F.col("amount_spent").cast(MONEY_TYPE).alias("amount_spent"))
    fact = grain.join(spent, "id_customer", "left").withColumn(
        "amount_spent", F.coalesce(F.col("amount_spent"), F.lit(0).cast(MONEY_TYPE))
    )
    return fact.select(*FACT_COLUMNS)


def fact_null_counts(fact: DataFrame) -> DataFrame:
    """Number of NULLs per required fact column, as one row."""
    return fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_COLUMNS])


def assign_dimension_keys(members: DataFrame, values: DataFrame) -> DataFrame:
    """Extend existing members with new values; existing keys never change.

    ``members`` holds ``dim_name, member_key, member_value`` and ``values`` holds
    ``dim_name, value``.  New values get the dimension's highest key plus their 1-based
    rank among new values in code point order.
    """
    prior = members.select("dim_name", "member_key", "member_value").distinct()
    current = values.where(F.col("value").isNotNull() & (F.col("value") != "")).select("dim_name", "value").distinct()
    current_flag = current.select("dim_name", F.col("value").alias("member_value"), F.lit(True).alias("in_logs"))
    kept = prior.join(current_flag, ["dim_name", "member_value"], "left").select(
        "dim_name", "member_key", "member_value", F.lit(False).alias("is_new"), F.coalesce("in_logs", F.lit(False)).alias("in_logs")
    )
    new = current.join(prior.select("dim_name", F.col("member_value").alias("value")), ["dim_name", "value"], "left_anti")
    ranked = group_positions(new, ["dim_name"], ["value"], "rank")
    top = prior.groupBy("dim_name").agg(F.max("member_key").alias("top"))
    added = ranked.join(top, "dim_name", "left").select(
        "dim_name",
        (F.coalesce(F.col("top"), F.lit(0)) + F.col("rank")).cast("bigint").alias("member_key"),
        F.col("value").alias("member_value"),
        F.lit(True).alias("is_new"),
        F.lit(True).alias("in_logs"),
    )
    return kept.unionByName(added)
