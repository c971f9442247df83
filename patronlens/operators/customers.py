"""Customer histories across purchases and reviews: profiles, locations over time, spend around reviews.

Rows are reduced to one per customer and day, or per customer and value, before any window
or join, so a customer with a large share of all rows costs a task no more than its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.purchases import MONEY_TYPE, trimmed_country
from patronlens.operators.purchases import with_customer

# Days before and after a review in which spend is compared.
SPEND_DAYS = 30


def usual_values(rows: DataFrame, key: str, fields: dict[str, Column]) -> DataFrame:
    """The most frequent value of each field per ``key``, one column per field.

    NULL and empty values do not compete; of equally frequent ones the smallest wins.  Values
    are counted inside each task first, so only (key, field, value) counts are shuffled.
    """
    long = rows.select(key, F.explode(F.array(*(F.struct(F.lit(n).alias("field"), v.alias("value")) for n, v in fields.items()))).alias("f"))
    counts = long.where(F.col("f.value") != "").groupBy(key, "f.field", "f.value").agg(F.count(F.lit(1)).alias("n"))
    best = lambda name: F.min(F.when(F.col("field") == name, F.struct((-F.col("n")).alias("rarity"), "value")))["value"]
    return counts.groupBy(key).agg(*(best(n).alias(n) for n in fields))


def customer_profile(rfm: DataFrame, scores: DataFrame, paired: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per customer who buys, reviews or does both.

    ``rfm`` and ``scores`` hold one row per customer; ``paired`` are the current reviews with
    their logs and ``typed`` the purchase lines, from which the usual location, device and
    country come.
    """
    buyers = rfm.select("id_customer", "last_purchase", "frequency", "monetary")
    reviewers = scores.select(F.col("user_id").alias("id_customer"), "review_count", "review_score")
    mine = paired.where(F.col("user_id").isNotNull()).withColumnRenamed("user_id", "id_customer")
    last = mine.groupBy("id_customer").agg(F.max("log_date").alias("last_review"))
    habits = usual_values(mine, "id_customer", {"location": F.col("location"), "device": F.col("device")})
    lines = with_customer(typed).where(F.col("id_customer").isNotNull())
    countries = usual_values(lines, "id_customer", {"country": trimmed_country(F.col("country"))})
    out = buyers.join(reviewers, "id_customer", "full")
    for part in (last, habits, countries):
        out = out.join(part, "id_customer", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select(
        "id_customer",
        "country",
        "last_purchase",
        count("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast(MONEY_TYPE).alias("monetary"),
        count("review_count"),
        count("review_score"),
        "last_review",
        "location",
        "device",
    )


def customer_location_history(paired: DataFrame) -> DataFrame:
    """Each reviewer's locations as validity ranges without gap or overlap.

    A day's location is that of the customer's review with the greatest id.  A range begins
    where the location differs from that of the customer's previous day with a review, and
    lasts until the day before the next one; the last has no end.
    """
    known = paired.where(F.col("user_id").isNotNull() & F.col("log_date").isNotNull() & (F.col("location") != ""))
    daily = known.groupBy(F.col("user_id").alias("id_customer"), "log_date").agg(F.max(F.struct("review_id", "location"))["location"].alias("location"))
    in_order = Window.partitionBy("id_customer").orderBy("log_date")
    before = F.lag("location").over(in_order)
    changes = daily.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("location")))
    until = F.date_sub(F.lead("log_date").over(in_order), 1)
    return changes.select("id_customer", "location", F.col("log_date").alias("valid_from"), until.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def spend_around_reviews(paired: DataFrame, invoices: DataFrame, days: int = SPEND_DAYS) -> DataFrame:
    """Invoices and spend of each reviewer up to ``days`` days before and after a review.

    Invoices and reviews meet as one row per customer and day, and a window over days sums
    what lies before and after; an invoice on the day of the review counts in neither.
    """
    reviews = paired.where(F.col("user_id").isNotNull() & F.col("log_date").isNotNull()).select(
        "review_id", "user_id", "positive_review", "log_date"
    )
    bought = invoices.where(F.col("id_customer").isNotNull() & F.col("invoice_date").isNotNull()).select(
        F.col("id_customer").alias("user_id"), F.to_date("invoice_date").alias("day"), F.lit(1).alias("n"), F.coalesce("total", F.lit(0)).cast(MONEY_TYPE).alias("total")
    )
    asked = reviews.select("user_id", F.col("log_date").alias("day"), F.lit(0).alias("n"), F.lit(0).cast(MONEY_TYPE).alias("total"))
    daily = bought.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    daily = daily.groupBy("user_id", "day").agg(F.sum("n").alias("n"), F.sum("total").cast(MONEY_TYPE).alias("total"), F.max("asked").alias("asked"))
    by_day = Window.partitionBy("user_id").orderBy(F.unix_date("day"))
    before, after = by_day.rangeBetween(-days, -1), by_day.rangeBetween(1, days)
    count = lambda w: F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint")
    spend = lambda w: F.coalesce(F.sum("total").over(w), F.lit(0)).cast(MONEY_TYPE)
    around = daily.select(
        "user_id",
        F.col("day").alias("log_date"),
        "asked",
        count(before).alias("invoices_before"),
        spend(before).alias("spend_before"),
        count(after).alias("invoices_after"),
        spend(after).alias("spend_after"),
    ).where("asked")
    return reviews.join(around.drop("asked"), ["user_id", "log_date"]).select(
        "review_id", "user_id", "positive_review", "log_date", "invoices_before", "spend_before", "invoices_after", "spend_after"
    )


def revenue_by_reviewer_location(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue by the location that each customer had reported when they bought.

    Invoices are summed per customer and day first.  Those days and the starts of location
    ranges then go through one window per customer, which carries the last location on.
    Invoices without a customer, a date or an earlier range belong to location NULL.
    """
    daily = invoices.groupBy("id_customer", F.to_date("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("total", F.lit(0))).cast(MONEY_TYPE).alias("total")
    )
    dated = F.col("id_customer").isNotNull() & F.col("day").isNotNull()
    starts = history.select("id_customer", F.col("valid_from").alias("day"), "location")
    both = daily.where(dated).unionByName(starts, allowMissingColumns=True)
    # a range holds its first day, so its start comes before that day's invoices
    so_far = Window.partitionBy("id_customer").orderBy("day", F.col("location").isNull())
    placed = both.select("id_customer", "n", "total", F.last("location", ignorenulls=True).over(so_far).alias("location")).where(F.col("n").isNotNull())
    rest = daily.where(~dated).select("id_customer", "n", "total", F.lit(None).cast("string").alias("location"))
    return placed.unionByName(rest).groupBy("location").agg(
        F.sum("n").alias("invoices"), F.countDistinct("id_customer").alias("customers"), F.sum("total").cast(MONEY_TYPE).alias("revenue")
    )
