"""Models over purchases: behaviour segments (k-means), product recommendations (ALS) and
repeat purchases (logistic regression)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators import purchases as ops
from patronlens.operators.ranking import value_keys
from patronlens.plans.purchases import RFM_AS_OF, invoice_totals, typed_purchases
from patronlens.session import checkpointed

SEGMENTS = 4
RECOMMENDATIONS = 10
SEED = 7
# Repeat purchases: reference date, days ahead, and earlier periods to learn from.
REPEAT_AS_OF = dt.date(2024, 11, 1)
REPEAT_DAYS = 30
REPEAT_PERIODS = 3


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def segment_customers(typed: DataFrame, as_of: dt.date = RFM_AS_OF, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Cluster customers on log-scaled, standardized recency, frequency and spend.

    Customers with no purchase (only cancellations) take the largest recency.
    """
    rfm = ops.customer_rfm(typed, as_of)
    worst = rfm.agg(F.max("recency_days").alias("m")).first().m or 0
    feats = rfm.select(
        "id_customer",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.coalesce(F.col("recency_days"), F.lit(worst)).cast("double")).alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        _signed_log(F.coalesce(F.col("monetary"), F.lit(0)).cast("double")).alias("f_monetary"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(feats)
    scored = model.transform(feats)
    return scored.select("id_customer", F.col("segment").cast("int"), "recency_days", "frequency", "monetary")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour segments of purchasing customers from recency, frequency and spend."""
    return segment_customers(typed_purchases(spark, root))


def recommend_products(typed: DataFrame, top: int = RECOMMENDATIONS, seed: int = SEED) -> DataFrame:
    """Top products per customer from an implicit-feedback factor model.

    Interactions are net positive units per (customer, product) on purchase invoices.
    Customer numbers and product codes are numbered with the distributed ranking so the
    model sees dense integer ids.
    """
    lines = ops.with_customer(typed).where(
        F.col("id_customer").isNotNull()
        & F.col("stock_code").isNotNull()
        & ~ops.is_cancellation(F.col("invoice_no"))
        & (F.col("quantity") > 0)
    )
    inter = lines.groupBy("id_customer", "stock_code").agg(F.sum("quantity").cast("double").alias("units"))
    users = value_keys(inter.select(F.col("id_customer").cast("string").alias("u")), "u", "user")
    items = value_keys(inter.select(F.col("stock_code").alias("stock_code")), "stock_code", "item")
    data = (
        inter.join(users, inter["id_customer"].cast("string") == users["u"])
        .join(items, "stock_code")
        .select(F.col("user").cast("int"), F.col("item").cast("int"), F.log1p("units").alias("rating"), "id_customer", "stock_code")
    )
    als = ALS(
        rank=10, maxIter=10, regParam=0.1, alpha=1.0, implicitPrefs=True, seed=seed,
        userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop",
    )
    model = als.fit(data)
    recs = model.recommendForAllUsers(top).select("user", F.posexplode("recommendations").alias("pos", "rec"))
    bought = data.select("user", "item", F.lit(True).alias("purchased"))
    out = (
        recs.select("user", (F.col("pos") + 1).cast("int").alias("rank"), F.col("rec.item").alias("item"), F.col("rec.rating").cast("double").alias("score"))
        .join(users.select(F.col("user").cast("int").alias("user"), F.col("u").cast("bigint").alias("id_customer")), "user")
        .join(items.select(F.col("item").cast("int").alias("item"), "stock_code"), "item")
        .join(bought, ["user", "item"], "left")
    )
    return out.select("id_customer", "rank", "stock_code", "score", F.coalesce(F.col("purchased"), F.lit(False)).alias("purchased"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommended products per customer from similar customers' purchases."""
    return recommend_products(typed_purchases(spark, root))


def _buying_habits(daily: DataFrame, dates: list[dt.date], days: int) -> DataFrame:
    """Per reference date and customer who bought before it: recent and overall purchase
    rates, and ``bought``, whether the customer came in the ``days`` from that date on.

    The overall rate is taken over all days on record, not since a customer's first purchase,
    which would make newcomers with one invoice look like the busiest buyers.
    """
    begin = daily.agg(F.min("day")).first()[0]
    at = daily.withColumn("as_of", F.explode(F.array(*(F.lit(d) for d in dates))))
    ago = F.datediff("as_of", F.to_date("last"))
    within = lambda n: F.coalesce(F.sum(F.when((ago > 0) & (ago <= n), F.col("n"))), F.lit(0)).cast("double")
    habits = at.groupBy("as_of", "id_customer").agg(
        F.sum(F.when(ago > 0, F.col("n"))).alias("invoices"),
        F.max(F.when(ago > 0, F.col("last"))).alias("last_purchase"),
        F.min(F.when(ago > 0, ago)).alias("quiet_days"),
        within(days).alias("recent"),
        within(3 * days).alias("season"),
        F.max((ago <= 0) & (ago > -days)).alias("bought"),
    )
    rate = F.col("invoices") / F.greatest(F.datediff("as_of", F.lit(begin)), F.lit(days)) * days
    return habits.where(F.col("invoices").isNotNull()).select(
        "*", *(F.log1p(c.cast("double")).alias(f"f{i}") for i, c in enumerate((F.col("recent"), F.col("season"), rate, F.col("quiet_days"))))
    )


def repeat_purchases(invoices: DataFrame, as_of: dt.date = REPEAT_AS_OF, days: int = REPEAT_DAYS, periods: int = REPEAT_PERIODS) -> DataFrame:
    """How likely each customer is to buy again in the ``days`` from ``as_of`` on, and whether
    they did.

    A logistic regression learns from the ``periods`` before ``as_of``, in each of which it
    sees what was known at the start and who then came.  Nothing dated ``as_of`` or later
    enters a probability.  Without customers to learn from, it is one half.
    """
    sales = invoices.where(F.col("id_customer").isNotNull() & F.col("invoice_date").isNotNull() & ~F.col("cancelled"))
    daily = checkpointed(sales.groupBy("id_customer", F.to_date("invoice_date").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.max("invoice_date").alias("last")))
    past = [as_of - dt.timedelta(days=days * k) for k in range(1, periods + 1)]
    features = VectorAssembler(inputCols=[f"f{i}" for i in range(4)], outputCol="features")
    learned = checkpointed(_buying_habits(daily.where(F.col("day") < F.lit(as_of)), past, days).withColumn("label", F.col("bought").cast("double")))
    now = _buying_habits(daily, [as_of], days)
    if learned.isEmpty():
        scored = now.withColumn("probability", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=0.001).fit(features.transform(learned))
        # written out, as a fitted model cannot be sent to tasks of a session that has observed counts
        score = sum((w * F.col(f"f{i}") for i, w in enumerate(model.coefficients.toArray().tolist())), F.lit(model.intercept))
        scored = now.withColumn("probability", 1 / (1 + F.exp(-score)))
    return scored.select("id_customer", "invoices", "last_purchase", "probability", "bought")


def predict_repeat_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's chance to buy again within 30 days, next to what happened."""
    return repeat_purchases(invoice_totals(spark, root))
