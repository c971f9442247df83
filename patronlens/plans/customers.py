"""Customer jobs that bring purchases, reviews and activity logs together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import customers as ops
from patronlens.operators import purchases as purchase_ops
from patronlens.plans.logs import reviews_with_logs
from patronlens.plans.purchases import RFM_AS_OF, invoice_totals, typed_purchases
from patronlens.plans.reviews import review_score_by_customer
from patronlens.session import checkpointed


def customer_profile(spark: SparkSession, root: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """One profile per customer who buys, reviews or does both."""
    typed = typed_purchases(spark, root)
    rfm = purchase_ops.customer_rfm(typed, as_of)
    return ops.customer_profile(rfm, review_score_by_customer(spark, root), checkpointed(reviews_with_logs(spark, root)), typed)


def customer_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated validity ranges of each reviewer's location."""
    return ops.customer_location_history(reviews_with_logs(spark, root))


def spend_around_reviews(spark: SparkSession, root: str, days: int = ops.SPEND_DAYS) -> DataFrame:
    """What each reviewer spent in the ``days`` before and after every review."""
    return ops.spend_around_reviews(checkpointed(reviews_with_logs(spark, root)), invoice_totals(spark, root), days)


def revenue_by_reviewer_location(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue by the location that the customer had reported at the time."""
    return ops.revenue_by_reviewer_location(checkpointed(invoice_totals(spark, root)), customer_location_history(spark, root))
