"""Purchase analytics over the raw ``user_purchase`` export, typed on read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import purchases as ops
from patronlens.operators import reviews as review_ops
from patronlens.sources.tables import MOVIE_REVIEW, USER_PURCHASE, read_table

# Reference date of recency figures.
RFM_AS_OF = dt.date(2024, 12, 1)


def raw_purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, USER_PURCHASE)


def typed_purchases(spark: SparkSession, root: str) -> DataFrame:
    return ops.type_purchases(raw_purchases(spark, root))


def coerce_purchase_types(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line typed, numbered, and flagged with its first failing rule."""
    return ops.coerce_purchase_types(read_table(spark, root, USER_PURCHASE))


def check_purchase_contract(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared types and lengths per column and rule."""
    return ops.check_purchase_contract(raw_purchases(spark, root))


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Net spend per customer, the warehouse's ``amount_spent``."""
    return ops.customer_spend(typed_purchases(spark, root))


def customer_id_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that are not plain digit strings and what the customer-number rule makes of them."""
    return ops.customer_id_cast_failures(raw_purchases(spark, root))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice with its date, customer, country, lines and net value."""
    return ops.invoice_totals(typed_purchases(spark, root))


def cancelled_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation invoices with the quantity and value they reverse."""
    return ops.cancelled_invoices(typed_purchases(spark, root))


def customer_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time between each of a customer's invoices and the one before."""
    return ops.customer_purchase_gaps(invoice_totals(spark, root))


def customer_rfm(spark: SparkSession, root: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer as of ``as_of``."""
    return ops.customer_rfm(typed_purchases(spark, root), as_of)


def customer_spend_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Customer counts and spend ranges of the ten spend deciles."""
    return ops.customer_spend_deciles(customer_spend(spark, root))


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer spend."""
    return ops.approx_spend_quantiles(customer_spend(spark, root))


def monthly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue, lines and distinct customers per country and month."""
    return ops.monthly_revenue_by_country(typed_purchases(spark, root))


def revenue_rollup_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by country and month rolled up to country totals and a grand total."""
    return ops.revenue_rollup_country_month(typed_purchases(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest net revenue in each month."""
    return ops.top_products_by_revenue(typed_purchases(spark, root))


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and returned and the return rate per product."""
    return ops.product_return_rates(typed_purchases(spark, root))


def anonymous_purchase_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of lines and revenue without an identifiable customer, per country."""
    return ops.anonymous_purchase_share(typed_purchases(spark, root))


def stock_description_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Product codes with more than one description and how often each occurs."""
    return ops.stock_description_conflicts(raw_purchases(spark, root))


def frequent_product_pairs(spark: SparkSession, root: str, min_invoices: int = ops.MIN_PAIR_INVOICES) -> DataFrame:
    """Product pairs bought together on at least ``min_invoices`` invoices."""
    return ops.frequent_product_pairs(typed_purchases(spark, root), min_invoices)


def match_returns_to_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sale that each returned or cancelled line most likely reverses."""
    return ops.match_returns_to_sales(typed_purchases(spark, root))


def hourly_purchase_profile(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and revenue by ISO weekday and hour."""
    return ops.hourly_purchase_profile(invoice_totals(spark, root))


def duplicate_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that occur more than once with identical values."""
    return ops.duplicate_purchase_lines(raw_purchases(spark, root))


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per country."""
    return ops.approx_distinct_customers_by_country(typed_purchases(spark, root))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-purchase month active in each later month."""
    return ops.monthly_cohort_retention(typed_purchases(spark, root))


def spend_vs_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Purchase spend next to review counts for customers who both buy and review."""
    spend = customer_spend(spark, root).select("id_customer", "amount_spent")
    scores = review_ops.review_score_by_customer(review_ops.latest_reviews(read_table(spark, root, MOVIE_REVIEW)))
    joined = spend.join(scores.withColumnRenamed("user_id", "id_customer"), "id_customer")
    return joined.select("id_customer", "amount_spent", "review_count", "review_score", "positive_share")
