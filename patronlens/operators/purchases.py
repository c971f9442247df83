"""Purchase operators: typing, rule checks, customer spend and invoice analytics.

Money is summed as exact decimals: quantity DECIMAL(18,3) times unit price
DECIMAL(8,3) sums without loss and is reported as DECIMAL(38,9).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.purchases import (
    LENGTH_LIMITS,
    MONEY_TYPE,
    PRICE_LIMIT,
    PURCHASE_COLUMNS,
    UNITS_TYPE,
    customer_number,
    is_cancellation,
    line_error,
    line_value,
    money_sum,
    parse_invoice_date,
    parse_quantity,
    trimmed_country,
    typed_columns,
)
from patronlens.operators.ranking import file_positions, global_positions
from patronlens.session import checkpointed

# Basket analysis ignores pairs seen together on fewer invoices than this.
MIN_PAIR_INVOICES = 20


def type_purchases(raw: DataFrame) -> DataFrame:
    """The eight typed columns; values that fail conversion become NULL."""
    return raw.select(*typed_columns())


def coerce_purchase_types(raw: DataFrame) -> DataFrame:
    """Each raw line typed, with its 1-based position and the first failing rule."""
    numbered = file_positions(raw, "line_no")
    return numbered.select(F.col("line_no").cast("bigint").alias("line_no"), *typed_columns(), line_error().alias("error"))


def check_purchase_contract(raw: DataFrame) -> DataFrame:
    """Violations per column and rule in one pass, one row per (column, rule)."""
    checks: list[tuple[str, str, object]] = []
    for c, limit in LENGTH_LIMITS.items():
        checks.append((c, "length", F.length(F.col(c)) > limit))
    checks.append(("quantity", "conversion", F.col("quantity").isNotNull() & parse_quantity(F.col("quantity")).isNull()))
    wide_price = F.col("unit_price").try_cast("decimal(38,3)")
    checks.append(("unit_price", "conversion", F.col("unit_price").isNotNull() & wide_price.isNull()))
    checks.append(("invoice_date", "conversion", F.col("invoice_date").isNotNull() & parse_invoice_date(F.col("invoice_date")).isNull()))
    checks.append(("unit_price", "range", F.abs(wide_price) >= PRICE_LIMIT))
    for c in PURCHASE_COLUMNS:
        checks.append((c, "null", F.col(c).isNull()))
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)]
    counts = raw.agg(F.count(F.lit(1)).alias("checked"), *aggs)
    pairs = ", ".join(f"'{c}', '{r}', v{i}" for i, (c, r, _) in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (column_name, rule, violations)", "checked").select(
        "column_name", "rule", F.col("violations").cast("bigint"), F.col("checked").cast("bigint")
    )


def with_customer(typed: DataFrame) -> DataFrame:
    return typed.withColumn("id_customer", customer_number(F.col("customer_id")))


def _valued(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())


def customer_spend(typed: DataFrame) -> DataFrame:
    """Net spend, lines and invoices per customer number.

    Partial aggregation per task keeps a customer with a tenth of all lines from
    reaching one reducer as raw lines.
    """
    lines = with_customer(_valued(typed)).where(F.col("id_customer").isNotNull())
    return lines.groupBy("id_customer").agg(
        money_sum(line_value(F.col("quantity"), F.col("unit_price"))).alias("amount_spent"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("invoice_no").alias("invoices"),
    )


def invoice_totals(typed: DataFrame, with_items: bool = False) -> DataFrame:
    """One row per invoice number with date, customer, country, lines and net value."""
    value = F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(), line_value(F.col("quantity"), F.col("unit_price")))
    aggs = [
        F.min("invoice_date").alias("invoice_date"),
        F.min(customer_number(F.col("customer_id"))).alias("id_customer"),
        F.min("country").alias("country"),
        F.count(F.lit(1)).alias("lines"),
        money_sum(value).alias("total"),
    ]
    if with_items:
        aggs.append(F.sum("quantity").cast(UNITS_TYPE).alias("items"))
    g = typed.groupBy("invoice_no").agg(*aggs)
    return g.withColumn("cancelled", is_cancellation(F.col("invoice_no")))


def cancelled_invoices(typed: DataFrame) -> DataFrame:
    inv = invoice_totals(typed.where(is_cancellation(F.col("invoice_no"))), with_items=True)
    return inv.select("invoice_no", "invoice_date", "id_customer", "lines", "items", F.col("total").alias("refund"))


def customer_purchase_gaps(invoices: DataFrame) -> DataFrame:
    """Each invoice with the customer's preceding invoice and the gap in seconds.

    A window over all invoices of a customer would put a very active customer's history
    into one task.  Invoices are therefore ordered inside (customer, hour) buckets, and
    the predecessor of a bucket's first invoice is the last invoice of the customer's
    previous active hour, found over a table with one row per active hour.
    """
    inv = invoices.where(
        F.col("id_customer").isNotNull() & F.col("invoice_date").isNotNull() & ~F.col("cancelled")
    ).select("id_customer", "invoice_no", "invoice_date", F.date_trunc("hour", "invoice_date").alias("bucket"))
    stamp = F.struct("invoice_date", "invoice_no")
    in_bucket = Window.partitionBy("id_customer", "bucket").orderBy("invoice_date", "invoice_no")
    local = inv.withColumn("prev", F.lag(stamp).over(in_bucket))
    last = inv.groupBy("id_customer", "bucket").agg(F.max(stamp).alias("last"))
    by_hour = Window.partitionBy("id_customer").orderBy("bucket")
    carried = last.select("id_customer", "bucket", F.lag("last").over(by_hour).alias("carried"))
    joined = local.join(carried, ["id_customer", "bucket"], "left")
    prev = F.coalesce(F.col("prev"), F.col("carried"))
    return joined.select(
        "id_customer",
        "invoice_no",
        "invoice_date",
        prev["invoice_no"].alias("prev_invoice_no"),
        prev["invoice_date"].alias("prev_invoice_date"),
        F.timestamp_diff("SECOND", prev["invoice_date"], F.col("invoice_date")).cast("bigint").alias("gap_seconds"),
    )


def customer_rfm(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary value per customer number, in one aggregation."""
    lines = with_customer(typed).where(F.col("id_customer").isNotNull())
    buy = ~is_cancellation(F.col("invoice_no"))
    value = F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(), line_value(F.col("quantity"), F.col("unit_price")))
    g = lines.groupBy("id_customer").agg(
        F.max(F.when(buy, F.col("invoice_date"))).alias("last_purchase"),
        F.countDistinct(F.when(buy, F.col("invoice_no"))).alias("frequency"),
        money_sum(value).alias("monetary"),
    )
    return g.select(
        "id_customer",
        "last_purchase",
        F.datediff(F.lit(as_of), F.to_date("last_purchase")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_spend_deciles(spend: DataFrame) -> DataFrame:
    """Spend deciles from exact ranks by (amount_spent, id_customer)."""
    ranked = global_positions(spend.select("id_customer", "amount_spent"), ["amount_spent", "id_customer"], name="r", total="n")
    decile = (F.floor((F.col("r") - 1) * 10 / F.col("n")) + 1).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("amount_spent").alias("min_spent"),
        F.max("amount_spent").alias("max_spent"),
        F.sum("amount_spent").cast(MONEY_TYPE).alias("total_spent"),
    )


def revenue_lines(typed: DataFrame) -> DataFrame:
    """Lines with date, quantity and price; trimmed country, month and value."""
    return typed.where(
        F.col("invoice_date").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    ).select(
        "*",
        trimmed_country(F.col("country")).alias("country_key"),
        F.trunc(F.to_date("invoice_date"), "month").alias("month"),
        line_value(F.col("quantity"), F.col("unit_price")).alias("value"),
    )


def monthly_revenue_by_country(typed: DataFrame) -> DataFrame:
    lines = revenue_lines(typed)
    return lines.groupBy(F.col("country_key").alias("country"), "month").agg(
        money_sum(F.col("value")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(customer_number(F.col("customer_id"))).alias("customers"),
    )


def revenue_rollup_country_month(typed: DataFrame) -> DataFrame:
    """(country, month), country and grand-total rows told apart by ``level``."""
    lines = revenue_lines(typed).select(F.col("country_key").alias("country"), "month", "value")
    g = lines.rollup("country", "month").agg(
        F.grouping_id().alias("gid"),
        money_sum(F.col("value")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return g.select("country", "month", level.cast("int").alias("level"), "revenue", "lines")


def top_products_by_revenue(typed: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by net revenue in each month with their usual description.

    Ranking runs over (month, product) totals, so a month's window holds one row per
    product sold that month, not its lines.
    """
    lines = revenue_lines(typed)
    totals = lines.groupBy("month", "stock_code").agg(
        money_sum(F.col("value")).alias("revenue"),
        F.sum("quantity").cast(UNITS_TYPE).alias("units"),
    )
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("stock_code").asc()))
    top_rows = totals.withColumn("rank", rank).where(F.col("rank") <= top)
    counts = lines.where(F.col("description").isNotNull()).groupBy("stock_code", "description").count()
    usual = counts.groupBy("stock_code").agg(F.min(F.struct((-F.col("count")).alias("neg"), "description")).alias("d"))
    usual = usual.withColumnRenamed("stock_code", "_code")
    out = top_rows.join(usual, top_rows["stock_code"].eqNullSafe(usual["_code"]), "left")
    return out.select("month", F.col("rank").cast("int"), "stock_code", F.col("d.description").alias("description"), "revenue", "units")


def product_return_rates(typed: DataFrame) -> DataFrame:
    q = F.col("quantity")
    g = typed.where(q.isNotNull()).groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast(UNITS_TYPE).alias("sold"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast(UNITS_TYPE).alias("returned"),
        F.count(F.lit(1)).alias("lines"),
    )
    rate = F.when(F.col("sold") != 0, F.col("returned").cast("double") / F.col("sold").cast("double"))
    return g.select("stock_code", "sold", "returned", rate.alias("return_rate"), "lines")


def anonymous_purchase_share(typed: DataFrame) -> DataFrame:
    anon = customer_number(F.col("customer_id")).isNull()
    value = F.when(anon & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(), line_value(F.col("quantity"), F.col("unit_price")))
    g = typed.groupBy(trimmed_country(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(anon).alias("anonymous_lines"),
        F.coalesce(money_sum(value), F.lit(0).cast(MONEY_TYPE)).alias("anonymous_revenue"),
    )
    return g.select(
        "country", "lines", "anonymous_lines", (F.col("anonymous_lines") / F.col("lines")).alias("anonymous_share"), "anonymous_revenue"
    )


def stock_description_conflicts(raw: DataFrame) -> DataFrame:
    pairs = raw.where(F.col("description").isNotNull()).groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("lines"))
    variants = pairs.groupBy(F.col("stock_code").alias("_code")).agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    # a missing product code is a group of its own, as in the aggregation
    joined = pairs.join(variants, pairs["stock_code"].eqNullSafe(variants["_code"]))
    return joined.select("stock_code", "description", "lines", "variants")


def frequent_product_pairs(typed: DataFrame, min_invoices: int = MIN_PAIR_INVOICES) -> DataFrame:
    """Pairs of products on at least ``min_invoices`` baskets, with supports and confidence.

    Baskets are the distinct product codes of each purchase invoice (positive quantities).
    Codes below the threshold cannot be part of a pair and go first.  Each remaining code
    meets the later codes of its own invoice only, and the pairs are counted inside the
    joining tasks before they are shuffled.
    """
    lines = typed.where(~is_cancellation(F.col("invoice_no")) & (F.col("quantity") > 0) & F.col("stock_code").isNotNull())
    # read three times below; materialized once, the raw lines are typed once
    items = checkpointed(lines.select("invoice_no", "stock_code").distinct())
    support = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_invoices)
    frequent = items.join(support, "stock_code")
    first = frequent.select("invoice_no", F.col("stock_code").alias("code_a"), F.col("support").alias("support_a"))
    later = frequent.select("invoice_no", F.col("stock_code").alias("code_b"), F.col("support").alias("support_b"))
    pairs = first.join(later, "invoice_no").where(F.col("code_a") < F.col("code_b"))
    counted = pairs.groupBy("code_a", "code_b", "support_a", "support_b").agg(F.count(F.lit(1)).alias("invoices"))
    return counted.where(F.col("invoices") >= min_invoices).select(
        "code_a", "code_b", "invoices", "support_a", "support_b", (F.col("invoices") / F.col("support_a")).alias("confidence")
    )


def match_returns_to_sales(typed: DataFrame) -> DataFrame:
    """Each returned line with the latest earlier sale of the same product to the same customer.

    Sales and returns are reduced to one row per customer, product and moment.  A window over
    those carries the last sale forward, and the returned lines look theirs up.
    """
    lines = with_customer(typed).where(F.col("quantity") != 0)
    keys = ["id_customer", "stock_code", "invoice_date"]
    matchable = F.col("id_customer").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
    returns = lines.where(F.col("quantity") < 0)
    moments = lines.where(matchable).groupBy(*keys).agg(F.max(F.when(F.col("quantity") > 0, F.col("invoice_no"))).alias("sale"), F.bool_or(F.col("quantity") < 0).alias("returned"))
    so_far = Window.partitionBy("id_customer", "stock_code").orderBy("invoice_date")
    last = F.last(F.when(F.col("sale").isNotNull(), F.struct("sale", "invoice_date")), ignorenulls=True).over(so_far)
    found = moments.withColumn("last", last).where("returned").select(*keys, F.col("last.sale").alias("sale_invoice"), F.col("last.invoice_date").alias("sold_at"))
    return returns.join(found, keys, "left").select(
        "invoice_no",
        "stock_code",
        "id_customer",
        "quantity",
        F.col("invoice_date").alias("returned_at"),
        line_value(F.col("quantity"), F.col("unit_price")).cast(MONEY_TYPE).alias("refund"),
        "sale_invoice",
        "sold_at",
        F.datediff(F.to_date("invoice_date"), F.to_date("sold_at")).alias("days_kept"),
    )


def hourly_purchase_profile(invoices: DataFrame) -> DataFrame:
    inv = invoices.where(F.col("invoice_date").isNotNull())
    iso_weekday = ((F.dayofweek("invoice_date") + 5) % 7 + 1).cast("int")
    return inv.groupBy(iso_weekday.alias("weekday"), F.hour("invoice_date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if("cancelled").alias("cancelled"),
        F.sum("total").cast(MONEY_TYPE).alias("revenue"),
    )


def duplicate_purchase_lines(raw: DataFrame) -> DataFrame:
    g = raw.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def approx_distinct_customers_by_country(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates per country; each task merges sketches, not customer ids."""
    g = typed.groupBy(trimmed_country(F.col("country")).alias("country")).agg(
        F.approx_count_distinct(customer_number(F.col("customer_id")), rsd).cast("double").alias("customers_est"),
        F.count(F.lit(1)).alias("lines"),
    )
    return g


def approx_spend_quantiles(spend: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Quantiles of customer spend from mergeable quantile summaries (rank error below 1/accuracy)."""
    qs = list(quantiles)
    g = spend.agg(
        F.percentile_approx(F.col("amount_spent").cast("double"), qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("customers"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    z = g.select(F.arrays_zip(qarr.alias("quantile"), F.col("values").alias("value")).alias("z"), "customers")
    return z.select(F.explode("z").alias("e"), "customers").select(
        F.col("e.quantile").alias("quantile"), F.col("e.value").cast("double").alias("value"), "customers"
    )


def monthly_cohort_retention(typed: DataFrame) -> DataFrame:
    """Active customers per (first-purchase month, later month), with cohort sizes.

    Lines are reduced to distinct (customer, month) pairs before any join, so a
    customer's weight is bounded by the number of months, not by its lines.
    """
    lines = with_customer(typed).where(F.col("id_customer").isNotNull() & F.col("invoice_date").isNotNull())
    active = lines.select("id_customer", F.trunc(F.to_date("invoice_date"), "month").alias("month")).distinct()
    cohorts = active.groupBy("id_customer").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    g = active.join(cohorts, "id_customer").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    return g.join(sizes, "cohort_month").select("cohort_month", "month", since.alias("months_since"), "customers", "cohort_size")


def customer_id_cast_failures(raw: DataFrame) -> DataFrame:
    cid = F.col("customer_id")
    odd = raw.where(cid.isNotNull() & ~cid.rlike(r"^[0-9]{1,18}\z"))
    g = odd.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    num = customer_number(cid)
    return g.select(
        "customer_id",
        F.when(num.isNotNull(), F.lit("repaired")).otherwise(F.lit("rejected")).alias("status"),
        num.alias("id_customer"),
        "lines",
    )
