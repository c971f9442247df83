"""Typing rules of the purchase table.

The raw export is text.  The typed table keeps five text columns with length limits and
converts quantity, unit price and invoice date; a non-NULL value that does not convert or
breaks its rule makes the line fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.functions.dates import strip_space

# Raw and typed column order of the purchase table.
PURCHASE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]
# Character limits of the text columns.
LENGTH_LIMITS = {"invoice_no": 10, "stock_code": 20, "description": 1000, "customer_id": 20, "country": 20}
QUANTITY_TYPE = "decimal(18,3)"
PRICE_TYPE = "decimal(8,3)"
# Unit prices must stay below this absolute value after rounding to 3 places.
PRICE_LIMIT = 100000
MONEY_TYPE = "decimal(38,9)"
UNITS_TYPE = "decimal(38,3)"

PURCHASE_DDL = (
    "invoice_no STRING, stock_code STRING, description STRING, quantity DECIMAL(18,3), "
    "invoice_date TIMESTAMP_NTZ, unit_price DECIMAL(8,3), customer_id STRING, country STRING"
)

# M/d/yyyy H:mm, month first
_US_STAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
# yyyy-MM-dd HH:mm:ss
_ISO_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_invoice_date(text: Column) -> Column:
    """Timestamp without zone from 'M/d/yyyy H:mm' or 'yyyy-MM-dd HH:mm:ss'; else NULL."""

    def part(i: int, width: int) -> Column:
        return F.lpad(F.regexp_extract(text, _US_STAMP, i), width, "0")

    us = F.concat(part(3, 4), F.lit("-"), part(1, 2), F.lit("-"), part(2, 2), F.lit(" "), part(4, 2), F.lit(":"), part(5, 2), F.lit(":00"))
    return (
        F.when(text.rlike(_US_STAMP), us.try_cast("timestamp_ntz"))
        .when(text.rlike(_ISO_STAMP), text.try_cast("timestamp_ntz"))
    )


def parse_quantity(text: Column) -> Column:
    return text.try_cast(QUANTITY_TYPE)


def _price_wide(text: Column) -> Column:
    # rounds half away from zero to 3 places
    return text.try_cast("decimal(38,3)")


def parse_unit_price(text: Column) -> Column:
    wide = _price_wide(text)
    return F.when(F.abs(wide) < PRICE_LIMIT, wide.cast(PRICE_TYPE))


def customer_number(customer_id: Column) -> Column:
    """The customer-number rule: trim, drop one trailing '.0', then 1 to 18 ASCII digits."""
    trimmed = strip_space(customer_id)
    s = F.when(trimmed.endswith(".0"), F.left(trimmed, F.length(trimmed) - 2)).otherwise(trimmed)
    return F.when(s.rlike(r"^[0-9]{1,18}\z"), s.cast("bigint"))


def line_error() -> Column:
    """First failing column of a raw line in schema order, as 'column:rule'; NULL if none."""
    checks: list[Column] = []
    for c in PURCHASE_COLUMNS:
        col = F.col(c)
        if c in LENGTH_LIMITS:
            checks.append(F.when(F.length(col) > LENGTH_LIMITS[c], F.lit(f"{c}:length")))
        elif c == "quantity":
            checks.append(F.when(col.isNotNull() & parse_quantity(col).isNull(), F.lit("quantity:conversion")))
        elif c == "invoice_date":
            checks.append(F.when(col.isNotNull() & parse_invoice_date(col).isNull(), F.lit("invoice_date:conversion")))
        elif c == "unit_price":
            wide = _price_wide(col)
            checks.append(
                F.when(col.isNotNull() & wide.isNull(), F.lit("unit_price:conversion")).when(
                    F.abs(wide) >= PRICE_LIMIT, F.lit("unit_price:range")
                )
            )
    return F.coalesce(*checks)


def typed_columns() -> list[Column]:
    """The eight typed purchase columns computed from the raw text columns."""
    out = []
    for c in PURCHASE_COLUMNS:
        col = F.col(c)
        if c == "quantity":
            out.append(parse_quantity(col).alias(c))
        elif c == "unit_price":
            out.append(parse_unit_price(col).alias(c))
        elif c == "invoice_date":
            out.append(parse_invoice_date(col).alias(c))
        else:
            out.append(col.cast("string").alias(c))
    return out


def line_value(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price, exact in decimals."""
    return quantity * unit_price


def money_sum(value: Column) -> Column:
    return F.sum(value).cast(MONEY_TYPE)


def trimmed_country(country: Column) -> Column:
    return strip_space(country)


def is_cancellation(invoice_no: Column) -> Column:
    return invoice_no.startswith("C")
