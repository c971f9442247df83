"""Customer histories on hand-made rows, and against their SQL on the test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from patronlens.operators import customers as ops

PAIRED = "review_id long, user_id long, positive_review int, log_date date, location string, device string"
INVOICES = "invoice_no string, invoice_date timestamp_ntz, id_customer long, total decimal(38,9)"


def day(n: int) -> dt.date:
    return dt.date(2024, 3, 1) + dt.timedelta(days=n)


def noon(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 12) + dt.timedelta(days=n)


def test_location_history_has_no_gap_and_starts_anew_on_return(spark):
    rows = [
        (1, 7, 1, day(0), "Oslo", "x"),
        (2, 7, 1, day(4), "Oslo", "x"),
        (3, 7, 1, day(6), "oslo", "x"),
        (4, 7, 1, day(6), "Rome", "x"),  # the greater review id decides a day
        (5, 7, 1, day(9), "Oslo", "x"),
        (6, 7, 1, day(8), "", "x"),
        (7, 7, 1, None, "Bern", "x"),
        (8, None, 1, day(1), "Bern", "x"),
        (9, 8, 1, day(2), "Bern", "x"),
    ]
    got = sorted(tuple(r) for r in ops.customer_location_history(spark.createDataFrame(rows, PAIRED)).collect())
    assert got == [
        (7, "Oslo", day(0), day(5), False),
        (7, "Oslo", day(9), None, True),
        (7, "Rome", day(6), day(8), False),
        (8, "Bern", day(2), None, True),
    ]


def test_spend_around_reviews_leaves_out_the_day_itself(spark):
    paired = [(1, 7, 1, day(40), "x", "x"), (2, 7, 0, day(40), "x", "x"), (3, 8, 1, day(3), "x", "x"), (4, None, 1, day(3), "x", "x"), (5, 7, 1, None, "x", "x")]
    bought = [
        ("a", noon(9), 7, 1000),  # 31 days before
        ("b", noon(10), 7, 1),
        ("C1", noon(39), 7, -3),
        ("c", noon(40), 7, 500),
        ("d", noon(41), 7, None),
        ("e", noon(70), 7, 20),
        ("f", noon(71), 7, 1000),
        ("g", None, 7, 1000),
        ("h", noon(39), None, 1000),
    ]
    invoices = spark.createDataFrame([(*r[:3], None if r[3] is None else Decimal(r[3])) for r in bought], INVOICES)
    got = {r.review_id: tuple(r)[4:] for r in ops.spend_around_reviews(spark.createDataFrame(paired, PAIRED), invoices).collect()}
    assert got == {1: (2, -2, 2, 20), 2: (2, -2, 2, 20), 3: (0, 0, 0, 0)}


def test_revenue_goes_to_the_location_of_its_time(spark):
    history = spark.createDataFrame(
        [(7, "Oslo", day(0), day(5), False), (7, "Rome", day(6), None, True)], "id_customer long, location string, valid_from date, valid_to date, is_current boolean"
    )
    bought = [("a", noon(-1), 7, 1), ("b", noon(0), 7, 2), ("c", noon(5), 7, 4), ("d", noon(6), 7, 8), ("e", noon(90), 7, None), ("f", None, 7, 16), ("g", noon(2), None, 32), ("h", noon(2), 9, 64)]
    invoices = spark.createDataFrame([(*r[:3], None if r[3] is None else Decimal(r[3])) for r in bought], INVOICES)
    got = {r.location: tuple(r)[1:] for r in ops.revenue_by_reviewer_location(invoices, history).collect()}
    assert got == {"Oslo": (2, 1, 6), "Rome": (2, 1, 8), None: (4, 2, 113)}


def test_profile_keeps_buyers_and_reviewers(spark):
    rfm = spark.createDataFrame([(1, noon(0), 5, 2, Decimal(9)), (2, None, None, 0, None)], "id_customer long, last_purchase timestamp_ntz, recency_days int, frequency long, monetary decimal(38,9)")
    scores = spark.createDataFrame([(2, 3, 1, 0.3), (3, 1, 1, 1.0)], "user_id long, review_count long, review_score long, positive_share double")
    paired = [(1, 2, 1, day(0), "Rome", "b"), (2, 2, 1, day(3), "Oslo", "B"), (3, 2, 0, None, "", None), (4, 3, 1, None, None, None), (5, None, 1, day(9), "Bern", "x")]
    lines = [("1", " France "), ("1.0", "France"), ("1", "Spain"), ("1", ""), ("1", ""), ("1", ""), ("2", None), ("x", "Italy")]
    typed = spark.createDataFrame(lines, "customer_id string, country string")
    got = {r.id_customer: tuple(r)[1:] for r in ops.customer_profile(rfm, scores, spark.createDataFrame(paired, PAIRED), typed).collect()}
    assert got == {
        1: ("France", noon(0), 2, 9, 0, 0, None, None, None),
        2: (None, None, 0, 0, 3, 1, day(3), "Oslo", "B"),
        3: (None, None, 0, 0, 1, 1, None, None, None),
    }
