"""Column rules on hand-made rows, including the odd cases each rule must survive."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from patronlens.functions.dates import parse_log_date
from patronlens.functions.purchases import customer_number, line_error, parse_invoice_date, parse_unit_price
from patronlens.functions.text import positive_flag, remove_stop_words, tokenize
from patronlens.operators import logs as log_ops

NBSP = " "

REVIEW_CASES = [
    ("Good film", ["good", "film"], 1),
    ("not good", ["not", "good"], 1),
    ("good good", ["good", "good"], 1),
    ("a\tgood\nb", ["a", "good", "b"], 1),
    ("good.", ["good."], 0),
    ("good<br />x", ["good<br", "/>x"], 0),
    (f"a{NBSP}good", [f"a{NBSP}good"], 0),
    ("a  b ", ["a", "", "b"], 0),
    ("", [""], 0),
    ("   ", [], 0),
    ("  lead", ["", "", "lead"], 0),
    ("GOOD\x0bgoodness\rgood", ["good", "goodness", "good"], 1),
    ("goodness", ["goodness"], 0),
    (None, None, 0),
]


def test_tokens_and_flag_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in REVIEW_CASES], "review_str string")
    rows = df.select(tokenize(F.col("review_str")).alias("t"), positive_flag(F.col("review_str")).alias("p")).collect()
    for (text, tokens, flag), row in zip(REVIEW_CASES, rows):
        assert row.t == tokens, text
        assert row.p == flag, text


def test_tokens_equal_spark_ml_tokenizer(spark):
    texts = [t for t, _, _ in REVIEW_CASES if t is not None] + ["Über\tÉCOLE  x\n", "emoji 🎬 good!", "a\n\n", "\tz"]
    df = spark.createDataFrame([(t,) for t in texts], "review_str string")
    ml = Tokenizer(inputCol="review_str", outputCol="ml").transform(df)
    for row in ml.select("ml", tokenize(F.col("review_str")).alias("ours")).collect():
        assert row.ml == row.ours


def test_stop_words_ignore_case_and_keep_repeats(spark):
    df = spark.createDataFrame([(["the", "", "good", "the", "n't", "film"],), (None,)], "t array<string>")
    words = ["The", " the", "n't", None, "the"]
    rows = df.select(remove_stop_words(F.col("t"), words).alias("w")).collect()
    assert rows[0].w == ["", "good", "film"]
    assert rows[1].w is None


# Activity logs below are made up for the test; addresses are documentation ranges.
LOG_CASES = [
    ("<reviewlog><log><logDate>2021-4-5</logDate><device>Mobile</device><device>Tablet</device>"
     "<location>A&amp;B</location><phoneNumber>007</phoneNumber></log></reviewlog>", False),
    ("<reviewlog><log><logDate> 2021-04-25T10:00:00 </logDate><os/><device> <b>x</b>y </device></log></reviewlog>", False),
    ("<reviewlog><log><logDate>04-25-2021</logDate></log></reviewlog>", False),
    ("<reviewlog><log><logDate>2021-02-30</logDate></log></reviewlog>", False),
    ("<reviewlog><log><logDate>2021-03-01</logDate><dev", True),
    ("<reviewlog><log></log></reviewlog> trailing", True),
    ("", False),
    (None, False),
]
GOOD_LOG = "<reviewlog><log><device>A</device></log></reviewlog>"
# Deliberately odd documents, made up for the test, and whether they are malformed.
DOCUMENT_CASES = [
    (GOOD_LOG + "<!-- end -->", False),
    ("<?note x?>" + GOOD_LOG, False),
    ("<!DOCTYPE reviewlog>" + GOOD_LOG, False),
    ("<?xml version='1.0'?>\n<!-- a --><!DOCTYPE reviewlog SYSTEM 'none.dtd'>\n" + GOOD_LOG, False),
    (" " * 20_000 + GOOD_LOG, False),
    (GOOD_LOG + GOOD_LOG, True),
    (GOOD_LOG + "<other/>", True),
    ("stray" + GOOD_LOG, True),
    (GOOD_LOG[:-4], True),
    (" <?xml version='1.0'?>" + GOOD_LOG, True),
    ("<!-- only -->", True),
    ("</patronlens-document>" + GOOD_LOG, True),
    (GOOD_LOG + "</patronlens-document><", True),
    (GOOD_LOG.replace("A", "&unknown;"), True),
]


def test_odd_documents_never_stop_a_job(spark):
    raw = spark.createDataFrame([(i, d, "f", dt.datetime(2024, 1, 1)) for i, (d, _) in enumerate(DOCUMENT_CASES)],
                                "id_review bigint, log string, source_file string, landed_at timestamp_ntz")
    strict = {r.id_review: (r.quarantined, r.device) for r in log_ops.parse_logs(raw).collect()}
    lenient = {r.log_id: (r.corrupt, r.device) for r in log_ops.lenient_logs(raw).collect()}
    want = {i: (bad, None if bad else "A") for i, (_, bad) in enumerate(DOCUMENT_CASES)}
    assert strict == want
    assert lenient == want
    assert {r.log_id for r in log_ops.latest_logs(raw).collect()} == {i for i, (bad, _) in want.items() if not bad}


def test_strict_log_fields(spark):
    raw = spark.createDataFrame([(i, d, "f", dt.datetime(2024, 1, 1)) for i, (d, _) in enumerate(LOG_CASES)],
                                "id_review bigint, log string, source_file string, landed_at timestamp_ntz")
    rows = {r.id_review: r for r in log_ops.parse_logs(raw, browser=True).collect()}
    for i, (_, bad) in enumerate(LOG_CASES):
        assert rows[i].quarantined == bad
    assert (rows[0].log_date, rows[0].device, rows[0].location, rows[0].phone_number, rows[0].os) == (
        dt.date(2021, 4, 5), "Mobile", "A&B", "007", "")
    assert rows[0].browser == ""
    assert (rows[1].log_date, rows[1].device, rows[1].os) == (dt.date(2021, 4, 25), " xy ", "")
    assert rows[2].log_date is None and rows[3].log_date is None
    assert rows[6].device is None and rows[7].device is None
    reasons = {r.id_review: r.reason for r in log_ops.log_quarantine(log_ops.parse_logs(raw)).collect()}
    assert reasons == {2: "bad_date", 3: "bad_date", 4: "malformed", 5: "malformed"}


def test_lenient_log_fields(spark):
    raw = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(LOG_CASES)], "id_review bigint, log string")
    rows = {r.log_id: r for r in log_ops.lenient_logs(raw).collect()}
    assert rows[0].device == "Tablet" and rows[0].os is None and rows[0].location == "A&B" and not rows[0].corrupt
    assert rows[1].os == "" and rows[1].log_date == dt.date(2021, 4, 25)
    for i in (4, 5, 6, 7):
        assert rows[i].corrupt and rows[i].device is None


def test_log_date_rule(spark):
    cases = {"2021-4-5": dt.date(2021, 4, 5), "2021-04": dt.date(2021, 4, 1), "2021": dt.date(2021, 1, 1),
             " 2021-04-25 10:00 ": dt.date(2021, 4, 25), "2021-04-25T": dt.date(2021, 4, 25), "04-25-2021": None,
             "2021-13-01": None, "": None, "20210425": None, "2021-04-25x": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_log_date(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_purchase_typing_rules(spark):
    df = spark.createDataFrame(
        [("12/1/2010 8:26", "2.5555", " 17850.0 ", "A" * 10), ("2010-12-01 08:26:00", "-2.5555", "17850", "A" * 11),
         ("2/30/2010 8:26", "100000", "17850.5", "X"), ("2010-12-01 08:26:00", "99999.9995", "", "X"), (None, None, None, "X")],
        "d string, p string, c string, invoice_no string",
    ).select(
        "*",
        F.lit("1").alias("stock_code"), F.lit("x").alias("description"), F.lit("1").alias("quantity"),
        F.col("d").alias("invoice_date"), F.col("p").alias("unit_price"), F.col("c").alias("customer_id"), F.lit("UK").alias("country"),
    )
    rows = df.select(
        parse_invoice_date(F.col("d")).alias("ts"), parse_unit_price(F.col("p")).alias("price"),
        customer_number(F.col("c")).alias("cust"), line_error().alias("err"),
    ).collect()
    assert rows[0].ts == dt.datetime(2010, 12, 1, 8, 26) and rows[0].price == Decimal("2.556") and rows[0].cust == 17850
    assert rows[0].err is None
    assert rows[1].ts == dt.datetime(2010, 12, 1, 8, 26) and rows[1].price == Decimal("-2.556") and rows[1].err == "invoice_no:length"
    assert rows[2].ts is None and rows[2].price is None and rows[2].cust is None and rows[2].err == "invoice_date:conversion"
    assert rows[3].ts == dt.datetime(2010, 12, 1, 8, 26) and rows[3].price is None and rows[3].cust is None
    assert rows[3].err == "unit_price:range"
    assert rows[4].err is None
