"""Generated inputs: our rules against Spark ML's tokenizer and against each other."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from patronlens.functions.text import contains_token, has_token, tokenize
from patronlens.operators import logs as log_ops

PIECES = st.sampled_from(
    ["good", "Good", "GOOD", "gOoD", "good.", "goodness", "not", "a", "", "<br />", "é", "🎬", "film", "\u212aind", "KIND", "İt", "ſo"]
)
SEPARATORS = st.sampled_from([" ", "  ", "\t", "\n", "\r", "\x0b", "\x0c", " ", "\r\n"])
TEXTS = st.lists(st.tuples(PIECES, SEPARATORS), max_size=12).map(lambda xs: "".join(p + s for p, s in xs))


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_tokens_match_spark_ml_and_flag_matches_tokens(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "review_str string")
    out = Tokenizer(inputCol="review_str", outputCol="ml").transform(df).select(
        "ml",
        tokenize(F.col("review_str")).alias("ours"),
        has_token(F.col("review_str"), "good").alias("fast"),
        contains_token(tokenize(F.col("review_str")), "good").alias("slow"),
        has_token(F.col("review_str"), "kind").alias("fast_k"),
        contains_token(tokenize(F.col("review_str")), "kind").alias("slow_k"),
    )
    for r in out.collect():
        assert r.ml == r.ours
        assert r.fast == r.slow
        assert r.fast_k == bool(r.slow_k)


# Regular logs built for the test: one of each element, no padding, no repeats.
ELEMENT = st.text(alphabet="abcXYZ 019-&<>é", min_size=1, max_size=8).map(lambda s: s.strip() or "x")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(ELEMENT, ELEMENT, ELEMENT, st.dates(dt.date(2000, 1, 1), dt.date(2030, 12, 31))), min_size=1, max_size=30))
def test_strict_and_lenient_readers_agree_on_regular_logs(spark, rows):
    def esc(s: str) -> str:
        return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")

    docs = [
        (i, f"<reviewlog><log><logDate>{d.isoformat()}</logDate><device>{esc(a)}</device><location>{esc(b)}</location>"
            f"<os>{esc(c)}</os><browser>{esc(a)}</browser><ipAddress>192.0.2.1</ipAddress><phoneNumber>555-0100</phoneNumber>"
            "</log></reviewlog>")
        for i, (a, b, c, d) in enumerate(rows)
    ]
    raw = spark.createDataFrame(docs, "id_review bigint, log string")
    strict = log_ops.parse_logs(raw, browser=True).select(
        F.col("id_review").alias("log_id"), "log_date", "device", "location", "os", "browser", "ip_address", "phone_number"
    )
    lenient = log_ops.lenient_logs(raw).drop("corrupt")
    assert sorted(map(tuple, strict.collect())) == sorted(map(tuple, lenient.collect()))
