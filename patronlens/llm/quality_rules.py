"""Rule-based quality filter as a short-circuit cascade of column expressions.

Every rule can reject a document on its own, so their order changes the work and not the
verdict.  The cost and the rejection rate of each rule are measured on a sample, and the
rules run in descending order of rejections per second: most bad documents then leave at a
cheap rule, and the dear ones see little but good text.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base rules: shortest text, and the largest share of words in repeated windows, percent.
MIN_WORDS, MAX_REPEATED = 50, 50
WINDOW = 3
#: Documents on which the rules are timed.
SAMPLE = 500

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _size(array: Column) -> Column:
    return F.size(array).cast("long")


def _count(text: Column, pattern: str) -> Column:
    """Matches of a one-character pattern in ``text``."""
    return _size(F.split(text, pattern)) - 1


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text as ``body`` and the statistics that the base rules read.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to
    an earlier one) and ``n_repeat_words`` (words in a three-word window that the text holds
    twice or more).  Windows are compared by a 64-bit hash within one text.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    text = text.withColumn("words", F.array_remove(F.split("body", "[ \\t-\\r]+"), ""))
    lines = F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    starts = F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, WINDOW))))
    text = text.select(
        "doc_id",
        "body",
        _size("words").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("body"), f"[{SYMBOLS}]").alias("n_symbols"),
        lines.alias("lines"),
        windows.alias("windows"),
    )
    text = text.withColumn("n_dup_lines", _size("lines") - _size(F.array_distinct("lines")))
    # in hash order, equal windows are neighbours
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    text = text.withColumn("placed", F.when(some, placed))
    hash_at = lambda i: F.get("placed", i)["h"]
    again = F.filter("placed", lambda z, i: (z["h"] == F.when(i > 0, hash_at(i - 1))) | (z["h"] == hash_at(i + 1)))
    covered = F.flatten(F.transform(again, lambda z: F.array(*(z["i"] + k for k in range(WINDOW)))))
    repeated = F.coalesce(F.when(F.col("placed").isNotNull(), _size(F.array_distinct(covered))), F.lit(0).cast("long"))
    return text.select("doc_id", "body", "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"))


def rules() -> dict[str, Column]:
    """Rejection rules by name, true for a document to reject."""
    words, body = F.col("n_words"), F.col("body")
    return {
        "symbols": F.col("n_symbols") * 10 > words,
        "repeated_lines": F.col("n_dup_lines") * 2 > _size(F.split(body, "\n")),
        "repeated_words": F.col("n_repeat_words") * 5 > 2 * words,
        "word_length": ~F.col("word_chars").between(2 * words, 15 * words),
        "exclamations": _count(body, "!") * 10 > words,
        "capitals": _count(body, "\\p{Lu}") * 10 > 3 * F.col("word_chars"),
    }


def order_rules(docs: DataFrame, checks: dict[str, Column], sample: int = SAMPLE) -> list[str]:
    """Rule names by rejections per second on ``sample`` documents, highest first."""
    texts = docs.select("doc_id", "text")
    part = measured(docs.sparkSession.createDataFrame(texts.take(sample), texts.schema)).persist()
    try:
        part.count()
        worth = {}
        for name, rejects in checks.items():
            start = time.perf_counter()
            rejected = part.agg(F.count_if(rejects)).first()[0]
            worth[name] = rejected / (time.perf_counter() - start)
        return sorted(worth, key=lambda n: (-worth[n], n))
    finally:
        part.unpersist()


def filter_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its statistics, ``base_failed``, ``kept`` and
    ``failed_rule`` (the rule at which the cascade stopped, ``base`` for the base rules).

    A null or empty text has no words and fails the base rules.  Repeated rows and null ids
    pass through; other columns are not read.
    """
    stats = measured(docs)
    checks = rules()
    order = order_rules(docs, checks)
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    cascade = F.when(F.col("base_failed"), "base")
    for name in order:
        cascade = cascade.when(checks[name], name)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = stats.withColumn("base_failed", base).withColumn("failed_rule", cascade)
    return judged.select("doc_id", *counts, "base_failed", F.col("failed_rule").isNull().alias("kept"), "failed_rule")
