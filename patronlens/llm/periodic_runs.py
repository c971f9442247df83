"""Stretches of a text that repeat one group of words over and over.

A run with period q equals itself q words further on, so it shows as a diagonal: equal words
at a fixed distance (the lag).  The k-grams of a text are indexed for k = 5, 10, 20, ...; each
k is short enough to lie inside the overlap of every run whose period is k/2 to k, and long
enough that its next occurrence in such a run is exactly one period away.  So only pairs of
neighbouring occurrences are seeds, never all pairs.  A seed is extended both ways along its
diagonal, unless an earlier one of the same lag has reached it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run in words, and in periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Words of the texts that are searched together.
CHUNK_WORDS = 200_000

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hashes of two neighbouring stretches from those of each."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """The first place from ``at`` on, in direction ``step``, where the diagonal ends."""
    size = 16
    while True:
        span = words[at : at + size] if step > 0 else words[max(at - size + 1, 0) : at + 1][::-1]
        other = words[at + lag : at + lag + len(span)] if step > 0 else words[max(at - size + 1, 0) + lag : at + 1 + lag][::-1]
        differ = np.flatnonzero(span[: len(other)] != other)
        if len(differ):
            return at + step * int(differ[0])
        if len(other) < size:
            return at + step * len(other)
        at, size = at + step * size, size * 4


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """Maximal runs (start, length, smallest period) in an array of word numbers.

    Several texts can stand in it, each followed by a number that occurs nowhere else and with
    word numbers of its own; ``longest`` is the length of the longest.  ``min_periods`` is 3 at
    least: shorter runs need not hold a whole indexed k-gram twice.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than 3 periods cannot be found")
    # what every run shares with itself, one period on
    k = min(max(min_words, min_periods * q) - q for q in range(1, min_words + 1))
    grams, length = words.astype(np.uint64), 1
    while length < k:
        step = min(length, k - length)
        grams, length = _joined(grams[:-step], grams[step:]), length + step
    at = np.arange(len(grams))
    shortest, found = 0, []
    reached: dict[int, int] = defaultdict(lambda: -1)  # by lag: the end of the diagonal followed last
    while len(at) > 1 and min_periods * (shortest + 1) <= longest:
        own = grams[at]
        ordered = np.sort(own)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(twice):
            break
        at = at[twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own]
        by_gram = at[np.argsort(grams[at], kind="stable")]
        first, second = by_gram[:-1], by_gram[1:]
        lags = second - first
        seeds = (grams[first] == grams[second]) & (lags > shortest) & (lags <= k)
        first, lags = first[seeds], lags[seeds]
        order = np.lexsort((first, lags))
        first, lags = first[order], lags[order]
        # seeds in a row lie on one diagonal; its first one is enough
        fresh = np.ones(len(first), bool)
        fresh[1:] = (lags[1:] != lags[:-1]) | (first[1:] != first[:-1] + 1)
        for i, lag in zip(first[fresh].tolist(), lags[fresh].tolist()):
            if i < reached[lag]:
                continue
            start, end = _reach(words, i, lag, -1) + 1, _reach(words, i, lag, 1)
            reached[lag] = end
            if end - start + lag >= max(min_words, min_periods * lag):
                found.append((start, end - start + lag, lag))
        # k-grams twice as long, where both halves still occur again
        still = np.zeros(len(grams), bool)
        still[at] = True
        at = at[at + k < len(grams)]
        at = at[still[at + k]]
        grams = _joined(grams[:-k], grams[k:])
        shortest, k = k, 2 * k
    return sorted(found, key=lambda r: (r[0], r[2]))


def _search(texts: list[list[bytes]], min_words: int, min_periods: int) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Runs of each text, and what is left of it."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    lengths = np.array([len(t) for t in texts])
    flat = np.fromiter((numbers[w] for t in texts for w in (*t, b"")), np.int64, int(lengths.sum()) + len(texts))
    starts = np.cumsum(lengths + 1) - lengths - 1
    flat += np.repeat(np.arange(len(texts)), lengths + 1) * len(numbers)  # the b"" that ends a text becomes unique too
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(flat, int(lengths.max(initial=0)), min_words, min_periods):
        text = int(np.searchsorted(starts, start, "right")) - 1
        found[text].append((start - int(starts[text]), length, period))
    left = []
    for text, runs in zip(texts, found):
        if runs:
            stays = np.ones(len(text), bool)
            for start, length, period in runs:
                stays[start + period : start + length] = False
            text = compress(text, stays.tolist())
        left.append(b" ".join(text))
    return found, left


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words are what white space (space, tab to carriage return) parts, compared exactly.
    ``runs`` are the longest stretches (``start`` and ``length`` in words, ``period``) of at least
    ``min_words`` words and ``min_periods`` periods, by start and period.  ``collapsed`` has the
    words joined by single spaces, without those that stand in a run after its first period.
    A null, empty or blank text has no runs and collapses to ''.  Repeated rows and null ids
    pass through; other columns are not read.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, taken = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= CHUNK_WORDS or i + 1 == len(batch):
                    runs, left = _search(texts, min_words, min_periods)
                    listed = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(taken, len(texts)), pa.array(listed, RUNS), pa.array(left, pa.binary()).cast(pa.string())],
                        ["doc_id", "runs", "collapsed"],
                    )
                    texts, size, taken = [], 0, i + 1

    schema = f"doc_id {key}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def digest(collapsed: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the longest one, and digests of all runs and of
    the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    rows = collapsed.select("doc_id", "runs", "collapsed", longest.alias("top"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    length, period = -F.col("top.shorter"), F.col("top.period")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        sha(F.array_join(lines, "")).alias("runs_sha256"),
        sha(F.col("collapsed")).alias("collapsed_sha256"),
    )
