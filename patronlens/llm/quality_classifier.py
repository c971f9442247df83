"""Text quality scores from a factorisation machine.

Inputs are a document's distinct words (hashed), and statistics of its structure and
length.  The machine adds a weight for each input and the dot product of two low-rank
vectors for each pair of inputs; with the identity
``sum of pairs = (square of the sum - sum of squares) / 2`` a score takes time linear in
the number of inputs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.llm.common import trim

#: Buckets of hashed words, rank of the pair weights, and labelled documents to learn from.
BUCKETS, RANK, TRAINING_ROWS = 1 << 15, 8, 12_000
#: Word buckets that a worker keeps before it drops half of them.
CACHED = 400_000

CAPITALS, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
SYMBOLS = b"#*$%&|<>{}[]\\^~=_@"
STOPS = b".,;:!?"
N_STATS = 10

_buckets: dict[str, int] = {}


def statistics(text: str, words: list[str], distinct: int) -> list[float]:
    """Shares that describe a text's structure, and its length."""
    raw = text.encode()
    n, size = max(1, len(words)), max(1, len(raw))
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / size
    lines = text.split("\n")
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        share(CAPITALS),
        share(DIGITS),
        share(SYMBOLS) * 5,
        share(STOPS),
        raw.count(b"!") / n,
        min(20.0, len(text) / n) / 20,
        distinct / n,
        repeats / n,
        1 - len({*lines}) / len(lines),
        math.log1p(len(text)) / 10,
    ]


def features(text: str | None) -> tuple[np.ndarray, list[float]]:
    """Buckets of the distinct words, and the statistics.  A null text is an empty one."""
    words = (text or "").split()
    distinct = {*words}
    try:
        found = [_buckets[w] for w in distinct]
    except KeyError:
        trim(_buckets, CACHED)
        for w in distinct:
            if w not in _buckets:
                _buckets[w] = zlib.crc32(w.lower().encode()) % BUCKETS
        found = [_buckets[w] for w in distinct]
    return np.array(found, np.int32), statistics(text or "", words, len(distinct))


class FactorisationMachine:
    """Binary classifier with a logistic loss; words weigh 1 / sqrt(number of words)."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.bias = 0.0
        self.weights = np.zeros(BUCKETS + N_STATS, np.float32)
        self.factors = rng.normal(0, 0.05, (BUCKETS + N_STATS, RANK)).astype(np.float32)
        self.mean, self.scale = np.zeros(N_STATS, np.float32), np.ones(N_STATS, np.float32)

    def _inputs(self, words: list[np.ndarray], stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of inputs one after the other: their numbers, their values and where rows begin."""
        fixed = np.arange(BUCKETS, BUCKETS + N_STATS, dtype=np.int32)
        at = np.concatenate([x for w in words for x in (w, fixed)])
        scaled = np.clip((stats - self.mean) / self.scale, -6, 6).astype(np.float32)
        value = np.concatenate([x for w, s in zip(words, scaled) for x in (np.full(len(w), 1 / math.sqrt(max(1, len(w))), np.float32), s)])
        size = np.array([len(w) + N_STATS for w in words])
        return at, value, np.cumsum(size) - size

    def _raw(self, at: np.ndarray, value: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.factors[at] * value[:, None]
        total = np.add.reduceat(scaled, begin)
        pairs = (total**2).sum(1) - np.add.reduceat((scaled**2).sum(1), begin)
        return self.bias + np.add.reduceat(self.weights[at] * value, begin) + pairs / 2, total

    def predict(self, words: list[np.ndarray], stats: np.ndarray) -> np.ndarray:
        raw, _ = self._raw(*self._inputs(words, stats))
        return 1 / (1 + np.exp(-np.clip(raw.astype(float), -30, 30)))

    def fit(self, words: list[np.ndarray], stats: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
        """Adaptive gradient steps; both classes weigh the same in total."""
        self.mean, self.scale = stats.mean(0).astype(np.float32), (stats.std(0) + 1e-3).astype(np.float32)
        share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        seen_w, seen_f, seen_b = np.full_like(self.weights, 1e-2), np.full_like(self.factors, 1e-2), 1e-2
        rng = np.random.default_rng(11)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for k in range(0, len(order), batch):
                rows = order[k : k + batch]
                at, value, begin = self._inputs([words[r] for r in rows], stats[rows])
                raw, total = self._raw(at, value, begin)
                error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
                row = np.repeat(np.arange(len(rows)), np.diff(np.append(begin, len(at))))
                step = error[row] * value
                used, place = np.unique(at, return_inverse=True)
                g = np.bincount(place, step, len(used)) + decay * self.weights[used]
                seen_w[used] += g**2
                self.weights[used] -= rate * g / np.sqrt(seen_w[used])
                pull = step[:, None] * (total[row] - self.factors[at] * value[:, None])
                g = np.stack([np.bincount(place, pull[:, f], len(used)) for f in range(RANK)], 1) + decay * self.factors[used]
                seen_f[used] += g**2
                self.factors[used] -= rate * g / np.sqrt(seen_f[used])
                seen_b += float(error.sum()) ** 2
                self.bias -= rate * float(error.sum()) / math.sqrt(seen_b)
        return self


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents from which no label is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents, picked by a hash of their ids.

    Only hashed features reach the driver.  Without labels of both classes the machine
    stays neutral and scores every text 0.5.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.list_(pa.int32())), pa.array([s for _, s in found], pa.list_(pa.float64())), batch.column(1)],
                ["words", "stats", "quality"],
            )

    # at most ``rows`` ids and labels are broadcast
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")
    table = texts.mapInArrow(describe, "words array<int>, stats array<double>, quality int").toArrow()
    labels_ = table["quality"].to_numpy().astype(float)
    machine = FactorisationMachine()
    if len({*labels_.tolist()}) < 2:
        machine.factors[:] = 0
        return machine
    words = [w.values.to_numpy() for w in table["words"]]
    return machine.fit(words, np.array(table["stats"].to_pylist(), np.float32), labels_)


def score(docs: DataFrame, machine: FactorisationMachine, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the chance that a text is good, 0 to 1.

    A column of that name is replaced.  A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def chance(texts):
        import pandas as pd

        out = []
        for k in range(0, len(texts), 256):
            found = [features(t) for t in texts.iloc[k : k + 256]]
            out.append(shared.value.predict([w for w, _ in found], np.array([s for _, s in found], np.float32)))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return docs.withColumn(name, chance("text"))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on).  Repeated rows and null ids are scored as they are."""
    scored = score(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
