"""Vectors compressed to one byte for each of their parts.

Every vector is cut into equal parts, and each part position has a codebook of typical
parts, learned by Lloyd's rounds.  The parts of all vectors are members of codebook entries
and lie together by (position, entry, salt), the salt splitting an entry with very many
members.  In a round, an entry moves to the mean of the members where they lie; only members
whose nearest entry has changed are shuffled to their new place, the others stay in their
files.  With finished codebooks, coding a vector needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from patronlens.llm.common import materialized

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components count in steps of 1 / SCALE, and as LIMIT at most, which keeps all sums exact.
SCALE, LIMIT = 256, 2**20


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LIMIT * SCALE, LIMIT * SCALE).astype(np.int64)


def _parts(column: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """Integer components as (vector, position, place in the part)."""
    return _whole(column.flatten().to_numpy()).reshape(len(column), len(codebooks), -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first one of equals, and its squared distance."""
    far = (entries * entries).sum(1) - 2 * (parts @ entries.T)
    best = far.argmin(1)
    return best, far[np.arange(len(parts)), best] + (parts * parts).sum(1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null and has only finite components."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", broken))


def _judge(codebooks: np.ndarray) -> Callable:
    """Gives members their nearest entry; ``was`` is the one at which they lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, was, salt, *axes = (batch.column(i).to_numpy() for i in range(batch.num_columns))
            parts, entry = np.stack(axes, 1), np.empty_like(was)
            for p in np.unique(position):
                here = position == p
                entry[here] = nearest(parts[here], codebooks[p])[0]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (position, entry, salt, *axes, was)], [*batch.schema.names, "was"])

    return run


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as integers: (part position, entry, place in the part).

    The vectors with the smallest ``vec_id`` are the first entries.  ``vectors`` are usable ones
    of one length, a multiple of ``parts``.  Only the first entries and one sum per entry come
    to the driver.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = _whole(np.array([r.embedding for r in first])).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    axes = [f"x{i}" for i in range(codebooks.shape[2])]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, part in enumerate(_parts(batch.column(1), codebooks).transpose(1, 0, 2)):
                columns = [np.full(len(part), position, np.int32), nearest(part, codebooks[position])[0].astype(np.int32), *part.T]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), batch.column(0), *map(pa.array, columns[2:])], ["position", "entry", "salt", *axes])

    place = ["position", "entry", "salt"]
    schema = "position int, entry int, salt int" + "".join(f", {x} long" for x in axes)
    salts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = vectors.select(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(salts)).cast("int").alias("salt"), "embedding")
    members = materialized(salted.mapInArrow(settle, schema).repartition(*place), "members")
    for turn in range(rounds):
        if turn:
            judged = materialized(members.mapInArrow(_judge(codebooks), f"{schema}, was int"), "members")
            stay = judged.where("entry = was").drop("was")
            members = stay.unionByName(judged.where("entry <> was").drop("was").repartition(*place))
        sums = members.groupBy("position", "entry").agg(F.count("*").alias("n"), *(F.sum(x).alias(x) for x in axes))
        for row in sums.collect():
            codebooks[row.position, row.entry] = [row[x] // row.n for x in axes]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, the entry of each part as two hex digits, and ``error``, the
    squared distance to the coded vector, in place of columns of these names."""
    kept = [c for c in vectors.columns if c not in ("code", "error")]
    rows = vectors.select(*(F.col(f"`{c}`") for c in kept))
    at = kept.index("embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = _parts(batch.column(at), codebooks)
            found = [nearest(split[:, p], entries) for p, entries in enumerate(codebooks)]
            digits, width = np.stack([f[0] for f in found], 1).astype(np.uint8).tobytes().hex(), 2 * len(codebooks)
            code = [digits[i : i + width] for i in range(0, len(digits), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code, pa.string()), pa.array(sum(f[1] for f in found))], [*kept, "code", "error"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("code", StringType()), StructField("error", LongType())]))


def compress_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` (summed over equal labels, nulls together)
    and ``codebooks_sha256`` of every usable row.

    Rows are left out if their vector is null or empty, holds a null or non-finite component,
    or is not as long as that of the smallest id.  Repeated rows are coded each; null ids come
    last among the first entries.  The length must be a multiple of ``parts``.  An empty table
    gives no rows.
    """
    rows = usable(vectors.select("vec_id", "label", "embedding")).where(F.size("embedding") > 0)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding").alias("n")).first()
    length = first.n if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    rows = rows.where(F.size("embedding") == length)
    codebooks = learn_codebooks(rows, parts)
    coded = materialized(encode(rows, codebooks).drop("embedding"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sha = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, coded["label"].eqNullSafe(by_label["of"]))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(sha).alias("codebooks_sha256"))
