"""Removal of lines that other documents hold too.

All distinct keys of repeated lines go into a sharded index: a minimal perfect hash gives
each key its own slot in compact arrays of fingerprints, line counts and keepers (the
smallest document with the line).  Documents send the hashes of their lines past the
arrays of each shard; lines themselves are never joined or shuffled.  The counts tell which
shards hold very frequent lines, and those take their probes in several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.llm.common import materialized

WHITE = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shortest key, in code points, that counts as a repeated line.
MIN_CHARS = 10
#: Most keys of one shard, about; each takes 25 bytes.
SHARD_KEYS = 200_000
HIDDEN = "__dropped_lines__"


def _mix(x: np.ndarray, level: int) -> np.ndarray:
    x = x ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys, in levels of bit arrays.

    A key that is alone at its place of a level sets the bit there; the others go on to the
    next level.  A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.before = [np.cumsum(x, dtype=np.int64) - x for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            at = (_mix(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys; a key that was not built in gets -1 or any slot."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            if not len(left):
                break
            at = (_mix(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            out[left[hit]] = self.ranks[level] + self.before[level][at[hit]]
            left = left[~hit]
        return out

    def dump(self) -> list[bytes]:
        return [np.packbits(x).tobytes() + len(x).to_bytes(8, "little") for x in self.levels]

    @classmethod
    def load(cls, dumped: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(d[:-8], np.uint8), count=int.from_bytes(d[-8:], "little")).astype(bool) for d in dumped])


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed(docs: DataFrame) -> DataFrame:
    """(doc, pos, key, fingerprint) of every line that is long enough."""
    key = lambda x: F.translate(F.btrim(x, F.lit(WHITE)), CAPITALS, SMALL)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").alias("doc"), F.posexplode(F.transform(_lines(F.col("text")), key)).alias("pos", "line"))
    rows = rows.where(F.length("line") >= MIN_CHARS)
    return rows.select("doc", "pos", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("fingerprint"))


def _build(key: tuple, table: pa.Table) -> pa.Table:
    keys = table["key"].to_numpy().view(np.uint64) ^ _mix(table["fingerprint"].to_numpy().view(np.uint64), 99)
    index = PerfectHash.build(keys)
    order = np.argsort(index.slots(keys))
    columns = {c: [table[c].to_numpy()[order].tobytes()] for c in ("fingerprint", "counts", "keeper")}
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([index.dump()], pa.list_(pa.binary())), **{c: pa.array(v, pa.binary()) for c, v in columns.items()}, "probes": pa.array([table["counts"].to_numpy().sum()], pa.int64())})


def line_index(lines: DataFrame, least: int) -> tuple[DataFrame, int]:
    """The sharded index of all lines that at least two documents hold: a row per shard
    with the hash levels, the arrays and the sum of the counts, and the number of shards, at least ``least``."""
    seen = lines.groupBy("key", "fingerprint").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last"), F.count("*").alias("counts"))
    repeated = materialized(seen.where("keeper <> last").drop("last"), "repeated-lines")
    shards = max(least, 1 + repeated.count() // SHARD_KEYS)
    keyed = repeated.select(F.pmod("key", F.lit(shards)).cast("int").alias("shard"), "key", "fingerprint", "counts", F.col("keeper").cast("long").alias("keeper"))
    built = keyed.groupBy("shard").applyInArrow(_build, "shard int, levels array<binary>, fingerprint binary, counts binary, keeper binary, probes long")
    return materialized(built, "line-index"), shards


def blocks_of_shards(index: DataFrame, tasks: int) -> tuple[DataFrame, DataFrame]:
    """``index`` with the number of ``blocks`` that each shard's probes are dealt over, and
    (``shard``, ``blocks``) of the busy shards alone.

    That is one, and one more for every ``tasks``-th part of all probes of repeated lines
    that the shard takes.  So there are never more than ``tasks`` busy shards, nor more than
    ``tasks`` further copies of a shard's arrays.
    """
    total = index.agg(F.sum("probes")).first()[0] or 1
    more = F.floor(F.col("probes") * F.lit(tasks) / F.lit(total)).cast("int")
    index = index.withColumn("blocks", 1 + more)
    return index, index.where(more > 0).select("shard", "blocks")


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by shard, the shard's arrays first."""
    shard, index, arrays = None, None, []
    for batch in batches:
        numbers = batch.column("shard").to_numpy()
        arrives = np.flatnonzero(batch.column("levels").is_valid().to_numpy(zero_copy_only=False))
        cuts = sorted({0, *arrives.tolist(), *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(batch)})
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if part.column("levels")[0].is_valid:
                index = PerfectHash.load(part.column("levels")[0].as_py())
                arrays = [np.frombuffer(part.column(c)[0].as_py(), np.int64) for c in ("fingerprints", "keepers")]
                shard, part = numbers[a], part.slice(1)
            if not len(part) or numbers[a] != shard:  # no repeated line in that shard
                continue
            key, mark, doc = (part.column(c).to_numpy() for c in ("key", "fingerprint", "doc"))
            slot = index.slots(key.view(np.uint64) ^ _mix(mark.view(np.uint64), 99))
            drop = (slot >= 0) & (arrays[0][slot] == mark) & (arrays[1][slot] != doc)
            yield pa.RecordBatch.from_arrays([pa.array(doc[drop]), part.column("pos").filter(pa.array(drop))], ["doc", "pos"])


def dropped_lines(docs: DataFrame) -> DataFrame:
    """(``doc``, ``positions``) of the lines to drop, for documents that have any."""
    lines = _hashed(docs)
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index, shards = line_index(lines, tasks)
    index, busy = blocks_of_shards(index, tasks)
    empty = {"levels": "array<binary>", "fingerprints": "binary", "keepers": "binary"}
    lines = lines.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")).join(F.broadcast(busy), "shard", "left")
    probes = lines.select(
        "shard", F.pmod(F.xxhash64("doc"), F.coalesce("blocks", F.lit(1))).cast("int").alias("block"), F.lit(1).alias("turn"),
        F.col("doc").cast("long").alias("doc"), "pos", "key", "fingerprint", *(F.lit(None).cast(t).alias(c) for c, t in empty.items()),
    )
    arrays = index.select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("turn"), F.lit(0).cast("long").alias("doc"), F.lit(0).alias("pos"),
        F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("fingerprint"), "levels", F.col("fingerprint").alias("fingerprints"), F.col("keeper").alias("keepers"),
    )
    together = arrays.unionByName(probes).repartition("shard", "block").sortWithinPartitions("shard", "block", "turn")
    return together.drop("block").mapInArrow(_probe, "doc long, pos int").groupBy("doc").agg(F.collect_set("pos").alias("positions"))


def drop_repeated_lines(docs: DataFrame, counts: bool = False) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id holds.

    Lines are equal if they match after white space at both ends and ASCII case are left
    out; keys under ``MIN_CHARS`` code points always stay.  A null or empty text is one
    empty line, and a text that loses all its lines becomes empty.  Rows without an id
    stay as they are, and rows that share one count as one document.  ``doc_id`` must be an
    integer.  With ``counts``, ``n_lines`` (before) and ``n_dropped`` are added, in place of
    columns of these names.
    """
    gone = materialized(dropped_lines(docs).select(F.col("doc").alias(f"{HIDDEN}doc"), F.col("positions").alias(HIDDEN)), "dropped-lines")
    # a merge join at every size: the list of lines grows with the corpus
    joined = docs.join(gone.hint("merge"), docs["doc_id"] == gone[f"{HIDDEN}doc"], "left").drop(f"{HIDDEN}doc")
    lines = f"{HIDDEN}lines"
    joined = joined.withColumn(lines, _lines(F.col("text")))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), HIDDEN)
    text = F.when(F.col(HIDDEN).isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    added = [F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size(HIDDEN), F.lit(0)).cast("long").alias("n_dropped")] if counts else []
    names = [c for c in docs.columns if not counts or c not in ("n_lines", "n_dropped")]
    return joined.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in names), *added)


def digest(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256``."""
    kept = drop_repeated_lines(docs.select("doc_id", "text"), counts=True)
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))
