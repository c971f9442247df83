"""Near-duplicate documents by weighted MinHash over multisets of word shingles.

A shingle that occurs w times covers the weights 0 to w.  Weights are cut into strips of
doubling width; every (shingle, strip) runs a Poisson process whose points have a time, a
register and a weight.  A register keeps the earliest point whose weight the document
covers, so two documents agree in a register with the probability of their weighted
Jaccard similarity.  Registers are banded into buckets, and every link is verified on the
whole multisets.  No pair that shares a bucket is lost: members that the comparison with one
of them leaves unconnected are compared with all others, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.common import components, materialized
from patronlens.llm.shingles import mix, shingles, word_hashes

#: Bands and registers of a band: a pair of similarity 0.8 meets with a chance of 0.998.
BANDS, ROWS = 21, 6
#: Members of a bucket that are compared with as many others at a time, and shared items
#: counted at a time.
BLOCK, COLUMNS = 512, 4096
SIMILARITY = 0.8
GOLDEN = 0x9E3779B97F4A7C15


def signatures(sets: list[np.ndarray], registers: int = BANDS * ROWS) -> np.ndarray:
    """Weighted MinHash registers of multisets, one row each; empty sets get infinities."""
    sig = np.full((len(sets), registers), np.inf)
    order = np.argsort([len(s) for s in sets], kind="stable")
    for k in range(0, len(order), 64):  # sets of like size take like numbers of points
        rows = order[k : k + 64]
        counted = [np.unique(sets[r], return_counts=True) for r in rows]
        doc = np.repeat(np.arange(len(rows)), [len(c) for _, c in counted])
        if not len(doc):
            continue
        item, weight = (np.concatenate(x) for x in zip(*counted))
        # strip 0 is [0, 1), strip s is [2^(s-1), 2^s)
        strips = np.ceil(np.log2(weight)).astype(np.int64) + 1
        at = np.repeat(np.arange(len(doc)), strips)
        strip = np.arange(len(at)) - np.repeat(np.cumsum(strips) - strips, strips)
        low = np.where(strip > 0, 1 << np.maximum(strip - 1, 0), 0)
        width = np.maximum(low, 1)
        doc, weight = doc[at], weight[at]
        seed = mix(item[at] + (strip * 7919).astype(np.uint64))
        time, step = np.zeros(len(seed)), 0
        part = np.full(len(rows) * registers, np.inf)
        points = max(1, min(registers, 3 * registers * len(rows) // len(seed)))
        while len(seed):
            n = np.arange(step, step + points, dtype=np.uint64) * np.uint64(GOLDEN & 0xFFFFFFFFFFFFFFFF)
            drawn = mix(seed[:, None] + n[None, :])
            wait = -np.log(((drawn >> np.uint64(32)).astype(float) + 1) / 2**32)
            wait /= width[:, None]
            wait[:, 0] += time  # one addition after the other, so that other texts change no bit
            times = np.cumsum(wait, 1)
            register = ((drawn & np.uint64(0xFFFF)) * np.uint64(registers) >> np.uint64(16)).astype(np.int64)
            level = low[:, None] + (((drawn >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64) * width[:, None] >> 16)
            covered = level < weight[:, None]
            np.minimum.at(part, (doc[:, None] * registers + register)[covered], times[covered])
            latest = part.reshape(-1, registers).max(1)
            on = times[:, -1] < latest[doc]
            seed, time, doc, weight, low, width = seed[on], times[on, -1], doc[on], weight[on], low[on], width[on]
            step += points
        sig[rows] = part.reshape(-1, registers)
    return sig


def _sets(texts: list[str | None]) -> list[np.ndarray]:
    return [shingles(word_hashes((t or "").split())) for t in texts]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for k in range(0, len(whole), 512):
            batch = whole.slice(k, 512)
            sets = _sets(batch.column(1).to_pylist())
            sig = signatures(sets).view(np.uint64).reshape(len(sets), BANDS, ROWS)
            band = np.arange(BANDS, dtype=np.uint64) * np.uint64(1_000_003)
            key = np.broadcast_to(band, (len(sets), BANDS))
            for r in range(ROWS):
                key = mix(key ^ sig[:, :, r]) + np.uint64(r + 1)
            # the sequence of all shingles stands for the exact text
            exact = np.array([np.bitwise_xor.reduce(mix(s + np.arange(len(s), dtype=np.uint64))) if len(s) else 0 for s in sets], np.uint64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(key.reshape(-1).view(np.int64)))
            has = pa.array([len(s) > 0 for s in sets])
            out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(exact.view(np.int64)), pa.array([len(s) for s in sets], pa.int64()), bands], ["doc", "exact", "size", "bands"])
            yield out.filter(has)


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.sort(s).tobytes() for s in _sets(batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "items"])


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two sorted multisets."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    items, n = np.unique(np.concatenate([np.unique(x), np.unique(y)]), return_counts=True)
    both = items[n == 2]
    count = lambda s: np.searchsorted(s, both, "right") - np.searchsorted(s, both, "left")
    shared = int(np.minimum(count(x), count(y)).sum())
    return shared / max(1, len(x) + len(y) - shared)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [similarity(a, b) >= SIMILARITY for a, b in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def connected(sets: list[bytes]) -> np.ndarray:
    """For each sorted multiset the first one that links of ``SIMILARITY`` connect it with."""
    items = [np.frombuffer(s, np.uint64) for s in sets]
    size = np.array([len(x) for x in items])
    doc, item = np.repeat(np.arange(len(sets)), size), np.concatenate(items)
    # the nth copy of an item in a set counts as an item of its own
    place = np.arange(len(item))
    begins = np.append(True, (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]))
    copy = place - np.maximum.accumulate(np.where(begins, place, 0))
    _, column, held = np.unique(mix(item + copy.astype(np.uint64) * np.uint64(GOLDEN)), return_inverse=True, return_counts=True)
    several = held > 1
    doc, column = doc[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for k in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, [k, k + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[doc[a:b], column[a:b] - k] = 1
        shared += holds @ holds.T
    near = shared / (size[:, None] + size[None, :] - shared).astype(float) >= SIMILARITY
    np.fill_diagonal(near, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(near, first[None, :], len(sets)).min(1)
        if (lower == first).all():
            return first
        first = lower


def _connect(group: pa.Table) -> pa.Table:
    nodes = group["node"].to_numpy()
    first = connected(group["items"].to_pylist())
    linked = first != np.arange(len(first))
    return pa.table({"a": nodes[linked], "b": nodes[first[linked]]})


def link_members(members: DataFrame, items: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all near copies which share a bucket.

    ``members`` has distinct rows (``bucket``, ``node``), ``items`` the multiset of each
    ``doc``.  All members of a bucket are compared with its smallest one, which settles pairs
    and groups of copies.  Where members of several components are left, those outside the
    most frequent component are compared with the whole bucket.  That takes time with the
    square of a bucket of thousands of different texts, as no cheaper test is exact there,
    but no row for each pair.
    """
    lowest = members.groupBy("bucket").agg(F.min("node").alias("b"))
    pairs = members.join(lowest, "bucket").where("node > b").select(F.col("node").alias("a"), "b").distinct()
    side = lambda node, name: items.select(F.col("doc").alias(node), F.col("items").alias(name))
    links = materialized(pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInArrow(_verify, "a long, b long"), "pairs")

    groups = components(links, "bucket-components")
    known = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    known = materialized(known, "bucket-components")
    counts = known.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    open_ = counts.groupBy("bucket").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("groups"))
    open_ = open_.where("groups > 1 and all > 2")  # two members were compared
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    open_ = open_.select("bucket", F.col("main.component").alias("main"), blocks(F.col("all")).alias("across"), blocks(F.col("all") - F.col("main.n")).alias("down"))
    left = materialized(known.join(open_, "bucket"), "open-buckets")
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rest = left.where("component <> main").select("bucket", "node", block("down").alias("i"), every("across").alias("j"))
    whole = left.select("bucket", "node", every("down").alias("i"), block("across").alias("j"))
    dealt = rest.unionByName(whole).distinct().join(items.withColumnRenamed("doc", "node"), "node")
    return links.unionByName(dealt.groupBy("bucket", "i", "j").applyInArrow(_connect, "a long, b long"))


def classes(docs: DataFrame) -> DataFrame:
    """(``doc``, ``class``) of every document that has an exact or near copy.

    ``class`` is the smallest id of the group that verified links of a similarity of at
    least ``SIMILARITY`` connect.  Texts without a word and rows without an id link with
    nothing; rows that share an id count as one document, under any of their texts.
    ``doc_id`` must be an integer.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
    signed = materialized(texts.mapInArrow(_sign, "doc long, exact long, size long, bands array<long>"), "signatures")
    copies = signed.groupBy("exact", "size").agg(F.min("doc").alias("b"), F.any_value("bands").alias("bands"))
    copies = materialized(copies, "distinct-texts")
    links = signed.join(copies.drop("bands"), ["exact", "size"]).select(F.col("doc").alias("a"), "b").where("a <> b")

    members = copies.select(F.col("b").alias("node"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = materialized(members.join(shared, "bucket"), "buckets")
    wanted = members.select(F.col("node").alias("doc")).distinct()
    items = texts.join(wanted.hint("merge"), "doc", "left_semi").mapInArrow(_multisets, "doc long, items binary")
    items = materialized(items.groupBy("doc").agg(F.any_value("items").alias("items")), "multisets")

    links = links.unionByName(link_members(members, items))
    return components(links, "near-duplicates").select(F.col("node").alias("doc"), F.col("component").alias("class"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (its own id where it has no
    copy) and ``kept`` (true for the document that stands for its class)."""
    found = classes(docs)
    joined = docs.select("doc_id").join(found, F.col("doc_id") == F.col("doc"), "left")
    class_id = F.coalesce("class", F.col("doc_id").cast("long"))
    return joined.select("doc_id", class_id.alias("class_id"), F.coalesce(class_id == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class; rows that share the id all stay."""
    gone = materialized(classes(docs).where("doc <> class").select(F.col("doc").alias("__copy__")), "copies")
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["__copy__"], "left_anti")
