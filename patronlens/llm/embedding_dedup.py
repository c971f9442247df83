"""Near-duplicate embeddings through navigable small-world graphs, one per shard.

Vectors of one label are dealt over shards of bounded size.  Each shard gets a hierarchical
navigable small-world graph, and the vectors of every shard of the label search it.  Beams
widen until an audit against a full scan finds enough of the true links and of the nearest
neighbours, which exist where links are rare; a vector whose
beam holds nothing but links has more of them than the beam is wide, and is compared with
the whole shard.  Links are verified by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.common import components, materialized

#: Vectors of a shard, about (the pairs of shards fall with its square); links of a node;
#: beam while building and searching.
SHARD, LINKS, BUILD_BEAM, BEAM = 16384, 16, 48, 32
#: Queries of a shard that are audited, and the recall that they must reach.
AUDITED, RECALL = 128, 0.99


class Graph:
    """Navigable small-world graph over unit vectors; many queries walk it in step."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        level = np.floor(-np.log(rng.random(n) + 1e-12) / np.log(LINKS)).astype(int)
        order = np.argsort(-level, kind="stable")  # upper layers first
        self.layers = [np.full((n, LINKS * (2 if k == 0 else 1)), -1, np.int32) for k in range(level.max() + 1)]
        self.entry = int(order[0])
        at = 1
        while at < n:
            new = order[at : at + min(256, at)]
            start = np.full((len(new), 1), self.entry)
            for k in range(len(self.layers) - 1, -1, -1):
                ids, sims = self.search(self.vectors[new], start, k, BUILD_BEAM)
                start = ids[:, :4]
                here = level[new] >= k
                if here.any():
                    self._connect(k, new[here], ids[here], sims[here])
            at += len(new)

    def _connect(self, k: int, new: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        """Link new nodes with found ones and with each other, both ways."""
        among = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(among, -np.inf)
        few = min(LINKS, len(new))
        near = np.argpartition(-among, few - 1, 1)[:, :few]
        ids = np.hstack([ids, new[near]])
        sims = np.hstack([sims, np.take_along_axis(among, near, 1)])
        links = self.layers[k]
        links[new, :LINKS] = self._diverse(ids, sims, LINKS)
        source, target = np.repeat(new, LINKS), links[new, :LINKS].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), count.max(initial=1)), -1, np.int64)
        back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for i in range(0, len(nodes), 256):
            some = nodes[i : i + 256]
            both = np.sort(np.hstack([links[some], back[i : i + 256]]), 1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            sims = np.einsum("bkd,bd->bk", self.vectors[both], self.vectors[some])
            links[some] = self._diverse(both, np.where(both < 0, -np.inf, sims), links.shape[1])

    def _diverse(self, ids: np.ndarray, sims: np.ndarray, size: int) -> np.ndarray:
        """The nearest candidates that no chosen one is nearer to; then the nearest others."""
        order = np.argsort(-sims, 1, kind="stable")[:, : 4 * size]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        shadow = np.full(ids.shape, -np.inf, np.float32)
        rank = np.full(ids.shape, 2.0)
        for j in range(ids.shape[1]):
            chosen = (shadow[:, j] < sims[:, j]) & np.isfinite(sims[:, j])
            rank[chosen, j] = 0
            rank[~chosen & np.isfinite(sims[:, j]), j] = 1
            rows = np.flatnonzero(chosen)
            if len(rows):
                near = np.einsum("bkd,bd->bk", self.vectors[ids[rows]], self.vectors[ids[rows, j]])
                shadow[rows] = np.maximum(shadow[rows], near)
        best = np.argsort(rank, 1, kind="stable")[:, :size]
        out = np.where(np.take_along_axis(rank, best, 1) < 2, np.take_along_axis(ids, best, 1), -1)
        return np.pad(out, ((0, 0), (0, size - out.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, start: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best nodes found per query, nearest first, with their cosines; -1 fills up."""
        b, links = len(queries), self.layers[layer]
        rows = np.arange(b)
        seen = np.zeros((b, len(self.vectors) + 1), bool)  # the last column takes the -1
        seen[rows[:, None], start] = True
        ids = np.full((b, beam), -1, np.int64)
        sims = np.full((b, beam), -np.inf, np.float32)
        ids[:, : start.shape[1]] = start
        found = np.einsum("bkd,bd->bk", self.vectors[start], queries)
        sims[:, : start.shape[1]] = np.where(start >= 0, found, -np.inf)
        done = ids < 0
        while True:
            reach = np.where(done, -np.inf, sims)
            pick = reach.argmax(1)
            active = np.flatnonzero(reach[rows, pick] > -np.inf)
            if not len(active):
                break
            done[active, pick[active]] = True
            near = links[ids[active, pick[active]]]
            fresh = (near >= 0) & ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            new = np.where(fresh, np.einsum("bkd,bd->bk", self.vectors[near], queries[active]), -np.inf)
            all_sims = np.hstack([sims[active], new])
            top = np.argpartition(-all_sims, beam - 1, 1)[:, :beam]
            sims[active] = np.take_along_axis(all_sims, top, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], near]), top, 1)
            done[active] = np.take_along_axis(np.hstack([done[active], ~fresh]), top, 1)
        order = np.argsort(-sims, 1)
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        return np.where(np.isfinite(sims), ids, -1), sims

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.full((len(queries), 1), self.entry)
        for k in range(len(self.layers) - 1, 0, -1):
            start = self.search(queries, start, k, 4)[0][:, :1]
        return self.search(queries, start, 0, beam)


def wide_enough(graph: Graph, asked: np.ndarray, loose: float, own: bool) -> int:
    """The beam at which the audited queries find ``RECALL`` of what a full scan does: all
    links, and the nearest node of each.  With ``own``, query i is node i, which does not count."""
    rows = np.unique(np.linspace(0, len(asked) - 1, min(AUDITED, len(asked))).astype(int))
    sims = asked[rows] @ graph.vectors.T
    if own:
        sims[np.arange(len(rows)), rows] = -np.inf
    wanted = (sims >= loose) | (np.arange(sims.shape[1]) == sims.argmax(1)[:, None])
    beam = BEAM
    while beam < len(graph.vectors):
        ids, found = graph.nearest(asked[rows], beam)
        full = found[:, -1] >= loose  # compared with the whole shard
        held = np.take_along_axis(wanted, np.maximum(ids, 0), 1) & (ids >= 0)
        if held[~full].sum() + wanted[full].sum() >= RECALL * wanted.sum():
            break
        beam *= 2
    return beam


def linked(graph: Graph, inner: np.ndarray, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of at least ``threshold``; ``inner`` holds the
    nodes' unit vectors in double precision, and is ``queries`` where they search themselves."""
    loose = threshold - 1e-5  # the graph works in single precision
    asked = queries.astype(np.float32)

    def scan(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        q, node = np.nonzero(asked[rows] @ graph.vectors.T >= loose)
        return rows[q], node

    beam = wide_enough(graph, asked, loose, queries is inner)
    pairs = []
    for k in range(0, len(queries), 512):
        rows = np.arange(k, min(k + 512, len(queries)))
        if beam >= len(inner):
            pairs.append(scan(rows))
            continue
        ids, sims = graph.nearest(asked[rows], beam)
        full = sims[:, -1] >= loose
        q, at = np.nonzero((sims >= loose) & ~full[:, None])
        pairs += [(rows[q], ids[q, at]), scan(rows[full])]
    q, node = (np.concatenate(x) for x in zip(*pairs))
    exact = np.concatenate([np.einsum("ij,ij->i", queries[q[k : k + 65536]], inner[node[k : k + 65536]]) for k in range(0, len(q), 65536)] or [np.zeros(0)])
    near = exact >= threshold
    return q[near], node[near]


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that links connect with each of ``n`` nodes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _shard(table: pa.Table) -> pa.Table:
    order = np.argsort(table["vec"].to_numpy())
    table = table.take(pa.array(order))
    vectors = table["unit"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    graph = Graph(vectors)
    blobs = {"vecs": table["vec"].to_numpy().tobytes(), "copies": table["n"].to_numpy().tobytes(), "units": vectors.tobytes()}
    row = {c: pa.array([table[c][0].as_py()], table.schema.field(c).type) for c in ("label", "width", "shard", "shards")}
    return pa.table({**row, **{c: pa.array([v], pa.binary()) for c, v in blobs.items()}, "entry": pa.array([graph.entry], pa.int32()), "layers": pa.array([[x.tobytes() for x in graph.layers]], pa.list_(pa.binary()))})


def _search_pairs(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                get = lambda c: batch.column(c)[row].as_py()
                vec, n = np.frombuffer(get("vecs"), np.int64), np.frombuffer(get("copies"), np.int64)
                inner = np.frombuffer(get("units")).reshape(len(vec), -1)
                graph = Graph.__new__(Graph)
                graph.vectors, graph.entry = inner.astype(np.float32), get("entry")
                graph.layers = [np.frombuffer(x, np.int32).reshape(len(vec), -1) for x in get("layers")]
                if get("shard") == get("other"):
                    a, b = linked(graph, inner, inner, threshold)
                    keys = np.unique(np.minimum(a, b)[a != b] * len(vec) + np.maximum(a, b)[a != b])
                    a, b = keys // len(vec), keys % len(vec)
                else:
                    a, b = linked(graph, inner, np.frombuffer(get("other_units")).reshape(-1, inner.shape[1]), threshold)
                    a = a + len(vec)
                    vec, n = np.concatenate([vec, np.frombuffer(get("other_vecs"), np.int64)]), np.concatenate([n, np.frombuffer(get("other_copies"), np.int64)])
                links = np.bincount(a, n[b], len(vec)) + np.bincount(b, n[a], len(vec))
                some = links > 0
                root = vec[_roots(a, b, len(vec))]
                yield pa.RecordBatch.from_arrays([pa.array(vec[some]), pa.array(links[some].astype(np.int64)), pa.array(root[some])], ["vec", "links", "root"])

    return run


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93, shard: int = SHARD) -> DataFrame:
    """One row per row of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Vectors of one label link at a cosine of at least ``threshold``.  ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id that links reach, and
    ``kept`` marks the vector of that id.  Vectors without a label or an id, of zero length,
    or with null or non-finite components link with nothing, nor do vectors of different
    widths.  Other columns are not read.  ``vec_id`` must be an integer, one per row.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec"), "label", F.col("embedding").cast("array<double>").alias("v"))
    top = F.array_max(F.transform("v", F.abs))  # scaled first, so that squares stay finite
    sound = F.col("label").isNotNull() & F.col("vec").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x)) & (top > 0) & (top < float("inf"))
    good = rows.where(F.coalesce(sound, F.lit(False))).withColumn("v", F.transform("v", lambda x: x / top))
    distinct = materialized(good.groupBy("label", "v").agg(F.min("vec").alias("first"), F.count("*").alias("n")), "vectors")
    copies = good.join(distinct, ["label", "v"]).select("vec", "first", "n")

    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    units = distinct.select("label", F.size("v").alias("width"), F.col("first").alias("vec"), "n", F.transform("v", lambda x: x / length).alias("unit"))
    sizes = units.groupBy("label", "width").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
    dealt = units.join(sizes, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("vec"), F.col("shards")).cast("int"))
    kind = embeddings.schema["label"].dataType.simpleString()
    key = f"label {kind}, width int, shard int, shards int"
    graphs = dealt.groupBy("label", "width", "shard").applyInArrow(_shard, f"{key}, vecs binary, copies binary, units binary, entry int, layers array<binary>")
    graphs = materialized(graphs, "graphs")

    # every shard is searched by itself and by the shards after it
    pairs = graphs.withColumn("other", F.explode(F.sequence("shard", F.col("shards") - 1)))
    others = graphs.select("label", "width", F.col("shard").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("vecs", "copies", "units")))
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searched = pairs.join(others, ["label", "width", "other"]).repartition(tasks, "label", "width", "shard", "other")
    found = materialized(searched.mapInArrow(_search_pairs(threshold), "vec long, links long, root long"), "vector-links")
    links = found.groupBy("vec").agg(F.sum("links").alias("links")).withColumnRenamed("vec", "first")
    groups = components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")), "vector-components").withColumnRenamed("node", "first")

    known = copies.join(links, "first", "left").join(groups, "first", "left")
    known = known.select("vec", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    joined = embeddings.select("vec_id").join(known, F.col("vec_id") == F.col("vec"), "left")
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
