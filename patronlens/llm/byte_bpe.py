"""Byte-level BPE with the merge loop as a recursive DuckDB query inside each task.

The text is cut into chunks at white space, where no match of the split pattern can reach
over.  Chunks that a worker has not met yet go to DuckDB together: a row per token and
position, joined with the merge table; every round contracts each word's lowest-ranked
pair, from the left, until no pair is left.  Documents are then put together from the
chunks' ids.  Decoding joins (position, id) rows with the vocabulary and aggregates the
bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronlens.llm.common import trim

#: Matches are encoded one by one; white space is spelled out so that it means the same in
#: every regular expression library.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
CHUNK = rf"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+"

#: Chunks, and matches, that a worker keeps; matches encoded in one query.
CACHED, WORDS = 400_000, 20_000

#: Words of more bytes than this contract all of a round's pairs at once.
LONG = 512

#: k is the word's number and, in its low 20 bits, the token's position.
MERGE_WORDS = """
with recursive tokens(k, id, live) as (
    select k, id, true from symbols
  union all (
    with pairs as (
      select k, id, lead(id) over w as next_id, lead(k) over w as next_k
      from tokens where live window w as (order by k)
    ), best as (  -- lowest rank, then leftmost
      select p.k >> 20 as word,
             min((m.merged::bigint << 40) + ((p.k & 1048575) << 20) + (p.next_k & 1048575)) as b
      from pairs p join merges m on m.a = p.id and m.b = p.next_id
      where p.k >> 20 = p.next_k >> 20 group by 1
    ), merge as (
      select word, (b >> 40)::int as merged, (word << 20) + ((b >> 20) & 1048575) as at,
             (word << 20) + (b & 1048575) as gone
      from best
    )
    select t.k, case when t.k = m.at then m.merged else t.id end, m.word is not null
    from tokens t left join merge m on t.k >> 20 = m.word
    where t.live and t.k is distinct from m.gone
  )
)
select k >> 20 as word, list(id order by k) as ids from tokens where not live group by 1
"""

#: The same for long words: a round contracts every occurrence of the lowest pair, and of
#: occurrences that overlap (as in a run of one letter) every second one.
MERGE_LONG_WORDS = """
with recursive tokens(word, pos, id, live) as (
    select word, pos, id, true from symbols
  union all (
    with pairs as (
      select word, pos, id, lead(id) over w as next_id, row_number() over w as n
      from tokens where live window w as (partition by word order by pos)
    ), ranked as (
      select p.word, p.pos, p.id, p.n, m.merged, min(m.merged) over (partition by p.word) as best
      from pairs p left join merges m on m.a = p.id and m.b = p.next_id
    ), chosen as (
      select *, merged is not null and merged = best as hit from ranked where best is not null
    ), runs as (
      select *, case when hit then n - row_number() over (partition by word, hit order by n) end as run from chosen
    ), taken as (
      select *, hit and (row_number() over (partition by word, run order by n)) % 2 = 1 as take from runs
    ), kept as (
      select word, pos, case when take then merged else id end as id,
             coalesce(lag(take) over (partition by word order by n), false) as gone
      from taken
    )
    select word, pos, id, true from kept where not gone
    union all
    select word, pos, id, false from ranked where best is null
  )
)
select word, list(id order by pos) as ids from tokens where not live group by word
"""

DECODE = """
select t.doc, string_agg(v.bytes, '' order by t.pos) as bytes
from ids t join vocabulary v using (id) group by t.doc
"""

_state: dict = {}


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a ``.tiktoken`` rank file, in the order of their ranks."""
    with open(path, "rb") as f:
        ranks = {int(n): base64.b64decode(token) for token, n in map(bytes.split, f)}
    return [ranks[n] for n in range(len(ranks))]


def merge_table(tokens: list[bytes]) -> pa.Table:
    """Every pair of tokens whose joined bytes are a token: (a, b, merged)."""
    rank = {t: i for i, t in enumerate(tokens)}
    rows = [(rank[t[:k]], rank[t[k:]], i) for i, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank]
    return pa.table(dict(zip("a b merged".split(), np.array(rows, np.int32).T)), schema=pa.schema([(c, pa.int32()) for c in ("a", "b", "merged")]))


class Codec:
    """Encoder and decoder of one worker over its own in-memory DuckDB."""

    def __init__(self, tokens: list[bytes]):
        import duckdb
        import regex

        self.split, self.chunk = regex.compile(SPLIT), regex.compile(CHUNK)
        self.double = re.compile(rf"[{WHITE}][{WHITE}]")
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.byte_id = np.zeros(256, np.int32)
        for i, t in enumerate(tokens):
            if len(t) == 1:
                self.byte_id[t[0]] = i
        merges = merge_table(tokens)
        # bytes as the characters of the same numbers, which DuckDB can join in order
        vocabulary = pa.table({"id": np.arange(len(tokens), dtype=np.int32), "bytes": [t.decode("latin-1") for t in tokens]})
        self.db.register("given_merges", merges)
        self.db.register("given_vocabulary", vocabulary)
        self.db.execute("create table merges as from given_merges")
        self.db.execute("create table vocabulary as from given_vocabulary")
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _merge(self, words: list[str]) -> dict[str, bytes]:
        """Ids of single matches of the split pattern."""
        raw = [w.encode() for w in words]
        size = np.array([len(r) for r in raw], np.int64)
        word = np.repeat(np.arange(len(raw)), size)
        pos = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
        ids = self.byte_id[np.frombuffer(b"".join(raw), np.uint8)]
        long = size.max() > LONG
        self.db.register("symbols", pa.table({"word": word, "pos": pos, "id": ids} if long else {"k": (word << 20) + pos, "id": ids}))
        done = self.db.execute(MERGE_LONG_WORDS if long else MERGE_WORDS).fetchnumpy()
        self.db.unregister("symbols")
        return {words[w]: np.asarray(x, "<u4").tobytes() for w, x in zip(done["word"].tolist(), done["ids"])}

    def learn(self, chunks: set[str]) -> None:
        """Encode the chunks that are not known yet."""
        trim(self.known, CACHED)
        trim(self.words, CACHED)
        new = [c for c in chunks if c not in self.known]
        if not new:
            return
        split = [self.split.findall(c) for c in new]
        words = [w for w in {w for found in split for w in found} if w not in self.words]
        words.sort(key=len)
        short = next((i for i, w in enumerate(words) if 4 * len(w) > LONG), len(words))
        for at in range(0, short, WORDS):
            self.words.update(self._merge(words[at : min(at + WORDS, short)]))
        for w in words[short:]:
            self.words.update(self._merge([w]))
        self.known.update((c, b"".join(map(self.words.__getitem__, found))) for c, found in zip(new, split))

    def chunks(self, text: str) -> list[str]:
        if self.double.search(text):
            return self.chunk.findall(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)] if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.chunks(t) for t in texts]
        self.learn({c for parts in split for c in parts})
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes of each sequence of ids."""
        out = [b""] * len(ids)
        size = np.array([len(x) // 4 for x in ids], np.int64)
        flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        self.db.register("ids", pa.table({"doc": np.repeat(np.arange(len(ids)), size), "pos": np.arange(len(flat)), "id": flat}))
        done = self.db.execute(DECODE).fetchnumpy()
        self.db.unregister("ids")
        for doc, text in zip(done["doc"].tolist(), done["bytes"]):
            out[doc] = text.encode("latin-1")
        return out


def _groups(texts: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Runs of texts of about ``chars`` characters; a longer text is a run of its own."""
    group: list[str] = []
    total = 0
    for text in texts:
        if group and total + len(text) > chars:
            yield group
            group, total = [], 0
        group.append(text)
        total += len(text)
    if group:
        yield group


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text of ``docs`` and decode its ids again.

    Returns per row ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256``, both in lower-case hex.  A null text counts as
    empty.  Repeated rows and null ids pass through; other columns are not read.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if _state.get("tokens") != tokens.value:
            _state.update(tokens=tokens.value, codec=Codec(tokens.value))
        codec = _state["codec"]
        for batch in batches:
            n, ids_hash, text_hash = [], [], []
            for texts in _groups([t or "" for t in batch.column(1).to_pylist()]):
                ids = codec.encode(texts)
                n += [len(x) // 4 for x in ids]
                ids_hash += [hashlib.sha256(x).hexdigest() for x in ids]
                text_hash += [hashlib.sha256(x).hexdigest() for x in codec.decode(ids)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string")
