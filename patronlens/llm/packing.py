"""Cost-balanced packing of tokenized documents into fixed-length training sequences.

A sequence costs time in proportion to its tokens plus the square of each document piece
in it (attention runs inside a document).  Documents are placed in descending length,
each on the cheapest sequence that still has room for it, so that sequences cost about the
same.  A document is cut only where it is longer than a sequence or fits nowhere whole.

Tasks pack their own documents in batches of a fixed number of tokens: no shuffle, and
memory that does not depend on the input.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from patronlens.llm.common import trim

#: Tokens that are packed together.
BATCH_TOKENS = 4_000_000
#: Weight of a squared token against a linear one: 1 / (6 * model width), width 1024.
ATTENTION = 1 / 6144
#: Words whose ids a worker keeps before it drops half of them.
CACHED = 500_000
#: Texts whose new words are learned together.
TOGETHER = 256

_state: dict = {}


class WordEncoder:
    """Token ids of whole texts, for tokenizers whose tokens never reach over white space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        # the same model for lower-case ASCII letters, which normalizing and splitting leave as they are
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = WhitespaceSplit()
        model = json.loads(definition)["model"]
        suffix = model["end_of_word_suffix"]
        # of each id: whether it ends a word
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """A plain word in lower case and the punctuation after it; else the word as it is."""
        core = word.rstrip(punctuation)
        small = core.lower()
        # some letters become a letter and a mark, which joins the punctuation; that of sigma depends on its place
        if core.isalpha() and small.isalpha() and "Σ" not in core:
            return small, word[len(core) :]
        return word, ""

    def _learn_plain(self, tokenizer, plain: list[str]) -> None:
        """Encode plain words as one text and tell them apart by their last tokens."""
        (joined,) = tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)
        ids = np.array(joined.ids, "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(plain):
            held, start = ids.tobytes(), 0
            for part, end in zip(plain, (4 * ends).tolist()):
                self.parts[part] = held[start:end]
                start = end

    def _learn(self, words: list[str]) -> None:
        trim(self.parts, CACHED)
        split = [self._parts(w) for w in words]
        new = set(chain.from_iterable(split)).difference(self.parts)
        plain = [p for p in new if p.isalpha()]
        self._learn_plain(self.letters, [p for p in plain if p.isascii()])
        self._learn_plain(self.tokenizer, [p for p in plain if not p.isascii()])
        rest = [p for p in new if p not in self.parts]
        for part, x in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.parts[part] = np.array(x.ids, "<u4").tobytes()
        self.words.update((w, self.parts[a] + self.parts[b]) for w, (a, b) in zip(words, split))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        out = []
        for k in range(0, len(texts), TOGETHER):
            split = [text.replace("\n", " ").split(" ") for text in texts[k : k + TOGETHER]]
            trim(self.words, CACHED)
            new = set(chain.from_iterable(split)).difference(self.words)
            if new:
                self._learn([*new])
            out += [b"".join(map(self.words.__getitem__, words)) for words in split]
        return out


def plan(lengths: np.ndarray, capacity: int, attention: float = ATTENTION) -> tuple[np.ndarray, int]:
    """Places for documents of the given lengths: rows (document, start, length, sequence,
    offset), and the number of sequences.

    All sequences end up full.  The tokens that do not fill a last one go to sequences whose
    lengths are powers of two.
    """
    total = int(lengths.sum())
    full, rest = divmod(total, capacity)
    powers = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    size = np.array([capacity] * full + powers, np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    placed: list[tuple[int, int, int, int, int]] = []

    def put(doc: int, start: int, length: int, at: int) -> None:
        placed.append((doc, start, length, at, int(size[at] - room[at])))
        room[at] -= length
        cost[at] += length + attention * length * length

    used = 0
    for doc in np.flatnonzero(lengths >= capacity):  # whole sequences of one document
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            put(int(doc), start, capacity, used)
            used += 1
    left = lengths % capacity
    for doc in np.argsort(-left, kind="stable"):
        length = int(left[doc])
        start = int(lengths[doc]) - length
        while length:
            fits = room >= length
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            piece = min(length, int(room[at]))
            put(int(doc), start, piece, at)
            start, length = start + piece, length - piece
    return np.array(placed, np.int64).reshape(-1, 5), len(size)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Pack all rows of ``docs``: one row per piece of a document.

    A document is its token ids, without special tokens, and ``end_id``; a null text is an
    empty one.  Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and with ``keep_ids`` the
    piece's ``ids``.  Each row of ``docs`` is packed, repeated and null ids too; other
    columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if _state.get("definition") != definition.value:
            _state.update(definition=definition.value, encoder=WordEncoder(definition.value))
        encode = _state["encoder"].encode
        sequence = TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        held: list[bytes] = []
        tokens = 0

        def emit() -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(x) // 4 for x in held], np.int64)
            placed, n = plan(lengths, capacity)
            doc, start, length, at, offset = placed.T
            pieces = [held[d][4 * s : 4 * (s + k)] for d, s, k in zip(doc.tolist(), start.tolist(), length.tolist())]
            ids = pa.concat_arrays(keys).take(pa.array(doc))
            columns = [ids, start, length, np.array([zlib.crc32(p) for p in pieces], np.int64), lengths[doc], at + sequence, offset]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if keep_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(pieces), "<i4"))))
                names.append("ids")
            sequence += n
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

        for batch in batches:
            taken = 0
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for i, ids in enumerate(x for k in range(0, len(texts), TOGETHER) for x in encode(texts[k : k + TOGETHER])):
                held.append(ids + end)
                tokens += len(held[-1]) // 4
                if tokens >= BATCH_TOKENS:
                    keys.append(batch.column(0).slice(taken, i + 1 - taken))
                    taken = i + 1
                    yield emit()
                    keys, held, tokens = [], [], 0
            if taken < len(batch):
                keys.append(batch.column(0).slice(taken))
        if held:
            yield emit()

    schema = f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)
