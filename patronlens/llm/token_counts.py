"""Token counts of whole documents under a sentencepiece model, without a word shuffle.

A text is a sequence of pre-tokens (words with the spaces before them), and no piece of
the model's vocabulary reaches over the start of such a pre-token, so the count of a text
is the sum over its pre-tokens.  Two tiers hold those lengths: a table of the corpus's
most frequent pre-tokens, which every executor gets, and a bounded cache in each Python
worker for the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.common import trim

#: Entries of the table that is sent to every executor, and those a task reports for it.
FREQUENT, PER_TASK = 32_768, 4_096
#: Pre-tokens that a worker's cache, and a task's counter, hold before it is halved.
CACHED = 300_000

SPACE = "▁"  # the model's own sign for a space
SEGMENTS = re.compile(" *[^ ]+| +")

_state: dict = {}


def _segments(text: str) -> list[str]:
    """The pre-tokens of ``text``, each without the one space that the model puts first."""
    words = text.split(" ")
    if "" not in words:
        return words
    found = SEGMENTS.findall(text)
    # a lone space at the end stays one: it is a token of its own, and "" would be none
    return [found[0], *(s[1:] or s for s in found[1:])]


def frequent_segments(docs: DataFrame, size: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens of all documents, at most ``size`` of them.

    Each task counts its own texts and reports its ``PER_TASK`` most frequent entries;
    only these summaries are exchanged.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update(_segments(text))
                if len(seen) > 2 * CACHED:
                    seen = Counter(dict(seen.most_common(CACHED // 2)))
        top = [x for x in seen.most_common(PER_TASK) if len(x[0]) <= 64]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    tops = docs.select("text").mapInArrow(count, "word string, n long")
    rows = tops.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect()
    return [r.word for r in rows]


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _lengths(model, words: list[str]) -> dict[str, int]:
    ids = model.encode(words, num_threads=1)
    return {w: 1 if w == " " else len(x) for w, x in zip(words, ids)}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts are those of the sentencepiece library for the whole text, without begin and
    end tokens.  A null text counts as empty (0 bytes, 0 tokens).  Repeated rows and null
    ids pass through; other columns are not read.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    words = [w for w in frequent_segments(docs) if w != " "]
    frequent = docs.sparkSession.sparkContext.broadcast((model, _lengths(_processor(model), words)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, common = frequent.value
        if _state.get("proto") != proto:
            _state.update(proto=proto, model=_processor(proto), known={})
        encoder, known = _state["model"], _state["known"]
        for batch in batches:
            totals = []
            for text in batch.column(1).to_pylist():
                if not text:
                    totals.append(0)
                    continue
                if SPACE in text:  # the sign itself may join the spaces around it
                    totals.append(len(encoder.encode(text)))
                    continue
                parts = _segments(text)
                trim(known, CACHED)
                missing = [w for w in {*parts} if w not in common and w not in known]
                if missing:
                    known.update(_lengths(encoder, missing))
                # a first segment of one space stands for two of the model's signs
                first = len(encoder.encode(parts[0])) if parts[0][:1] == " " else None
                tiers = [n if (n := common.get(w)) is not None else known[w] for w in (parts if first is None else parts[1:])]
                totals.append(sum(tiers) + (first or 0))
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            tokens = pa.array(totals, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens, pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long, over_limit boolean")
