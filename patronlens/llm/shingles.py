"""Hashed word shingles of texts as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from patronlens.llm.common import trim

#: Words of a shingle, and word hashes that a worker keeps before it drops half of them.
WORDS, CACHED = 5, 400_000

_words: dict[str, int] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads them evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[str]) -> np.ndarray:
    try:
        found = [_words[w] for w in words]
    except KeyError:
        trim(_words, CACHED)
        for w in {*words}:
            if w not in _words:
                _words[w] = xxhash.xxh3_64_intdigest(w)
        found = [_words[w] for w in words]
    return np.array(found, np.uint64)


#: White space parts words; each other byte has a number of its own at each place of a word.
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTES = mix(np.arange(1, 65537, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(256, 256)
_BYTES[:, _SPACE] = 0
#: Words that are hashed at a time.
_TOGETHER = 200_000


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's words begin (and, at
    last, end).  Words are runs of other bytes than ASCII white space; nulls have none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = ~space[first]
    at = np.append(np.flatnonzero(begins), len(data))
    out = np.zeros(len(at) - 1, np.uint64)
    for k in range(0, len(out), _TOGETHER):
        part = at[k : k + _TOGETHER + 1]
        place = np.arange(part[0], part[-1]) - np.repeat(part[:-1], np.diff(part))
        values = _BYTES.ravel()[(place & 255) << 8 | data[part[0] : part[-1]]]
        out[k : k + _TOGETHER] = mix(np.add.reduceat(values, part[:-1] - part[0]))
    return out, np.searchsorted(at[:-1], ends)


def shingles(hashes: np.ndarray, size: int = WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of fewer words, one of all of them."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = mix(out ^ hashes[k : len(hashes) - size + 1 + k]) + np.uint64(k + 1)
    return out
