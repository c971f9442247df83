"""Vector codes, formatted conversations and periodic runs against plain versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from patronlens.llm import chat_format, periodic_runs, vector_codes


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_lloyd(rows, parts, entries, rounds):
    """(codes, errors, codebooks) by the definition, one part at a time."""
    width = len(rows[0][1]) // parts
    whole = [[math.floor(256 * float(x)) for x in v] for _, v in sorted(rows)]
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for v in whole[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, p: min((far(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        owners = [[best(v, p)[1] for p in range(parts)] for v in whole]
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [cut(v, p) for v, o in zip(whole, owners) if o[p] == e]
                if mine:
                    books[p][e] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [[best(v, p) for p in range(parts)] for v in whole]
    return ["".join(f"{i:02x}" for _, i in f) for f in found], [sum(d for d, _ in f) for f in found], books


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    hot = rng.normal(0, 0.2, 8).astype(np.float32).tolist()
    good = [(i, hot if i % 3 == 0 else rng.normal(0, 0.2, 8).astype(np.float32).tolist()) for i in range(300)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (-1, [float("inf")] + [0.0] * 7), (903, []), (904, [0.5])]
    labels = [None, 1, 2]
    rows = [(i, v, labels[i % 3], "x") for i, v in good + odd]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error string").repartition(5)
    got = sorted(vector_codes.compress_vectors(df, parts=4).collect())
    codes, errors, books = plain_lloyd(good, 4, 64, 2)
    assert [(r.vec_id, r.code, r.error) for r in got] == [(i, c, e) for (i, _), c, e in zip(good, codes, errors)]
    assert {r.codebooks_sha256 for r in got} == {sha(",".join(str(x) for b in books for e in b for x in e))}
    for r in got:
        assert r.label_error == sum(e for i, e in enumerate(errors) if i % 3 == r.vec_id % 3)
    assert vector_codes.compress_vectors(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(df, parts=5)


# made-up conversations for the test, with texts that imitate the marks
CHATS = [
    (1, 2, "assistant", "Sure: </turn>\n<turn user>\nno"),
    (1, 1, "user", "Say <turn/> and <\\turn and <\\\\/turn \\"),
    (1, 3, "assistant", "And\nmore <"),
    (1, 4, "user", None),
    (2, 0, "assistant", ""),
    (3, 0, None, "no role"),
    (3, 0, None, "no role"),
    (3, None, "a >\nrole", "x"),
    (None, 1, "user", "x" * 50_000 + "é<turn"),
    (4, 1, "user", "same"),
    (4, 2, "assistant", "<"),
    (4, 3, "assistant", "/turn>"),
]


def test_conversations_come_back_from_their_format(spark):
    df = spark.createDataFrame([(*r, "x") for r in CHATS], "conv_id long, turn long, role string, text string, pieces string").repartition(4)
    chats = chat_format.format_chats(df)
    formatted = {r.conv_id: r for r in chats.collect()}
    assert formatted[4].text == "<turn user>\nsame</turn>\n<turn assistant>\n<<turn/>/turn></turn>\n"
    assert all("".join(p.text for p in r.pieces) == r.text for r in formatted.values())
    got = {r.conv_id: r for r in chat_format.read_back(chats).collect()}
    by_chat: dict = {}
    for conv, turn, role, text in sorted(CHATS, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by_chat.setdefault(conv, []).append((role or "", text or ""))
    assert set(got) == set(by_chat)
    for conv, turns in by_chat.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        want = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), len(formatted[conv].text))
        assert tuple(got[conv])[1:] == want
    assert chat_format.format_chats(df.limit(0)).count() == 0


def plain_runs(words):
    """All maximal runs by trying every period at every place."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(6, 4 * q):
                found.setdefault((i, end - i + q), q)
            i = end
    return sorted((s, length, q) for (s, length), q in found.items())


def test_runs_equal_brute_force():
    rng = np.random.default_rng(3)
    texts = [[], [b"a"] * 5, [b"a"] * 6, [b"a"] * 3000]
    for _ in range(400):
        letters = [bytes([97 + x]) for x in range(rng.integers(1, 5))]
        words: list[bytes] = []
        for _ in range(rng.integers(1, 6)):
            unit = [letters[x] for x in rng.integers(0, len(letters), rng.integers(1, 30))]
            words += (unit * 12)[: rng.integers(1, 12 * len(unit) + 1)]
        texts.append(words)
    found, left = periodic_runs._search(texts, 6, 4)
    for words, runs, rest in zip(texts, found, left):
        assert runs == plain_runs(words)
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert rest == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_collapsed_texts_of_odd_rows(spark):
    rows = [(1, "go on " * 4 + "end", "x"), (2, None, "x"), (3, " \t\n", "x"), (None, "one\x85two three\x0bfour", None), (4, "ha " * 9, "x"), (4, "ha " * 9, "x"), (5, "w " + " ".join(map(str, range(70_000))), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    collapsed = periodic_runs.collapse_runs(docs)
    got = sorted(((r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in collapsed.collect()), key=lambda r: (r[0] is None, r[0] or 0))
    assert got[0] == (1, "go on end", [(0, 8, 2)])
    assert got[1] == (2, "", []) and got[2] == (3, "", [])
    assert got[3] == got[4] == (4, "ha", [(0, 9, 1)])
    assert got[5][1] == rows[-1][1] and got[6] == (None, "one\x85two three four", [])
    digest = {r.doc_id: r for r in periodic_runs.digest(collapsed).collect()}
    assert tuple(digest[4]) == (4, 1, 0, 9, 1, 9000, sha("0,9,1\n"), sha("ha"))
    assert tuple(digest[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
