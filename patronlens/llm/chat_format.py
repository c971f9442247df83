"""Conversations as training texts, with the parts that a model learns to write marked.

A turn reads ``<turn role>``, a line break, its text and ``</turn>``.  Adjacent turns of one
role share one pair of marks and are parted by ``<turn/>``.  Text that could be taken for a
mark gets a backslash after its ``<``, which reading takes out again, so every conversation
comes back exactly.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, HEAD_END, NEXT, CLOSE = "<turn ", ">\n", "<turn/>", "</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def _piece(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def format_chats(rows: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``text``, and ``pieces``, the same text cut into (``text``,
    ``loss``) where ``loss`` marks what ``learned`` says, without the marks around it.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by ``turn``, those that
    share a number by role and text.  Null roles and texts are empty ones, null turn numbers
    come first, rows without a ``conv_id`` form one conversation, and repeated rows are turns
    of their own.  Other columns are not read.
    """
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
    role, size = (lambda i: F.get("turns", i)["role"]), F.size("turns")
    starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    chats = chats.withColumn("starts", starts)

    def block(start: Column, k: Column) -> Column:
        turns = F.slice("turns", start + 1, F.coalesce(F.get("starts", k + 1), size) - start)
        return F.struct(role(start).alias("role"), F.transform(turns, lambda t: escaped(t["text"])).alias("texts"))

    chats = chats.select("conv_id", F.transform("starts", block).alias("blocks"))

    def pieces(b: Column) -> Column:
        head = F.concat(F.lit(OPEN), F.url_encode(b["role"]), F.lit(HEAD_END))
        said = F.transform(b["texts"], lambda t, i: F.when(i == 0, F.array(_piece(t, True))).otherwise(F.array(_piece(F.lit(NEXT), False), _piece(t, True))))
        taught = F.concat(F.array(_piece(head, False)), F.flatten(said), F.array(_piece(F.lit(CLOSE), False)))
        plain = F.array(_piece(F.concat(head, F.array_join(b["texts"], NEXT), F.lit(CLOSE)), False))
        return F.when(b["role"] == learned, taught).otherwise(plain)

    chats = chats.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))
    return chats.select("conv_id", F.array_join(F.col("pieces")["text"], "").alias("text"), "pieces")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""

    def turns(block: Column) -> Column:
        head = F.substring_index(block, HEAD_END, 1)
        role = F.url_decode(head.substr(F.lit(len(OPEN) + 1), F.length(head)))
        body = block.substr(F.length(head) + len(HEAD_END) + 1, F.length(block))
        return F.transform(F.split(body, NEXT), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(text, CLOSE), lambda b: b != ""), turns))


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold: their turns and the text under the mask."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    read = chats.select("conv_id", read_turns(F.col("text")).alias("turns"), learned_text(F.col("pieces")).alias("learned"), F.length("text").alias("chars"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        sha(F.col("learned")).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
