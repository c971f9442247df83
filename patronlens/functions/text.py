"""Review text rules.

A review is lower-cased and split at every single white-space character (space, tab,
newline, vertical tab, form feed, carriage return).  Empty tokens between adjacent
separators and at the start survive, empty tokens at the end do not; empty text is one
empty token and text made only of separators has none.  Punctuation, markup and
no-break spaces stay inside tokens, so ``good.`` is not ``good``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that separate tokens, as a Java regular-expression class.
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"
_SEPARATORS = " \t\n\x0b\f\r"


def tokenize(text: Column) -> Column:
    """Lower-cased tokens of ``text``; NULL for NULL text."""
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, SEPARATOR_CLASS + "+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR_CLASS, -1))
    )


def normalize_stop_words(words: Iterable[str | None]) -> list[str]:
    """Distinct lower-cased stop words in a stable order; NULL entries are ignored."""
    return sorted({w.lower() for w in words if w is not None})


def remove_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Tokens that equal no stop word when both are lower-cased; order and repeats kept.

    An entry holding white space can never equal a token and so removes nothing.
    """
    words = normalize_stop_words(stop_words)
    if not words:
        return tokens
    # a long IN list becomes a hash-set lookup in the optimized plan
    return F.filter(tokens, lambda t: ~F.lower(t).isin(*words))


def contains_token(tokens: Column, word: str) -> Column:
    """Exact membership of ``word`` in a token array."""
    return F.array_contains(tokens, word)


def as_flag(condition: Column) -> Column:
    """1 when ``condition`` is true, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


# Non-ASCII characters whose lower case contains these ASCII letters: the Kelvin sign
# lower-cases to 'k' and the dotted capital I to 'i' followed by a combining dot.
_UNSAFE_CASELESS = set("ki")


def has_token(text: Column, word: str) -> Column:
    """Whether the tokens of ``text`` include ``word`` (already lower case).

    For an ordinary word this is one regular-expression scan, with no token array
    built: the word must sit between separators or text ends.  For an ASCII word
    without 'k' or 'i', an ASCII case-insensitive match on the original text equals a
    match on the lower-cased text, so the text is not copied to lower case at all.
    """
    if word == "" or word != word.lower() or any(c in word for c in _SEPARATORS):
        return F.coalesce(contains_token(tokenize(text), word), F.lit(False))
    pattern = "(?:^|" + SEPARATOR_CLASS + ")" + re.escape(word) + "(?:" + SEPARATOR_CLASS + "|\\z)"
    if word.isascii() and not (_UNSAFE_CASELESS & set(word)):
        return F.coalesce(text.rlike("(?i)" + pattern), F.lit(False))
    return F.coalesce(F.lower(text).rlike(pattern), F.lit(False))


def positive_flag(text: Column, keyword: str = "good") -> Column:
    """The review classifier: 1 when some token equals ``keyword``, else 0 (also for NULL)."""
    return as_flag(has_token(text, keyword))
