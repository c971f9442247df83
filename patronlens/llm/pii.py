"""Replacement of personal data by keyed surrogates of the same type and format.

The same entity gets the same surrogate in every document, however it is written there,
and different entities get different ones: surrogates that two entities share, or that are
themselves somebody's data in the corpus, are found over all documents and drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.common import materialized

#: The parts of an address before (in a reversed text) and after its ``@``.
MAILBOX, HOST = re.compile(r"[\w.+-]+"), re.compile(r"[\w-]+(?:\.[\w-]+)+")
NUMBERS = re.compile(
    r"(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w.])\(\d{3}\) ?\d{3}[ .-]?\d{4}(?!\w)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?!\w))"
    r"|(?P<id>(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w))"
)
SECRET = re.compile(
    r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\b(?:ghp|gho|xoxb|sk|pk)[_-][\w-]{16,}"
    r"|(?i:\b(?:password|passwd|pwd|token|secret|api_?key)\b\s*[=:]\s*[\"']?)(?P<value>[^\s\"']{6,})"
)
#: How every number and secret begins: cheap to look for, so that the full patterns are tried in few places.
NUMBER_START = re.compile(r"[\d+(](?=[\d(). -]{6})")
SECRET_START = re.compile(r"[AaGgPpSsſTtXx](?=KIA|SIA|h[po][_-]|oxb[_-]|k[_-]|(?i:assw|wd|oken|ecret|pi_?key))")
#: Titles before a name, by gender.
MALE = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "г-н")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "г-жа")
EITHER = ("Dr", "Prof", "Professor", "д-р", "проф")
#: One name: letters, with parts after a hyphen or, as in O'Brien, an apostrophe.
PART = r"[^\W\d_]+(?:-[^\W\d_]+|['’](?!S\b)(?=[A-ZÀ-ÞА-Я])[^\W\d_]+)*"
WORD = re.compile(rf"(?<!\w){PART}(?!\w)")
LETTERS = re.compile(r"[^\W\d_]+")
NAME = re.compile(
    rf"\b(?P<title>{'|'.join(MALE + FEMALE + EITHER)})\.? (?:(?:{'|'.join(EITHER)})\.? )*"
    rf"(?P<name>(?:[^\W\d_]\. ?)*{PART}(?:(?: [^\W\d_]\.)* {PART})?)"
)
_FIRST, _SECOND = ("".join(sorted({re.escape(t[i]) for t in MALE + FEMALE + EITHER})) for i in (0, 1))
TITLE_START = re.compile(f"[{_FIRST}](?=[{_SECOND}])")
#: Given names by script and gender (n: a title that both bear), syllables of further names by script, and the ends that
#: keep further given names of men and women apart.
GIVEN = {
    "latin": {"m": ("Adam", "Daniel", "Leo", "Martin", "Oscar", "Simon"), "f": ("Anna", "Clara", "Emma", "Laura", "Nina", "Sofia"), "n": ("Alex", "Charlie", "Kim", "Robin", "Sam", "Sascha")},
    "cyrillic": {"m": ("Антон", "Борис", "Иван", "Олег"), "f": ("Анна", "Вера", "Ирина", "Ольга"), "n": ("Валя", "Женя", "Саша", "Шура")},
}
SYLLABLES = {"latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "ra", "so", "tu", "ve"), "cyrillic": ("ба", "де", "ви", "го", "ка", "ле", "ми", "но", "ра", "со")}
ENDS = {"latin": {"m": "n", "f": "na", "n": "ri"}, "cyrillic": {"m": "н", "f": "на", "n": "ри"}}
INITIALS = {"latin": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "cyrillic": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"}

#: Draws after which surrogates grow longer: the format of the entity has too few free values.
ATTEMPTS = 8

HIDDEN = "__surrogates_drawn_again__"


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the e-mail addresses in ``text``.

    Each is followed from its ``@`` to both sides, so that every character is read a fixed
    number of times however long the words are.
    """
    back, size, end = text[::-1], len(text), 0
    at = text.find("@")
    while at >= 0:
        mailbox, host = MAILBOX.match(back, size - at, size - end), HOST.match(text, at + 1)
        if mailbox and host:
            end = host.end()
            yield at - len(mailbox[0]), end
        at = text.find("@", at + 1)


def _matches(pattern: re.Pattern, start: re.Pattern, text: str) -> Iterator[re.Match]:
    """The matches of ``pattern``, which is tried only where ``start`` matches."""
    end = 0
    for place in start.finditer(text):
        if place.start() >= end and (m := pattern.match(text, place.start())):
            end = m.end()
            yield m


def _script(value: str) -> str:
    return "cyrillic" if "\u0400" <= value[0] <= "\u04ff" else "latin"


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, canonical value) of the personal data in ``text``, in order.

    A name counts as one after a title; once known, it does wherever the text has it as a
    whole word, as written there or in capitals.  Single letters count after a title only.
    A title that men and women bear leaves the gender open, unless the text settles it.
    """
    found = []
    known: dict[str, tuple[str, str]] = {}
    plain = lambda m: m[0].replace("’", "'")
    if "@" in text:
        found += [(a, b, "email", text[a:b].lower()) for a, b in addresses(text)]
    for m in _matches(NUMBERS, NUMBER_START, text):
        if m.lastgroup != "ip" or all(int(x) < 256 for x in m[0].split(".")):
            value = m[0] if m.lastgroup == "ip" else re.sub(r"\D", "", m[0])
            found.append((*m.span(), m.lastgroup, value))
    for m in _matches(SECRET, SECRET_START, text):
        part = "value" if m["value"] else 0
        found.append((*m.span(part), "secret", m[part]))
    for m in sorted(_matches(NAME, TITLE_START, text), key=lambda m: m["title"] in EITHER):
        names = [*re.finditer(PART, m["name"])]
        names = names[: next((i for i, w in enumerate(names) if not w[0][0].isupper()), len(names))]
        gender = "m" if m["title"] in MALE else "f" if m["title"] in FEMALE else "n"
        for i, name in enumerate(names):  # a family name alone is the same person's
            w, at = plain(name), m.start("name") + name.start()
            kind = "family" if i == len(names) - 1 else f"given_{gender}" if len(w) > 1 else "initial"
            entity = kind, w.title()
            if kind == "given_n" and known.get(w, entity)[0].startswith("given"):
                entity = known.get(w, entity)
            found.append((at, at + len(w), *entity))
            if len(w) > 1:
                for form in (w, w.title(), w.upper()):
                    known.setdefault(form, entity)
    if known:
        for m in WORD.finditer(text):
            parts = [m] if plain(m) in known else LETTERS.finditer(text, *m.span())
            found += [(*p.span(), *known[plain(p)]) for p in parts if plain(p) in known]
    found.sort(key=lambda e: (e[0], -e[1]))
    out: list[tuple[int, int, str, str]] = []
    for e in found:
        if not out or e[0] >= out[-1][1]:
            out.append(e)
    return out


class Surrogates:
    """Keyed replacements: the same key, kind, value and attempt give the same one."""

    def __init__(self, key: bytes):
        self.key = key

    def _numbers(self, *what: object) -> Iterator[int]:
        block = 0
        while True:
            yield from hmac.digest(self.key, "\x1f".join(map(str, (*what, block))).encode(), hashlib.sha256)
            block += 1

    def _reshape(self, text: str, draw: Iterator[int]) -> str:
        """Characters of the same class: digits, small and capital letters (or hex ones)."""
        small = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", text) else "abcdefghijklmnopqrstuvwxyz"
        pick = lambda c: str(next(draw) % 10) if c.isdigit() else small[next(draw) % len(small)] if c.islower() else small[next(draw) % len(small)].upper() if c.isupper() else c
        return "".join(map(pick, text))

    def draw(self, kind: str, value: str, attempt: int = 0) -> str:
        """The surrogate of a canonical value, canonical too."""
        draw = self._numbers(kind, value, attempt)
        longer = max(0, attempt - ATTEMPTS + 1)
        if kind == "email":
            local, _, domain = value.partition("@")
            host = self._reshape("xxxxxx", self._numbers("domain", domain))
            return f"{self._reshape(local + 'x' * longer, draw)}@{host}.example"
        if kind == "ip" and longer:  # an address of the IPv6 range for documentation
            return ":".join(["2001", "db8", *(f"{256 * next(draw) + next(draw):x}" for _ in range(6))])
        if kind == "ip":
            return ".".join(["10", *(str(next(draw)) for _ in range(3))])
        if kind == "phone":
            head = 1 if len(value) > 10 else 0  # the country's first digit stays
            return value[:head] + self._reshape(value[head:] + "0" * longer, draw)
        if kind == "card":
            body = value[0] + self._reshape(value[1:-1] + "0" * longer, draw)
            digits = [int(d) * (1 + (i % 2 == 0)) for i, d in enumerate(reversed(body))]
            return body + str(-sum(d - 9 * (d > 9) for d in digits) % 10)
        script = _script(value)
        if kind == "initial" and value in INITIALS[script]:  # moved on by one keyed distance, so they stay distinct
            letters = INITIALS[script]
            return letters[(letters.index(value) + 1 + next(self._numbers(kind, script)) % (len(letters) - 1)) % len(letters)]
        if kind == "family" or kind.startswith("given"):
            if kind != "family" and attempt == 0:
                names = GIVEN[script][kind[-1]]
                return names[next(draw) % len(names)]
            end = "" if kind == "family" else ENDS[script][kind[-1]]
            return "".join(SYLLABLES[script][next(draw) % len(SYLLABLES[script])] for _ in range(4 + attempt)).capitalize() + end
        keep = 4 if value[:4] in ("AKIA", "ASIA", "ghp_", "gho_", "xoxb") else 0
        return value[:keep] + self._reshape(value[keep:] + ("0" if kind == "id" else "x") * longer, draw)

    @staticmethod
    def render(mention: str, kind: str, surrogate: str) -> str:
        """The surrogate in the format of the mention: its punctuation and capitals.  Further
        digits of a longer surrogate follow at the end."""
        if kind in ("phone", "card", "id"):
            digits = iter(surrogate)
            return "".join([next(digits) if c.isdigit() else c for c in mention] + [*digits])
        return surrogate.upper() if mention.isupper() and len(mention) > 1 and kind.startswith(("email", "family", "given")) else surrogate

    def replace(self, text: str, again: dict[tuple[str, str], int]) -> tuple[str, int]:
        """``text`` with surrogates, and their number; ``again``: attempts other than 0."""
        found, parts, at = entities(text), [], 0
        for start, end, kind, value in found:
            parts += [text[at:start], self.render(text[start:end], kind, self.draw(kind, value, again.get((kind, value), 0)))]
            at = end
        return "".join([*parts, text[at:]]) if found else text, len(found)


def drawn_again(mentions: DataFrame, surrogates: Surrogates) -> DataFrame:
    """Entities whose first surrogate is taken, with the attempt that is free.

    ``mentions`` has ``kind``, ``value`` and ``surrogate``.  Of entities with one surrogate
    the smallest value keeps it.  Given names differ as family names do, so people who share
    one of the two keep different full names.
    """
    draw = F.udf(surrogates.draw, "string")  # for the few entities that collide
    known = mentions.select("kind", "value", "surrogate").distinct()
    current = materialized(known.withColumn("attempt", F.lit(0)), "surrogates")
    real = current.select("kind", F.col("value").alias("surrogate"))
    while True:
        owners = current.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"), F.count("*").alias("n"))
        shared = current.join(owners.where("n > 1"), ["kind", "surrogate"]).where("value <> owner")
        taken = current.join(real, ["kind", "surrogate"], "left_semi")
        losers = shared.select("kind", "value").union(taken.select("kind", "value"))
        losers = materialized(losers.distinct(), "surrogates")
        if losers.isEmpty():
            return current.where("attempt > 0").select("kind", "value", "attempt")
        moved = current.join(losers, ["kind", "value"], "left_semi").withColumn("attempt", F.col("attempt") + 1)
        moved = moved.withColumn("surrogate", draw("kind", "value", "attempt"))
        current = materialized(current.join(losers, ["kind", "value"], "left_anti").unionByName(moved), "surrogates")


def replace_personal_data(docs: DataFrame, key: bytes, count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and optionally their number in
    a column named ``count``.

    A null text stays null, with 0 replacements; all other columns and rows pass through.
    ``key`` is the secret that ties surrogates to entities: the same key gives the same
    surrogates in later runs.
    """
    surrogates = Surrogates(key)

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(h, kind, value) for h, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if text for _, _, kind, value in entities(text) if kind != "initial"}
            columns = [*zip(*sorted(rows))] or [(), (), ()]
            drawn = [surrogates.draw(k, v) for _, k, v in sorted(rows)]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in (*columns[1:], drawn))], ["text_hash", "kind", "value", "surrogate"])

    hashed = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    found = materialized(hashed.mapInArrow(mentions, "text_hash long, kind string, value string, surrogate string"), "mentions")
    again = drawn_again(found, surrogates)
    by_text = found.join(again, ["kind", "value"]).groupBy("text_hash").agg(F.collect_set(F.struct("kind", "value", "attempt")).alias(HIDDEN))
    by_text = materialized(by_text, "surrogates")  # its size decides how it is joined

    @F.pandas_udf("text string, n long")
    def replaced(texts, attempts):
        rows = []
        for text, again_here in zip(texts, attempts):
            again_here = {(a["kind"], a["value"]): a["attempt"] for a in again_here} if again_here is not None else {}
            rows.append((None, 0) if text is None else surrogates.replace(text, again_here))
        return pd.DataFrame(rows, columns=["text", "n"])

    joined = docs.join(by_text.withColumnRenamed("text_hash", f"{HIDDEN}hash"), F.xxhash64(docs["text"]) == F.col(f"{HIDDEN}hash"), "left")
    joined = joined.withColumn(HIDDEN, replaced("text", HIDDEN))
    kept = [F.col(f"{HIDDEN}.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != count]
    return joined.select(*kept, *([F.col(f"{HIDDEN}.n").alias(count)] if count else []))
