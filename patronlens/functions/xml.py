"""Fields of the XML review activity log.

Each log cell holds one document ``<reviewlog><log>...</log></reviewlog>``.  The strict
reader follows XPath string values: the first matching element wins, entities are
decoded, surrounding white space is kept, nested text is concatenated and a missing or
empty element reads as ''.  The lenient reader parses the document once with Spark's
XML data source rules: a missing element is NULL, text is trimmed and the last of
repeated elements wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output column and element name under /reviewlog/log, in staging order.
LOG_FIELDS: list[tuple[str, str]] = [
    ("log_date_text", "logDate"),
    ("device", "device"),
    ("location", "location"),
    ("os", "os"),
    ("ip_address", "ipAddress"),
    ("phone_number", "phoneNumber"),
]
# The optional element that the browser dimension reads.
BROWSER_FIELD: tuple[str, str] = ("browser", "browser")
_CORRUPT = "_corrupt_record"
# The element that every document is put into before it is parsed.
_WRAP = "patronlens-document"
LOG_PATH = f"/{_WRAP}/reviewlog/log/"
# An XML declaration, comments and processing instructions (kept as $1) and a DOCTYPE.
_PROLOG = (
    r"\A(?:<\?xml\s[^>]*\?>)?"
    r"((?:\s++|<!--(?s:.*?)-->|<\?(?!xml\s)(?s:.*?)\?>)*+)"
    r"(?:<!DOCTYPE[^\[>]*(?:\[[^\]]*\]\s*)?>)?"
)

# A text entity that a document declares for itself: name and value in either kind of quotes.
# Values that refer to further entities are left alone, so that no text can multiply.
_ENTITY = r"""<!ENTITY\s+([\w.-]+)\s+(?:"([^"&%<]{0,1000})"|'([^'&%<]{0,1000})')\s*>"""


def is_blank_doc(doc: Column) -> Column:
    """NULL or empty log cell."""
    return doc.isNull() | (doc == "")


def _own_entities_replaced(doc: Column, text: Column) -> Column:
    """``text`` with the values of simple entities that ``doc`` declares in place of their names."""
    names, double, single = (F.regexp_extract_all(doc, F.lit(_ENTITY), F.lit(i)) for i in (1, 2, 3))
    entities = F.zip_with(names, F.zip_with(double, single, lambda a, b: F.concat(a, b)), lambda n, v: F.struct(n.alias("name"), v.alias("value")))
    put = lambda out, e: F.replace(out, F.concat(F.lit("&"), e["name"], F.lit(";")), e["value"])
    declared = F.contains(doc, F.lit("<!ENTITY")) & ~F.contains(doc, F.lit("<![CDATA["))
    return F.when(declared, F.reduce(entities, text, put)).otherwise(text)


def _wrapped(doc: Column) -> Column:
    """The document without declaration and DOCTYPE, as the content of one outer element."""
    body = _own_entities_replaced(doc, F.regexp_replace(doc, _PROLOG, "$1"))
    return F.concat(F.lit(f"<{_WRAP}>"), body, F.lit(f"</{_WRAP}>"))


def is_well_formed(doc: Column) -> Column:
    """Whether a non-empty document is well-formed XML; NULL for a NULL or empty cell.

    The document is parsed inside an outer element, where a second root element and text
    beside the root show as further content instead of being skipped.  Of the entities that
    a document declares, plain texts are put in place; one that uses any other kind counts as
    malformed.
    """
    schema = f"_VALUE STRING, xs_any ARRAY<STRING>, {_CORRUPT} STRING"
    parsed = F.from_xml(_wrapped(doc), schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    one_root = F.coalesce(F.size(parsed["xs_any"]) == 1, F.lit(False)) & parsed["_VALUE"].isNull()
    return F.when(is_blank_doc(doc), F.lit(None).cast("boolean")).otherwise(
        parsed[_CORRUPT].isNull() & one_root & ~F.contains(doc, F.lit(_WRAP))
    )


# U+0001 cannot occur in an XML 1.0 document, so it safely joins several field values.
_JOIN = "\u0001"


def xpath_fields(doc: Column, elements: list[str], well_formed: Column) -> list[Column]:
    """String values of several ``/reviewlog/log/<element>`` paths from one XPath evaluation.

    ``concat`` of the paths takes each path's first match, as ``xpath_string`` does, so
    the document is parsed once per row instead of once per field.  A missing element
    reads as ''.  NULL for a NULL or empty cell and for a document that is not well
    formed, which is never handed to the XPath evaluator.
    """
    expr = "concat('', " + f", '{_JOIN}', ".join(LOG_PATH + e for e in elements) + ")"
    # one condition around all values: with one around each, every field would evaluate the XPath again
    values = F.when(well_formed, F.split(F.xpath_string(_wrapped(doc), F.lit(expr)), _JOIN, -1))
    return [values[i] for i in range(len(elements))]


def lenient_schema(fields: list[tuple[str, str]]) -> str:
    inner = ", ".join(f"`{element}` STRING" for _, element in fields)
    return f"`log` STRUCT<{inner}>, `{_CORRUPT}` STRING"


def lenient_fields(doc: Column, fields: list[tuple[str, str]]) -> Column:
    """One parse of the document: the named elements under ``log`` and ``_corrupt_record``."""
    options = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "true", "columnNameOfCorruptRecord": _CORRUPT}
    return F.from_xml(doc, lenient_schema(fields), options)
