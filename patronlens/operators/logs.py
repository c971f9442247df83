"""Log operators: flattening, quarantine and the current log per review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.dates import parse_log_date
from patronlens.session import fence
from patronlens.functions.xml import (
    BROWSER_FIELD,
    LOG_FIELDS,
    is_blank_doc,
    is_well_formed,
    lenient_fields,
    xpath_fields,
)

STAGED_LOG_COLUMNS = ["log_id", "log_date", "device", "location", "os", "ip_address", "phone_number"]


def _fields(doc, readable, browser: bool) -> list:
    fields = list(LOG_FIELDS) + ([BROWSER_FIELD] if browser else [])
    values = xpath_fields(doc, [element for _, element in fields], readable)
    return [v.alias(name) for v, (name, _) in zip(values, fields)]


def flag_logs(raw: DataFrame) -> DataFrame:
    """Add ``quarantined``: the log is non-empty and not well-formed XML."""
    wf = is_well_formed(F.col("log"))
    return raw.withColumn("quarantined", F.coalesce(~wf, F.lit(False)))


def parse_logs(raw: DataFrame, browser: bool = False) -> DataFrame:
    """Raw log rows with the extracted fields, ``log_date`` and ``quarantined``.

    Fields are read only from well-formed documents; NULL, empty and malformed logs give
    NULL fields.  Every input column is kept.
    """
    flagged = fence(flag_logs(raw), "flagged_logs")
    readable = ~is_blank_doc(F.col("log")) & ~F.col("quarantined")
    parsed = flagged.select("*", *_fields(F.col("log"), readable, browser))
    return fence(parsed.withColumn("log_date", parse_log_date(F.col("log_date_text"))), "parsed_logs")


def staged_logs(parsed: DataFrame) -> DataFrame:
    """The seven staged columns of rows that are not quarantined."""
    return parsed.where(~F.col("quarantined")).select(
        F.col("id_review").alias("log_id"), *STAGED_LOG_COLUMNS[1:]
    )


def quarantined_logs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("quarantined")).select("id_review", "log", "source_file", "landed_at")


def log_quarantine(parsed: DataFrame) -> DataFrame:
    """Rows with a malformed document or an unusable non-empty date text, with the reason."""
    reason = F.when(F.col("quarantined"), F.lit("malformed")).when(
        (F.col("log_date_text") != "") & F.col("log_date").isNull(), F.lit("bad_date")
    )
    return parsed.select(
        "id_review",
        "source_file",
        "landed_at",
        reason.alias("reason"),
        F.when(~F.col("quarantined"), F.col("log_date_text")).alias("log_date_text"),
    ).where(F.col("reason").isNotNull())


def latest_logs(raw: DataFrame) -> DataFrame:
    """One current parsed log per review id among rows that are not quarantined.

    The current row has the latest ``landed_at``, then the greatest ``source_file`` and
    ``log`` (NULL lowest).  The winner is chosen with a combinable ``max`` aggregate and
    only the winners' documents are read with XPath.
    """
    # the quarantine test sits inside the aggregate, which keeps it after any repartition
    usable = ~F.col("quarantined")
    version = F.when(usable, F.struct("landed_at", "source_file", "log"))
    g = (
        flag_logs(raw)
        .groupBy("id_review")
        .agg(F.max(version).alias("w"), F.count_if(usable).alias("copies"))
        .where(F.col("copies") > 0)
    )
    doc = F.col("w.log")
    fields = _fields(doc, ~is_blank_doc(doc), browser=True)
    out = g.select(F.col("id_review").alias("log_id"), *fields, F.col("w.landed_at").alias("landed_at"), "copies")
    out = fence(out, "current_log_fields")
    return out.select(
        "log_id",
        parse_log_date(F.col("log_date_text")).alias("log_date"),
        "device",
        "location",
        "os",
        "browser",
        "ip_address",
        "phone_number",
        "landed_at",
        "copies",
    )


def latest_parsed(parsed: DataFrame) -> DataFrame:
    """``latest_logs`` from rows already parsed by ``parse_logs(raw, browser=True)``."""
    usable = ~F.col("quarantined")
    fields = ["log_date", "device", "location", "os", "browser", "ip_address", "phone_number"]
    version = F.when(usable, F.struct("landed_at", "source_file", "log", *fields))
    g = parsed.groupBy("id_review").agg(F.max(version).alias("w"), F.count_if(usable).alias("copies")).where(F.col("copies") > 0)
    return g.select(
        F.col("id_review").alias("log_id"), *[F.col(f"w.{f}").alias(f) for f in fields], F.col("w.landed_at").alias("landed_at"), "copies"
    )


def lenient_logs(raw: DataFrame) -> DataFrame:
    """Flatten logs without XPath; missing elements NULL, text trimmed.

    NULL, empty and malformed documents give NULL fields and ``corrupt`` true.
    """
    fields = list(LOG_FIELDS) + [BROWSER_FIELD]
    parsed = raw.select("id_review", "log", lenient_fields(F.col("log"), fields).alias("_x"))
    wf = F.coalesce(is_well_formed(F.col("log")), F.lit(False))
    parsed = parsed.withColumn("_ok", wf)
    cols = {name: F.when(F.col("_ok"), F.col(f"_x.log.{element}")) for name, element in fields}
    parsed = fence(parsed, "lenient_logs")
    return parsed.select(
        F.col("id_review").alias("log_id"),
        parse_log_date(cols["log_date_text"]).alias("log_date"),
        cols["device"].alias("device"),
        cols["location"].alias("location"),
        cols["os"].alias("os"),
        cols["browser"].alias("browser"),
        cols["ip_address"].alias("ip_address"),
        cols["phone_number"].alias("phone_number"),
        (~F.col("_ok")).alias("corrupt"),
    )


def log_usability(raw: DataFrame) -> DataFrame:
    """Per review id: whether some log row is usable and whether some is quarantined."""
    return flag_logs(raw).groupBy("id_review").agg(
        F.max(~F.col("quarantined")).alias("usable"),
        F.max("quarantined").alias("quarantined"),
    )
