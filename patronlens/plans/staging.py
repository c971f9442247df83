"""Staging jobs: classified reviews and flattened logs as dated Parquet snapshots.

A run date is passed in, never read from the clock, so both inputs of one run land under
the same date and a rerun of a date replaces that date's snapshot only.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.dates import to_run_date
from patronlens.operators import landing
from patronlens.operators import logs as log_ops
from patronlens.operators import reviews as review_ops
from patronlens.session import checkpointed, fresh_dir
from patronlens.sources import fs, manifest
from patronlens.sources.files import days_of_files, read_snapshots, scan_csv_typed, write_day_snapshots, write_snapshot
from patronlens.sources.tables import LANDING_FILES, LOG_REVIEWS, MOVIE_REVIEW, read_table

STAGED_REVIEW_DDL = "user_id BIGINT, positive_review INT, review_id BIGINT"
STAGED_LOG_DDL = (
    "log_id BIGINT, log_date DATE, device STRING, location STRING, os STRING, ip_address STRING, phone_number STRING"
)
QUARANTINE_DDL = "id_review BIGINT, log STRING, source_file STRING, landed_at TIMESTAMP_NTZ"
# Folder column of landed files and of the snapshots made from them.
LANDED_ON = "landed_on"
LANDED_CSV = {MOVIE_REVIEW: "cid BIGINT, review_str STRING, id_review BIGINT", LOG_REVIEWS: "id_review BIGINT, log STRING"}
# Concurrent write jobs when many days are staged at once.
SNAPSHOT_WRITERS = 8


@dataclass
class StageReport:
    path: str
    rows_read: int
    rows_written: int
    rows_quarantined: int = 0
    schema: str = ""


def stage_reviews(raw: DataFrame, stage_root: str, run_date: dt.date, keyword: str = "good") -> StageReport:
    """Classify raw reviews and write them as the snapshot of ``run_date``."""
    obs = Observation("staged_reviews")
    staged = review_ops.classify_reviews(raw, keyword).observe(obs, F.count(F.lit(1)).alias("rows"))
    path = write_snapshot(staged, stage_root, run_date)
    rows = int(obs.get["rows"])
    return StageReport(path, rows, rows)


def stage_logs(raw: DataFrame, stage_root: str, quarantine_root: str, run_date: dt.date) -> StageReport:
    """Flatten raw logs into the snapshot of ``run_date`` and quarantine malformed ones.

    Every log is parsed once; the snapshot, the quarantine and the counts read the result.
    """
    parsed = checkpointed(log_ops.parse_logs(raw))
    staged = log_ops.staged_logs(parsed)
    path = write_snapshot(staged, stage_root, run_date)
    write_snapshot(log_ops.quarantined_logs(parsed), quarantine_root, run_date)
    read, bad = parsed.agg(F.count(F.lit(1)), F.count_if("quarantined")).first()
    return StageReport(path, read, read - bad, bad, staged.schema.simpleString())


def latest_landing_date(spark: SparkSession, root: str) -> dt.date:
    """Latest day on which usable review and log files both landed (else either)."""
    listing = read_table(spark, root, LANDING_FILES)
    days = (
        listing.where(manifest.usable_file(F.col("path"), F.col("size_bytes")) & F.col("kind").isin(MOVIE_REVIEW, LOG_REVIEWS))
        .groupBy(F.to_date("landed_at").alias("d"))
        .agg(F.countDistinct("kind").alias("kinds"))
    )
    row = days.agg(F.max(F.when(F.col("kinds") == 2, F.col("d"))).alias("both"), F.max("d").alias("any")).first()
    return row.both or row.any


def stage_movie_reviews(spark: SparkSession, root: str, run_date: dt.date | None = None, stage_root: str | None = None) -> DataFrame:
    """Classify every raw review and stage the result as the snapshot of ``run_date``."""
    run_date = to_run_date(run_date or latest_landing_date(spark, root))
    stage_root = stage_root or fresh_dir(spark, "stage_movie_reviews")
    report = stage_reviews(read_table(spark, root, MOVIE_REVIEW), stage_root, run_date)
    return spark.read.schema(STAGED_REVIEW_DDL).parquet(report.path)


def stage_review_logs(spark: SparkSession, root: str, run_date: dt.date | None = None, stage_root: str | None = None) -> DataFrame:
    """Flatten every raw log and stage the result as the snapshot of ``run_date``."""
    run_date = to_run_date(run_date or latest_landing_date(spark, root))
    stage_root = stage_root or fresh_dir(spark, "stage_review_logs")
    report = stage_logs(read_table(spark, root, LOG_REVIEWS), f"{stage_root}/log_review", f"{stage_root}/quarantine", run_date)
    return spark.read.schema(STAGED_LOG_DDL).parquet(report.path)


def landing_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows, ids, redelivered ids and malformed logs of every landed review and log file."""
    return landing.landing_file_quality(
        read_table(spark, root, LANDING_FILES), read_table(spark, root, MOVIE_REVIEW), read_table(spark, root, LOG_REVIEWS)
    )


def input_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Whether a usable file of each expected kind arrived on each landing day."""
    return manifest.input_manifest(read_table(spark, root, LANDING_FILES))


def stage_daily_inputs(spark: SparkSession, root: str, run_date: dt.date | None = None, stage_root: str | None = None) -> DataFrame:
    """Check, stage and count the review and log inputs of one run date.

    A missing input is reported and skipped without failing the other.
    """
    run_date = to_run_date(run_date or latest_landing_date(spark, root))
    stage_root = stage_root or fresh_dir(spark, "stage_daily_inputs")
    listing = read_table(spark, root, LANDING_FILES)
    present = {
        r.kind
        for r in listing.where(
            manifest.usable_file(F.col("path"), F.col("size_bytes")) & (F.to_date("landed_at") == F.lit(run_date))
        )
        .select("kind")
        .distinct()
        .collect()
    }
    rows = []
    for kind in (MOVIE_REVIEW, LOG_REVIEWS):
        day_rows = read_table(spark, root, kind).where(F.to_date("landed_at") == F.lit(run_date))
        if kind not in present:
            rows.append((kind, False, day_rows.count(), 0, 0))
            continue
        if kind == MOVIE_REVIEW:
            rep = stage_reviews(day_rows, f"{stage_root}/movie_review", run_date)
        else:
            rep = stage_logs(day_rows, f"{stage_root}/log_review", f"{stage_root}/quarantine", run_date)
        rows.append((kind, True, rep.rows_read, rep.rows_written, rep.rows_quarantined))
    return spark.createDataFrame(
        rows, "kind STRING, present BOOLEAN, rows_read BIGINT, rows_written BIGINT, rows_quarantined BIGINT"
    )


def read_landed(spark: SparkSession, landing: str, kind: str) -> DataFrame:
    """All headed CSV files of one kind, ``landing/kind/landed_on=YYYY-MM-DD/*``, with their day."""
    schema = f"{LANDED_CSV[kind]}, {LANDED_ON} DATE"
    if not fs.exists(spark, f"{landing}/{kind}"):
        return spark.createDataFrame([], schema)
    return scan_csv_typed(spark, f"{landing}/{kind}", schema, multiline=False)


def backfill_daily_staging(spark: SparkSession, landing: str, stage_root: str) -> DataFrame:
    """Stage the landed review and log files of all days in one run, as after an outage.

    All files of a kind are one scan, dated by their folders, and one job writes the snapshots
    of all days, so the number of jobs does not grow with the days.  Values have no line
    breaks, which lets large files be read in splits.  A rerun replaces the days it reads.  One
    row per day and kind, for days on which either landed: ``present``, ``rows_read``,
    ``rows_written``, ``rows_quarantined`` and ``positive`` reviews.
    """
    landed = {kind: read_landed(spark, landing, kind) for kind in LANDED_CSV}
    days = {kind: days_of_files(df, LANDED_ON) for kind, df in landed.items()}
    parsed = checkpointed(log_ops.parse_logs(landed[LOG_REVIEWS]))
    good, bad = parsed.where(~F.col("quarantined")), parsed.where("quarantined")
    staged = {
        MOVIE_REVIEW: review_ops.classify_reviews(landed[MOVIE_REVIEW], keep=[LANDED_ON]),
        LOG_REVIEWS: good.select(F.col("id_review").alias("log_id"), *log_ops.STAGED_LOG_COLUMNS[1:], LANDED_ON),
    }
    by_day = lambda df, *more: {r[0]: tuple(r)[1:] for r in df.groupBy(LANDED_ON).agg(F.count(F.lit(1)), *more).collect()}
    reviews, logs = by_day(landed[MOVIE_REVIEW]), by_day(parsed, F.count_if("quarantined"))
    read = {MOVIE_REVIEW: {d: (n, 0) for d, (n,) in reviews.items()}, LOG_REVIEWS: logs}
    write_day_snapshots(bad.select("id_review", "log", LANDED_ON), f"{stage_root}/quarantine", LANDED_ON, [d for d in days[LOG_REVIEWS] if not read[LOG_REVIEWS].get(d, (0, 0))[1]])
    rows = []
    for kind, ddl in ((MOVIE_REVIEW, STAGED_REVIEW_DDL), (LOG_REVIEWS, STAGED_LOG_DDL)):
        path = f"{stage_root}/{kind}"
        write_day_snapshots(staged[kind], path, LANDED_ON, [d for d in days[kind] if len({*read[kind].get(d, (0, 0))}) == 1])
        positive = F.sum("positive_review") if kind == MOVIE_REVIEW else F.lit(0)
        written = by_day(spark.read.schema(f"{ddl}, {LANDED_ON} DATE").parquet(path), positive)
        for day in sorted(set().union(*days.values())):
            present = day in days[kind]
            counts = (read[kind].get(day, (0, 0)), written.get(day, (0, 0))) if present else ((0, 0), (0, 0))
            rows.append((day, kind, present, counts[0][0], counts[1][0], counts[0][1], int(counts[1][1] or 0)))
    return spark.createDataFrame(
        rows, "day DATE, kind STRING, present BOOLEAN, rows_read BIGINT, rows_written BIGINT, rows_quarantined BIGINT, positive BIGINT"
    )


def write_daily_snapshots(
    classified: DataFrame, stage_root: str, days: list[dt.date], writers: int = SNAPSHOT_WRITERS
) -> None:
    """Write each day's rows to its own snapshot folder; jobs run concurrently.

    ``classified`` must carry ``run_date``; reading it partitioned by that column lets
    each day's job read only its own partition.
    """

    def one(day: dt.date) -> None:
        rows = classified.where(F.col("run_date") == F.lit(day)).drop("run_date")
        write_snapshot(rows, stage_root, day)

    with ThreadPoolExecutor(max_workers=writers) as pool:
        list(pool.map(one, days))


def write_dated_snapshot(spark: SparkSession, root: str, stage_root: str | None = None, rewrite_days: int = 3) -> DataFrame:
    """Stage each landing day's classified reviews, then rewrite the first days again.

    Classified rows are written once, partitioned by run date, to a work table; each
    day's snapshot job then reads one partition.  The result is all snapshots read back
    with the date taken from the folder path.
    """
    stage_root = stage_root or fresh_dir(spark, "write_dated_snapshot")
    work = f"{stage_root}/_by_day"
    raw = read_table(spark, root, MOVIE_REVIEW).withColumn("run_date", F.to_date("landed_at"))
    classified = review_ops.classify_reviews(raw, keep=["run_date"])
    # range partitioning keeps a day in few files while still splitting a very busy day
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    classified.repartitionByRange(parts, "run_date").write.mode("overwrite").partitionBy("run_date").parquet(work)
    by_day = spark.read.schema(f"{STAGED_REVIEW_DDL}, run_date DATE").parquet(work)
    days = sorted(r.run_date for r in by_day.select("run_date").distinct().collect())
    snapshots = f"{stage_root}/snapshots"
    write_daily_snapshots(by_day, snapshots, days)
    write_daily_snapshots(by_day, snapshots, days[:rewrite_days])
    return read_snapshots(spark, snapshots, STAGED_REVIEW_DDL)


def upsert_reviews(updates: DataFrame, target: DataFrame | None, keyword: str = "good") -> DataFrame:
    """Merge raw review rows into a staged table keyed by ``review_id``.

    The surviving version has the latest ``landed_at``, then the greatest
    ``source_file``, ``review_str`` and ``cid``; merging is associative, so files merged
    one by one or together give the same table, and merging a file again changes
    nothing.
    """
    incoming = updates.select(
        F.col("id_review").alias("review_id"), "landed_at", "source_file", "review_str", "cid"
    )
    if target is not None:
        incoming = incoming.unionByName(
            target.select(
                "review_id",
                F.col("updated_at").alias("landed_at"),
                "source_file",
                "review_str",
                F.col("user_id").alias("cid"),
            )
        )
    version = F.struct("landed_at", "source_file", "review_str", "cid")
    g = incoming.groupBy("review_id").agg(F.max(version).alias("w"))
    return g.select(
        "review_id",
        F.col("w.cid").alias("user_id"),
        review_ops.review_flag(F.col("w.review_str"), keyword).alias("positive_review"),
        F.col("w.landed_at").alias("updated_at"),
        F.col("w.source_file").alias("source_file"),
        F.col("w.review_str").alias("review_str"),
    )


# Hash buckets of the staged review table; a merge rewrites only the buckets it touches.
REVIEW_BUCKETS = 64
STAGED_TABLE_DDL = (
    "review_id BIGINT, user_id BIGINT, positive_review INT, updated_at TIMESTAMP_NTZ, source_file STRING, "
    "review_str STRING, bucket INT"
)


def merge_reviews(spark: SparkSession, table_root: str, updates: DataFrame, buckets: int = REVIEW_BUCKETS) -> int:
    """Merge raw review rows into the staged table at ``table_root``; return touched buckets.

    The table is partitioned by ``bucket = pmod(xxhash64(review_id), buckets)``.  Only the
    buckets that the update touches are read, merged and rewritten (dynamic partition
    overwrite), so a daily merge costs its own share of the table, not the whole table.
    The merged buckets are staged in a folder of their own first, because a table cannot
    be overwritten while it is being read.
    """
    bucket = F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int")
    incoming = upsert_reviews(updates, None).withColumn("bucket", bucket)
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return 0
    target = None
    if fs.exists(spark, table_root):
        target = spark.read.schema(STAGED_TABLE_DDL).parquet(table_root).where(F.col("bucket").isin(touched))
    merged = upsert_reviews(
        incoming.select(
            F.col("review_id").alias("id_review"), F.col("updated_at").alias("landed_at"), "source_file", "review_str",
            F.col("user_id").alias("cid"),
        ),
        target,
    ).withColumn("bucket", bucket)
    staged = fresh_dir(spark, "review_merge")
    merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(staged)
    (
        spark.read.schema(STAGED_TABLE_DDL).parquet(staged)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_root)
    )
    fs.remove_own(spark, staged)
    return len(touched)


def read_staged_reviews(spark: SparkSession, table_root: str) -> DataFrame:
    table = spark.read.schema(STAGED_TABLE_DDL).parquet(table_root)
    return table.select("review_id", "user_id", "positive_review", "updated_at")


def upsert_staged_reviews(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Merge the landing files' reviews into an initially empty staged review table.

    Merging is associative, so all files are applied as one merge here; applying them
    one landing day at a time gives the same table.
    """
    table_root = table_root or fresh_dir(spark, "upsert_staged_reviews")
    merge_reviews(spark, table_root, read_table(spark, root, MOVIE_REVIEW))
    return read_staged_reviews(spark, table_root)
