"""Many days of landed CSV files staged in one run."""

from __future__ import annotations

import datetime as dt

from patronlens.operators import logs as log_ops
from patronlens.plans import staging
from patronlens.session import fresh_dir

LOG = "<reviewlog><log><logDate>2024-01-0{}</logDate><device>a \"\"b\"\", c</device></log></reviewlog>"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def land(root: str, kind: str, n: int, *lines: str) -> None:
    from pathlib import Path

    folder = Path(root.removeprefix("file:")) / kind / f"landed_on={day(n)}"
    folder.mkdir(parents=True, exist_ok=True)
    header = "cid,review_str,id_review" if kind == "movie_review" else "id_review,log"
    (folder / "part.csv").write_text("\n".join([header, *lines]) + "\n")


def staged(spark, root: str) -> dict:
    report = staging.backfill_daily_staging(spark, f"{root}/landing", f"{root}/staged")
    return {(r.day.day, r.kind): tuple(r)[2:] for r in report.collect()}


def test_days_are_staged_apart_and_reruns_replace_them(spark):
    root = fresh_dir(spark, "backfill")
    landing = f"{root}/landing"
    land(landing, "movie_review", 1, '7,"a ""good"", good film",1', ',,2', '7,"a ""good"", good film",1')
    land(landing, "movie_review", 3)
    land(landing, "log_reviews", 1, f'1,"{LOG.format(5)}"', '2,<reviewlog><log>', "3,")
    land(landing, "log_reviews", 2, "4,<a>", "5,<b>")
    want = {
        (1, "movie_review"): (True, 3, 3, 0, 2),
        (1, "log_reviews"): (True, 3, 2, 1, 0),
        (2, "movie_review"): (False, 0, 0, 0, 0),
        (2, "log_reviews"): (True, 2, 0, 2, 0),
        (3, "movie_review"): (True, 0, 0, 0, 0),
        (3, "log_reviews"): (False, 0, 0, 0, 0),
    }
    assert staged(spark, root) == want and staged(spark, root) == want
    logs = spark.read.schema(f"{staging.STAGED_LOG_DDL}, landed_on DATE").parquet(f"{root}/staged/log_reviews")
    first = logs.where("log_id = 1").first()
    assert (first.log_date, first.device, first.landed_on) == (day(5), 'a "b", c', day(1))
    # corrected files: what the day had before is gone, from the snapshot and the quarantine
    land(landing, "log_reviews", 1, "8,<c>")
    land(landing, "log_reviews", 2, f'4,"{LOG.format(6)}"')
    assert staged(spark, root) == want | {(1, "log_reviews"): (True, 1, 0, 1, 0), (2, "log_reviews"): (True, 1, 1, 0, 0)}
    assert [r.id_review for r in spark.read.schema("id_review BIGINT").parquet(f"{root}/staged/quarantine").collect()] == [8]


def test_jobs_do_not_grow_with_the_days(spark):
    jobs = []
    for days in (2, 9):
        root = fresh_dir(spark, "backfill")
        for n in range(1, days + 1):
            land(f"{root}/landing", "movie_review", n, "7,good,1")
            land(f"{root}/landing", "log_reviews", n, f'1,"{LOG.format(n)}"', "2,<a>")
        group = f"backfill-{days}"
        spark.sparkContext.setJobGroup(group, group)
        assert sum(r[3] for r in staged(spark, root).values()) == days
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_own_text_entities_are_read(spark):
    body = "<reviewlog><log><location>{}</location></log></reviewlog>"
    docs = [
        '<!DOCTYPE reviewlog [<!ENTITY town "New Town"><!ENTITY x \'y\'>]>' + body.format("&town; &x;&amp;"),
        '<!DOCTYPE reviewlog [<!ENTITY a "b"><!ENTITY c "&a;&a;">]>' + body.format("&c;"),
        body.format("&town;"),
    ]
    raw = spark.createDataFrame([(i, d, "f", dt.datetime(2024, 1, 1)) for i, d in enumerate(docs)], "id_review long, log string, source_file string, landed_at timestamp_ntz")
    got = {r.id_review: (r.quarantined, r.location) for r in log_ops.parse_logs(raw).collect()}
    assert got == {0: (False, "New Town y&"), 1: (True, None), 2: (True, None)}
