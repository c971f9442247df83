"""Reviews paired with their activity logs while both arrive as streams.

The state keeps, per review id, the first review and the first usable log until the review
is paired or a timer gives it up.  Afterwards it keeps only that this is done, so that
redeliveries bring nothing new.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from patronlens.operators import logs as log_ops
from patronlens.operators import reviews as review_ops
from patronlens.streaming.ingest import LOG_RAW_DDL, REVIEW_RAW_DDL, landed_files, run

PAIR_DDL = (
    "review_id BIGINT, user_id BIGINT, positive_review INT, landed_at TIMESTAMP_NTZ, paired BOOLEAN, "
    "log_date DATE, device STRING, location STRING"
)
STATE_DDL = (
    "done BOOLEAN, reviewed BIGINT, user_id BIGINT, positive_review INT, logged BIGINT, log_date DATE, device STRING, location STRING"
)
Pair = Row(*(c.split()[0] for c in PAIR_DDL.split(", ")))
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WAIT = dt.timedelta(days=7)
EPOCH = dt.datetime(1970, 1, 1)


def _order(row: Row) -> tuple:
    """Earliest first, then by file, text and customer, NULL lowest."""
    return row.landed, row.source_file, row.text is not None, row.text or "", row.user_id is not None, row.user_id or 0


class Pairing(StatefulProcessor):
    """Emits each review once: paired, or given up ``wait`` microseconds after it landed."""

    def __init__(self, wait: int):
        self.wait = wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("pair", STATE_DDL)

    def _decided(self, key: tuple, state: list, paired: bool) -> Row:
        self.state.update((True, *[None] * 7))
        _, reviewed, user, positive, _, *fields = state
        landed = EPOCH + dt.timedelta(microseconds=reviewed)
        return Pair(key[0], user, positive, landed, paired, *(fields if paired else (None, None, None)))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        state = list(self.state.get()) if self.state.exists() else [False, *[None] * 7]
        if state[0]:
            return
        came: dict[bool, Row] = {}
        for row in rows:
            if row.is_log not in came or _order(row) < _order(came[row.is_log]):
                came[row.is_log] = row
        if False in came and state[1] is None:
            first = came[False]
            state[1:4] = first.landed, first.user_id, first.positive_review
            self.handle.registerTimer((first.landed + self.wait) // 1000 + 1)
        if True in came and state[4] is None:
            first = came[True]
            state[4:] = first.landed, first.log_date, first.device, first.location
        if None not in (state[1], state[4]) and abs(state[1] - state[4]) <= self.wait:
            yield self._decided(key, state, True)
        else:
            self.state.update(tuple(state))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        state = self.state.get()
        if not state[0]:
            yield self._decided(key, list(state), False)

    def close(self) -> None:
        pass


def pair_reviews_logs(
    spark: SparkSession, review_dir: str, log_dir: str, out_dir: str, checkpoint: str, wait: dt.timedelta = WAIT, fmt: str = "parquet"
) -> None:
    """Pair newly landed reviews and logs that landed at most ``wait`` apart.

    A review without such a log is given up once anything has landed over ``wait`` after it.
    Files are taken in landing order, and both folders must be complete up to the same time
    when a run starts.  Runs can stop and start anywhere; no review comes out twice.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("landed_at")).alias("landed")
    null = lambda kind, name: F.lit(None).cast(kind).alias(name)
    reviews = landed_files(spark, review_dir, REVIEW_RAW_DDL, fmt).select(
        "id_review", F.lit(False).alias("is_log"), micros, "source_file", F.col("review_str").alias("text"), F.col("cid").alias("user_id"),
        review_ops.review_flag(F.col("review_str")).alias("positive_review"), null("date", "log_date"), null("string", "device"), null("string", "location"),
    )
    usable = log_ops.parse_logs(landed_files(spark, log_dir, LOG_RAW_DDL, fmt)).select(
        "id_review", F.lit(True).alias("is_log"), micros, "source_file", F.col("log").alias("text"), null("bigint", "user_id"),
        null("int", "positive_review"), "log_date", "device", "location", "quarantined",
    )
    both = reviews.withColumn("quarantined", F.lit(False)).unionByName(usable)
    # malformed logs never pair, but they tell the time; the plain number is not checked for lateness
    timed = both.withColumn("clock", F.timestamp_micros("landed")).withWatermark("clock", "0 seconds").where(~F.col("quarantined")).drop("clock", "quarantined")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        pairs = timed.groupBy("id_review").transformWithState(Pairing(wait // dt.timedelta(microseconds=1)), PAIR_DDL, "Append", "EventTime")
        run(pairs.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    finally:
        spark.conf.set(STATE_STORE, before)


def read_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PAIR_DDL).parquet(out_dir)
