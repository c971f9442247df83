"""Operators checked against brute force, invariants and reruns."""

from __future__ import annotations

import datetime as dt
import os
import time

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronlens.functions.xml import LOG_FIELDS, xpath_fields
from patronlens.operators.ranking import global_positions, group_positions
from patronlens.operators.reviews import latest_reviews
from patronlens.plans import staging, warehouse
from patronlens.session import fresh_dir
from patronlens.sources.tables import read_table


def test_global_positions_match_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id"))
    ours = global_positions(df, ["k", "id"], name="pos", total="n", partitions=7)
    brute = df.withColumn("rn", F.row_number().over(Window.orderBy("k", "id")))
    joined = ours.join(brute, ["k", "id"])
    assert joined.where(F.col("pos") != F.col("rn")).count() == 0
    assert joined.count() == 5000 and ours.select(F.max("n")).first()[0] == 5000


def test_group_positions_restart_per_group(spark):
    df = spark.createDataFrame([("a", "z"), ("a", "b"), ("b", "c"), ("a", "é"), ("b", "a")], "g string, v string")
    got = {(r.g, r.v): r.rank for r in group_positions(df, ["g"], ["v"], "rank").collect()}
    assert got == {("a", "b"): 1, ("a", "z"): 2, ("a", "é"): 3, ("b", "a"): 1, ("b", "c"): 2}


def test_latest_review_tie_breaks(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, "good", 10, "f1", t1), (2, "old", 10, "f2", t2),              # later landing wins
        (1, "a", 11, "f1", t1), (1, "b", 11, "f2", t1),                   # then greater file
        (1, None, 12, "f1", t1), (1, "x", 12, "f1", t1),                  # then greater text, NULL lowest
        (None, "y", 13, "f1", t1), (5, "y", 13, "f1", t1), (5, "y", 13, "f1", t1),  # then greater cid
    ]
    raw = spark.createDataFrame(rows, "cid bigint, review_str string, id_review bigint, source_file string, landed_at timestamp_ntz")
    got = {r.review_id: (r.user_id, r.review_str, r.versions) for r in latest_reviews(raw).collect()}
    assert got == {10: (2, "old", 2), 11: (1, "b", 2), 12: (1, "x", 2), 13: (5, "y", 3)}


def test_warehouse_invariants(spark, odd_root):
    fact = warehouse.build_movie_analytics_warehouse(spark, odd_root)
    nulls = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in fact.columns]).first()
    assert all(v == 0 for v in nulls)
    con = duckdb.connect()
    with_customer = con.execute(
        f"SELECT count(DISTINCT id_review) FILTER (WHERE cid IS NOT NULL) FROM ("
        f"SELECT id_review, arg_max_null(cid, (landed_at, source_file, coalesce(review_str, ''), review_str IS NOT NULL, "
        f"coalesce(cid, -9223372036854775808), cid IS NOT NULL)) AS cid FROM '{odd_root}/movie_review.parquet' GROUP BY 1)"
    ).fetchall()[0][0]
    assert fact.agg(F.sum("review_count")).first()[0] == with_customer
    spend_once = fact.groupBy("id_customer").agg(F.countDistinct("amount_spent").alias("n"))
    assert spend_once.where(F.col("n") != 1).count() == 0


def test_write_dated_snapshot_keeps_every_row(spark, small_root):
    out = staging.write_dated_snapshot(spark, small_root)
    raw = read_table(spark, small_root, "movie_review")
    assert out.count() == raw.count()
    per_day = out.groupBy("snapshot_date").count().join(
        raw.groupBy(F.to_date("landed_at").alias("snapshot_date")).count().withColumnRenamed("count", "want"), "snapshot_date")
    assert per_day.where(F.col("count") != F.col("want")).count() == 0


def test_merges_day_by_day_equal_one_merge_and_repeat_changes_nothing(spark, odd_root):
    raw = read_table(spark, odd_root, "movie_review")
    whole = staging.upsert_staged_reviews(spark, odd_root)
    table = fresh_dir(spark, "staged_reviews")
    months = sorted(r.m for r in raw.select(F.trunc(F.to_date("landed_at"), "month").alias("m")).distinct().collect())
    for m in months:
        staging.merge_reviews(spark, table, raw.where(F.trunc(F.to_date("landed_at"), "month") == F.lit(m)))
    staging.merge_reviews(spark, table, raw.where(F.trunc(F.to_date("landed_at"), "month") == F.lit(months[0])))
    stepwise = staging.read_staged_reviews(spark, table)
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, whole.collect()))
    assert stepwise.count() == raw.select("id_review").distinct().count()


def test_file_positions_follow_file_order_across_splits(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from patronlens.operators.ranking import file_positions

    n = 20000
    path = str(tmp_path / "lines.parquet")
    pq.write_table(pa.table({"pos": list(range(1, n + 1)), "pad": ["x" * 50] * n}), path, row_group_size=500)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = spark.read.parquet(path)
        assert df.rdd.getNumPartitions() > 1
        numbered = file_positions(df)
        assert numbered.where(F.col("line_no") != F.col("pos")).count() == 0
        assert numbered.count() == n
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_file_positions_over_files_of_different_sizes(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from patronlens.operators.ranking import file_positions

    start = 1
    for name, n in (("a", 10), ("b", 3000), ("c", 500)):
        pq.write_table(pa.table({"pos": list(range(start, start + n))}), tmp_path / f"{name}.parquet")
        start += n
    numbered = file_positions(spark.read.parquet(str(tmp_path)))
    assert numbered.where(F.col("line_no") == F.col("pos")).count() == start - 1


def test_every_fact_key_resolves(spark, odd_root):
    wh = fresh_dir(spark, "warehouse_keys")
    fact = warehouse.build_movie_analytics_warehouse(spark, odd_root, warehouse=wh)
    checks = [("dim_date", "id_insert_date", "id_date"), ("dim_location", "id_location", "id_location"),
              ("dim_os", "id_os", "id_os"), ("dim_browser", "id_browser", "id_browser")]
    for dim_name, fact_key, dim_key in checks:
        dim = spark.read.schema(warehouse.DIM_DDL[dim_name]).parquet(f"{wh}/{dim_name}")
        assert dim.where(F.col(dim_key) == 0).count() == 1
        assert dim.groupBy(dim_key).count().where(F.col("count") > 1).count() == 0
        missing = fact.join(dim.select(F.col(dim_key).alias(fact_key)), fact_key, "left_anti")
        assert missing.count() == 0, dim_name


def test_all_log_fields_cost_one_evaluation(spark):
    # documents made up for the test
    inner = "".join(f"<{e}>" + "v" * 20 + f"</{e}>" for _, e in LOG_FIELDS)
    docs = spark.range(0, 16000, 1, 4).select(F.concat(F.lit(f"<reviewlog><log>{inner}<n>"), "id", F.lit("</n></log></reviewlog>")).alias("log"))
    docs = docs.withColumn("readable", F.length("log") > 10).localCheckpoint()

    def seconds(elements: list[str]) -> float:
        took = []
        for _ in range(3):
            start = time.perf_counter()
            docs.select(*xpath_fields(F.col("log"), elements, F.col("readable"))).write.format("noop").mode("overwrite").save()
            took.append(time.perf_counter() - start)
        return min(took)

    every = [e for _, e in LOG_FIELDS]
    seconds(every)
    assert seconds(every) < 3 * seconds(every[:1])
