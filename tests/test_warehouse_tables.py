"""Declared warehouse tables: required columns, repeated runs, and erasure of customers."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from patronlens.plans import erasure, warehouse
from patronlens.session import fresh_dir
from patronlens.sources import catalog
from patronlens.sources.tables import read_table

RAW = ("movie_review", "log_reviews", "user_purchase")


@pytest.fixture
def dataset(spark):
    return f"analytics_{uuid.uuid4().hex[:8]}"


def rows(df) -> list:
    return sorted(map(str, df.collect()))


def test_required_column_refuses_null_and_keeps_old_rows(spark, dataset):
    fields = [{"name": "id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "os", "type": "STRING"}]
    (name,) = catalog.create_warehouse(spark, {dataset: {"dim_os": fields}}, fresh_dir(spark, "declared"))
    assert catalog.required_columns(spark, name) == ["id"]
    assert catalog.refresh_table(spark.createDataFrame([(1, "a"), (2, None)], "x long, y string"), name) == 2
    with pytest.raises(Exception, match="NULL in required column"):
        catalog.refresh_table(spark.createDataFrame([(3, "b"), (None, "c")], "x long, y string"), name)
    assert rows(spark.table(name)) == ["Row(id=1, os='a')", "Row(id=2, os=None)"]
    report = {r.column_name: tuple(r) for r in catalog.describe_tables(spark, [name]).collect()}
    assert report["os"] == ("dim_os", "os", 2, "string", False, 2, 1, 1)
    assert report["id"] == ("dim_os", "id", 1, "bigint", True, 2, 0, 2)


def test_warehouse_tables_equal_the_build_and_do_not_double(spark, odd_root, dataset):
    first = rows(warehouse.create_warehouse_tables(spark, odd_root, dataset))
    assert rows(warehouse.create_warehouse_tables(spark, odd_root, dataset)) == first
    assert len(first) == 8 + 6 + 4 * 2
    assert rows(spark.table(f"{dataset}.fact_movie_analytics")) == rows(warehouse.build_movie_analytics_warehouse(spark, odd_root))
    assert rows(spark.table(f"{dataset}.dim_date")) == rows(warehouse.build_dim_date(spark, odd_root))


def test_erased_customers_are_in_no_file(spark, odd_root, dataset):
    raw = {t: read_table(spark, odd_root, t) for t in RAW}
    warehouse.create_warehouse_tables(spark, odd_root, dataset)
    erasure.store_raw_tables(dataset, raw, buckets=8)
    gone = raw["movie_review"].where("cid = 12000").select("id_review").distinct()
    left = {
        "movie_review": raw["movie_review"].join(gone, "id_review", "left_anti"),
        "log_reviews": raw["log_reviews"].join(gone, "id_review", "left_anti"),
        "user_purchase": raw["user_purchase"].where(~F.coalesce(F.trim("customer_id").rlike(r"^12000(\.0)?$"), F.lit(False))),
    }
    report = {r.table_name: r for r in erasure.erase_customers(spark, dataset, [12000, 5]).collect()}
    for name, want in left.items():
        assert (report[name].rows_before, report[name].rows_after) == (raw[name].count(), want.count())
        kept = erasure.raw_table(spark, dataset, name)
        assert rows(kept.select(want.columns)) == rows(want)
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {dataset}.{name}").where("col_name = 'Location'").first().data_type
        assert spark.read.parquet(location).count() == want.count()
    assert report["movie_review"].rows_after < report["movie_review"].rows_before
    built = fresh_dir(spark, "rebuilt")
    warehouse.build_warehouse(*(left[t] for t in RAW), built)
    assert rows(spark.table(f"{dataset}.fact_movie_analytics")) == rows(warehouse.read_fact(spark, built))
    again = erasure.erase_customers(spark, dataset, [12000, 5]).collect()
    assert all(r.rows_before == r.rows_after for r in again)


def test_a_bucket_that_loses_all_rows_is_emptied(spark, odd_root, dataset):
    spark.sql(f"CREATE DATABASE {dataset} LOCATION '{fresh_dir(spark, dataset)}'")
    only = read_table(spark, odd_root, "movie_review").where("cid = 12000")
    erasure.store_raw_tables(dataset, {"movie_review": only}, buckets=4)
    keys = only.select(F.col("id_review").alias("key")).distinct()
    assert erasure.erase_rows(spark, dataset, "movie_review", keys) == (only.count(), 0)
    assert spark.table(f"{dataset}.movie_review").count() == 0


def test_warehouse_of_no_reviews_is_empty(spark, odd_root):
    raw = [read_table(spark, odd_root, t) for t in RAW]
    report = warehouse.build_warehouse(raw[0].where("id_review < -9"), *raw[1:], fresh_dir(spark, "nothing"))
    assert (report.fact_rows, report.reviews_without_customer) == (0, 0)
