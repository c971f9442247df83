"""Relational helpers and catalog functions on small frames."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from patronlens.operators import relational as rel
from patronlens.session import fresh_dir
from patronlens.sources import catalog


def test_text_pipeline_accepts_ml_stages(spark):
    df = spark.createDataFrame([("The good film",)], "review_str string")
    out = rel.text_pipeline(df, [Tokenizer(inputCol="review_str", outputCol="tokens"),
                                 StopWordsRemover(inputCol="tokens", outputCol="words"),
                                 lambda d: d.withColumn("n", F.size("words"))])
    assert out.first().words == ["good", "film"] and out.first().n == 2


def test_warehouse_spec_and_partitions(spark):
    root = fresh_dir(spark, "catalog")
    spec = {"analytics_test": {"dim_os": [{"name": "id_os", "type": "INTEGER", "mode": "REQUIRED"},
                                          {"name": "os", "type": "STRING"}]}}
    assert catalog.create_warehouse(spark, spec, root) == ["analytics_test.dim_os"]
    fields = spark.table("analytics_test.dim_os").schema.fields
    assert [(f.name, f.dataType.simpleString()) for f in fields] == [("id_os", "bigint"), ("os", "string")]
    catalog.refresh_table(spark.createDataFrame([(1, "Linux")], "id_os bigint, os string"), "analytics_test.dim_os")
    assert spark.table("analytics_test.dim_os").count() == 1
    catalog.clear_table(spark, "analytics_test.dim_os")
    assert spark.table("analytics_test.dim_os").count() == 0
    events = spark.createDataFrame([(dt.date(2024, 1, 5), 1), (dt.date(2024, 2, 7), 2), (None, 3)], "d date, v int")
    path = f"{root}/events"
    catalog.write_partitioned(events, path, "d")
    got = catalog.scan_partitions(spark, path, "d date, v int, d_month date", "d_month", dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    assert [r.v for r in got.collect()] == [2]
