"""Physical plans: no Python evaluation, no shuffle where none is needed, pruned scans."""

from __future__ import annotations

from patronlens.operators import logs as log_ops
from patronlens.operators import reviews as review_ops


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_is_one_narrow_stage(spark, small_root):
    raw = spark.read.parquet(f"{small_root}/movie_review.parquet")
    plan = _plan(review_ops.classify_reviews(raw))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<cid:bigint,review_str:string,id_review:bigint>" in plan


def test_log_flattening_is_one_narrow_stage(spark, small_root):
    raw = spark.read.parquet(f"{small_root}/log_reviews.parquet")
    plan = _plan(log_ops.staged_logs(log_ops.parse_logs(raw)))
    assert "Exchange" not in plan and "Python" not in plan
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_on_parsed_fields_stay_above_the_fence(spark, small_root):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{small_root}/log_reviews.parquet")
    plan = _plan(log_ops.parse_logs(raw).where(F.col("log_date").isNotNull()))
    filter_at = plan.index("Filter")
    fence_at = plan.index("CollectMetrics parsed_logs")
    assert filter_at < fence_at
    assert plan[:fence_at].count("XPathStringEvaluator") == 0
