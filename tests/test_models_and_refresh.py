"""Open-ended jobs: model outputs are well formed; the fact refresh agrees with a rebuild."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from patronlens.operators import purchases as purchase_ops
from patronlens.plans import learning, warehouse
from patronlens.plans.purchases import customer_spend
from patronlens.session import checkpointed, fresh_dir
from patronlens.sources.tables import read_table


def test_segments_cover_every_customer_once(spark, small_root):
    seg = learning.customer_segments(spark, small_root)
    customers = customer_spend(spark, small_root).select("id_customer")
    assert seg.count() == seg.select("id_customer").distinct().count()
    assert customers.join(seg, "id_customer", "left_anti").count() == 0
    assert set(r.segment for r in seg.select("segment").distinct().collect()) <= set(range(learning.SEGMENTS))


def test_recommendations_are_ranked_per_customer(spark, small_root):
    recs = learning.product_recommendations(spark, small_root)
    per = recs.groupBy("id_customer").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"), F.countDistinct("stock_code").alias("codes"))
    assert per.where((F.col("n") > learning.RECOMMENDATIONS) | (F.col("top") != F.col("n")) | (F.col("codes") != F.col("n"))).count() == 0


def test_refresh_equals_rebuild_when_a_review_moves(spark, odd_root):
    reviews = read_table(spark, odd_root, "movie_review")
    logs = read_table(spark, odd_root, "log_reviews")
    purchases = read_table(spark, odd_root, "user_purchase")
    last = reviews.agg(F.max(F.to_date("landed_at"))).first()[0]
    newest = reviews.agg(F.max("landed_at")).first()[0]
    # one earlier review comes again on the last day under another customer's number
    moved = reviews.where((F.to_date("landed_at") < last) & F.col("cid").isNotNull()).orderBy("id_review").limit(1)
    other = reviews.where(F.col("cid").isNotNull()).agg(F.max("cid")).first()[0]
    moved = moved.withColumn("cid", F.lit(other)).withColumn("landed_at", F.lit(newest)).withColumn("source_file", F.lit("zz"))
    reviews = checkpointed(reviews.unionByName(moved))
    before = fresh_dir(spark, "fact_before")
    warehouse.build_warehouse(reviews.where(F.to_date("landed_at") < last), logs.where(F.to_date("landed_at") < last), purchases, before)
    after = fresh_dir(spark, "fact_after")
    warehouse.refresh_fact(spark, before, reviews, logs.where(F.to_date("landed_at") <= last), purchases, last, after)
    rebuilt = fresh_dir(spark, "fact_rebuilt")
    warehouse.build_warehouse(reviews, logs.where(F.to_date("landed_at") <= last), purchases, rebuilt)

    def rows(root):
        # keys differ between the two, so the whole fact is compared by attribute values
        fact = warehouse.read_fact(spark, root)
        for name in ("location", "os", "browser"):
            fact = fact.join(spark.read.parquet(f"{root}/dim_{name}"), f"id_{name}").drop(f"id_{name}")
        return sorted(map(str, fact.select(sorted(fact.columns)).collect()))

    assert rows(after) == rows(rebuilt)


def test_product_pairs_of_large_equal_baskets(spark):
    codes = spark.range(200).select(F.format_string("P%03d", "id").alias("stock_code"))
    lines = spark.range(20).select(F.concat(F.lit("5"), F.col("id")).alias("invoice_no")).crossJoin(codes)
    pairs = purchase_ops.frequent_product_pairs(lines.withColumn("quantity", F.lit(1)), 20)
    assert pairs.count() == 200 * 199 // 2
    assert pairs.where("invoices <> 20 OR support_a <> 20 OR support_b <> 20 OR confidence <> 1 OR code_a >= code_b").count() == 0


def test_repeat_purchases_rank_buyers_and_use_the_past_only(spark, large_root):
    invoices = checkpointed(learning.invoice_totals(spark, large_root))
    rows = learning.repeat_purchases(invoices).collect()
    buyers, others = [[r for r in rows if r.bought is b] for b in (True, False)]
    assert len(buyers) + len(others) == len(rows) and len(buyers) >= 100

    def ranked(score) -> float:
        order = np.sort([score(r) for r in others])
        mine = [score(r) for r in buyers]
        return float(np.mean([(np.searchsorted(order, x) + np.searchsorted(order, x, "right")) / 2 / len(order) for x in mine]))

    assert ranked(lambda r: r.probability) >= ranked(lambda r: r.invoices) - 0.03
    share = len(buyers) / len(rows)
    assert abs(np.mean([r.probability for r in rows]) - share) <= share / 4
    past = invoices.where(F.col("invoice_date") < F.lit(learning.REPEAT_AS_OF))
    cut = {r.id_customer: r for r in learning.repeat_purchases(past).collect()}
    assert all(abs(cut[r.id_customer].probability - r.probability) < 1e-9 and not cut[r.id_customer].bought for r in rows)
    nothing = learning.repeat_purchases(invoices.where("invoice_date >= '2024-10-31'")).collect()
    assert {r.probability for r in nothing} == {0.5}
