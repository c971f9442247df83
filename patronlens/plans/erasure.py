"""Erasure of customers from the stored tables, as a data-protection request demands.

The raw tables are kept as managed tables in hash buckets of the key by which rows are
erased: the review for reviews and logs, the customer number for purchases.  An erasure
rewrites only buckets that hold a listed row, and Spark removes the files it replaces.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.purchases import customer_number
from patronlens.plans.warehouse import refresh_warehouse_tables
from patronlens.session import fresh_dir
from patronlens.sources import fs
from patronlens.sources.tables import LOG_REVIEWS, MOVIE_REVIEW, USER_PURCHASE

# Hash buckets of a stored table; take more for larger ones.
BUCKETS = 64
BUCKET = "key_bucket"


def _key(table: str) -> Column:
    return customer_number(F.col("customer_id")) if table == USER_PURCHASE else F.col("id_review")


def store_raw_tables(dataset: str, tables: dict[str, DataFrame], buckets: int = BUCKETS) -> None:
    """Keep raw tables in ``dataset`` in the layout that erasure works on."""
    for name, rows in tables.items():
        bucket = F.pmod(F.xxhash64(_key(name)), F.lit(buckets)).cast("int")
        kept = rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
        kept.write.mode("overwrite").partitionBy(BUCKET).saveAsTable(f"{dataset}.{name}")


def raw_table(spark: SparkSession, dataset: str, table: str) -> DataFrame:
    return spark.table(f"{dataset}.{table}").drop(BUCKET)


def erase_rows(spark: SparkSession, dataset: str, table: str, keys: DataFrame) -> tuple[int, int]:
    """Rewrite the buckets of ``table`` that hold one of ``keys`` (column ``key``) without
    those rows; return the table's rows before and after."""
    name = f"{dataset}.{table}"
    rows = spark.table(name)
    before = rows.count()
    hit = rows.withColumn("key", _key(table)).join(keys, "key", "left_semi").groupBy(BUCKET).count().collect()
    if not hit:
        return before, before
    touched = [r[BUCKET] for r in hit]
    # complete in a folder of its own before the table changes; it holds no erased row
    staged = fresh_dir(spark, "erasure")
    part = rows.where(F.col(BUCKET).isin(touched)).withColumn("key", _key(table))
    part.join(keys, "key", "left_anti").select(*rows.columns).write.partitionBy(BUCKET).parquet(staged)
    kept = spark.read.schema(rows.schema).parquet(staged)
    filled = {r[BUCKET] for r in kept.select(BUCKET).distinct().collect()}
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(location)
    emptied = ", ".join(f"PARTITION ({BUCKET} = {b})" for b in touched if b not in filled)
    if emptied:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {emptied}")
    spark.sql(f"REFRESH TABLE {name}")
    fs.remove_own(spark, staged)
    return before, before - sum(r["count"] for r in hit)


def erase_customers(spark: SparkSession, dataset: str, customers: Iterable[int]) -> DataFrame:
    """Erase ``customers`` from the raw tables and the star schema of ``dataset``.

    A review goes with all its versions and logs if any version names a listed customer, and
    a purchase line by its customer number.  The star schema is built again from what remains,
    so that no dimension keeps a value that only erased rows had.  Reviews are rewritten last:
    they tell which logs to erase, so a run that broke off can be repeated.  One row per table:
    ``table_name``, ``rows_before``, ``rows_after``.
    """
    listed = list(customers)
    work = fresh_dir(spark, "erased_keys")
    reviews = raw_table(spark, dataset, MOVIE_REVIEW)
    reviews.where(F.col("cid").isin(listed)).select(F.col("id_review").alias("key")).distinct().write.parquet(work)
    review_ids = spark.read.schema("key BIGINT").parquet(work)
    # Spark does not know that this list is small, and would shuffle every purchase line to join it
    buyers = F.broadcast(spark.createDataFrame([(c,) for c in listed], "key BIGINT"))
    counts = {LOG_REVIEWS: erase_rows(spark, dataset, LOG_REVIEWS, review_ids), USER_PURCHASE: erase_rows(spark, dataset, USER_PURCHASE, buyers)}
    fact = f"{dataset}.fact_movie_analytics"
    fact_before = spark.table(fact).count()
    remaining = reviews.join(review_ids, reviews["id_review"] == review_ids["key"], "left_anti")
    refresh_warehouse_tables(spark, dataset, remaining, raw_table(spark, dataset, LOG_REVIEWS), raw_table(spark, dataset, USER_PURCHASE))
    counts["fact_movie_analytics"] = (fact_before, spark.table(fact).count())
    counts[MOVIE_REVIEW] = erase_rows(spark, dataset, MOVIE_REVIEW, review_ids)
    fs.remove_own(spark, work)
    return spark.createDataFrame([(n, *c) for n, c in sorted(counts.items())], "table_name STRING, rows_before BIGINT, rows_after BIGINT")
