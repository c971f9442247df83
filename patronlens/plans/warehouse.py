"""Warehouse jobs: the five dimensions and the movie analytics fact."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronlens.functions.purchases import customer_number
from patronlens.operators import logs as log_ops
from patronlens.operators import purchases as purchase_ops
from patronlens.operators import reviews as review_ops
from patronlens.operators import warehouse as ops
from patronlens.operators.sentiment import DIMENSION_FIELDS
from patronlens.session import checkpointed, fresh_dir, observed
from patronlens.sources import catalog, fs
from patronlens.sources.tables import LOG_REVIEWS, MOVIE_REVIEW, PRIOR_DIMS, USER_PURCHASE, read_table

DIM_DDL = {
    "dim_date": "id_date BIGINT, log_date DATE, day STRING, month STRING, year STRING, season STRING",
    "dim_device": "id_device BIGINT, device STRING",
    "dim_location": "id_location BIGINT, location STRING",
    "dim_os": "id_os BIGINT, os STRING",
    "dim_browser": "id_browser BIGINT, browser STRING",
}
FACT_DDL = (
    "id_customer BIGINT, id_insert_date BIGINT, id_location BIGINT, id_os BIGINT, id_browser BIGINT, "
    "amount_spent DECIMAL(38,9), review_score BIGINT, review_count BIGINT"
)

DATASET = "movie_analytics"


def parsed_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every log row that is not quarantined, with its fields including the browser."""
    return log_ops.parse_logs(read_table(spark, root, LOG_REVIEWS), browser=True).where(~F.col("quarantined"))


def _value_dim(spark: SparkSession, root: str, name: str) -> DataFrame:
    _, key, attr = next(d for d in ops.VALUE_DIMENSIONS if d[0] == name)
    return ops.build_value_dimension(parsed_logs(spark, root), key, attr)


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """One row per log date with its calendar parts and season, plus the unknown member."""
    return ops.build_dim_date(parsed_logs(spark, root))


def build_dim_device(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys of the devices in the logs, plus the unknown member."""
    return _value_dim(spark, root, "dim_device")


def build_dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys of the locations in the logs, plus the unknown member."""
    return _value_dim(spark, root, "dim_location")


def build_dim_os(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys of the operating systems in the logs, plus the unknown member."""
    return _value_dim(spark, root, "dim_os")


def build_dim_browser(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys of the browsers in the logs, plus the unknown member."""
    return _value_dim(spark, root, "dim_browser")


@dataclass
class WarehouseReport:
    root: str
    fact_rows: int
    reviews_without_customer: int


def _require_non_null(fact: DataFrame) -> DataFrame:
    """Fail the write on a NULL in any required fact column."""
    guarded = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required fact column {c}"))).otherwise(F.col(c)).alias(c)
        for c in ops.FACT_COLUMNS
    ]
    return fact.select(*guarded)


def write_dimensions(parsed: DataFrame, warehouse: str, sizes: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Build and write the five dimensions; return them read back from storage.

    With ``sizes`` given, each dimension's row count, observed during its write, is
    stored in it.
    """
    spark = parsed.sparkSession
    built = {"dim_date": ops.build_dim_date(parsed), **ops.build_value_dimensions(parsed)}

    def write(name: str) -> int:
        obs = Observation(f"rows_{name}")
        built[name].observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{warehouse}/{name}")
        return int(obs.get["rows"])

    # the five small writes are independent jobs and run side by side
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        counts = dict(zip(built, pool.map(write, list(built))))
    if sizes is not None:
        sizes.update(counts)
    return {name: spark.read.schema(DIM_DDL[name]).parquet(f"{warehouse}/{name}") for name in built}


def build_warehouse(
    reviews: DataFrame, logs: DataFrame, purchases: DataFrame, warehouse: str
) -> WarehouseReport:
    """Write the dimensions and the fact below ``warehouse`` from raw inputs."""
    # the logs are parsed once, materialized, and feed both the dimensions and the current logs
    parsed = checkpointed(log_ops.parse_logs(logs, browser=True).drop("log_date_text"))
    dims = write_dimensions(parsed.where(~F.col("quarantined")), warehouse)
    obs = Observation("fact_inputs")
    current = review_ops.latest_reviews(reviews).observe(
        obs, F.count_if(F.col("user_id").isNull()).alias("without_customer"), F.count(F.lit(1)).alias("reviews")
    )
    spend = purchase_ops.customer_spend(purchase_ops.type_purchases(purchases))
    fact = ops.build_fact(current, log_ops.latest_parsed(parsed), spend, dims)
    fact_obs = Observation("fact_rows")
    _require_non_null(fact).observe(fact_obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
        f"{warehouse}/fact_movie_analytics"
    )
    return WarehouseReport(warehouse, observed(fact_obs, "rows"), observed(obs, "without_customer"))


def read_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.schema(FACT_DDL).parquet(f"{warehouse}/fact_movie_analytics")


def build_movie_analytics_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the star schema and return the fact table as written."""
    warehouse = warehouse or fresh_dir(spark, "movie_analytics")
    build_warehouse(
        read_table(spark, root, MOVIE_REVIEW),
        read_table(spark, root, LOG_REVIEWS),
        read_table(spark, root, USER_PURCHASE),
        warehouse,
    )
    return read_fact(spark, warehouse)


def declared_tables() -> dict[str, list[dict]]:
    """The star schema as field specs: every fact column is required, no dimension column is."""
    tables = {"fact_movie_analytics": FACT_DDL, **DIM_DDL}
    mode = lambda name: "REQUIRED" if name.startswith("fact") else "NULLABLE"
    return {
        name: [{"name": f.name, "type": f.dataType.simpleString(), "mode": mode(name)} for f in StructType.fromDDL(ddl)]
        for name, ddl in tables.items()
    }


def refresh_warehouse_tables(spark: SparkSession, dataset: str, reviews: DataFrame, logs: DataFrame, purchases: DataFrame) -> list[str]:
    """Fill the six declared tables of ``dataset`` from raw inputs; return their names.

    All of them are built before the first one changes.
    """
    built = fresh_dir(spark, "warehouse_build")
    build_warehouse(reviews, logs, purchases, built)
    names = [f"{dataset}.{name}" for name in declared_tables()]
    for name in names:
        catalog.refresh_table(spark.read.schema(spark.table(name).schema).parquet(f"{built}/{name.split('.')[-1]}"), name)
    fs.remove_own(spark, built)
    return names


def create_warehouse_tables(spark: SparkSession, root: str, dataset: str = DATASET, location: str | None = None) -> DataFrame:
    """Create the declared warehouse tables where they are absent, fill them, and report
    every column's type, mode and content."""
    catalog.create_warehouse(spark, {dataset: declared_tables()}, location or fresh_dir(spark, "datasets"))
    inputs = (read_table(spark, root, t) for t in (MOVIE_REVIEW, LOG_REVIEWS, USER_PURCHASE))
    # the report is kept, as a later run replaces the files it would read
    return checkpointed(catalog.describe_tables(spark, refresh_warehouse_tables(spark, dataset, *inputs)))


def assign_dimension_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extend the prior dimension members with new log values and write them back."""
    out = out or fresh_dir(spark, "dimension_members")
    parsed = parsed_logs(spark, root)
    pairs = ", ".join(f"'{d}', {c}" for d, c in DIMENSION_FIELDS.items())
    values = parsed.selectExpr(f"stack({len(DIMENSION_FIELDS)}, {pairs}) AS (dim_name, value)")
    extended = ops.assign_dimension_keys(read_table(spark, root, PRIOR_DIMS), values)
    extended.write.mode("overwrite").partitionBy("dim_name").parquet(out)
    return spark.read.schema(
        "member_key BIGINT, member_value STRING, is_new BOOLEAN, in_logs BOOLEAN, dim_name STRING"
    ).parquet(out).select("dim_name", "member_key", "member_value", "is_new", "in_logs")


def _landed_on(df: DataFrame, run_date) -> DataFrame:
    return df.where(F.to_date("landed_at") == F.lit(run_date))


def extend_dimension(existing: DataFrame, values: DataFrame, key: str, attr: str) -> DataFrame:
    """Existing members with unchanged keys plus new values numbered after the highest key."""
    members = existing.where(F.col(key) != 0).select(
        F.lit(attr).alias("dim_name"), F.col(key).alias("member_key"), F.col(attr).alias("member_value")
    )
    extended = ops.assign_dimension_keys(members, values.select(F.lit(attr).alias("dim_name"), F.col(attr).alias("value")))
    keyed = extended.select(F.col("member_key").alias(key), F.col("member_value").alias(attr))
    unknown = existing.sparkSession.createDataFrame([(0, None)], f"{key} BIGINT, {attr} STRING")
    return unknown.unionByName(keyed)


def refresh_fact(
    spark: SparkSession,
    warehouse: str,
    reviews: DataFrame,
    logs: DataFrame,
    purchases: DataFrame,
    run_date,
    target: str,
) -> DataFrame:
    """Fold one run date's newly landed reviews and logs into an existing fact.

    Touched customers are the owners of any version of a review that came, or whose log
    came, that day: a review that moves to another customer changes both.  They are
    recomputed from their own reviews, logs and purchases; every other fact row is
    carried over.  Dimensions keep their keys and gain keys for the day's new values.
    The refreshed dimensions and fact are written below ``target``.
    """
    day_logs = _landed_on(logs, run_date)
    day_ids = _landed_on(reviews, run_date).select("id_review").unionByName(day_logs.select("id_review")).distinct()
    owners = reviews.join(day_ids, "id_review", "left_semi").where(F.col("cid").isNotNull())
    touched = checkpointed(owners.select(F.col("cid").alias("id_customer")).distinct())
    parsed = checkpointed(log_ops.parse_logs(day_logs, browser=True).where(~F.col("quarantined")).drop("log", "log_date_text"))
    dims = {}
    for name, key, attr in ops.VALUE_DIMENSIONS:
        old = spark.read.schema(DIM_DDL[name]).parquet(f"{warehouse}/{name}")
        extend_dimension(old, parsed.select(attr), key, attr).write.mode("overwrite").parquet(f"{target}/{name}")
        dims[name] = spark.read.schema(DIM_DDL[name]).parquet(f"{target}/{name}")
    old_dates = spark.read.schema(DIM_DDL["dim_date"]).parquet(f"{warehouse}/dim_date")
    new_dates = ops.build_dim_date(parsed).join(old_dates.select("id_date"), "id_date", "left_anti")
    old_dates.unionByName(new_dates).write.mode("overwrite").parquet(f"{target}/dim_date")
    # every version of each review that a touched customer ever owned, so that the newest one decides
    theirs = reviews.join(touched, reviews["cid"] == touched["id_customer"], "left_semi").select("id_review").distinct()
    versions = reviews.join(theirs, "id_review", "left_semi")
    current = review_ops.latest_reviews(versions)
    mine = current.join(touched, current["user_id"] == touched["id_customer"], "left_semi")
    number = customer_number(purchases["customer_id"])
    bought = purchases.join(touched, number == touched["id_customer"], "left_semi")
    spend = purchase_ops.customer_spend(purchase_ops.type_purchases(bought))
    fresh = ops.build_fact(mine, log_ops.latest_logs(logs.join(theirs, "id_review", "left_semi")), spend, dims)
    kept = read_fact(spark, warehouse).join(touched, "id_customer", "left_anti")
    _require_non_null(kept.unionByName(fresh)).write.mode("overwrite").parquet(f"{target}/fact_movie_analytics")
    return read_fact(spark, target)
