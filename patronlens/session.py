"""Session-level helpers: the shared work folder and intermediate results."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Intermediate tables and job outputs that the caller did not place go below it, so
    that a lost executor never takes data with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the cluster "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return str(root).rstrip("/")


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the session's configured shared folder.

    Only the folder the session names is applied; none is made up here.
    """
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_root(spark))
    except RuntimeError:
        raise
    except Exception:  # Spark Connect sessions manage checkpoints on the server
        return


def fence(df: DataFrame, label: str) -> DataFrame:
    """Keep later filters from being moved below this point.

    Catalyst moves a filter below the projection that computes its columns by copying
    their expressions into the filter; for costly expressions (XML parsing) that means
    computing them again, several times.  An observed row count is never crossed by a
    filter, because that would change what it counts, so the filter reads the computed
    columns instead.  Column pruning still passes through.
    """
    return df.observe(f"{label}_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"))


def observed(obs: Observation, name: str) -> int:
    """An observed count; 0 if the planner found the input empty and dropped the observation."""
    try:
        return int(obs.get[name])
    except Py4JJavaError as error:
        if "AssertionError" not in str(error.java_exception):
            raise
        return 0


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder, cutting its lineage."""
    use_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/patronlens/{label}-{uuid.uuid4().hex[:12]}"
