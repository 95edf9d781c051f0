"""Spark session settings and the shared scratch location of a job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar years, adaptive execution for
# run-time broadcast decisions, partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "participa", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the defaults above; `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, shared by all executors.

    It comes from `spark.checkpoint.dir` or an earlier `setCheckpointDir`.
    Only a local session without one gets a fresh temporary folder; a
    cluster session without one is an error, because a machine-local folder
    is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="participa-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint directory, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Folders written on the way to each result that is being made.
_ON_THE_WAY: list[list[str]] = []


def written(df: DataFrame, name: str = "state") -> DataFrame:
    """`df` as written to a fresh folder under the checkpoint directory.

    For the state of loops: like a checkpoint it cuts the lineage, and the next plan also knows its true
    size. A checkpointed frame keeps the estimate of its plan, which multiplies with every join; after a dozen
    rounds that number alone keeps the planner busy for minutes.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if _ON_THE_WAY:
        _ON_THE_WAY[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_result(make: Callable[[], DataFrame], name: str = "result") -> DataFrame:
    """Write the frame that `make` returns and remove the tables that `make` had `written` on the way."""
    _ON_THE_WAY.append([])
    try:
        df = make()
        path = scratch_path(df.sparkSession, name)
        df.write.parquet(path)
    finally:
        made = _ON_THE_WAY.pop()
    for folder in made:
        hadoop_path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    if _ON_THE_WAY:
        _ON_THE_WAY[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
