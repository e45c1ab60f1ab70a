"""Session settings and the shared working folder.

The library never creates a session inside a job: callers own it. This module
offers the settings the jobs are tuned for and resolves where jobs that write
tables put them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings the jobs are written for. Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join
# partitions (a single shopper or product can hold a large share of sales).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (per-shopper totals grow with the shopper base) lives in
    # RocksDB on local disk rather than the JVM heap, checkpointed as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Extra settings for very large inputs (tens of terabytes on hundreds of
# executors): start shuffles wide so no partition outgrows executor memory and
# let adaptive execution coalesce them to ~advisory size; read bigger file
# splits so the scan does not schedule millions of tiny tasks.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "comptoir",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Pass ``conf=LARGE_INPUT_CONF`` (or your own sizes) for very large inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Where neither is set, a local session uses a folder under the SQL
    warehouse; on a cluster that could lie on one machine only, so it is an
    error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            # set at runtime only: make DataFrame.checkpoint() use it too
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{warehouse}/_comptoir_checkpoints"
    context.setCheckpointDir(fallback)
    return fallback


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/comptoir/{job_name}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(frame: DataFrame, job_name: str) -> DataFrame:
    """Write ``frame`` once under the shared folder and return the written table.

    Cuts the lineage: later steps read the table, also after an executor is
    lost, instead of computing ``frame`` again.
    """
    path = new_run_dir(frame.sparkSession, job_name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one as long as nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
