"""Running totals kept up to date as sales rows stream in.

Sales rows land as Parquet files (``purchases`` schema) and are read in
arrival order. A stateful streaming aggregation keeps the totals in Spark's
state store; no watermark is set, so rows arriving late -- even months after
their sale -- still update their group and none is dropped.

Each micro-batch emits only the groups it changed (update mode). They are
appended to a change log, one folder per batch id; writing a batch again
after a failure overwrites the same folder, so the log holds each batch
exactly once. The current table is the newest change per key; a periodic
:func:`compact_changes` folds the log into a snapshot so that reading the
totals of a long-running stream does not scan its whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from comptoir.operators.dedup import latest_per_key
from comptoir.streaming.feed_ingest import landing_stream
from comptoir.tables import PURCHASES_SCHEMA

_BATCH = "batch"


class ChangeLogWriter:
    """``foreachBatch`` sink writing each micro-batch's changed rows once."""

    def __init__(self, changes_dir: str):
        self.changes_dir = changes_dir.rstrip("/")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        # the batch id is carried by the folder name (read back as a column)
        changed.write.mode("overwrite").parquet(f"{self.changes_dir}/{_BATCH}={batch_id}")


def sales_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return landing_stream(spark, PURCHASES_SCHEMA, landing_dir, files_per_batch)


def _start(totals: DataFrame, changes_dir: str, checkpoint_dir: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(ChangeLogWriter(changes_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def daily_totals(sales: DataFrame) -> DataFrame:
    """Sale count and summed amount per sale date (streaming or batch)."""
    return (sales.where(F.col("sale_date").isNotNull()).groupBy("sale_date")
            .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("amount").alias("day_amount")))


def shopper_totals(sales: DataFrame) -> DataFrame:
    """Sale count, summed amount and latest sale date per shopper."""
    return (sales.where(F.col("shopper_id").isNotNull()).groupBy("shopper_id")
            .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("amount").alias("total_amount"),
                 F.max("sale_date").alias("last_sale_date")))


def start_daily_revenue(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    return _start(daily_totals(sales_stream(spark, landing_dir, files_per_batch)),
                  changes_dir, checkpoint_dir, available_now, processing_time)


def start_shopper_spend(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    return _start(shopper_totals(sales_stream(spark, landing_dir, files_per_batch)),
                  changes_dir, checkpoint_dir, available_now, processing_time)


def _latest_snapshot(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame | None, int]:
    try:
        snapshots = spark.read.parquet(snapshot_dir)
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max(_BATCH)).first()[0]
    return snapshots.where(F.col(_BATCH) == F.lit(upto)), upto


def current_totals(spark: SparkSession, changes_dir: str, key: str,
                   snapshot_dir: str | None = None) -> DataFrame:
    """The up-to-date totals: for each key, its row from the latest batch.

    With ``snapshot_dir`` (see :func:`compact_changes`) only the newest
    snapshot and the changes of later batches are read.
    """
    changes = spark.read.parquet(changes_dir)
    columns: list[str | Column] = [c for c in changes.columns if c != _BATCH]
    if snapshot_dir:
        snapshot, upto = _latest_snapshot(spark, snapshot_dir)
        if snapshot is not None:
            changes = changes.where(F.col(_BATCH) > F.lit(upto)).unionByName(snapshot)
    return latest_per_key(changes, key, (_BATCH,)).select(*columns)


def compact_changes(spark: SparkSession, changes_dir: str, snapshot_dir: str, key: str) -> int:
    """Fold the finished batches of the change log into a snapshot of the totals.

    A stream starts a batch only after the one before is complete, so every
    batch but the newest is finished; the newest may still be half written and
    stays in the log. Writes ``<snapshot_dir>/batch=<n>`` (n = newest batch
    folded) and returns n; with nothing new to fold it returns the last
    snapshot's n, or -1. Readers passing ``snapshot_dir`` to :func:`current_totals` then skip
    every change at or before n, so reading stays proportional to the number
    of keys plus recent changes, not to the stream's whole history. Writing
    the same snapshot again (a retried run) overwrites it with equal rows.
    """
    changes = spark.read.parquet(changes_dir)
    newest = changes.agg(F.max(_BATCH)).first()[0]
    upto = changes.where(F.col(_BATCH) < F.lit(newest)).agg(F.max(_BATCH)).first()[0]
    snapshot, before = _latest_snapshot(spark, snapshot_dir)
    if upto is None or upto <= before:
        return before
    changes = changes.where(F.col(_BATCH) <= F.lit(upto))
    if snapshot is not None:
        changes = changes.where(F.col(_BATCH) > F.lit(before)).unionByName(snapshot)
    folded = latest_per_key(changes, key, (_BATCH,)).drop(_BATCH)
    folded.write.mode("overwrite").parquet(f"{snapshot_dir}/{_BATCH}={upto}")
    return upto
