"""The history of every sale: which status and amount held from when to when.

Two tables that only grow lie in one folder. ``versions`` has every distinct
load of a sale, ``intervals`` the history of each sale as of the round that
last touched it. A row that arrives late falls between known versions, so its
sale's history is computed anew from all of them and stored under the new
round; the other sales are left alone. ``progress`` names the finished rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.operators.joins import IDS_BROADCAST_MAX_ROWS, bounded_broadcast
from comptoir.session import new_run_dir, read_if_written, stored
from comptoir.tables import read_table

_VERSIONS = "sale_id string, loaded_at timestamp, held struct<status:string,amount:bigint>, round int"
_INTERVALS = ("sale_id string, status string, amount bigint, valid_from timestamp, valid_to timestamp, "
              "newest_rank int, round int")


def version_intervals(versions: DataFrame) -> DataFrame:
    """Intervals of equal status and amount from ``sale_id``, ``loaded_at`` and ``held`` (status, amount).

    Consecutive versions that hold the same are one interval; null equals null.
    """
    by_load = Window.partitionBy("sale_id").orderBy("loaded_at")
    all_intervals = by_load.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.lag("held").over(by_load)
    opens = before.isNull() | ~F.col("held").eqNullSafe(before)
    # counted from the oldest, so that all of it needs one sort
    newest_rank = F.count(F.lit(1)).over(all_intervals) - F.row_number().over(by_load) + 1
    return (versions.withColumn("_opens", opens).where("_opens")
            .select("sale_id", "held.status", "held.amount", F.col("loaded_at").alias("valid_from"),
                    F.lead("loaded_at").over(by_load).alias("valid_to"),
                    newest_rank.cast("int").alias("newest_rank")))


def _of_sales(versions: DataFrame, ids: DataFrame) -> DataFrame:
    """The versions of the given sales, or all of them if there are too many ids to send to every executor."""
    if ids.count() > IDS_BROADCAST_MAX_ROWS:
        return versions
    return versions.join(bounded_broadcast(ids.distinct(), IDS_BROADCAST_MAX_ROWS), "sale_id", "left_semi")


def apply_versions(spark: SparkSession, history_dir: str, arrived: DataFrame) -> bool:
    """Take sales rows into the history at ``history_dir``; returns whether anything changed.

    Rows may come in any order and any number of times. Of rows that share sale
    and load time the one with the greatest status, then amount, counts.
    """
    paths = {name: f"{history_dir}/{name}" for name in ("versions", "intervals", "progress")}
    versions = read_if_written(spark, paths["versions"], _VERSIONS)
    finished = read_if_written(spark, paths["progress"], "round int").agg(F.max("round")).first()[0] or 0
    # a round that failed half way left rows behind; the folders of finished ones aren't read
    written = [read_if_written(spark, paths[name], schema).where(F.col("round") > finished).agg(F.max("round")).first()[0] or 0
               for name, schema in (("versions", _VERSIONS), ("intervals", _INTERVALS))]
    number = max(finished, *written) + 1

    arrived = arrived.groupBy("sale_id", "loaded_at").agg(F.max(F.struct("status", "amount")).alias("held"))
    if number > 1:
        arrived = stored(arrived, "arrived_versions")
        known = (_of_sales(versions, arrived.select("sale_id")).groupBy("sale_id", "loaded_at").agg(F.max("held").alias("known")))
        arrived = (arrived.join(known, ["sale_id", "loaded_at"], "left")
                   .where(F.col("known").isNull() | (F.col("held") > F.col("known"))))
    (arrived.select("sale_id", "loaded_at", "held", F.lit(number).alias("round"))
     .write.mode("append").partitionBy("round").parquet(paths["versions"]))

    versions = read_if_written(spark, paths["versions"], _VERSIONS)
    new = versions.where(F.col("round") > finished)
    if new.isEmpty():
        return False
    if finished:
        versions = _of_sales(versions, new.select("sale_id"))
    # one shuffle and one sort serve the choice of the touched sales and their intervals
    all_versions = Window.partitionBy("sale_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of_touched = (versions.repartition("sale_id").withColumn("_newest", F.max("round").over(all_versions))
                  .where(F.col("_newest") > finished)
                  .groupBy("sale_id", "loaded_at").agg(F.max("held").alias("held")))
    (version_intervals(of_touched).withColumn("round", F.lit(number))
     .write.mode("append").partitionBy("round").parquet(paths["intervals"]))
    spark.range(1).select(F.lit(number).alias("round")).coalesce(1).write.mode("append").parquet(paths["progress"])
    return True


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The history as it stands: one row per sale and interval, the newest with rank 1."""
    newest = F.max("round").over(Window.partitionBy("sale_id"))
    return (read_if_written(spark, f"{history_dir}/intervals", _INTERVALS).withColumn("_newest", newest)
            .where("round = _newest").drop("round", "_newest"))


def sale_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a history with all stored sales rows and read it back."""
    history_dir = new_run_dir(spark, "sale_version_history")
    apply_versions(spark, history_dir, read_table(spark, data_dir, "purchases"))
    return read_history(spark, history_dir)


SALE_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (sale_id, loaded_at) sale_id, loaded_at, status, amount FROM purchases
           ORDER BY sale_id, loaded_at, status DESC NULLS LAST, amount DESC NULLS LAST),
o AS (SELECT *, lag(loaded_at) OVER w AS before, lag(status) OVER w AS old_status, lag(amount) OVER w AS old_amount
      FROM v WINDOW w AS (PARTITION BY sale_id ORDER BY loaded_at)),
i AS (SELECT * FROM o WHERE before IS NULL OR status IS DISTINCT FROM old_status OR amount IS DISTINCT FROM old_amount)
SELECT sale_id, status, amount, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY sale_id ORDER BY loaded_at) AS valid_to,
       CAST(row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS INTEGER) AS newest_rank
FROM i
"""
