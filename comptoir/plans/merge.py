"""Upserting the raw sales feed into the stored sales table.

The stored table keeps *versions* of sales: every row loaded from the sales
history, arriving at ``loaded_at``, and every merged feed line, arriving when
its file was received. The newest arrival is the current one; at equal arrival
a feed line beats a loaded row, then the greater batch id and line number win,
and loaded ties fall back to the greatest status, then amount.

A merge appends only the feed's versions that are newer than the current ones,
so it rewrites nothing: its cost follows the feed, apart from one scan of the
table's keys and arrival times, which keeps only the feed's sales. Merging the same feed again appends nothing, and a merge that
failed half way can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.operators.dedup import latest_per_key
from comptoir.operators.joins import IDS_BROADCAST_MAX_ROWS, bounded_broadcast
from comptoir.session import new_run_dir, stored
from comptoir.sources.feed import SALE_FIELDS, read_feed
from comptoir.tables import PURCHASES_SCHEMA, read_table

_ARRIVAL = ("loaded_at", "batch_id", "line_no")
VERSIONS_SCHEMA = T.StructType([*PURCHASES_SCHEMA.fields, T.StructField("batch_id", T.LongType()),
                                T.StructField("line_no", T.IntegerType())])


def create_sales_table(sales: DataFrame, table_path: str) -> None:
    """Start a stored sales table at ``table_path`` with the rows of ``sales``."""
    (sales.select(*SALE_FIELDS, "loaded_at", F.lit(None).cast("bigint").alias("batch_id"),
                  F.lit(None).cast("int").alias("line_no")).write.parquet(table_path))


def current_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of every sale, with the feed line it came from (null if loaded)."""
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(table_path)
    return latest_per_key(versions, "sale_id", (*_ARRIVAL, "status", "amount"))


def read_sales_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored sales table as it stands: one row per sale id."""
    return current_versions(spark, table_path).select(*PURCHASES_SCHEMA.names)


def merge_feed(spark: SparkSession, table_path: str, feed: DataFrame) -> int:
    """Merge the feed's well-formed lines with a sale id into the table at ``table_path``.

    Returns how many sales were added or changed.
    """
    arrived = (read_feed(feed, "DROPMALFORMED", keep=("batch_id", "line_no", "received_at"))
               .where(F.col("sale_id").isNotNull() & (F.col("sale_id") != F.lit("")))
               .select(*SALE_FIELDS, F.col("received_at").alias("loaded_at"), "batch_id", "line_no"))
    arrived = stored(latest_per_key(arrived, "sale_id", _ARRIVAL), "arrived_sales")
    restated = bounded_broadcast(arrived.select("sale_id"), IDS_BROADCAST_MAX_ROWS)
    known = (spark.read.schema(VERSIONS_SCHEMA).parquet(table_path).select("sale_id", *_ARRIVAL)
             .join(restated, "sale_id", "left_semi")
             .groupBy("sale_id").agg(F.max(F.struct(*_ARRIVAL)).alias("known")))
    newer = F.col("known").isNull() | (F.struct(*_ARRIVAL) > F.col("known"))
    changes = stored(arrived.join(known, "sale_id", "left")
                     .where(newer).select(*VERSIONS_SCHEMA.names), "sales_changes")
    changed = changes.count()
    if changed:
        changes.write.mode("append").parquet(table_path)
    return changed


def sales_feed_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``purchases`` as a sales table, merge the whole feed into it and read it back."""
    table_path = f"{new_run_dir(spark, 'sales_table')}/sales"
    create_sales_table(read_table(spark, data_dir, "purchases"), table_path)
    merge_feed(spark, table_path, read_table(spark, data_dir, "purchase_feed"))
    return read_sales_table(spark, table_path)
