"""The nightly job: from received sales files to the monthly mart.

Every run takes the files that it hasn't loaded yet. A file received again is
skipped whole, so its old lines never replace newer ones. Lines that can't be
read, or that name no sale, go to a quarantine table; the others become
versions of their sales, and the months that they touch are computed anew.

Each step may be repeated after a failure: files are marked as loaded last,
sales and months recognise what they have, and the quarantine is read by file
and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.joins import IDS_BROADCAST_MAX_ROWS, bounded_broadcast
from comptoir.plans.feed_jobs import resent_feed_files
from comptoir.plans.mart import apply_sales, read_mart
from comptoir.session import new_run_dir, read_if_written, stored
from comptoir.sources.feed import SALE_FIELDS, data_lines, parse_lines
from comptoir.tables import read_table

_QUARANTINE = "batch_id bigint, line_no int, line string"


def load_received_files(spark: SparkSession, store_dir: str, feed: DataFrame, products: DataFrame) -> int:
    """Load the files of ``feed`` that the store at ``store_dir`` lacks; returns how many they were.

    ``feed`` holds the lines of all files received so far, also of loaded ones,
    which tell whether a new file repeats an old one.
    """
    loaded = read_if_written(spark, f"{store_dir}/files", "batch_id bigint").distinct()
    files = stored(feed.select("batch_id").distinct().join(loaded, "batch_id", "left_anti"), "received_files")
    count = files.count()
    if not count:
        return 0
    fresh = files.join(resent_feed_files(feed), "batch_id", "left_anti")
    lines = feed.join(bounded_broadcast(stored(fresh, "fresh_files"), IDS_BROADCAST_MAX_ROWS), "batch_id", "left_semi")
    # stored, as a filter on its outcome would parse a line again for each field it checks
    parsed = stored(parse_lines(data_lines(lines), keep=("batch_id", "line_no", "received_at")), "parsed_lines")
    unusable = F.col("malformed") | F.coalesce(F.col("sale_id") == "", F.lit(True))
    (parsed.where(unusable).select("batch_id", "line_no", "line").write.mode("append").parquet(f"{store_dir}/quarantine"))
    apply_sales(spark, store_dir, parsed.where(~unusable).select(*SALE_FIELDS, F.col("received_at").alias("loaded_at"), "batch_id", "line_no"),
                products)
    files.write.mode("append").parquet(f"{store_dir}/files")
    return count


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """The lines that no run could use, each once."""
    return read_if_written(spark, f"{store_dir}/quarantine", _QUARANTINE).distinct()


def nightly_sales_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a store with all loaded sales, load all received files and return the mart."""
    store_dir = new_run_dir(spark, "nightly_sales_load")
    products = read_table(spark, data_dir, "products")
    apply_sales(spark, store_dir, read_table(spark, data_dir, "purchases"), products)
    load_received_files(spark, store_dir, read_table(spark, data_dir, "purchase_feed"), products)
    return read_mart(spark, store_dir)
