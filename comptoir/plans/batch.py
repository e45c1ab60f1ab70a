"""The main batch job: load the inputs, count them and produce every report.

All reports read the same :class:`~comptoir.tables.RetailTables` instance,
so they see one listing of the input files (one snapshot). Each report is
written in full to its own Parquet table; a ten-row preview in the report's
order, cut from the table's first files, is written beside it. The row counts of the inputs come from a single
plan that unions five counting aggregations.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans import reports
from comptoir.session import new_run_dir
from comptoir.tables import RetailTables

PREVIEW_ROWS = 10

def report_order() -> dict[str, list | None]:
    """Each report's stated row order, re-applied to the written report to cut
    its preview (a top-N scan of its first files, not a second run of the plan).
    None where the report's columns can't state it (see :func:`_first_histories`)."""
    return {
        "taxed_sales": [F.col("amount_with_tax").desc_nulls_last()],
        "product_sales_search": [F.col("category").asc(), F.col("amount").desc()],
        "clean_sales": [],
        "customer_segments": [F.col("total_amount").desc_nulls_last()],
        "movement_ledger": [F.col("shopper_id").asc(), F.col("movement_date").asc()],
        "buyer_profiles": [F.col("profile").asc(), F.col("shopper_id").asc()],
        "category_status_pivot": [F.col("category").asc()],
        "return_reason_keywords": [],
        "category_metrics_long": [F.col("category").asc(), F.col("metric").desc()],
        "product_top_sales": [F.col("product_id").asc(), F.col("rank").asc()],
        "daily_revenue_trend": [F.col("sale_date").asc()],
        # ordered by load time as well, which the report doesn't hold
        "customer_purchase_history": None,
    }


def report_plans(tables: RetailTables) -> dict[str, DataFrame]:
    """The twelve reports over one set of inputs, keyed by report name."""
    t = tables
    builders: dict[str, Callable[[], DataFrame]] = {
        "taxed_sales": lambda: reports.taxed_sales(t.purchases),
        "product_sales_search": lambda: reports.product_sales_search(t.purchases, t.products),
        "clean_sales": lambda: reports.clean_sales(t.purchase_feed),
        "customer_segments": lambda: reports.customer_segments(t.purchases, t.shoppers),
        "movement_ledger": lambda: reports.movement_ledger(t.purchases, t.shoppers, t.refunds),
        "buyer_profiles": lambda: reports.buyer_profiles(t.purchases, t.refunds),
        "category_status_pivot": lambda: reports.category_status_pivot(t.purchases, t.products),
        "return_reason_keywords": lambda: reports.return_reason_keywords(t.purchases, t.refunds),
        "category_metrics_long": lambda: reports.category_metrics_long(t.purchases, t.products),
        "product_top_sales": lambda: reports.product_top_sales(t.purchases),
        "daily_revenue_trend": lambda: reports.daily_revenue_trend(t.purchases),
        "customer_purchase_history": lambda: reports.customer_purchase_history(t.purchases),
    }
    return {name: build() for name, build in builders.items()}


def table_row_counts(tables: RetailTables) -> DataFrame:
    """``table_name, row_count`` for every input, repeated rows included."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.as_dict().items()]
    return reduce(DataFrame.unionByName, counts)


def _first_files(spark: SparkSession, path: str) -> DataFrame:
    """The first files of a written report, as many as hold its preview.

    A sorted report is written in order: its files are named after their place in it.
    """
    names = sorted(file.rpartition("/")[2] for file in spark.read.parquet(path).inputFiles())
    for count in range(1, len(names) + 1):
        first = spark.read.parquet(*[f"{path}/{name}" for name in names[:count]])
        if first.limit(PREVIEW_ROWS).count() == PREVIEW_ROWS:
            break
    return first


def _first_histories(report: DataFrame, written: DataFrame) -> DataFrame:
    """The purchase histories that the preview shows, in the report's order."""
    first = {row.shopper_id for row in written.select("shopper_id").orderBy("shopper_id").limit(PREVIEW_ROWS).collect()}
    shopper = F.col("shopper_id")
    named = shopper.isin([name for name in first if name is not None])
    return report.where(named | shopper.isNull() if None in first else named)


def _write_report(spark: SparkSession, name: str, report: DataFrame, order: list | None,
                  output_dir: str) -> None:
    path = f"{output_dir}/reports/{name}"
    report.write.mode("errorifexists").parquet(path)
    written = _first_files(spark, path)
    if order is None:
        # only the written rows keep the order of sales loaded twice
        in_order = written.orderBy("_metadata.file_name", "_metadata.row_index")
        preview = _first_histories(in_order, written)
    else:
        preview = written.orderBy(*order) if order else written
    preview.limit(PREVIEW_ROWS).coalesce(1).write.mode("errorifexists").parquet(
        f"{output_dir}/previews/{name}")


def run_report_batch(spark: SparkSession, tables: RetailTables, output_dir: str,
                     parallel_reports: int = 4) -> DataFrame:
    """Write every report and its preview under ``output_dir``; return the row counts.

    Layout: ``<output_dir>/reports/<name>``, ``<output_dir>/previews/<name>``,
    ``<output_dir>/row_counts`` and ``<output_dir>/clean_sales_fixes`` (the
    number of amounts the cleaning step had to fill). Up to
    ``parallel_reports`` reports are submitted at once, so the cluster runs
    their jobs side by side instead of idling between small stages. A failed
    report fails the batch.
    """
    orders = report_order()
    plans = report_plans(tables)
    with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
        futures = [pool.submit(_write_report, spark, name, report, orders[name], output_dir)
                   for name, report in plans.items()]
        for future in futures:
            future.result()
    # counted from the written report: one boolean column of one table
    cleaned = spark.read.parquet(f"{output_dir}/reports/clean_sales")
    reports.fixed_amount_count(cleaned).write.parquet(f"{output_dir}/clean_sales_fixes")
    table_row_counts(tables).write.mode("errorifexists").parquet(f"{output_dir}/row_counts")
    return spark.read.parquet(f"{output_dir}/row_counts")


def retail_report_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RetailTables.load(spark, data_dir)
    return run_report_batch(spark, tables, new_run_dir(spark, "retail_report_batch"))
