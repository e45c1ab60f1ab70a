"""A monthly mart of current sales, kept up to date as sales rows arrive.

The mart lives in one folder as two tables that only ever grow:

* ``sales``: the stored sales table, with every version of a sale that was
  current once, in the folder of the month of its sale date. A sale that moves to another month leaves a row
  with ``present = false`` behind, so a month's folder is all it takes to
  compute the month. Rows of a sale that an earlier round had stored are marked
  ``restated``: all other sales have one row, which needs no comparing.
* ``months``: one row per month and round in which it was computed, with its
  cells (region and category). The newest round of a month counts.

A round adds the sales that it changes, then computes the months whose folders
grew since the last finished round. After a failure between the two, the next
round finds those folders again; a round that was applied before adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.operators.dedup import latest_per_key
from comptoir.operators.joins import IDS_BROADCAST_MAX_ROWS, bounded_broadcast, join_dimension
from comptoir.plans.merge import VERSIONS_SCHEMA
from comptoir.plans.quality import SALE_VERSION_PRIORITY
from comptoir.plans.reports import DELIVERED
from comptoir.session import new_run_dir, read_if_written, stored
from comptoir.tables import PURCHASES_SCHEMA, read_table

# a sale's versions in order: the greatest one is current. At equal load time a
# line of a received file beats a stored row, then the later file and line count.
_FILE_LINE = ("batch_id", "line_no")
_VERSION = ("loaded_at", *_FILE_LINE, *[name for name in SALE_VERSION_PRIORITY if name != "loaded_at"],
            *[name for name in PURCHASES_SCHEMA.names if name != "sale_id" and name not in SALE_VERSION_PRIORITY])
_SALES_SCHEMA = T.StructType([*VERSIONS_SCHEMA.fields, T.StructField("present", T.BooleanType()),
                              T.StructField("restated", T.BooleanType()), T.StructField("round", T.IntegerType()), T.StructField("sale_month", T.StringType())])
_MONTHS_SCHEMA = T.StructType([
    T.StructField("sale_month", T.StringType()), T.StructField("round", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StructType([
        T.StructField("region", T.StringType()), T.StructField("category", T.StringType()),
        T.StructField("sales_count", T.LongType()), T.StructField("revenue", T.LongType()),
        T.StructField("delivered_revenue", T.LongType())])))])


def _last_round(table: DataFrame) -> int:
    return table.agg(F.max("round")).first()[0] or 0


def _add_changed_sales(sales: DataFrame, arrived: DataFrame, path: str, number: int) -> None:
    """Store the arrived versions that replace the current ones, and mark what they leave."""
    newest = arrived.groupBy("sale_id").agg(F.max(F.struct(*_VERSION)).alias("version"))
    month = F.date_format("version.sale_date", "yyyy-MM")
    columns = (*VERSIONS_SCHEMA.names, "place.present", "restated", F.lit(number).alias("round"), "place.sale_month")
    place = lambda name, present: F.struct(name.alias("sale_month"), F.lit(present).alias("present"))
    if number == 1:
        # nothing to compare with
        (newest.select("sale_id", "version.*", place(month, True).alias("place"), F.lit(False).alias("restated")).select(*columns)
         .write.mode("append").partitionBy("round", "sale_month").parquet(path))
        return
    newest = stored(newest, "arrived_sales")
    ids = newest.select("sale_id")
    if ids.count() > IDS_BROADCAST_MAX_ROWS:
        # most arrivals are new sales, so that whole versions are moved of the known ones only
        ids = stored(sales.where("present").select("sale_id").join(ids, "sale_id", "left_semi").distinct(), "known_sales")
    known = (sales.where("present").join(bounded_broadcast(ids, IDS_BROADCAST_MAX_ROWS), "sale_id", "left_semi").groupBy("sale_id")
             .agg(F.max(F.struct(F.struct(*_VERSION).alias("version"), "sale_month")).alias("known")))
    moved = F.col("known").isNotNull() & ~month.eqNullSafe(F.col("known.sale_month"))
    places = F.array_compact(F.array(place(month, True), F.when(moved, place(F.col("known.sale_month"), False))))
    changed = (newest.join(known, "sale_id", "left")
               .where(F.col("known").isNull() | (F.col("version") > F.col("known.version")))
               .select("sale_id", "version.*", F.explode(places).alias("place"),
                       (F.col("known").isNotNull() | F.col("sale_id").isNull()).alias("restated"))
               .select(*columns))
    changed.write.mode("append").partitionBy("round", "sale_month").parquet(path)


def _last_rows(sales: DataFrame) -> DataFrame:
    """Of every sale the row of the last round in each of its months.

    A round only adds greater versions, one per sale and month, so that row has the greatest.
    """
    # stores from before the mark hold none
    marked = (F.col("round") > 1) & F.coalesce("restated", F.lit(True))
    restated = (sales.where(marked).groupBy(F.col("sale_month").alias("last_month"), F.col("sale_id").alias("last_id"))
                .agg(F.max("round").alias("last_round")))
    same_sale = F.col("sale_month").eqNullSafe(F.col("last_month")) & F.col("sale_id").eqNullSafe(F.col("last_id"))
    # with month and round a row is about twice as wide as an id
    return (sales.join(bounded_broadcast(restated, IDS_BROADCAST_MAX_ROWS // 2), same_sale, "left")
            .where(F.col("last_round").isNull() | (F.col("round") == F.col("last_round")))
            .select("sale_month", "present", "product_id", "region", "amount", "status"))


def apply_sales(spark: SparkSession, mart_dir: str, arrived: DataFrame, products: DataFrame) -> int:
    """Take newly arrived sales rows into the mart at ``mart_dir``; returns how many months changed.

    Rows may repeat and come in any order; of each sale the greatest version
    (latest load, then greatest status and amount) stays current. Lines of
    received files also have ``batch_id`` and ``line_no``, which decide between
    equal load times.
    """
    for name in _FILE_LINE:
        if name not in arrived.columns:
            arrived = arrived.withColumn(name, F.lit(None).cast(VERSIONS_SCHEMA[name].dataType))
    sales_path, months_path = f"{mart_dir}/sales", f"{mart_dir}/months"
    sales = read_if_written(spark, sales_path, _SALES_SCHEMA)
    finished = _last_round(read_if_written(spark, months_path, _MONTHS_SCHEMA))
    # a round that failed half way left sales behind; the folders of finished ones aren't read
    number = max(finished, _last_round(sales.where(F.col("round") > finished))) + 1
    _add_changed_sales(sales, arrived, sales_path, number)

    sales = read_if_written(spark, sales_path, _SALES_SCHEMA)
    # folders name the months, so this reads no sales; there are as many months as the calendar has
    months = [row.sale_month for row in sales.where(F.col("round") > finished).select("sale_month").distinct().collect()]
    if not months:
        return 0
    named = [month for month in months if month is not None]
    touched = F.col("sale_month").isin(named) | (F.col("sale_month").isNull() if None in months else F.lit(False))
    latest = sales.where(touched)
    if number > 1:
        latest = _last_rows(latest)
    # two short columns of the catalogue, so a larger one than usual can be sent to every executor
    priced = join_dimension(latest, products.select("product_id", "category"), "product_id", "left",
                            max_rows=IDS_BROADCAST_MAX_ROWS)
    here = F.col("present")
    cells = priced.groupBy("sale_month", "region", "category").agg(
        F.count_if(here).alias("sales_count"), F.sum(F.when(here, F.col("amount"))).alias("revenue"),
        F.sum(F.when(here & (F.col("status") == DELIVERED), F.col("amount"))).alias("delivered_revenue"))
    cell = F.struct("region", "category", "sales_count", "revenue", "delivered_revenue")
    # a month that lost its last sale gets a row without cells
    (cells.groupBy("sale_month").agg(F.array_sort(F.collect_list(F.when(F.col("sales_count") > 0, cell))).alias("cells"))
     .select("sale_month", F.lit(number).alias("round"), "cells").coalesce(1)
     .write.mode("append").parquet(months_path))
    return len(months)


def read_sales(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The stored sales table as it stands: the current version of every sale."""
    version = F.struct(*_VERSION)
    return (read_if_written(spark, f"{mart_dir}/sales", _SALES_SCHEMA).where("present")
            .groupBy("sale_id").agg(F.max(version).alias("version")).select("sale_id", "version.*").select(*PURCHASES_SCHEMA.names))


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The mart as it stands: one row per sale month, region and category with current sales."""
    months = latest_per_key(read_if_written(spark, f"{mart_dir}/months", _MONTHS_SCHEMA), "sale_month", ("round",))
    return months.select("sale_month", F.inline("cells"))


def monthly_sales_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a mart with all stored sales and read it back."""
    mart_dir = new_run_dir(spark, "monthly_sales_mart")
    apply_sales(spark, mart_dir, read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))
    return read_mart(spark, mart_dir)


MONTHLY_SALES_MART_SQL = """
WITH current_sales AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
                                              status DESC NULLS LAST, amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                                              month DESC NULLS LAST, shopper_id DESC NULLS LAST,
                                              product_id DESC NULLS LAST, region DESC NULLS LAST,
                                              quantity DESC NULLS LAST) AS rn
                 FROM purchases) WHERE rn = 1)
SELECT strftime(s.sale_date, '%Y-%m') AS sale_month, s.region, p.category, count(*) AS sales_count,
       CAST(sum(s.amount) AS BIGINT) AS revenue,
       CAST(sum(s.amount) FILTER (WHERE s.status = 'livree') AS BIGINT) AS delivered_revenue
FROM current_sales s LEFT JOIN products p ON s.product_id = p.product_id
GROUP BY ALL
"""
