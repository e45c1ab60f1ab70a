"""How many units each product category will sell on the coming days.

A category's recent level is carried forward, by weekday and by season. The
season is last year's: how much all sales together were above or below the
level of the same recent weeks then. A running median takes out single odd days
but keeps the day on which a season starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.operators.joins import join_dimension
from comptoir.plans.quality import latest_sale_versions
from comptoir.session import stored
from comptoir.tables import PRODUCTS_BROADCAST_MAX_ROWS, read_table


def _days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sale_date"))


def seasonal_factors(past: DataFrame, first: dt.date, start: dt.date, days: int, recent_days: int) -> DataFrame:
    """By how much each day from ``start`` on should be above the recent level: ``sale_date`` and ``factor``.

    ``past`` has ``units`` per ``sale_date`` before ``start``. Without sales a
    year before, only the weekday counts. All tables here have one row per day.
    """
    spark = past.sparkSession
    calendar = (_days(spark, first, start - dt.timedelta(days=1)).join(past, "sale_date", "left").fillna(0, ["units"]))
    last_year = calendar.where(F.col("sale_date") >= F.lit(start - dt.timedelta(days=364)))
    weekdays = last_year.groupBy(F.dayofweek("sale_date").alias("weekday")).agg(F.avg("units").alias("of_weekday"))
    mean = F.avg("of_weekday").over(Window.partitionBy())
    weekdays = weekdays.select("weekday", F.when(mean > 0, F.col("of_weekday") / mean).otherwise(1.0).alias("weekday_factor"))

    level = F.when(F.col("weekday_factor") > 0, F.col("units") / F.col("weekday_factor")).otherwise(0.0)
    around = Window.orderBy("sale_date").rowsBetween(-3, 3)
    smooth = (calendar.join(weekdays, F.dayofweek("sale_date") == F.col("weekday")).withColumn("level", level)
              .withColumn("levels", F.array_sort(F.collect_list("level").over(around)))
              .select(F.add_months("sale_date", 12).alias("sale_date"),
                      F.element_at("levels", ((F.size("levels") + 1) / 2).cast("int")).alias("season"))
              .groupBy("sale_date").agg(F.avg("season").alias("season")))
    recent = smooth.where(F.col("sale_date").between(F.lit(start - dt.timedelta(days=recent_days)), F.lit(start - dt.timedelta(days=1))))
    base = recent.agg(F.avg("season").alias("base"))
    asked = _days(spark, start, start + dt.timedelta(days=days - 1))
    season = F.when(F.col("base") > 0, F.col("season") / F.col("base"))
    return (asked.join(smooth, "sale_date", "left").join(F.broadcast(base), F.lit(True))
            .join(weekdays, F.dayofweek("sale_date") == F.col("weekday"), "left")
            .select("sale_date", (F.coalesce(season, F.lit(1.0)) * F.coalesce("weekday_factor", F.lit(1.0))).alias("factor")))


def category_demand_forecast(purchases: DataFrame, products: DataFrame, start: dt.date | None = None, days: int = 28,
                             recent_days: int = 56) -> DataFrame:
    """Expected and actual units of every category on each of ``days`` days from ``start`` on.

    By default the last days with sales are forecast from those before, which
    shows how good the forecast is. Null is a category of its own; categories
    without earlier sales are left out.
    """
    spark = purchases.sparkSession
    sales = latest_sale_versions(purchases).where(F.col("sale_date").isNotNull()).select("product_id", "sale_date", "quantity")
    daily = stored(join_dimension(sales, products.select("product_id", "category"), "product_id", max_rows=PRODUCTS_BROADCAST_MAX_ROWS)
                   .groupBy("category", "sale_date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")), "daily_units")
    first, last = daily.agg(F.min("sale_date"), F.max("sale_date")).first()
    if first is None:
        return spark.createDataFrame([], "category string, sale_date date, expected_units double, actual_units bigint")
    start = start or last - dt.timedelta(days=days - 1)
    past = daily.where(F.col("sale_date") < F.lit(start))
    if first >= start:
        first = start - dt.timedelta(days=1)
    factors = seasonal_factors(past.groupBy("sale_date").agg(F.sum("units").alias("units")), first, start, days, recent_days)
    is_recent = F.col("sale_date") >= F.lit(start - dt.timedelta(days=recent_days))
    levels = past.groupBy("category").agg((F.coalesce(F.sum(F.when(is_recent, F.col("units"))), F.lit(0))
                                           / min(recent_days, (start - first).days)).alias("level"))
    # a category list per day: both are short, whatever the number of sales
    expected = factors.join(F.broadcast(levels.agg(F.collect_list(F.struct("category", "level")).alias("levels"))), F.lit(True)).select(
        "sale_date", "factor", F.inline("levels"))
    actual = daily.select(F.col("category").alias("of"), F.col("sale_date").alias("day"), "units")
    return (expected.join(actual, F.col("category").eqNullSafe(F.col("of")) & (F.col("sale_date") == F.col("day")), "left")
            .select("category", "sale_date", F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias("expected_units"),
                    F.coalesce("units", F.lit(0)).alias("actual_units")))


def category_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_demand_forecast(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


# the mean of the same category and weekday in the four weeks before
PLAIN_FORECAST_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
                                                       status DESC NULLS LAST, amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                                                       month DESC NULLS LAST, shopper_id DESC NULLS LAST,
                                                       product_id DESC NULLS LAST, region DESC NULLS LAST,
                                                       quantity DESC NULLS LAST) AS rn
                          FROM purchases) WHERE rn = 1 AND sale_date IS NOT NULL),
d AS (SELECT p.category, c.sale_date, coalesce(sum(c.quantity), 0) AS units
      FROM c JOIN products p ON p.product_id = c.product_id GROUP BY ALL),
s AS (SELECT max(sale_date) - 27 AS start FROM d),
k AS (SELECT DISTINCT category FROM d, s WHERE sale_date < start),
t AS (SELECT category, start + CAST(i AS INTEGER) AS sale_date FROM k, s, range(28) r(i))
SELECT t.category, t.sale_date,
       (SELECT coalesce(sum(units), 0) / 4 FROM d, s WHERE d.category IS NOT DISTINCT FROM t.category
        AND d.sale_date >= start - 28 AND d.sale_date < start AND dayofweek(d.sale_date) = dayofweek(t.sale_date)) AS plain_units,
       (SELECT CAST(coalesce(sum(units), 0) AS BIGINT) FROM d WHERE d.category IS NOT DISTINCT FROM t.category AND d.sale_date = t.sale_date) AS actual_units
FROM t
"""
