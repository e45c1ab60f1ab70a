"""The web shop beside the shops: what leads to web sales, and what is on its way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.plans.quality import latest_sale_versions
from comptoir.tables import read_table


# --- web_sale_last_shop_purchase ---------------------------------------------

def last_purchase_before(web_sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per shopper and day of a web sale, the last shop purchase of an earlier day.

    Both sides are first reduced to one row per shopper and day, then merged in
    time order, so that one pass carries the latest purchase to the web sales
    after it. Nobody has more rows than days.
    """
    last = F.struct(F.col("sale_date"), "sale_id", "region")
    bought = (purchases.where(F.col("shopper_id").isNotNull() & F.col("sale_date").isNotNull())
              .groupBy("shopper_id", F.col("sale_date").alias("day")).agg(F.max(last).alias("bought"))
              .withColumn("is_web", F.lit(False)))
    sold = (web_sales.where(F.col("shopper_id").isNotNull()).select("shopper_id", F.col("sold_on").alias("day")).distinct()
            .withColumns({"bought": F.lit(None).cast(bought.schema["bought"].dataType), "is_web": F.lit(True)}))
    # on the same day the web sale comes first: what was bought that day may be later
    in_order = Window.partitionBy("shopper_id").orderBy("day", F.desc("is_web")).rowsBetween(Window.unboundedPreceding, 0)
    return (bought.unionByName(sold).withColumn("last", F.max("bought").over(in_order)).where("is_web")
            .select("shopper_id", F.col("day").alias("sold_on"), "last"))


def web_sale_last_shop_purchase(web_sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each web sale with the same shopper's last shop purchase of an earlier day.

    Of several that day the greatest sale id counts. Guests, and shoppers who
    bought nothing before, have none.
    """
    sales = web_sales.select("web_sale_id", "shopper_id", "sold_on")
    last = last_purchase_before(sales, latest_sale_versions(purchases))
    # guests have nothing to look up; left in the join they would meet in one task
    guests = sales.where(F.col("shopper_id").isNull()).withColumn("last", F.lit(None).cast(last.schema["last"].dataType))
    found = sales.where(F.col("shopper_id").isNotNull()).join(last, ["shopper_id", "sold_on"], "left")
    return found.unionByName(guests).select(
        "web_sale_id", F.col("last.sale_id").alias("shop_sale_id"), F.col("last.sale_date").alias("shop_sale_date"),
        F.col("last.region").alias("shop_region"), F.datediff("sold_on", "last.sale_date").alias("days_between"))


def web_sale_last_shop_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_sale_last_shop_purchase(read_table(spark, data_dir, "web_sales"), read_table(spark, data_dir, "purchases"))


WEB_SALE_LAST_SHOP_PURCHASE_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
                                              status DESC NULLS LAST, amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                                              month DESC NULLS LAST, shopper_id DESC NULLS LAST,
                                              product_id DESC NULLS LAST, region DESC NULLS LAST,
                                              quantity DESC NULLS LAST) AS rn
                 FROM purchases) WHERE rn = 1)
SELECT w.web_sale_id, s.sale_id AS shop_sale_id, s.sale_date AS shop_sale_date, s.region AS shop_region,
       CAST(w.sold_on - s.sale_date AS INTEGER) AS days_between
FROM web_sales w LEFT JOIN s ON s.shopper_id = w.shopper_id AND s.sale_date < w.sold_on
QUALIFY row_number() OVER (PARTITION BY w.web_sale_id ORDER BY s.sale_date DESC NULLS LAST, s.sale_id DESC) = 1
"""


# --- web_orders_in_transit ---------------------------------------------------

def web_orders_in_transit(web_sales: DataFrame) -> DataFrame:
    """Orders on their way on each day, and their value.

    Every order adds one change on the day it is sold and takes it back on the
    day it arrives. Changes are added up per day, so the running totals pass
    over the calendar only, however many orders there are.
    """
    travelling = web_sales.where(F.col("delivery_days") > 0)
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("orders"), (F.col("amount") * sign).alias("amount"))
    changes = (travelling.select(F.explode(F.array(change(F.col("sold_on"), 1), change(F.date_add("sold_on", F.col("delivery_days")), -1))).alias("change"))
               .select("change.*").groupBy("day")
               .agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    # each level holds from its change to the day before the next one
    by_day = Window.orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select("day", F.sum("orders").over(so_far).alias("orders"), F.sum("amount").over(so_far).alias("amount"),
                            F.lead("day").over(by_day).alias("next_day")).where("next_day is not null")
    return levels.select(F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"), "orders", "amount")


def web_orders_in_transit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_orders_in_transit(read_table(spark, data_dir, "web_sales"))


WEB_ORDERS_IN_TRANSIT_SQL = """
WITH t AS (SELECT sold_on AS first_day, sold_on + delivery_days AS end_day, amount FROM web_sales WHERE delivery_days > 0),
d AS (SELECT CAST(unnest(generate_series(min(first_day), max(end_day) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT day, count(first_day) AS orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM d LEFT JOIN t ON day >= first_day AND day < end_day GROUP BY day
"""
