"""One profile per person, across all their shopper ids, shops and web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.money import sum_or_zero
from comptoir.plans.quality import latest_sale_versions, shopper_identity_groups
from comptoir.plans.reports import DELIVERED
from comptoir.tables import read_table


def _per_shopper(sales: DataFrame, refunds: DataFrame, sale_key: str, refund_key: str, day: str, channel: str) -> DataFrame:
    """A channel's sales of each shopper with what was refunded of them.

    Refunds belong to the shopper of their sale, whoever they name.
    """
    refunded = (refunds.dropDuplicates([refund_key]).groupBy(sale_key)
                .agg(F.sum("refund_amount").alias("refunded_amount")))
    return (sales.where(F.col("shopper_id").isNotNull()).select(sale_key, "shopper_id", "amount", day)
            .join(refunded, sale_key, "left").groupBy("shopper_id")
            .agg(F.count(F.lit(1)).alias(channel), F.sum("amount").alias("gross_amount"),
                 F.sum("refunded_amount").alias("refunded_amount"), F.max(day).alias("last_purchase")))


def shopper_360(shoppers: DataFrame, purchases: DataFrame, refunds: DataFrame, web_sales: DataFrame,
                web_refunds: DataFrame) -> DataFrame:
    """Purchases, refunds, net spend and latest purchase of every person in the register.

    Delivered shop sales and all web sales count. Sales are added up per
    shopper id before they meet the register, so an account with very many
    sales is one row by then.
    """
    shop = _per_shopper(latest_sale_versions(purchases).where(F.col("status") == DELIVERED), refunds, "sale_id", "refund_id",
                        "sale_date", "shop_sales")
    web = _per_shopper(web_sales, web_refunds, "web_sale_id", "web_refund_id", "sold_on", "web_sales")
    spent = shop.unionByName(web, allowMissingColumns=True)
    persons = shopper_identity_groups(shoppers).select("shopper_id", "person_id")
    totals = [sum_or_zero(name).alias(name) for name in ("shop_sales", "web_sales", "gross_amount", "refunded_amount")]
    return (persons.join(spent, "shopper_id", "left").groupBy("person_id").agg(*totals, F.max("last_purchase").alias("last_purchase"))
            .select("person_id", "shop_sales", "web_sales", "gross_amount", "refunded_amount",
                    (F.col("gross_amount") - F.col("refunded_amount")).alias("net_amount"), "last_purchase"))


def shopper_360_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shopper_360(*[read_table(spark, data_dir, name) for name in ("shoppers", "purchases", "refunds", "web_sales", "web_refunds")])


SHOPPER_360_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT shopper_id, lower(trim(email)) AS email FROM shoppers WHERE trim(email) <> ''),
l AS (SELECT DISTINCT a.shopper_id AS a, b.shopper_id AS b FROM e a JOIN e b ON a.email = b.email),
g AS (SELECT DISTINCT shopper_id, shopper_id AS other FROM shoppers
      UNION SELECT g.shopper_id, l.b FROM g JOIN l ON g.other = l.a),
p AS (SELECT shopper_id, min(other) AS person_id FROM g GROUP BY shopper_id),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
                                                  status DESC NULLS LAST, amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                                                  month DESC NULLS LAST, shopper_id DESC NULLS LAST,
                                                  product_id DESC NULLS LAST, region DESC NULLS LAST,
                                                  quantity DESC NULLS LAST) AS rn
                     FROM purchases) WHERE rn = 1 AND status = 'livree'),
s AS (SELECT shopper_id, 1 AS shop, 0 AS web, amount, sale_date AS day,
             (SELECT sum(refund_amount) FROM (SELECT DISTINCT refund_id, sale_id, refund_amount FROM refunds) r
              WHERE r.sale_id = c.sale_id) AS refunded FROM c
      UNION ALL
      SELECT shopper_id, 0, 1, amount, sold_on,
             (SELECT sum(refund_amount) FROM (SELECT DISTINCT web_refund_id, web_sale_id, refund_amount FROM web_refunds) r
              WHERE r.web_sale_id = w.web_sale_id) FROM web_sales w)
SELECT person_id, CAST(coalesce(sum(shop), 0) AS BIGINT) AS shop_sales, CAST(coalesce(sum(web), 0) AS BIGINT) AS web_sales,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS gross_amount, CAST(coalesce(sum(refunded), 0) AS BIGINT) AS refunded_amount,
       CAST(coalesce(sum(amount), 0) - coalesce(sum(refunded), 0) AS BIGINT) AS net_amount, max(day) AS last_purchase
FROM p LEFT JOIN s ON s.shopper_id = p.shopper_id GROUP BY person_id
"""
