"""Revenue analytics by product, category, tag, region and day.

Dimension joins broadcast the product catalogue after checking its size, and
every aggregation over sales combines partially before the shuffle, so a
product or region holding a large share of sales does not concentrate work
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.money import ratio
from comptoir.functions.text import clean_list_items, first_word
from comptoir.operators.joins import bounded_broadcast, join_dimension
from comptoir.operators.ranking import top_k_with_ties
from comptoir.plans.reports import DELIVERED, daily_revenue_trend
from comptoir.tables import PRODUCTS_BROADCAST_MAX_ROWS, read_table


def _with_category(purchases: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    return join_dimension(purchases.select("product_id", *columns), products.select("product_id", "category"),
                          "product_id", max_rows=PRODUCTS_BROADCAST_MAX_ROWS)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


# --- refund_rate_by_product --------------------------------------------------

def refund_rate_by_product(purchases: DataFrame, refunds: DataFrame,
                           status: str = DELIVERED) -> DataFrame:
    """Delivered value, refund count, refunded value and refunded share per product."""
    sold = (purchases.where((F.col("status") == status) & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("amount").alias("_sold")))
    refunded = (refunds.where(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("refund_count"), F.sum("refund_amount").alias("_refunded")))
    joined = sold.join(refunded, "product_id", "full")
    sold_amount = F.coalesce(F.col("_sold"), F.lit(0).cast("bigint"))
    refunded_amount = F.coalesce(F.col("_refunded"), F.lit(0).cast("bigint"))
    return joined.select("product_id", sold_amount.alias("sold_amount"),
                         F.coalesce(F.col("refund_count"), F.lit(0).cast("bigint")).alias("refund_count"),
                         refunded_amount.alias("refunded_amount"),
                         ratio(refunded_amount, sold_amount).alias("refund_rate"))


def refund_rate_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_rate_by_product(*_tables(spark, data_dir, "purchases", "refunds"))


REFUND_RATE_BY_PRODUCT_SQL = """
WITH s AS (SELECT product_id, sum(amount) AS sold FROM purchases
           WHERE status = 'livree' AND product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT product_id, count(*) AS n, sum(refund_amount) AS refunded FROM refunds
      WHERE product_id IS NOT NULL GROUP BY product_id),
j AS (SELECT coalesce(s.product_id, r.product_id) AS product_id,
             CAST(coalesce(s.sold, 0) AS BIGINT) AS sold_amount, CAST(coalesce(r.n, 0) AS BIGINT) AS refund_count,
             CAST(coalesce(r.refunded, 0) AS BIGINT) AS refunded_amount
      FROM s FULL OUTER JOIN r ON s.product_id = r.product_id)
SELECT *, CASE WHEN sold_amount > 0 THEN CAST(refunded_amount AS DOUBLE) / sold_amount END AS refund_rate FROM j
"""


# --- monthly_category_revenue ------------------------------------------------

def monthly_category_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sale count and revenue per (month, category); null values are groups."""
    return (_with_category(purchases, products, "month", "amount")
            .groupBy("month", "category")
            .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("amount").alias("revenue")))


def monthly_category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_category_revenue(*_tables(spark, data_dir, "purchases", "products"))


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT p.month, pr.category, count(*) AS sales_count, CAST(sum(p.amount) AS BIGINT) AS revenue
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.month, pr.category
"""


# --- month_over_month_category_growth ----------------------------------------

def month_over_month_category_growth(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's monthly revenue beside the previous month present."""
    monthly = monthly_category_revenue(purchases, products).where(F.col("month").isNotNull())
    by_month = Window.partitionBy("category").orderBy("month")
    previous = F.lag("revenue").over(by_month)
    return monthly.select("category", "month", "revenue", previous.alias("previous_revenue")).withColumn(
        "change", F.col("revenue") - F.col("previous_revenue"))


def month_over_month_category_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_over_month_category_growth(*_tables(spark, data_dir, "purchases", "products"))


MONTH_OVER_MONTH_CATEGORY_GROWTH_SQL = """
WITH m AS (SELECT p.month, pr.category, sum(p.amount) AS revenue
           FROM purchases p JOIN products pr ON p.product_id = pr.product_id
           WHERE p.month IS NOT NULL GROUP BY p.month, pr.category),
l AS (SELECT category, month, revenue,
             lag(revenue) OVER (PARTITION BY category ORDER BY month) AS previous_revenue FROM m)
SELECT category, month, CAST(revenue AS BIGINT) AS revenue, CAST(previous_revenue AS BIGINT) AS previous_revenue,
       CAST(revenue - previous_revenue AS BIGINT) AS change FROM l
"""


# --- region_daily_trend ------------------------------------------------------

def region_daily_trend(purchases: DataFrame) -> DataFrame:
    """The daily revenue trend computed separately for each shop region."""
    return daily_revenue_trend(purchases, partition_by=["region"])


def region_daily_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_daily_trend(read_table(spark, data_dir, "purchases"))


REGION_DAILY_TREND_SQL = """
WITH d AS (SELECT region, sale_date, sum(amount) AS day_amount FROM purchases
           WHERE sale_date IS NOT NULL GROUP BY region, sale_date),
t AS (SELECT region, sale_date, day_amount,
             sum(day_amount) OVER (PARTITION BY region ORDER BY sale_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
             lag(day_amount) OVER (PARTITION BY region ORDER BY sale_date) AS previous_amount FROM d)
SELECT region, sale_date, CAST(day_amount AS BIGINT) AS day_amount, CAST(running_total AS BIGINT) AS running_total,
       CAST(previous_amount AS BIGINT) AS previous_amount,
       CASE WHEN day_amount > previous_amount THEN 'HAUSSE'
            WHEN day_amount < previous_amount THEN 'BAISSE' ELSE 'STABLE' END AS trend
FROM t
"""


# --- rolling_seven_day_revenue -----------------------------------------------

def rolling_revenue(purchases: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue with a trailing ``days``-calendar-day total.

    A range frame over the day number: days without sales simply add
    nothing. The window runs over one row per day.
    """
    daily = (purchases.where(F.col("sale_date").isNotNull())
             .groupBy("sale_date").agg(F.sum("amount").alias("day_amount")))
    trailing = (Window.orderBy(F.unix_date("sale_date")).rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("sale_date", "day_amount", F.sum("day_amount").over(trailing).alias("rolling_7d"))


def rolling_seven_day_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_revenue(read_table(spark, data_dir, "purchases"))


ROLLING_SEVEN_DAY_REVENUE_SQL = """
WITH d AS (SELECT sale_date, sum(amount) AS day_amount FROM purchases
           WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT a.sale_date, CAST(a.day_amount AS BIGINT) AS day_amount,
       CAST((SELECT sum(b.day_amount) FROM d b
             WHERE b.sale_date BETWEEN a.sale_date - INTERVAL 6 DAY AND a.sale_date) AS BIGINT) AS rolling_7d
FROM d a
"""


# --- daily_refund_trend ------------------------------------------------------

def daily_refund_trend(refunds: DataFrame) -> DataFrame:
    """Refunds and refunded value per day, with running totals of both."""
    daily = (refunds.groupBy("refund_date")
             .agg(F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount").alias("day_amount")))
    to_date = Window.orderBy("refund_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("refund_date", "refunds", "day_amount",
                        F.sum("day_amount").over(to_date).alias("running_amount"),
                        F.sum("refunds").over(to_date).alias("running_refunds"))


def daily_refund_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_refund_trend(read_table(spark, data_dir, "refunds"))


DAILY_REFUND_TREND_SQL = """
WITH d AS (SELECT refund_date, count(*) AS refunds, sum(refund_amount) AS day_amount
           FROM refunds GROUP BY refund_date)
SELECT refund_date, refunds, CAST(day_amount AS BIGINT) AS day_amount,
       CAST(sum(day_amount) OVER (ORDER BY refund_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS running_amount,
       CAST(sum(refunds) OVER (ORDER BY refund_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS running_refunds
FROM d
"""


# --- tag_revenue -------------------------------------------------------------

def product_tag_set(products: DataFrame) -> DataFrame:
    """(product_id, tag): trimmed, non-empty, distinct tags of each product."""
    return products.select("product_id", F.explode(clean_list_items(F.col("tags"))).alias("tag"))


def tag_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sale count and revenue per product tag; a sale counts once per tag.

    Sales are first reduced to one row per product (count and sum), then
    spread over the product's tags, so the fan-out by tag touches one row per
    product rather than one per sale.
    """
    per_product = (purchases.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum")))
    tags = bounded_broadcast(product_tag_set(products), PRODUCTS_BROADCAST_MAX_ROWS * 20)
    return (per_product.join(tags, "product_id").groupBy("tag")
            .agg(F.sum("_n").alias("sales_count"), F.sum("_sum").alias("revenue")))


def tag_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_revenue(*_tables(spark, data_dir, "purchases", "products"))


TAG_REVENUE_SQL = """
WITH t AS (SELECT DISTINCT product_id, trim(x, ' ') AS tag
           FROM products, unnest(string_split(tags, ',')) AS u(x)
           WHERE tags IS NOT NULL AND trim(x, ' ') <> '')
SELECT t.tag, count(*) AS sales_count, CAST(sum(p.amount) AS BIGINT) AS revenue
FROM purchases p JOIN t ON p.product_id = t.product_id
GROUP BY t.tag
"""


# --- category_revenue_share --------------------------------------------------

def category_revenue_share(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and its share of all categories' revenue.

    The grand total is a window over the per-category rows (a handful of
    rows), so no join with a one-row table is needed.
    """
    per_category = (_with_category(purchases, products, "amount").groupBy("category")
                    .agg(F.sum("amount").alias("revenue")))
    return _share(per_category)


def _share(per_category: DataFrame) -> DataFrame:
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(F.col("revenue").isNotNull() & (F.col("_total") != 0),
                   F.col("revenue").cast("double") / F.col("_total").cast("double"))
    return (per_category.withColumn("_total", total)
            .select("category", "revenue", share.alias("share")))


def category_revenue_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue_share(*_tables(spark, data_dir, "purchases", "products"))


CATEGORY_REVENUE_SHARE_SQL = """
WITH c AS (SELECT pr.category, sum(p.amount) AS revenue
           FROM purchases p JOIN products pr ON p.product_id = pr.product_id GROUP BY pr.category),
t AS (SELECT sum(revenue) AS total FROM c)
SELECT category, CAST(revenue AS BIGINT) AS revenue,
       CASE WHEN revenue IS NOT NULL AND total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM c, t
"""


# --- top_products_by_revenue -------------------------------------------------

def top_products_by_revenue(purchases: DataFrame, k: int = 10, status: str = DELIVERED) -> DataFrame:
    """Products with the highest delivered revenue; ties at the cut are kept."""
    revenue = (purchases.where((F.col("status") == status) & F.col("product_id").isNotNull()
                               & F.col("amount").isNotNull())
               .groupBy("product_id").agg(F.sum("amount").alias("revenue")))
    return (top_k_with_ties(revenue, [], [F.col("revenue").desc()], k)
            .orderBy("rank", "product_id"))


def top_products_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_revenue(read_table(spark, data_dir, "purchases"))


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (SELECT product_id, sum(amount) AS revenue FROM purchases
           WHERE status = 'livree' AND product_id IS NOT NULL AND amount IS NOT NULL GROUP BY product_id),
k AS (SELECT product_id, revenue, rank() OVER (ORDER BY revenue DESC) AS rnk FROM r)
SELECT product_id, CAST(revenue AS BIGINT) AS revenue, CAST(rnk AS INTEGER) AS rank FROM k
WHERE rnk <= 10 ORDER BY rank, product_id
"""


# --- top_shoppers_per_region -------------------------------------------------

def top_shoppers_per_region(purchases: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` biggest-spending shoppers of each region, ties kept.

    Spend is summed per (region, shopper) first; the ranking then sees one
    row per pair, and the ``rank <= k`` limit is applied inside each task
    before rows are gathered by region.
    """
    spend = (purchases.where(F.col("region").isNotNull() & F.col("shopper_id").isNotNull())
             .groupBy("region", "shopper_id").agg(F.sum("amount").alias("spend")))
    return top_k_with_ties(spend, ["region"], [F.col("spend").desc_nulls_last()], k)


def top_shoppers_per_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_shoppers_per_region(read_table(spark, data_dir, "purchases"))


TOP_SHOPPERS_PER_REGION_SQL = """
WITH s AS (SELECT region, shopper_id, sum(amount) AS spend FROM purchases
           WHERE region IS NOT NULL AND shopper_id IS NOT NULL GROUP BY region, shopper_id),
k AS (SELECT *, rank() OVER (PARTITION BY region ORDER BY spend DESC NULLS LAST) AS rnk FROM s)
SELECT region, shopper_id, CAST(spend AS BIGINT) AS spend, CAST(rnk AS INTEGER) AS rank FROM k WHERE rnk <= 3
"""


# --- refund_keyword_summary --------------------------------------------------

def refund_keyword_summary(purchases: DataFrame, refunds: DataFrame, delimiter: str = " ") -> DataFrame:
    """Refund/sale pairs and refunded-sale value per first word of the reason.

    Counts the same pairs as :func:`return_reason_keywords` (each refund
    with every stored row of its sale) without building them: sales are
    first reduced to one row per sale id (row count and amount sum), so a
    sale stored many times adds one row to the join, not one per copy.
    """
    per_sale = (purchases.groupBy("sale_id")
                .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_amount")))
    reasons = (refunds.where(F.col("reason").isNotNull())
               .select("sale_id", first_word(F.col("reason"), delimiter).alias("first_word")))
    return (reasons.join(per_sale, "sale_id").groupBy("first_word")
            .agg(F.sum("_rows").alias("pairs"), F.sum("_amount").alias("sale_amount")))


def refund_keyword_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_keyword_summary(*_tables(spark, data_dir, "purchases", "refunds"))


REFUND_KEYWORD_SUMMARY_SQL = """
WITH k AS (
  SELECT CASE WHEN strpos(r.reason, ' ') = 0 THEN r.reason
              ELSE substr(r.reason, 1, strpos(r.reason, ' ') - 1) END AS first_word, p.amount
  FROM refunds r JOIN purchases p ON r.sale_id = p.sale_id WHERE r.reason IS NOT NULL)
SELECT first_word, count(*) AS pairs, CAST(sum(amount) AS BIGINT) AS sale_amount FROM k GROUP BY first_word
"""


# --- region_category_mix -----------------------------------------------------

def region_category_mix(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per shop region and product category, with its share of the region's revenue."""
    mix = (_with_category(purchases, products, "region", "amount")
           .groupBy("region", "category").agg(F.sum("amount").alias("revenue")))
    of_region = F.sum("revenue").over(Window.partitionBy("region"))
    # refunded or corrected regions can have a negative sum, which has shares as well
    return mix.withColumn("share", F.when(of_region != 0, F.col("revenue").cast("double") / of_region))


def region_category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_category_mix(*_tables(spark, data_dir, "purchases", "products"))


REGION_CATEGORY_MIX_SQL = """
WITH m AS (SELECT p.region, pr.category, sum(p.amount) AS revenue
           FROM purchases p JOIN products pr ON p.product_id = pr.product_id GROUP BY p.region, pr.category)
SELECT region, category, CAST(revenue AS BIGINT) AS revenue,
       CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY region), 0) AS share
FROM m
"""


# --- refund_reason_by_category -----------------------------------------------

def refund_reason_by_category(refunds: DataFrame, products: DataFrame, delimiter: str = " ") -> DataFrame:
    """Refund count and refunded amount per product category and first word of the reason."""
    return (_with_category(refunds.where(F.col("reason").isNotNull()), products, "reason", "refund_amount")
            .groupBy("category", first_word(F.col("reason"), delimiter).alias("first_word"))
            .agg(F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount").alias("refunded_amount")))


def refund_reason_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_reason_by_category(*_tables(spark, data_dir, "refunds", "products"))


REFUND_REASON_BY_CATEGORY_SQL = """
SELECT pr.category,
       CASE WHEN strpos(r.reason, ' ') = 0 THEN r.reason
            ELSE substr(r.reason, 1, strpos(r.reason, ' ') - 1) END AS first_word,
       count(*) AS refunds, CAST(sum(r.refund_amount) AS BIGINT) AS refunded_amount
FROM refunds r JOIN products pr ON r.product_id = pr.product_id
WHERE r.reason IS NOT NULL GROUP BY ALL
"""


# --- approximate aggregates --------------------------------------------------

def approx_distinct_buyers_daily(purchases: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per sale day (HyperLogLog++).

    The sketch is merged across tasks, so memory per day is fixed by
    ``relative_sd`` (1% by default), not by the number of buyers.
    """
    return (purchases.where(F.col("sale_date").isNotNull()).groupBy("sale_date")
            .agg(F.approx_count_distinct("shopper_id", rsd=relative_sd).cast("double")
                 .alias("approx_buyers")))


def approx_distinct_buyers_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_buyers_daily(read_table(spark, data_dir, "purchases"))


def approx_amount_quantiles_by_category(purchases: DataFrame, products: DataFrame,
                                        accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile amount per category.

    ``percentile_approx`` keeps a bounded quantile summary per category and
    returns a value of the data; its rank error is at most 1/``accuracy``.
    """
    quantiles = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (_with_category(purchases, products, "amount").groupBy("category")
            .agg(quantiles.alias("_q"))
            .select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_amount_quantiles_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_amount_quantiles_by_category(*_tables(spark, data_dir, "purchases", "products"))
