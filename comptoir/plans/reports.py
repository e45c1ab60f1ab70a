"""The twelve core retail reports.

Each report is a lazy DataFrame plan over the input tables; thresholds,
labels and rates are keyword parameters with the shop's defaults. Statuses are compared as exact text:
only ``'livree'`` is delivered, variants such as ``'Livree'`` or ``'livree '``
are not. Unless a report says otherwise, every status counts and repeated
rows count each time.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.money import truncated_mean, with_rate
from comptoir.functions.text import first_word
from comptoir.operators.joins import join_dimension, label_existence, skew_aware_join
from comptoir.operators.ranking import labels_by_rank, top_k_with_ties
from comptoir.operators.sequence import running_sum
from comptoir.session import new_run_dir
from comptoir.sources.feed import read_feed_lenient
from comptoir.tables import PRODUCTS_BROADCAST_MAX_ROWS, read_table

# Values the reports read or write, exactly as the shop's systems spell them.
# Sale statuses: delivered, and the three pivot columns (cancelled, pending, delivered).
DELIVERED = "livree"
STATUSES = ("annulee", "en_cours", "livree")
# Tax rate added to delivered sales.
TAX_RATE = Decimal("0.18")
# Product search: categories, inclusive amount band, name pattern, short-category length.
SEARCH_CATEGORIES = ("Informatique", "Téléphonie", "Stockage")
SEARCH_AMOUNT_RANGE = (50_000, 500_000)
SEARCH_NAME_PATTERN = "^[SL]"
# Customer tiers: (lowest total, label) from the top, then the label for the rest.
TIERS = ((1_000_000, "GOLD"), (400_000, "SILVER"))
DEFAULT_TIER = "BRONZE"
# Ledger movement types: sale, refund.
MOVEMENT_TYPES = ("VENTE", "RETOUR")
# Buyer profiles: has a refund, loyal.
BUYER_PROFILES = ("ACHETEUR+RETOUR", "ACHETEUR_FIDELE")
# Category metric names: total, mean.
METRIC_NAMES = ("TOTAL_RECETTES", "MOYENNE_RECETTES")
# Medals for ranks 1, 2 and 3.
MEDALS = ("OR", "ARGENT", "BRONZE")
# Trend directions: up, down, stable.
TRENDS = ("HAUSSE", "BAISSE", "STABLE")


def _join_products(facts: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Facts with the given catalogue columns, matched on product_id (inner)."""
    return join_dimension(facts, products.select("product_id", *columns), "product_id",
                          max_rows=PRODUCTS_BROADCAST_MAX_ROWS)


# --- taxed_sales -------------------------------------------------------------

def taxed_sales(purchases: DataFrame, tax_rate: Decimal = TAX_RATE,
                status: str = DELIVERED) -> DataFrame:
    """Delivered sales with tax added, largest taxed amount first (nulls last)."""
    return (purchases.where(F.col("status") == status)
            .select("sale_id", "sale_date", "product_id", "amount",
                    with_rate(F.col("amount"), tax_rate).alias("amount_with_tax"))
            .orderBy(F.col("amount_with_tax").desc_nulls_last()))


def taxed_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxed_sales(read_table(spark, data_dir, "purchases"))


TAXED_SALES_SQL = """
SELECT sale_id, sale_date, product_id, amount,
       CAST(round(CAST(amount AS DECIMAL(20,0)) * 1.18, 0) AS BIGINT) AS amount_with_tax
FROM purchases WHERE status = 'livree'
ORDER BY amount_with_tax DESC NULLS LAST
"""


# --- product_sales_search ----------------------------------------------------

def product_sales_search(purchases: DataFrame, products: DataFrame,
                         categories: Sequence[str] = SEARCH_CATEGORIES,
                         amount_range: tuple[int, int] = SEARCH_AMOUNT_RANGE,
                         name_pattern: str = SEARCH_NAME_PATTERN, prefix_length: int = 3) -> DataFrame:
    """Sales of the chosen categories, within an inclusive amount band, whose
    product name matches a (case-sensitive, Java) regular expression.

    The product filters run on the catalogue before the join and the amount
    filter is pushed into the sales scan.
    """
    low, high = amount_range
    chosen = products.where(F.col("category").isin(*categories)
                            & F.col("product_name").rlike(name_pattern))
    sales = purchases.where(F.col("amount").between(low, high)).select("sale_id", "product_id", "amount")
    return (_join_products(sales, chosen, "product_name", "category")
            .select("sale_id", "product_name",
                    F.substring("category", 1, prefix_length).alias("category_short"),
                    "category", "amount")
            .orderBy(F.col("category").asc(), F.col("amount").desc()))


def product_sales_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sales_search(read_table(spark, data_dir, "purchases"),
                                read_table(spark, data_dir, "products"))


PRODUCT_SALES_SEARCH_SQL = """
SELECT s.sale_id, p.product_name, substr(p.category, 1, 3) AS category_short, p.category, s.amount
FROM purchases s JOIN products p ON s.product_id = p.product_id
WHERE p.category IN ('Informatique', 'Téléphonie', 'Stockage')
  AND s.amount BETWEEN 50000 AND 500000
  AND regexp_matches(p.product_name, '^[SL]')
ORDER BY p.category ASC, s.amount DESC
"""


# --- clean_sales -------------------------------------------------------------

def clean_sales(feed: DataFrame, fill_value: int = 0) -> DataFrame:
    """Type the raw sales lines leniently, flag and fill missing amounts.

    ``was_fixed`` is true exactly when the amount was empty or unparseable
    (a real 0 is not flagged); such amounts become ``fill_value``. No line is
    dropped.
    """
    typed = read_feed_lenient(feed)
    return typed.select("sale_id", "sale_date",
                        F.coalesce(F.col("amount"), F.lit(fill_value).cast("bigint")).alias("amount"),
                        "status", F.col("amount").isNull().alias("was_fixed"))


def fixed_amount_count(cleaned: DataFrame) -> DataFrame:
    """One row, ``fixed_amounts``: how many amounts were missing or unparseable."""
    return cleaned.agg(F.count_if(F.col("was_fixed")).alias("fixed_amounts"))


def clean_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned sales and, beside them in ``fixed_amounts``, how many
    amounts were missing or unparseable; return the written sales."""
    run_dir = new_run_dir(spark, "clean_sales")
    clean_sales(read_table(spark, data_dir, "purchase_feed")).write.parquet(f"{run_dir}/sales")
    cleaned = spark.read.parquet(f"{run_dir}/sales")
    fixed_amount_count(cleaned).write.parquet(f"{run_dir}/fixed_amounts")
    return cleaned


# --- customer_segments -------------------------------------------------------

def customer_segments(purchases: DataFrame, shoppers: DataFrame,
                      tiers: Sequence[tuple[int, str]] = TIERS,
                      default: str = DEFAULT_TIER) -> DataFrame:
    """Total spend per shopper (id, name, city), in tiers by threshold.

    Sales are summed per shopper before meeting the register, so the join
    sees one row per shopper however many sales a shopper has; every register
    row of a shopper then receives that shopper's total, which counts each
    sale once per matching register row. A null total falls to ``default``.
    """
    spend = (purchases.where(F.col("shopper_id").isNotNull())
             .groupBy("shopper_id").agg(F.sum("amount").alias("spend")))
    totals = (spend.join(shoppers.select("shopper_id", "shopper_name", "city"), "shopper_id")
              .groupBy("shopper_id", "shopper_name", "city")
              .agg(F.sum("spend").alias("total_amount")))
    segment = None
    for threshold, label in tiers:
        test = F.col("total_amount") >= threshold
        segment = F.when(test, label) if segment is None else segment.when(test, label)
    segment = segment.otherwise(default) if segment is not None else F.lit(default)
    return (totals.withColumn("segment", segment)
            .orderBy(F.col("total_amount").desc_nulls_last()))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(read_table(spark, data_dir, "purchases"),
                             read_table(spark, data_dir, "shoppers"))


CUSTOMER_SEGMENTS_SQL = """
SELECT sh.shopper_id, sh.shopper_name, sh.city, CAST(sum(p.amount) AS BIGINT) AS total_amount,
       CASE WHEN sum(p.amount) >= 1000000 THEN 'GOLD'
            WHEN sum(p.amount) >= 400000 THEN 'SILVER' ELSE 'BRONZE' END AS segment
FROM purchases p JOIN shoppers sh ON p.shopper_id = sh.shopper_id
GROUP BY sh.shopper_id, sh.shopper_name, sh.city
ORDER BY total_amount DESC NULLS LAST
"""


# --- movement_ledger ---------------------------------------------------------

def movement_ledger(purchases: DataFrame, shoppers: DataFrame, refunds: DataFrame,
                    status: str = DELIVERED, sale_label: str = MOVEMENT_TYPES[0],
                    refund_label: str = MOVEMENT_TYPES[1], hot_shopper_rows: int = 1_000_000) -> DataFrame:
    """Signed ledger: delivered sales (with the buyer's name) and negated refunds.

    Sales keep every match in the register, or one row with a null name when
    the shopper is unknown; sales of very active shoppers are spread over
    several join tasks. Refund rows carry no name. Ordered by shopper, then
    date; amount and type only break ties, so that a busy shopper's day can be
    sorted by more than one task.
    """
    delivered = (purchases.where(F.col("status") == status)
                 .select("shopper_id", F.col("sale_date").alias("movement_date"), "amount"))
    register = shoppers.select("shopper_id", "shopper_name")
    sales = (skew_aware_join(delivered, register, "shopper_id", "left", min_rows=hot_shopper_rows)
             .select("shopper_id", "shopper_name", "movement_date", "amount",
                     F.lit(sale_label).alias("movement_type")))
    returns = refunds.select("shopper_id", F.lit(None).cast("string").alias("shopper_name"),
                             F.col("refund_date").alias("movement_date"),
                             (-F.col("refund_amount")).alias("amount"),
                             F.lit(refund_label).alias("movement_type"))
    return (sales.unionByName(returns)
            .orderBy("shopper_id", "movement_date", "amount", "movement_type"))


def movement_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement_ledger(read_table(spark, data_dir, "purchases"),
                           read_table(spark, data_dir, "shoppers"),
                           read_table(spark, data_dir, "refunds"))


MOVEMENT_LEDGER_SQL = """
SELECT p.shopper_id, sh.shopper_name, p.sale_date AS movement_date, p.amount, 'VENTE' AS movement_type
FROM purchases p LEFT JOIN shoppers sh ON p.shopper_id = sh.shopper_id
WHERE p.status = 'livree'
UNION ALL
SELECT shopper_id, CAST(NULL AS VARCHAR), refund_date, -refund_amount, 'RETOUR' FROM refunds
ORDER BY shopper_id ASC NULLS FIRST, movement_date ASC NULLS FIRST
"""


# --- buyer_profiles ----------------------------------------------------------

def buyer_profiles(purchases: DataFrame, refunds: DataFrame,
                   with_refund: str = BUYER_PROFILES[0], loyal: str = BUYER_PROFILES[1]) -> DataFrame:
    """One row per distinct buyer id, labelled by whether any refund names it."""
    buyers = purchases.select("shopper_id").distinct()
    labelled = label_existence(buyers, refunds, "shopper_id", "_refunded")
    return (labelled.select("shopper_id",
                            F.when(F.col("_refunded"), with_refund).otherwise(loyal).alias("profile"))
            .orderBy("profile", "shopper_id"))


def buyer_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_profiles(read_table(spark, data_dir, "purchases"),
                          read_table(spark, data_dir, "refunds"))


BUYER_PROFILES_SQL = """
SELECT b.shopper_id,
       CASE WHEN EXISTS (SELECT 1 FROM refunds r WHERE r.shopper_id = b.shopper_id)
            THEN 'ACHETEUR+RETOUR' ELSE 'ACHETEUR_FIDELE' END AS profile
FROM (SELECT DISTINCT shopper_id FROM purchases) b
ORDER BY profile ASC, shopper_id ASC NULLS FIRST
"""


# --- category_status_pivot ---------------------------------------------------

def category_status_pivot(purchases: DataFrame, products: DataFrame,
                          statuses: Sequence[str] = STATUSES) -> DataFrame:
    """Sum of amounts by category (rows) and status (columns).

    The status columns are fixed by ``statuses``, so the schema never depends
    on the data and no job runs to discover the values. Empty and all-null
    cells are 0; rows with other statuses still give their category a row.
    """
    joined = _join_products(purchases.select("product_id", "status", "amount"), products, "category")
    pivoted = joined.groupBy("category").pivot("status", list(statuses)).agg(F.sum("amount"))
    return (pivoted.fillna(0, subset=list(statuses))
            .select("category", *[F.col(s).cast("bigint").alias(s) for s in statuses])
            .orderBy(F.col("category").asc()))


def category_status_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_status_pivot(read_table(spark, data_dir, "purchases"),
                                 read_table(spark, data_dir, "products"))


CATEGORY_STATUS_PIVOT_SQL = """
SELECT pr.category,
       CAST(coalesce(sum(p.amount) FILTER (WHERE p.status = 'annulee'), 0) AS BIGINT) AS annulee,
       CAST(coalesce(sum(p.amount) FILTER (WHERE p.status = 'en_cours'), 0) AS BIGINT) AS en_cours,
       CAST(coalesce(sum(p.amount) FILTER (WHERE p.status = 'livree'), 0) AS BIGINT) AS livree
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
GROUP BY pr.category ORDER BY pr.category ASC NULLS FIRST
"""


# --- return_reason_keywords --------------------------------------------------

def return_reason_keywords(purchases: DataFrame, refunds: DataFrame, delimiter: str = " ",
                           hot_sale_rows: int = 1_000_000) -> DataFrame:
    """First word of each refund reason, beside the refunded sale's amount.

    A sale stored twice pairs with each of its refunds twice. Only refunded
    sales go on to the join; those of a sale id stored at least
    ``hot_sale_rows`` times are spread over several join tasks.
    """
    reasons = (refunds.where(F.col("reason").isNotNull())
               .select("sale_id", first_word(F.col("reason"), delimiter).alias("first_word")))
    refunded = purchases.join(reasons.select("sale_id"), "sale_id", "left_semi")
    return (skew_aware_join(refunded, reasons, "sale_id", "inner", min_rows=hot_sale_rows)
            .select("sale_id", "first_word", "amount"))


def return_reason_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_reason_keywords(read_table(spark, data_dir, "purchases"),
                                  read_table(spark, data_dir, "refunds"))


RETURN_REASON_KEYWORDS_SQL = """
SELECT r.sale_id,
       CASE WHEN strpos(r.reason, ' ') = 0 THEN r.reason
            ELSE substr(r.reason, 1, strpos(r.reason, ' ') - 1) END AS first_word,
       p.amount
FROM refunds r JOIN purchases p ON r.sale_id = p.sale_id
WHERE r.reason IS NOT NULL
"""


# --- category_metrics_long ---------------------------------------------------

def category_metrics_long(purchases: DataFrame, products: DataFrame,
                          total_label: str = METRIC_NAMES[0],
                          mean_label: str = METRIC_NAMES[1]) -> DataFrame:
    """Total and truncated mean amount per category, one row per metric.

    Both metrics come from one aggregation; ``unpivot`` keeps null values,
    so a category without amounts still shows both rows.
    """
    per_category = (_join_products(purchases.select("product_id", "amount"), products, "category")
                    .groupBy("category")
                    .agg(F.sum("amount").alias("_total"), F.count("amount").alias("_n")))
    wide = per_category.select("category", F.col("_total").alias(total_label),
                               truncated_mean(F.col("_total"), F.col("_n")).alias(mean_label))
    return (wide.unpivot("category", [total_label, mean_label], "metric", "value")
            .orderBy(F.col("category").asc(), F.col("metric").desc()))


def category_metrics_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_metrics_long(read_table(spark, data_dir, "purchases"),
                                 read_table(spark, data_dir, "products"))


CATEGORY_METRICS_LONG_SQL = """
WITH c AS (
  SELECT pr.category, sum(p.amount) AS total, count(p.amount) AS n
  FROM purchases p JOIN products pr ON p.product_id = pr.product_id GROUP BY pr.category)
SELECT category, 'TOTAL_RECETTES' AS metric, CAST(total AS BIGINT) AS value FROM c
UNION ALL
SELECT category, 'MOYENNE_RECETTES', CAST(CASE WHEN n > 0 THEN trunc(total / n) END AS BIGINT) FROM c
ORDER BY category ASC NULLS FIRST, metric DESC
"""


# --- product_top_sales -------------------------------------------------------

def product_top_sales(purchases: DataFrame, k: int = 3,
                      medals: Sequence[str] = MEDALS) -> DataFrame:
    """The ``k`` largest sales of each product, ranked with ties, with medals.

    Null amounts rank after all others. Spark applies the ``rank <= k`` limit
    inside each task before the shuffle, so a product with a huge number of
    sales sends only its local top candidates across the network.
    """
    ranked = top_k_with_ties(purchases.select("product_id", "sale_id", "amount"), ["product_id"],
                             [F.col("amount").desc_nulls_last()], k)
    return (ranked.select("product_id", "sale_id", "amount", "rank",
                          labels_by_rank(F.col("rank"), medals).alias("medal"))
            .orderBy(F.col("product_id").asc(), F.col("rank").asc()))


def product_top_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_top_sales(read_table(spark, data_dir, "purchases"))


PRODUCT_TOP_SALES_SQL = """
SELECT product_id, sale_id, amount, CAST(rnk AS INTEGER) AS rank,
       CASE rnk WHEN 1 THEN 'OR' WHEN 2 THEN 'ARGENT' WHEN 3 THEN 'BRONZE' END AS medal
FROM (SELECT product_id, sale_id, amount,
             rank() OVER (PARTITION BY product_id ORDER BY amount DESC NULLS LAST) AS rnk
      FROM purchases)
WHERE rnk <= 3
ORDER BY product_id ASC NULLS FIRST, rank ASC
"""


# --- daily_revenue_trend -----------------------------------------------------

def trend_label(current, previous, up: str = TRENDS[0], down: str = TRENDS[1], same: str = TRENDS[2]):
    """Direction of change; equal values or a missing side count as stable."""
    return (F.when(current > previous, up).when(current < previous, down).otherwise(same))


def daily_revenue_trend(purchases: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Daily totals with running total, previous day's total and direction.

    Days are aggregated first, so the ordered window only ever sees one row
    per day (per ``partition_by`` group) -- a calendar-bounded number of rows.
    """
    keys = [*partition_by, "sale_date"]
    daily = (purchases.where(F.col("sale_date").isNotNull())
             .groupBy(*keys).agg(F.sum("amount").alias("day_amount")))
    by_date = Window.partitionBy(*partition_by).orderBy("sale_date")
    return (daily.select(*keys, "day_amount",
                         F.sum("day_amount").over(by_date.rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow))
                         .alias("running_total"),
                         F.lag("day_amount").over(by_date).alias("previous_amount"))
            .withColumn("trend", trend_label(F.col("day_amount"), F.col("previous_amount")))
            .orderBy(*[F.col(k).asc() for k in keys]))


def daily_revenue_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue_trend(read_table(spark, data_dir, "purchases"))


DAILY_REVENUE_TREND_SQL = """
WITH d AS (SELECT sale_date, sum(amount) AS day_amount FROM purchases
           WHERE sale_date IS NOT NULL GROUP BY sale_date),
t AS (SELECT sale_date, day_amount,
             sum(day_amount) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS running_total,
             lag(day_amount) OVER (ORDER BY sale_date) AS previous_amount FROM d)
SELECT sale_date, CAST(day_amount AS BIGINT) AS day_amount, CAST(running_total AS BIGINT) AS running_total,
       CAST(previous_amount AS BIGINT) AS previous_amount,
       CASE WHEN day_amount > previous_amount THEN 'HAUSSE'
            WHEN day_amount < previous_amount THEN 'BAISSE' ELSE 'STABLE' END AS trend
FROM t ORDER BY sale_date
"""


# --- customer_purchase_history -----------------------------------------------

PURCHASE_ORDER = ("sale_id", "loaded_at", "amount")


def customer_purchase_history(purchases: DataFrame, hot_shopper_rows: int = 1_000_000) -> DataFrame:
    """Each shopper's sales in time order with running spend and a last-sale flag.

    Order within a shopper: sale_date (nulls first), sale_id, loaded_at,
    amount (nulls first). Shoppers with at least ``hot_shopper_rows`` sales
    are computed by day steps (see :mod:`comptoir.operators.sequence`) so no
    single task has to hold a very active shopper's whole history.
    """
    rows = purchases.select("shopper_id", "sale_id", "sale_date", "amount", "loaded_at")
    result = running_sum(rows, "shopper_id", "sale_date", PURCHASE_ORDER, "amount",
                         "running_spend", last_flag="is_last_sale", hot_group_rows=hot_shopper_rows,
                         by_range=True)
    return (result.orderBy(F.col("shopper_id").asc(), F.col("sale_date").asc_nulls_first(),
                           "sale_id", "loaded_at", F.col("amount").asc_nulls_first())
            .select("shopper_id", "sale_id", "sale_date", "amount", "running_spend", "is_last_sale"))


def customer_purchase_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_purchase_history(read_table(spark, data_dir, "purchases"))


CUSTOMER_PURCHASE_HISTORY_SQL = """
SELECT shopper_id, sale_id, sale_date, amount,
       CAST(sum(amount) OVER w AS BIGINT) AS running_spend,
       lead(1) OVER w IS NULL AS is_last_sale
FROM purchases
WINDOW w AS (PARTITION BY shopper_id
             ORDER BY sale_date ASC NULLS FIRST, sale_id, loaded_at, amount ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
