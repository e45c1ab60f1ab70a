"""Product catalogue views (name search, tags, specifications) and the two
ways of stacking sales and refunds into one event list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.text import like_without_escape, split_keep_empty
from comptoir.tables import read_table


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


# --- product_name_like -------------------------------------------------------

def product_name_like(products: DataFrame, pattern: str = "%Pro%") -> DataFrame:
    """Products whose whole name matches a SQL wildcard pattern (case-sensitive,
    ``%`` any run, ``_`` one character, no escape character)."""
    return (products.where(like_without_escape(F.col("product_name"), pattern))
            .select("product_id", "product_name", "category"))


def product_name_like_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_name_like(_products(spark, data_dir))


PRODUCT_NAME_LIKE_SQL = """
SELECT product_id, product_name, category FROM products WHERE product_name LIKE '%Pro%'
"""


# --- product_tags / product_tags_outer ---------------------------------------

def product_tags(products: DataFrame, outer: bool = False) -> DataFrame:
    """One row per comma-separated piece of ``tags`` with its 0-based position.

    Pieces keep their spaces and empty pieces count. ``outer`` keeps products
    with null tags as one row with null position and tag.
    """
    pieces = split_keep_empty(F.col("tags"), ",")
    generator = F.posexplode_outer(pieces) if outer else F.posexplode(pieces)
    return products.select("product_id", generator.alias("pos", "tag"))


def product_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_tags(_products(spark, data_dir))


def product_tags_outer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_tags(_products(spark, data_dir), outer=True)


PRODUCT_TAGS_SQL = """
SELECT product_id, CAST(i - 1 AS INTEGER) AS pos, (string_split(tags, ','))[i] AS tag
FROM products, range(1, len(string_split(tags, ',')) + 1) AS r(i)
WHERE tags IS NOT NULL
"""

PRODUCT_TAGS_OUTER_SQL = PRODUCT_TAGS_SQL + """
UNION ALL
SELECT product_id, NULL, NULL FROM products WHERE tags IS NULL
"""


# --- product_specs / product_specs_outer -------------------------------------

def product_specs(products: DataFrame, outer: bool = False) -> DataFrame:
    """One row per entry of each product's specification map.

    ``outer`` keeps products whose map is null or empty as one row of nulls.
    """
    generator = F.explode_outer("specs") if outer else F.explode("specs")
    return products.select("product_id", generator.alias("spec_key", "spec_value"))


def product_specs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_specs(_products(spark, data_dir))


def product_specs_outer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_specs(_products(spark, data_dir), outer=True)


PRODUCT_SPECS_SQL = """
SELECT product_id, e.key AS spec_key, e.value AS spec_value
FROM products, unnest(map_entries(specs)) AS u(e)
WHERE specs IS NOT NULL
"""

PRODUCT_SPECS_OUTER_SQL = PRODUCT_SPECS_SQL + """
UNION ALL
SELECT product_id, NULL, NULL FROM products WHERE specs IS NULL OR cardinality(specs) = 0
"""


# --- unions ------------------------------------------------------------------

EVENT_COLUMNS = ("event_id", "shopper_id", "event_date", "amount")


def sale_refund_positional_union(purchases: DataFrame, refunds: DataFrame) -> DataFrame:
    """Sales then refunds as one event list, matched by column position.

    Names come from the first side; refund amounts stay positive.
    """
    sales = purchases.select("sale_id", "shopper_id", "sale_date", "amount").toDF(*EVENT_COLUMNS)
    returns = refunds.select("refund_id", "shopper_id", "refund_date", "refund_amount")
    return sales.union(returns)


def sale_refund_positional_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_refund_positional_union(read_table(spark, data_dir, "purchases"),
                                        read_table(spark, data_dir, "refunds"))


SALE_REFUND_POSITIONAL_UNION_SQL = """
SELECT sale_id AS event_id, shopper_id, sale_date AS event_date, amount FROM purchases
UNION ALL
SELECT refund_id, shopper_id, refund_date, refund_amount FROM refunds
"""


def sale_refund_wide_union(purchases: DataFrame, refunds: DataFrame) -> DataFrame:
    """Sales and refunds aligned by column name; each side's missing columns are null."""
    return purchases.unionByName(refunds, allowMissingColumns=True)


def sale_refund_wide_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_refund_wide_union(read_table(spark, data_dir, "purchases"),
                                  read_table(spark, data_dir, "refunds"))


SALE_REFUND_WIDE_UNION_SQL = """
SELECT sale_id, sale_date, month, shopper_id, product_id, region, quantity, amount, status, loaded_at,
       CAST(NULL AS VARCHAR) AS refund_id, CAST(NULL AS DATE) AS refund_date,
       CAST(NULL AS BIGINT) AS refund_amount, CAST(NULL AS VARCHAR) AS reason FROM purchases
UNION ALL
SELECT sale_id, NULL, NULL, shopper_id, product_id, NULL, NULL, NULL, NULL, NULL,
       refund_id, refund_date, refund_amount, reason FROM refunds
"""


# --- refund_reason_tokens ----------------------------------------------------

def refund_reason_tokens(refunds: DataFrame, delimiter: str = " ") -> DataFrame:
    """Every piece of each refund reason cut at single spaces, with its
    0-based position; empty pieces are kept and null reasons give no row."""
    return refunds.select("refund_id", F.posexplode(split_keep_empty(F.col("reason"), delimiter))
                          .alias("pos", "token"))


def refund_reason_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_reason_tokens(read_table(spark, data_dir, "refunds"))


REFUND_REASON_TOKENS_SQL = """
SELECT refund_id, CAST(i - 1 AS INTEGER) AS pos, (string_split(reason, ' '))[i] AS token
FROM refunds, range(1, len(string_split(reason, ' ')) + 1) AS r(i)
WHERE reason IS NOT NULL
"""
