"""Data-quality jobs: missing values, copies, dangling references, register
conflicts, late arrivals, current versions and refunds that contradict their
sale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.audit import dangling_values, null_counts, repeated_rows
from comptoir.operators.dedup import latest_per_key
from comptoir.operators.graph import connected_components
from comptoir.operators.joins import bounded_broadcast
from comptoir.plans.reports import STATUSES
from comptoir.session import new_run_dir
from comptoir.tables import PRODUCTS_BROADCAST_MAX_ROWS, SCHEMAS, TABLE_NAMES, RetailTables, read_table


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- null_audit --------------------------------------------------------------

def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column of every table (one scan per table)."""
    return _union_all([null_counts(df, name) for name, df in tables.items()])


def null_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_audit(RetailTables.load(spark, data_dir).as_dict())


def null_audit_sql(columns_by_table: dict[str, list[str]]) -> str:
    parts = []
    for table, columns in columns_by_table.items():
        for column in columns:
            parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                         f"count(*) FILTER (WHERE \"{column}\" IS NULL) AS null_count, "
                         f"count(*) AS row_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


# --- duplicate_purchase_rows -------------------------------------------------

def duplicate_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Sales rows occurring more than once (all ten columns equal, nulls equal)."""
    return repeated_rows(purchases, "copies")


def duplicate_purchase_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_purchase_rows(read_table(spark, data_dir, "purchases"))


DUPLICATE_PURCHASE_ROWS_SQL = """
SELECT sale_id, sale_date, month, shopper_id, product_id, region, quantity, amount, status, loaded_at,
       count(*) AS copies
FROM purchases
GROUP BY ALL HAVING count(*) >= 2
"""


# --- orphan_references -------------------------------------------------------

def orphan_references(tables: RetailTables) -> DataFrame:
    """Reference values in sales and refunds that match no row they point to."""
    checks = [
        ("purchase_shopper", tables.purchases, "shopper_id", tables.shoppers, "shopper_id"),
        ("purchase_product", tables.purchases, "product_id", tables.products, "product_id"),
        ("refund_sale", tables.refunds, "sale_id", tables.purchases, "sale_id"),
        ("refund_shopper", tables.refunds, "shopper_id", tables.shoppers, "shopper_id"),
        ("refund_product", tables.refunds, "product_id", tables.products, "product_id"),
    ]
    return _union_all([dangling_values(src, col, ref, ref_col, name)
                       for name, src, col, ref, ref_col in checks])


def orphan_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_references(RetailTables.load(spark, data_dir))


ORPHAN_REFERENCES_SQL = """
SELECT 'purchase_shopper' AS check_name, shopper_id AS key_value, count(*) AS row_count FROM purchases p
WHERE shopper_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.shopper_id = p.shopper_id)
GROUP BY shopper_id
UNION ALL
SELECT 'purchase_product', product_id, count(*) FROM purchases p
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products s WHERE s.product_id = p.product_id)
GROUP BY product_id
UNION ALL
SELECT 'refund_sale', sale_id, count(*) FROM refunds r
WHERE sale_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchases s WHERE s.sale_id = r.sale_id)
GROUP BY sale_id
UNION ALL
SELECT 'refund_shopper', shopper_id, count(*) FROM refunds r
WHERE shopper_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.shopper_id = r.shopper_id)
GROUP BY shopper_id
UNION ALL
SELECT 'refund_product', product_id, count(*) FROM refunds r
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products s WHERE s.product_id = r.product_id)
GROUP BY product_id
"""


# --- latest_sale_versions ----------------------------------------------------

SALE_VERSION_PRIORITY = ("loaded_at", "status", "amount")


def latest_sale_versions(purchases: DataFrame) -> DataFrame:
    """One current row per sale id: latest load, then greatest status and amount."""
    return latest_per_key(purchases, "sale_id", SALE_VERSION_PRIORITY)


def latest_sale_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_sale_versions(read_table(spark, data_dir, "purchases"))


LATEST_SALE_VERSIONS_SQL = """
SELECT sale_id, sale_date, month, shopper_id, product_id, region, quantity, amount, status, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
                                   status DESC NULLS LAST, amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                                   month DESC NULLS LAST, shopper_id DESC NULLS LAST, product_id DESC NULLS LAST,
                                   region DESC NULLS LAST, quantity DESC NULLS LAST) AS rn FROM purchases)
WHERE rn = 1
"""


# --- refund_consistency_check ------------------------------------------------

def refund_consistency_check(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Refunds that contradict the current row of the sale they refund.

    Rules: ``unknown_sale``, ``before_sale`` (refund dated before the sale),
    ``exceeds_sale`` (refund above the sale amount) and ``other_shopper``.
    A comparison with a missing side breaks no rule. One row per refund and
    broken rule.
    """
    # only refunded sales need their current version: filter before aggregating
    refunded = refunds.select("sale_id").distinct()
    current = latest_sale_versions(purchases.join(refunded, "sale_id", "left_semi")).select(
        "sale_id", F.col("sale_date").alias("_sale_date"), F.col("amount").alias("_amount"),
        F.col("shopper_id").alias("_shopper_id"), F.lit(True).alias("_known"))
    checked = refunds.select("refund_id", "sale_id", "refund_date", "refund_amount", "shopper_id") \
        .join(current, "sale_id", "left")
    rules = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_sale")),
        F.when(F.col("refund_date") < F.col("_sale_date"), F.lit("before_sale")),
        F.when(F.col("refund_amount") > F.col("_amount"), F.lit("exceeds_sale")),
        F.when(F.col("shopper_id") != F.col("_shopper_id"), F.lit("other_shopper")))
    return (checked.select("refund_id", "sale_id", F.explode(rules).alias("rule"))
            .where(F.col("rule").isNotNull()).distinct())


def write_quarantine(breaking: DataFrame, path: str) -> DataFrame:
    """Write the breaking refunds to the quarantine table at ``path`` and read it back."""
    breaking.write.mode("errorifexists").parquet(path)
    return breaking.sparkSession.read.parquet(path)


def refund_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    breaking = refund_consistency_check(read_table(spark, data_dir, "refunds"),
                                        read_table(spark, data_dir, "purchases"))
    return write_quarantine(breaking, f"{new_run_dir(spark, 'refund_quarantine')}/quarantine")


REFUND_CONSISTENCY_CHECK_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
                                              status DESC NULLS LAST, amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                                              month DESC NULLS LAST, shopper_id DESC NULLS LAST,
                                              product_id DESC NULLS LAST, region DESC NULLS LAST,
                                              quantity DESC NULLS LAST) AS rn
                 FROM purchases) WHERE rn = 1),
r AS (SELECT r.refund_id, r.sale_id, r.refund_date, r.refund_amount, r.shopper_id,
             c.sale_id AS known, c.sale_date, c.amount, c.shopper_id AS sale_shopper
      FROM refunds r LEFT JOIN cur c ON r.sale_id = c.sale_id)
SELECT DISTINCT refund_id, sale_id, 'unknown_sale' AS rule FROM r WHERE known IS NULL
UNION SELECT DISTINCT refund_id, sale_id, 'before_sale' FROM r WHERE refund_date < sale_date
UNION SELECT DISTINCT refund_id, sale_id, 'exceeds_sale' FROM r WHERE refund_amount > amount
UNION SELECT DISTINCT refund_id, sale_id, 'other_shopper' FROM r WHERE shopper_id <> sale_shopper
"""


# --- shopper_register_conflicts ----------------------------------------------

def shopper_register_conflicts(shoppers: DataFrame) -> DataFrame:
    """Shopper ids whose register rows disagree (at least two distinct rows)."""
    whole_row = F.struct(*[F.col(c) for c in shoppers.columns])
    return (shoppers.groupBy("shopper_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows"),
                 F.count_distinct("city").alias("cities"), F.count_distinct("email").alias("emails"))
            .where(F.col("distinct_rows") >= 2))


def shopper_register_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shopper_register_conflicts(read_table(spark, data_dir, "shoppers"))


SHOPPER_REGISTER_CONFLICTS_SQL = """
WITH g AS (SELECT shopper_id, count(*) AS row_count, count(DISTINCT city) AS cities,
             count(DISTINCT email) AS emails FROM shoppers GROUP BY shopper_id),
x AS (SELECT shopper_id, count(*) AS distinct_rows
      FROM (SELECT DISTINCT shopper_id, shopper_name, city, email, signup_date, is_premium FROM shoppers)
      GROUP BY shopper_id)
SELECT g.shopper_id, g.row_count, x.distinct_rows, g.cities, g.emails
FROM g JOIN x ON g.shopper_id IS NOT DISTINCT FROM x.shopper_id
WHERE x.distinct_rows >= 2
"""


# --- late_arrivals_by_month --------------------------------------------------

def utc_date(timestamp) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def late_arrivals_by_month(purchases: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per sale month: rows, rows received more than ``max_delay_days`` after
    the sale, and the longest delay."""
    delay = F.datediff(utc_date(F.col("loaded_at")), F.col("sale_date"))
    return (purchases.where(F.col("sale_date").isNotNull())
            .select(F.date_format("sale_date", "yyyy-MM").alias("sale_month"), delay.alias("_delay"))
            .groupBy("sale_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_delay") > max_delay_days).alias("late_rows"),
                 F.max("_delay").alias("max_delay")))


def late_arrivals_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_by_month(read_table(spark, data_dir, "purchases"))


LATE_ARRIVALS_BY_MONTH_SQL = """
WITH d AS (SELECT strftime(sale_date, '%Y-%m') AS sale_month,
                  CAST(CAST(timezone('UTC', loaded_at) AS DATE) - sale_date AS INTEGER) AS delay
           FROM purchases WHERE sale_date IS NOT NULL)
SELECT sale_month, count(*) AS rows, count(*) FILTER (WHERE delay > 7) AS late_rows,
       max(delay) AS max_delay
FROM d GROUP BY sale_month
"""


def table_columns() -> dict[str, list[str]]:
    return {name: SCHEMAS[name].fieldNames() for name in TABLE_NAMES}


NULL_AUDIT_SQL = null_audit_sql(table_columns())


# --- status_variants ---------------------------------------------------------

# The three status values the shop's systems write.
CANONICAL_STATUSES = STATUSES


def canonical_status(status) -> F.Column:
    """Status folded to its canonical spelling: trimmed, lower case, accents
    on e removed, inner spaces as underscores; null when it folds to none of
    the canonical values."""
    folded = F.regexp_replace(F.translate(F.lower(F.trim(status)), "éèêë", "eeee"), " +", "_")
    return F.when(folded.isin(*CANONICAL_STATUSES), folded)


def status_variants(purchases: DataFrame) -> DataFrame:
    """Every status spelling found in the sales, how often it occurs and the
    canonical status it stands for; ``is_canonical`` marks exact spellings.

    Shows how much delivered or cancelled business the exact-text reports
    leave out because of case, spacing or accent variants.
    """
    return (purchases.groupBy("status").agg(F.count(F.lit(1)).alias("rows"),
                                            F.sum("amount").alias("amount"))
            .select("status", canonical_status(F.col("status")).alias("canonical_status"),
                    F.col("status").isin(*CANONICAL_STATUSES).alias("is_canonical"), "rows", "amount"))


def status_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_variants(read_table(spark, data_dir, "purchases"))


STATUS_VARIANTS_SQL = """
WITH g AS (SELECT status, count(*) AS rows, CAST(sum(amount) AS BIGINT) AS amount FROM purchases GROUP BY status),
f AS (SELECT *, regexp_replace(translate(lower(trim(status, ' ')), 'éèêë', 'eeee'), ' +', '_', 'g') AS folded FROM g)
SELECT status, CASE WHEN folded IN ('livree', 'annulee', 'en_cours') THEN folded END AS canonical_status,
       status IN ('livree', 'annulee', 'en_cours') AS is_canonical, rows, amount
FROM f
"""


# --- refund_delay_by_category ------------------------------------------------

def refund_delay_by_category(refunds: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Days from sale to refund per product category.

    Each refund (copies counted once) is matched with the current version of
    its sale (see :func:`latest_sale_versions`); refunds of unknown sales or
    with a missing date are left out. The category is the sale's product's.
    Per category (null a category of its own): refunds, the least, greatest
    and mean delay in days, and how many refunds are dated before their sale.
    """
    refunded = refunds.select("sale_id").distinct()
    current = latest_sale_versions(purchases.join(refunded, "sale_id", "left_semi")).select(
        "sale_id", "sale_date", "product_id")
    catalogue = bounded_broadcast(products.select("product_id", "category"), PRODUCTS_BROADCAST_MAX_ROWS)
    delays = (refunds.select("refund_id", "sale_id", "refund_date").distinct()
              .join(current, "sale_id").where(F.col("sale_date").isNotNull())
              .join(catalogue, "product_id", "left")
              .select("category", F.datediff("refund_date", "sale_date").alias("_days")))
    return (delays.groupBy("category")
            .agg(F.count(F.lit(1)).alias("refunds"), F.min("_days").alias("min_days"),
                 F.max("_days").alias("max_days"), F.avg("_days").alias("mean_days"),
                 F.count_if(F.col("_days") < 0).alias("before_sale")))


def refund_delay_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_delay_by_category(read_table(spark, data_dir, "refunds"),
                                    read_table(spark, data_dir, "purchases"),
                                    read_table(spark, data_dir, "products"))


REFUND_DELAY_BY_CATEGORY_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC NULLS LAST,
                                              status DESC NULLS LAST, amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                                              month DESC NULLS LAST, shopper_id DESC NULLS LAST,
                                              product_id DESC NULLS LAST, region DESC NULLS LAST,
                                              quantity DESC NULLS LAST) AS rn
                 FROM purchases) WHERE rn = 1),
d AS (SELECT pr.category, CAST(r.refund_date - c.sale_date AS INTEGER) AS days
      FROM (SELECT DISTINCT refund_id, sale_id, refund_date FROM refunds) r
      JOIN cur c ON r.sale_id = c.sale_id
      LEFT JOIN products pr ON c.product_id = pr.product_id
      WHERE c.sale_date IS NOT NULL)
SELECT category, count(*) AS refunds, min(days) AS min_days, max(days) AS max_days,
       avg(days) AS mean_days, count(*) FILTER (WHERE days < 0) AS before_sale
FROM d GROUP BY category
"""


# --- sales_rule_check --------------------------------------------------------

# conditions that every sale should meet, as SQL over the columns of the sales
SALES_RULES = {
    "amount_positive": "amount > 0",
    "quantity_in_range": "quantity BETWEEN 1 AND 4",
    "known_status": "status IN ('livree', 'annulee', 'en_cours')",
    "month_of_date": "month = substr(CAST(sale_date AS STRING), 1, 7)",
}


def rows_breaking_rules(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The rows for which a rule is false, with ``broken_rules``, the names of those rules.

    A rule that is null for a row, as its value is missing, is not broken.
    """
    broken = F.array_compact(F.array(*[F.when(~F.expr(rule), F.lit(name)) for name, rule in rules.items()]))
    return rows.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)


def rule_counts(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per rule, the rows that pass it, break it, or can't be judged; all in one aggregation."""
    def counts(name: str, rule: str):
        return F.struct(F.lit(name).alias("rule_name"), F.count_if(F.expr(rule)).alias("passed"),
                        F.count_if(~F.expr(rule)).alias("broken"), F.count_if(F.expr(rule).isNull()).alias("unknown"))

    return (rows.agg(F.array(*[counts(name, rule) for name, rule in rules.items()]).alias("rules"))
            .select(F.inline("rules")))


def sales_rule_check_job(spark: SparkSession, data_dir: str, rules: dict[str, str] = SALES_RULES) -> DataFrame:
    """Check all sales against ``rules``; those that break one go to a quarantine table."""
    purchases = read_table(spark, data_dir, "purchases")
    write_quarantine(rows_breaking_rules(purchases, rules), f"{new_run_dir(spark, 'sales_quarantine')}/quarantine")
    return rule_counts(purchases, rules)


SALES_RULE_CHECK_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS rule_name, count(*) FILTER (WHERE {rule}) AS passed, "
    f"count(*) FILTER (WHERE NOT ({rule})) AS broken, count(*) FILTER (WHERE ({rule}) IS NULL) AS unknown "
    "FROM purchases" for name, rule in SALES_RULES.items())


# --- shopper_identity_groups -------------------------------------------------

def shopper_identity_groups(shoppers: DataFrame) -> DataFrame:
    """Which shopper ids belong to one person, through e-mail addresses they share.

    Ids and addresses are the nodes of one graph, so an address that thousands
    of ids share adds one link per id. Ids sort before addresses: the smallest
    node of a person is always an id.
    """
    email = F.lower(F.trim("email"))
    links = (shoppers.where(email != "")
             .select(F.concat(F.lit("0"), "shopper_id").alias("id"), F.concat(F.lit("1"), email).alias("address")))
    persons = (connected_components(links, "id", "address").where(F.col("node").startswith("0"))
               .select(F.substring("node", 2, 2 ** 31 - 1).alias("shopper_id"),
                       F.substring("component", 2, 2 ** 31 - 1).alias("person_id")))
    known = (shoppers.select("shopper_id").distinct().join(persons, "shopper_id", "left")
             .withColumn("person_id", F.coalesce("person_id", "shopper_id")))
    sizes = known.groupBy("person_id").agg(F.count(F.lit(1)).alias("id_count"))
    return known.join(sizes, "person_id").select("shopper_id", "person_id", "id_count")


def shopper_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shopper_identity_groups(read_table(spark, data_dir, "shoppers"))


SHOPPER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT shopper_id, lower(trim(email)) AS email FROM shoppers WHERE trim(email) <> ''),
l AS (SELECT DISTINCT a.shopper_id AS a, b.shopper_id AS b FROM e a JOIN e b ON a.email = b.email),
r AS (SELECT DISTINCT shopper_id, shopper_id AS other FROM shoppers
      UNION SELECT r.shopper_id, l.b FROM r JOIN l ON r.other = l.a),
p AS (SELECT shopper_id, min(other) AS person_id FROM r GROUP BY shopper_id)
SELECT shopper_id, person_id, count(*) OVER (PARTITION BY person_id) AS id_count FROM p
"""
