"""Declared schemas of the five retail tables and their loaders.

Tables are read with their declared schema rather than an inferred one, so a
job's plan is fixed before any data is touched and Parquet scans prune columns
and push filters down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("month", T.StringType()),
    T.StructField("shopper_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SHOPPERS_SCHEMA = T.StructType([
    T.StructField("shopper_id", T.StringType()),
    T.StructField("shopper_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("is_premium", T.BooleanType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("min_price", T.LongType()),
    T.StructField("max_price", T.LongType()),
    T.StructField("tags", T.StringType()),
    T.StructField("specs", T.MapType(T.StringType(), T.StringType())),
])

REFUNDS_SCHEMA = T.StructType([
    T.StructField("refund_id", T.StringType()),
    T.StructField("refund_date", T.DateType()),
    T.StructField("shopper_id", T.StringType()),
    T.StructField("sale_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("refund_amount", T.LongType()),
    T.StructField("reason", T.StringType()),
])

PURCHASE_FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WEB_SALES_SCHEMA = T.StructType([
    T.StructField("web_sale_id", T.LongType()),
    T.StructField("sold_on", T.DateType()),
    T.StructField("shopper_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", T.LongType()),
    T.StructField("discount_pct", T.IntegerType()),
    T.StructField("delivery_days", T.IntegerType()),
    T.StructField("is_gift", T.BooleanType()),
])

WEB_REFUNDS_SCHEMA = T.StructType([
    T.StructField("web_refund_id", T.LongType()),
    T.StructField("web_sale_id", T.LongType()),
    T.StructField("refund_date", T.DateType()),
    T.StructField("refund_amount", T.LongType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SHOP_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "refunds": REFUNDS_SCHEMA,
    "purchase_feed": PURCHASE_FEED_SCHEMA,
}

TABLE_NAMES = tuple(SHOP_SCHEMAS)
SCHEMAS = SHOP_SCHEMAS | {"web_sales": WEB_SALES_SCHEMA, "web_refunds": WEB_REFUNDS_SCHEMA,
                          "events": EVENTS_SCHEMA}

# The product catalogue is a fixed-size dimension (a few thousand rows that do
# not grow with sales); joins may broadcast it once its row count is checked
# against this bound.
PRODUCTS_BROADCAST_MAX_ROWS = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, stored as ``<data_dir>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RetailTables:
    """The shops' five inputs, read once so every report of a run sees the same files."""

    purchases: DataFrame
    shoppers: DataFrame
    products: DataFrame
    refunds: DataFrame
    purchase_feed: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RetailTables":
        return cls(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}
