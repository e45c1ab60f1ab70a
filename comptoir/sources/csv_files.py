"""Reading CSV files from storage with Spark's CSV reader.

The files have a header line, comma separators and double-quote quoting; an
empty field is null. Reads are either against a declared schema (the default
for production: no inference pass, types fixed up front) or with types
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from comptoir.tables import PRODUCTS_SCHEMA, REFUNDS_SCHEMA, SHOPPERS_SCHEMA

SALES_CSV_SCHEMA = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("month", T.StringType()),
    T.StructField("shopper_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", T.LongType()),
    T.StructField("status", T.StringType()),
])

# CSV cannot hold the catalogue's spec map; its file has the other columns.
PRODUCTS_CSV_SCHEMA = T.StructType([f for f in PRODUCTS_SCHEMA.fields if f.name != "specs"])

CSV_SCHEMAS = {
    "sales": SALES_CSV_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "products": PRODUCTS_CSV_SCHEMA,
    "refunds": REFUNDS_SCHEMA,
}

_BOM = "\ufeff"
# stands for an unquoted empty field while reading, so that quoted empty text stays text
_NULL = "\0"
_FORMAT = {"header": "true", "quote": '"', "escape": '"', "recursiveFileLookup": "true"}


def read_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType,
             mode: str = "PERMISSIVE", corrupt_column: str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read CSV files against ``schema`` in Spark's ``mode`` (PERMISSIVE,
    DROPMALFORMED or FAILFAST); with ``corrupt_column`` a malformed line's
    text is kept in that extra column. ``multi_line`` allows line breaks inside
    quoted text; each file is then read by one task."""
    options = {**_FORMAT, "mode": mode, "dateFormat": "yyyy-MM-dd", "multiLine": multi_line, "nullValue": _NULL}
    if corrupt_column:
        schema = T.StructType([*schema.fields, T.StructField(corrupt_column, T.StringType())])
        options["columnNameOfCorruptRecord"] = corrupt_column
    return spark.read.schema(schema).options(**options).csv(paths)


def read_sales_csv(spark: SparkSession, paths: str | list[str], mode: str = "PERMISSIVE",
                   corrupt_column: str | None = None) -> DataFrame:
    """Sales files against the declared nine-column schema."""
    return read_csv(spark, paths, SALES_CSV_SCHEMA, mode, corrupt_column)


def read_csv_inferred(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV files with header and column types inferred from the data.

    Inference costs an extra pass over the files and the types follow the
    data (an amount column holding ``'n/a'`` becomes text), so prefer a
    declared schema for production loads. A byte-order mark before the first
    header name is removed from the column name.
    """
    df = spark.read.options(**_FORMAT, inferSchema="true").csv(paths)
    return df.toDF(*[name.lstrip(_BOM) for name in df.columns])


def read_sales_csv_inferred(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Sales files with header and inferred column types."""
    return read_csv_inferred(spark, paths)
