"""Data-quality audits: null counts, copies and dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.joins import IDS_BROADCAST_MAX_ROWS, bounded_broadcast
from comptoir.session import stored


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, null_count, row_count``.

    All columns are counted in a single aggregation pass over the table, then
    turned into rows with ``unpivot``.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    stacked = F.stack(F.lit(len(df.columns)),
                      *[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.col(f"_n{i}"))])
    return counts.select(F.lit(table_name).alias("table_name"),
                         stacked.alias("column_name", "null_count"),
                         F.col("_rows").alias("row_count"))


def repeated_rows(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Distinct full rows occurring at least twice, with their number of copies.

    Grouping treats nulls as equal, so rows equal up to nulls are copies. Few
    rows of a table are copies, so the rows' hashes are counted first, and only
    rows that share one are held and compared in full.
    """
    row_hash = F.xxhash64(*df.columns)
    shared = stored(df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
                    .where("_rows > 1").select("_hash"), "shared_row_hashes")
    suspects = df.withColumn("_hash", row_hash).join(bounded_broadcast(shared, IDS_BROADCAST_MAX_ROWS), "_hash", "left_semi")
    return (suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_column))
            .where(F.col(count_column) >= 2))


def dangling_values(referencing: DataFrame, column: str, referenced: DataFrame,
                    referenced_column: str, check_name: str) -> DataFrame:
    """Values of ``referencing[column]`` absent from ``referenced[referenced_column]``.

    Both sides are counted in one aggregation by value (combined before the
    shuffle, so a hot value costs nothing extra), which holds each value once
    and needs no sorted join. Nulls are never reported.
    """
    uses = referencing.select(F.col(column).alias("key_value"), F.lit(1).cast("long").alias("uses"))
    keys = referenced.select(F.col(referenced_column).alias("key_value"), F.lit(0).cast("long").alias("uses"))
    counted = (uses.unionByName(keys).where(F.col("key_value").isNotNull())
               .groupBy("key_value").agg(F.sum("uses").alias("row_count"), F.min("uses").alias("_least")))
    return (counted.where(F.col("_least") == 1)
            .select(F.lit(check_name).alias("check_name"), "key_value", "row_count"))
