"""Products to recommend beside another, from the buyers that they share.

Counting common buyers means counting pairs within each shopper's basket of
distinct products. Most baskets are small and list their pairs. A busy account
would list millions, so large baskets are counted by matrix products instead:
the catalogue is cut into pieces, and for two pieces the baskets are rows of
zeros and ones. A basket then costs at most the square of the catalogue's size
in the cheapest of operations, and no task holds more than two pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.operators.joins import bounded_broadcast
from comptoir.operators.ranking import top_k_with_ties
from comptoir.session import stored
from comptoir.tables import PRODUCTS_BROADCAST_MAX_ROWS, read_table

# a basket with more than this share of a piece's products is counted faster as a matrix row
_LARGE_SHARE = 1 / 16
# large baskets that one task counts for two pieces
_BASKETS_PER_TASK = 50_000
_MAX_TASKS = 2_000


def numbered_products(products: DataFrame, piece_products: int) -> tuple[DataFrame, int]:
    """``product_id`` and ``number`` of each product, and how many numbers a piece of the catalogue spans."""
    ids = products.select("product_id").distinct()
    pieces = max(1, -(-ids.count() // piece_products))
    placed = ids.withColumn("piece", F.pmod(F.xxhash64("product_id"), F.lit(pieces)))
    place = F.row_number().over(Window.partitionBy("piece").orderBy("product_id")) - 1
    placed = stored(placed.withColumn("place", place), "product_numbers")
    width = (placed.agg(F.max("place")).first()[0] or 0) + 1
    return placed.select("product_id", (F.col("piece") * width + F.col("place")).cast("int").alias("number")), width


def _matrix(baskets: pd.Series, width: int) -> np.ndarray:
    """A row per basket, with ones at its products' places in their piece."""
    rows = np.zeros((len(baskets), width), dtype="float32")
    rows[np.repeat(np.arange(len(baskets)), baskets.map(len)), np.concatenate(baskets.to_list()) % width] = 1
    return rows


def _count_pieces(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def pairs(pieces: tuple[int, int], counts: np.ndarray) -> pd.DataFrame:
        low, high = np.nonzero(np.triu(counts, 1) if pieces[0] == pieces[1] else counts)
        return pd.DataFrame({"low": low + pieces[0] * width, "high": high + pieces[1] * width, "common_buyers": counts[low, high]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, counts = None, None
        for batch in batches:
            for pieces, rows in batch.groupby(["low_piece", "high_piece"]):
                if pieces != current:
                    if current is not None:
                        yield pairs(current, counts)
                    current, counts = pieces, np.zeros((width, width), dtype="int64")
                # a batch has far fewer rows than float32 can count exactly
                counts += (_matrix(rows["lows"], width).T @ _matrix(rows["highs"], width)).astype("int64")
        if current is not None:
            yield pairs(current, counts)

    return count


def common_buyers(baskets: DataFrame, width: int) -> DataFrame:
    """Per pair of product numbers, ``low`` < ``high``, how many shoppers bought both.

    ``baskets`` is a stored table with one array per shopper, ``basket``, of
    distinct product numbers in order; ``width`` numbers make a piece.
    """
    is_large = F.size("basket") > int(width * _LARGE_SHARE)
    small = (baskets.where(~is_large).select("basket", F.posexplode("basket").alias("place", "low"))
             .select("low", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("high"))
             .withColumn("common_buyers", F.lit(1).cast("long")))

    large = baskets.where(is_large)
    found, last = large.agg(F.count(F.lit(1)), F.max(F.element_at("basket", -1))).first()
    if not found:
        return small.groupBy("low", "high").agg(F.sum("common_buyers").alias("common_buyers"))
    piece = lambda number: F.floor(number / width).cast("int")
    of_piece = lambda name: F.filter("basket", lambda number: piece(number) == F.col(name))
    blocks, pieces = -(-found // _BASKETS_PER_TASK), last // width + 1
    counted = (large.withColumn("pieces", F.array_distinct(F.transform("basket", piece)))
               .select("basket", "pieces", F.explode("pieces").alias("low_piece"))
               .select("basket", "low_piece", F.explode(F.filter("pieces", lambda other: other >= F.col("low_piece"))).alias("high_piece"))
               .select("low_piece", "high_piece", F.pmod(F.xxhash64("basket"), F.lit(blocks)).alias("block"),
                       of_piece("low_piece").alias("lows"), of_piece("high_piece").alias("highs"))
               .repartition(min(_MAX_TASKS, blocks * pieces * (pieces + 1) // 2), "low_piece", "high_piece", "block")
               .sortWithinPartitions("low_piece", "high_piece").drop("block")
               .mapInPandas(_count_pieces(width), "low int, high int, common_buyers long"))
    return small.unionByName(counted).groupBy("low", "high").agg(F.sum("common_buyers").alias("common_buyers"))


def product_recommendations(purchases: DataFrame, products: DataFrame, k: int = 10,
                            piece_products: int = 1000) -> DataFrame:
    """For each product the ``k`` others whose buyers overlap most with its own, ties kept.

    ``similarity`` is the share of common buyers among all buyers of either
    product. Repeated purchases, their status and sales of products that the
    catalogue lacks change nothing; products without common buyers are no pair.
    """
    numbers, width = numbered_products(products, piece_products)
    numbers = bounded_broadcast(numbers, PRODUCTS_BROADCAST_MAX_ROWS)
    baskets = stored(purchases.where(F.col("shopper_id").isNotNull()).select("shopper_id", "product_id")
                     .join(numbers, "product_id").select("shopper_id", "number").distinct()
                     .groupBy("shopper_id").agg(F.sort_array(F.collect_list("number")).alias("basket")).select("basket"), "baskets")
    counted = baskets.select(F.explode("basket").alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = bounded_broadcast(stored(counted, "product_buyers"), PRODUCTS_BROADCAST_MAX_ROWS)
    sized = lambda name, buyers: sizes.select(F.col("number").alias(name), F.col("buyers").alias(buyers))
    both = F.col("common_buyers")
    pair = lambda one, other: F.struct(F.col(one).alias("number"), F.col(other).alias("other"))
    pairs = (common_buyers(baskets, width).join(sized("low", "buyers"), "low").join(sized("high", "other_buyers"), "high")
             .select(F.explode(F.array(pair("low", "high"), pair("high", "low"))).alias("pair"), "common_buyers",
                     (both / (F.col("buyers") + F.col("other_buyers") - both)).alias("similarity"))
             .select("pair.*", "common_buyers", "similarity"))
    best = top_k_with_ties(pairs, ["number"], [F.desc("similarity")], k)
    named = best.join(numbers, "number").join(numbers.select(F.col("product_id").alias("recommended_id"), F.col("number").alias("other")), "other")
    return named.select("product_id", "recommended_id", "common_buyers", "similarity", "rank")


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_recommendations(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products"))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT shopper_id, product_id FROM purchases
           WHERE shopper_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
c AS (SELECT x.product_id, y.product_id AS recommended_id, count(*) AS common_buyers
      FROM b x JOIN b y ON x.shopper_id = y.shopper_id AND x.product_id <> y.product_id GROUP BY ALL),
s AS (SELECT c.*, CAST(common_buyers AS DOUBLE) / (p.buyers + r.buyers - common_buyers) AS similarity
      FROM c JOIN n p ON c.product_id = p.product_id JOIN n r ON c.recommended_id = r.product_id)
SELECT *, CAST(rank() OVER (PARTITION BY product_id ORDER BY similarity DESC) AS INTEGER) AS rank
FROM s QUALIFY rank <= 10
"""
