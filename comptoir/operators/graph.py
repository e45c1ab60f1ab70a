"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node reachable from every linked node.

    Returns ``node`` and ``component`` (the smallest node of its component)
    for every node that is not itself the smallest of its component; all other
    nodes are their own component. Null ends link nothing.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    links never grows, components of any shape settle in a number of rounds
    that grows with the logarithm of their size, and each round is stored, so
    a lost executor costs one round at most.
    """
    pairs = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("low")))
             .distinct())
    pairs, mark = _stored_with_mark(pairs)
    while mark[0]:
        both = pairs.unionByName(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = (both.groupBy("node").agg(F.min("low").alias("smallest"))
                    .select("node", F.least("node", "smallest").alias("smallest")))
        larger = (both.where("low > node").join(smallest, "node")
                  .select(F.col("low").alias("node"), F.col("smallest").alias("low")).distinct())
        smallest = larger.groupBy("node").agg(F.min("low").alias("smallest"))
        moved = (larger.join(smallest, "node")
                 .select(F.explode(F.array(F.struct(F.col("low").alias("node"), F.col("smallest").alias("low")),
                                           F.struct("node", F.col("smallest").alias("low")))).alias("pair"))
                 .select("pair.*").where("node != low").distinct())
        pairs, new_mark = _stored_with_mark(moved)
        if new_mark == mark:
            break
        mark = new_mark
    return pairs.select("node", F.col("low").alias("component"))


def _stored_with_mark(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored links with their number and a checksum, equal only for equal sets."""
    table = stored(pairs, "components")
    row = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low")),
                    F.sum(F.xxhash64("low", "node").cast("decimal(38,0)"))).first()
    return table, tuple(row)
