"""Join helpers: checked broadcasts, existence labelling and hot-key splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import stored

# rows of one key that a single task holds in comfort
HOT_ROWS = 1_000_000
# ids of some 20 bytes that every executor can hold a copy of
IDS_BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(dimension: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``dimension`` for broadcast when it holds at most ``max_rows`` rows.

    The count is a cheap job over a small table and proves the size bound
    before every executor receives a copy. Broadcasting the product catalogue
    is also what keeps a hot product (one product can carry a large share of
    all sales) from landing in a single join task. Above the bound the table
    is returned unchanged and the join falls back to a shuffle join, where
    adaptive execution splits skewed partitions.
    """
    if dimension.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dimension)
    return dimension


def label_existence(left: DataFrame, right_keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``left[key]`` occur among ``right_keys[key]``?

    One left join against the distinct non-null right keys, instead of a semi
    join plus an anti join over the same inputs. Null keys are never found.
    """
    found = (right_keys.where(F.col(key).isNotNull()).select(key).distinct()
             .withColumn(flag, F.lit(True)))
    return (left.join(found, on=key, how="left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def hot_keys(facts: DataFrame, key: str, min_rows: int = HOT_ROWS) -> DataFrame | None:
    """Values of ``key``, null included, that at least ``min_rows`` rows share.

    Returns ``hot_key`` and ``pieces``, the number of tasks its rows deserve,
    or None if no value is that common. The bound is a fixed number of rows,
    what one task holds in comfort, so it doesn't loosen as the table grows.
    There is at most one hot value per ``min_rows`` facts: a trillion facts
    give a table of some megabytes, small enough to broadcast.
    """
    if facts.count() < min_rows:
        return None
    counted = facts.groupBy(F.col(key).alias("hot_key")).agg(F.count(F.lit(1)).alias("rows"))
    hot = stored(counted.where(F.col("rows") >= min_rows)
                 .select("hot_key", F.ceil(F.col("rows") / min_rows).alias("pieces")), "hot_keys")
    return None if hot.isEmpty() else hot


def skew_aware_join(facts: DataFrame, dimension: DataFrame, key: str, how: str = "left",
                    min_rows: int = HOT_ROWS, source: DataFrame | None = None) -> DataFrame:
    """Join a large fact table to a large dimension when a few keys are hot.

    Facts of a hot key (see :func:`hot_keys`; e.g. a counter account, or the
    null of anonymous sales) are dealt into pieces by a hash of their row, and
    the dimension rows of that key are repeated once per piece. No task holds
    a whole hot key, and the result equals the plain join. ``how`` is
    ``inner`` or ``left``.

    Where ``facts`` are costly to compute, name the stored table that they
    come from as ``source``: hot keys are then looked up there. It must hold
    at least as many rows of each key.
    """
    hot = hot_keys(facts if source is None else source, key, min_rows)
    if hot is None:
        return facts.join(dimension, key, how)

    def with_pieces(side: DataFrame) -> DataFrame:
        return (side.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("hot_key")), "left")
                .withColumn("pieces", F.coalesce("pieces", F.lit(1).cast("long"))).drop("hot_key"))

    row_hash = F.xxhash64(*[name for name, kind in facts.dtypes if "map<" not in kind])
    dealt = with_pieces(facts).withColumn("_piece", F.pmod(row_hash, F.col("pieces"))).drop("pieces")
    repeated = (with_pieces(dimension.where(F.col(key).isNotNull()))
                .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
                .drop("pieces"))
    return dealt.join(repeated, [key, "_piece"], how).drop("_piece")


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner",
                   max_rows: int = 200_000, hot_min_rows: int = HOT_ROWS) -> DataFrame:
    """Join facts to a dimension table, broadcasting it when its size is proven.

    At most ``max_rows`` rows (counted first): broadcast hash join, no
    shuffle of the facts, and a hot key costs nothing extra. Above it: the
    hot-key split of :func:`skew_aware_join`, so a key holding a large share
    of the facts still never fills one shuffle partition. Same rows either way.
    """
    if dimension.limit(max_rows + 1).count() <= max_rows:
        return facts.join(F.broadcast(dimension), key, how)
    return skew_aware_join(facts, dimension, key, how, min_rows=hot_min_rows)
