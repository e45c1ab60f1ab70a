"""Ranking with ties and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                    k: int, rank_column: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` within their partition is at most ``k``.

    Ties share a rank and leave a gap, so a group can yield more than ``k``
    rows. The filter on ``rank <= k`` with a literal lets Spark insert a
    group limit before the shuffle, so each task forwards at most its own
    top-k candidates per group, however large a group is.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_column, F.rank().over(window))
            .where(F.col(rank_column) <= F.lit(k)))


def labels_by_rank(rank: Column, labels: Sequence[str]) -> Column:
    """Map rank 1, 2, ... to ``labels[0], labels[1], ...``; null past the end."""
    expr = None
    for position, label in enumerate(labels, start=1):
        expr = (F.when(rank == position, F.lit(label)) if expr is None
                else expr.when(rank == position, F.lit(label)))
    return expr
