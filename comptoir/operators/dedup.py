"""Keeping one current version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, priority: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``priority`` (nulls lowest), then the rest.

    A single aggregation of ``max(struct(priority..., other columns...))``:
    partial aggregation collapses versions before the shuffle, so a key with
    many versions costs no more than one row per task. Rows tied on every
    column are identical, so the choice is deterministic.
    """
    others = [c for c in df.columns if c != key and c not in priority]
    ordered = [*priority, *others]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns]))
