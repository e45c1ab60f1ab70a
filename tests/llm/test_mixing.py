"""Targets, repeats and training order of the mix on small tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from comptoir.llm.mixing import (assign_positions, mix_documents, mixed_documents_job, ramped_schedule,
                                 source_targets)


def plain_targets(sizes, weights, share, most):
    """Fill sources by weight, fixing those that overflow, until none does."""
    total, open_sources, target = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        level = (total - sum(target.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_sources}
        target |= {s: most * sizes[s] for s in full}
        open_sources -= full
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_step_by_step_filling(spark, seed):
    rng = random.Random(seed)
    names = [None, "Z", "a", "é", "b", "B2", ""]
    sizes = {name: rng.choice([0, 10, 500, 90_000]) for name in names}
    sizes["a"] += 5
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {row.source: row.target for row in source_targets(frame, ramped_schedule(frame)).collect()}
    order = sorted(filter(lambda name: name is not None, names)) + [None]
    want = plain_targets(sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(order)}, 1.5, 2)
    assert got == pytest.approx(want)


def test_sources_reach_their_targets(spark, sf001):
    rows = mixed_documents_job(spark, sf001).toPandas()
    again = mixed_documents_job(spark, sf001).toPandas()
    assert rows.equals(again)
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert (rows["taken"] <= 2 * rows["size"]).all() and (rows["taken"] % rows["size"].clip(lower=1) == 0).all()
    by_source = rows.groupby(["source_size", "target"]).agg(taken=("taken", "sum"), largest=("size", "max"))
    assert ((by_source["taken"] - by_source.index.get_level_values(1)).abs() <= by_source["largest"]).all()


def test_order_follows_the_moving_weights(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").alias("source"))
    schedule = spark.createDataFrame([("a", 2.0, 0.0), (None, 0.0, 2.0)], "source string, starts double, ends double")
    planned = assign_positions(docs, F.col("source"), F.lit(5), F.xxhash64("doc_id"), schedule, share=1.0, part_rows=300)
    due = planned.select("row.source", F.explode("positions").alias("due")).toPandas()
    early = due[due["due"] < 0.5]
    assert len(due) == 4000 and due["due"].between(0, 1).all()
    # the falling source supplies three quarters of its words in the first half, the rising one a quarter
    assert early["source"].notna().sum() == pytest.approx(1500, abs=5)
    assert early["source"].isna().sum() == pytest.approx(500, abs=5)


def test_odd_rows(spark):
    rows = [(1, "a b", "s", 1), (1, "a b", "s", 1), (2, None, "s", 2), (None, "x " * 9, None, 3), (3, " \t", "t", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, due int")
    mixed = mix_documents(docs)
    assert set(mixed.columns) == set(docs.columns)
    assert {row.doc_id for row in mixed.collect()} <= {1, None}
    assert mix_documents(docs.limit(0)).count() == 0
