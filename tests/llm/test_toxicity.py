"""Held-out accuracy of the toxicity classifier, and its defined edge cases."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from comptoir.llm.toxicity import (document_toxicity_job, drop_toxic, fit_classifier, learn_toxicity,
                                   ngram_slots, toxicity_score)
from tests.conftest import data_root


def test_held_out_documents_are_told_apart(spark):
    folder = f"{data_root()}/sf0.1"
    scored = document_toxicity_job(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert ((held["predicted"] == held["toxic"]).mean()) >= 0.97
    assert held.loc[held["toxic"] == 1, "score"].mean() > 0.5 > held.loc[held["toxic"] == 0, "score"].mean()


def test_slots_are_distinct_and_ignore_case():
    text = "Some Text, some text " * 50
    assert len(set(ngram_slots(text).tolist())) == len(ngram_slots(text))
    assert set(ngram_slots(text)) == set(ngram_slots(text.upper()))
    assert len(ngram_slots(None)) == len(ngram_slots("")) == 0


def test_learns_and_filters_invented_texts(spark):
    # invented texts: the marker word stands for abuse
    rows = [(i, f"plain words number {i * 7919} here" + (" grumblefrump" if i % 3 == 0 else ""), "x")
            for i in range(300)] + [(None, None, None), (1000, "", "y"), (1001, "b " * 50000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(5000, 1), (None, 1), (7, None)],
                                   "doc_id long, toxic int")
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.collect()]
    assert len(ids) == 203 and not any(i is not None and i < 300 and i % 3 == 0 for i in ids)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    weights = learn_toxicity(docs, labels)
    assert docs.select(toxicity_score(F.col("text"), weights)).first()[0] < 0.3
    assert docs.limit(0).select(toxicity_score(F.col("text"), weights)).count() == 0
    one_class = fit_classifier(["a", "b"], np.zeros(2))
    assert not one_class[:-1].any()


def test_too_few_labels_drop_nothing(spark):
    docs = spark.createDataFrame([(1, "calm words"), (2, "other words"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert drop_toxic(docs, labels).count() == 3
