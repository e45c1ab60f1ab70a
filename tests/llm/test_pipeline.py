"""What each pipeline stage removes and keeps, on given documents with copies and benchmark passages added."""

from __future__ import annotations

import random

import corpus_pipeline
from comptoir.llm.simhash import simhash
from comptoir.session import stored


def test_stages_remove_what_they_should_and_nothing_else(spark, sf001):
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {row.doc_id: row.toxic for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    texts = {row.doc_id: row.text for row in given.collect() if row.text}
    passages = [row.text for row in spark.read.parquet(f"{sf001}/benchmark.parquet").collect() if len((row.text or "").split()) > 20]
    rng = random.Random(4)
    first = 10 ** 9
    # invented documents: words in random order, so that no two are alike
    words = sorted({word for doc, text in texts.items() if labels.get(doc) == 0 for word in text.split()})
    clean = {first + i: " ".join(rng.choices(words, k=400)) for i in range(40)}
    exact = {doc + 100: text for doc, text in clean.items() if doc < first + 10}
    near = {doc + 200: text + " " + rng.choice(words) for doc, text in clean.items() if 10 <= doc - first < 20}
    near = {doc: text for doc, text in near.items() if (simhash(text) ^ simhash(clean[doc - 200])).bit_count() <= 3}
    tested = {first + 300 + i: " ".join([*rng.choices(words, k=200), passage, *rng.choices(words, k=200)])
              for i, passage in enumerate(passages[:20])}
    toxic = {first + 400 + i: texts[doc] + " " + " ".join(rng.choices(texts[doc].split(), k=30))
             for i, doc in enumerate(sorted(doc for doc in texts if labels.get(doc) == 1)[:20])}
    assert len(near) >= 3 and len(tested) == 20 and len(toxic) >= 10
    planted = spark.createDataFrame([*(clean | exact | near | tested | toxic).items()], "doc_id long, text string")
    docs, left = given.unionByName(planted, allowMissingColumns=True), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf001), f"test_{name}")
        left[name] = {row.doc_id for row in docs.select("doc_id").distinct().collect()}
        if name != "mixing":
            assert docs.columns == given.columns
    assert len(left["toxicity"] & toxic.keys()) <= len(toxic) * 0.1
    harmless = {doc for doc in texts if labels.get(doc) == 0} | clean.keys()
    assert len(left["toxicity"] & harmless) >= 0.95 * len(harmless)
    copies = (exact.keys() | near.keys()) & left["toxicity"]
    for doc in copies:
        # the original has the smaller id
        assert doc not in left["near_duplicates"] or doc - (100 if doc in exact else 200) not in left["toxicity"]
    assert clean.keys() & left["toxicity"] <= left["near_duplicates"]
    assert tested.keys() & left["near_duplicates"] and not tested.keys() & left["decontamination"]
    assert clean.keys() & left["near_duplicates"] <= left["decontamination"]
    assert left["secrets"] == left["decontamination"]
    assert left["mixing"] and left["mixing"] <= left["secrets"]
