"""Recall and exactness of the nearest neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from comptoir.llm import neighbours
from comptoir.llm.neighbours import fitted_forest, nearest_embeddings_job, nearest_vectors
from tests.conftest import data_root


def brute_force(ids, vectors, queries, k):
    for query in queries:
        scores = vectors @ vectors[ids.index(query)]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        yield query, [(ids[i], scores[i]) for i in order]


def test_recall_on_given_embeddings(spark):
    folder = f"{data_root()}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids, vectors = [row.vec_id for row in rows], np.array([row.embedding for row in rows], float)
    found = nearest_embeddings_job(spark, folder).toPandas().sort_values(["query_id", "rank"])
    hits = total = 0
    for query, want in brute_force(ids, vectors, [i for i in ids if i % 20 == 0], 20):
        got = found[found["query_id"] == query]
        assert got["rank"].tolist() == list(range(1, 21)) and got["score"].is_monotonic_decreasing
        hits, total = hits + len(set(got["vec_id"]) & {i for i, _ in want}), total + 20
    assert hits / total >= 0.9


def test_copies_odd_vectors_and_full_search(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(4).tolist(), "x") for i in range(90)] + [(i, [1.0, 2.0, 0.0, -1.0], "y") for i in range(100, 400)]
    odd = [(500, None, "z"), (501, [0.0] * 4, "z"), (502, [1.0, None, 1.0, 1.0], "z"), (503, [float("nan")] * 4, "z"),
           (504, [float("inf"), 1.0, 1.0, 1.0], "z"), (505, [1.0], "z"), (506, [], "z"), (None, [1.0] * 4, "z"), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    found = nearest_vectors(frame, frame.where("vec_id % 20 = 0 or vec_id > 499"), "vec_id", "embedding", k=7,
                            recall=1.0, group_rows=30, leaf_rows=4).toPandas()
    ids, vectors = [row[0] for row in rows], np.array([row[1] for row in rows])
    for query, want in brute_force(ids, vectors, [i for i in ids if i % 20 == 0], 7):
        got = found[found["query_id"] == query].sort_values("rank")
        assert got["vec_id"].tolist() == [i for i, _ in want]
        assert np.allclose(got["score"], [score for _, score in want])
    assert found["query_id"].max() < 400
    assert nearest_vectors(frame.limit(0), frame, "vec_id", "embedding").count() == 0


def recall_of(frame, vectors, k=10, **options):
    found = nearest_vectors(frame, frame.where("vec_id % 20 = 0"), "vec_id", "embedding", k=k, **options).toPandas()
    want = {(query, other) for query, near in brute_force(list(range(len(vectors))), vectors, range(0, len(vectors), 20), k) for other, _ in near}
    return len(want & set(zip(found["query_id"], found["vec_id"]))) / len(want)


@pytest.mark.parametrize("lengths", ["equal", "unequal"])
def test_recall_on_clusters_with_a_small_share_of_leaves(spark, lengths, monkeypatch):
    rng = np.random.default_rng(5)
    shares = []

    def watched(*arguments):
        forest, leaves = fitted_forest(*arguments)
        shares.append(leaves / (1 << forest.depth))
        return forest, leaves

    monkeypatch.setattr(neighbours, "fitted_forest", watched)
    for count in (2000, 8000):
        centres = rng.standard_normal((count // 40, 16)) * 3
        vectors = centres[rng.integers(len(centres), size=count)] + rng.standard_normal((count, 16)) * 0.3
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        if lengths == "unequal":
            vectors *= rng.uniform(0.5, 2, (count, 1))
        frame = spark.createDataFrame(pd.DataFrame({"vec_id": range(count), "embedding": vectors.tolist()}))
        assert recall_of(frame, vectors, leaf_rows=64) >= 0.9
    assert shares[1] < shares[0] < 1
