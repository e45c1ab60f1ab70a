"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree halves the vectors again and again at the median of a random
projection. All vectors are dealt to the leaves of every tree. A query walks
all trees at once through one priority queue, always opening the branch whose
worst margin so far is best, and is sent to the first leaves that it reaches.
There its exact inner products with all vectors are ranked.

How many leaves a query needs depends on the vectors: few where they form
clusters, most of them where they have little structure. That number is
measured on a sample, for a wanted recall, and so is how many trees reach it
with the fewest leaves.

Leaves that are neighbours in a tree lie together on a shelf, which one task
searches. A query goes once to each shelf that holds leaves it needs, and takes
only its nearest vectors of the whole shelf along.

Longer vectors have larger inner products, but trees compare directions. One
more dimension therefore brings all vectors to the same length, which turns the
largest inner product into the smallest angle.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.session import stored


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors, no longer than ``longest``, with one more dimension that gives all of them length 1."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1, keepdims=True)))
    return np.hstack((scaled, rest)).astype(np.float32)


def lift_queries(queries: np.ndarray) -> np.ndarray:
    """Queries of length 1, without a share of the additional dimension."""
    return np.hstack((queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1)))).astype(np.float32)


class Forest:
    """Random-projection trees of ``2 ** depth`` leaves, fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 11):
        self.trees, self.depth, self.inner = trees, depth, (1 << depth) - 1
        self.planes = np.random.default_rng(seed).standard_normal((trees, self.inner, sample.shape[1])).astype(np.float32)
        self.cuts = np.zeros((trees, self.inner), np.float32)
        for tree in range(trees):
            nodes = [np.arange(len(sample))]
            for node in range(self.inner):
                along = sample[nodes[node]] @ self.planes[tree, node]
                self.cuts[tree, node] = np.median(along) if len(along) else 0
                left = along < self.cuts[tree, node]
                nodes += [nodes[node][left], nodes[node][~left]]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree, numbered through all trees."""
        leaves = np.zeros((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", vectors, self.planes[tree, node])
                node = 2 * node + 1 + (along >= self.cuts[tree, node])
            leaves[:, tree] = node - self.inner + (tree << self.depth)
        return leaves

    def nearest_leaves(self, queries: np.ndarray, count: int) -> list[list[int]]:
        """The first ``count`` leaves that each query reaches, most promising first."""
        along = queries @ self.planes.reshape(-1, self.planes.shape[2]).T
        margins = along.reshape(len(queries), self.trees, self.inner) - self.cuts
        result = []
        for margin_of in margins.tolist():
            queue, found = [(-np.inf, tree, 0) for tree in range(self.trees)], []
            while queue and len(found) < count:
                worst, tree, node = heapq.heappop(queue)
                if node >= self.inner:
                    found.append(node - self.inner + (tree << self.depth))
                    continue
                margin = margin_of[tree][node]
                heapq.heappush(queue, (max(worst, margin), tree, 2 * node + 1))
                heapq.heappush(queue, (max(worst, -margin), tree, 2 * node + 2))
            result.append(found)
        return result


def leaves_needed(forest: Forest, sample: np.ndarray, lifted: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """How many leaves must be searched to find ``recall`` of the sample's ``k`` nearest vectors on average."""
    order = np.argsort(-(queries @ sample.T), axis=1)[:, :k]
    reached = np.empty((len(queries), forest.trees << forest.depth), np.int64)
    for row, leaves in enumerate(forest.nearest_leaves(lift_queries(queries), reached.shape[1])):
        reached[row, leaves] = np.arange(1, len(leaves) + 1)
    # a vector is found with the first of its leaves
    found_after = np.take_along_axis(reached[:, None, :], forest.leaves_of(lifted)[order], axis=2).min(axis=2)
    return int(np.quantile(found_after, recall, method="higher"))


def fitted_forest(sample: np.ndarray, lifted: np.ndarray, queries: np.ndarray, k: int, recall: float,
                  most_trees: int, depth: int, seed: int) -> tuple[Forest, int]:
    """The forest that needs the fewest leaves for ``recall``, and their number."""
    if recall >= 1 or not len(queries) or len(sample) <= k:
        return Forest(lifted, 1, depth, seed), 1 << depth
    forests = [Forest(lifted, trees, depth, seed) for trees in range(1, most_trees + 1)]
    needed = [leaves_needed(forest, sample, lifted, queries, k, recall) for forest in forests]
    best = int(np.argmin(needed))
    return forests[best], needed[best]


def nearest_on_shelf(asking: pd.DataFrame, indexed: pd.DataFrame, k: int, longest: float) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query among those in its leaves."""
    result = []
    indexed = indexed.sort_values("leaf", ignore_index=True)
    points, ids = np.stack(indexed["vector"]), indexed["ids"].tolist()
    lead = np.array([own[0] for own in ids])
    leaves, starts = np.unique(indexed["leaf"], return_index=True)
    # a leaf is compared in slices, so that the scores at hand stay few
    slices = [(leaf, begin, min(begin + 8192, end)) for leaf, start, end in zip(leaves, starts, [*starts[1:], len(points)])
              for begin in range(start, end, 8192)]
    for first in range(0, len(asking), 512):
        part = asking.iloc[first:first + 512]
        vectors = np.stack(part["vector"])
        wanted = np.zeros((len(part), len(leaves)), bool)
        for row, own in enumerate(part["leaves"]):
            wanted[row] = np.isin(leaves, own)
        # sums of products in another order differ in their last bits
        slack = 1e-12 * longest * np.linalg.norm(vectors, axis=1)
        floor = np.full(len(part), -np.inf)
        rows, places = [], []
        for leaf, begin, end in slices:
            visitors = np.flatnonzero(wanted[:, np.searchsorted(leaves, leaf)])
            if not len(visitors):
                continue
            scores = vectors[visitors] @ points[begin:end].T
            if end - begin > k + 1:
                floor[visitors] = np.maximum(floor[visitors], np.partition(scores, -k - 1, axis=1)[:, -k - 1] - slack[visitors])
            row, place = np.nonzero(scores >= floor[visitors, None])
            rows.append(visitors[row])
            places.append(place + begin)
        if not rows:
            continue
        row, place = np.concatenate(rows), np.concatenate(places)
        exact = np.concatenate([(points[place[at:at + 8192]] * vectors[row[at:at + 8192]]).sum(axis=1)
                                for at in range(0, len(row), 8192)])
        order = np.lexsort((lead[place], -exact, row))
        bounds = np.searchsorted(row[order], np.arange(len(part) + 1))
        for query, begin, end in zip(part["id"].tolist(), bounds, bounds[1:]):
            best = order[begin:min(end, begin + k + 1)]
            found = sorted((-exact[at], other) for at in best for other in ids[place[at]] if other != query)[:k]
            result += [(query, other, -score) for score, other in found]
    return pd.DataFrame(result, columns=["query_id", "id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int = 20,
                    trees: int = 3, recall: float = 0.95, leaf_rows: int = 2048, sample_rows: int = 16_384,
                    group_rows: int = 131_072, seed: int = 11) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` by inner product.

    Both tables have ``id_column`` and ``vector_column``. Returns ``query_id``,
    ``rank`` (from 1), the neighbour's id and ``score``. A query's own id is no
    neighbour; equal scores go to smaller ids. Vectors that are null, zero or
    of another length than the most common one, or hold null or non-finite
    components, take no part; nor do rows without an id. Rows repeated with
    the same id count once.

    Up to ``trees`` trees are fitted to ``sample_rows`` vectors, chosen by hash,
    and all vectors are indexed. The sample also tells how many trees and leaves
    give ``recall``; 1.0 searches everything. Leaves hold about ``leaf_rows``
    vectors, or more where the sample is too small for more leaves. A task
    compares about ``group_rows`` vectors with as many queries, or fewer where
    the vectors are so long that either would take more than 64 MB.
    """
    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)))

    rows = usable(vectors)
    id_type = rows.schema["id"].dataType.simpleString()
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    # equal vectors are one entry with its smallest ids, which are all that a result can hold
    by_id = Window.partitionBy("vector").orderBy("id")
    entries = stored(rows.where(F.size("vector") == size).distinct().withColumn("place", F.row_number().over(by_id))
                     .where(F.col("place") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")),
                     "vector_entries")
    asked = stored(usable(queries).where(F.size("vector") == size).distinct(), "vector_queries")

    def sampled(table: DataFrame, count: int) -> np.ndarray:
        chosen = table.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(count).toPandas()["vector"]
        return np.stack(chosen) if len(chosen) else np.zeros((0, max(size, 1)))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = entries.agg(F.count(F.lit(1)), F.max(length)).first()
    longest = longest or 1.0
    sample, questions = sampled(entries, sample_rows), sampled(asked, 256)
    # a leaf needs some vectors of the sample to have a meaningful cut
    depth = max(0, int(np.ceil(np.log2(max(1, min(count / leaf_rows, len(sample) / 16))))))
    lifted = lift(sample, longest)
    forest, needed = fitted_forest(sample, lifted, questions, k, recall, trees, depth, seed)
    group_rows = max(1, min(group_rows, 2 ** 23 // max(size, 1)))
    # neighbouring leaves, as many as a task can hold
    together = min(depth, max(0, int(np.log2(max(1, group_rows * 2 ** depth / max(count, 1))))))

    @F.pandas_udf("array<long>")
    def leaves_of(batch: pd.Series) -> pd.Series:
        return pd.Series(list(forest.leaves_of(lift(np.stack(batch), longest))), dtype=object) if len(batch) else pd.Series([], dtype=object)

    @F.pandas_udf("array<long>")
    def nearest_leaves(batch: pd.Series) -> pd.Series:
        return pd.Series(forest.nearest_leaves(lift_queries(np.stack(batch)), needed) if len(batch) else [], dtype=object)

    shelf_of = lambda leaf: F.shiftright(leaf, together)
    dealt = stored(entries.withColumn("leaf", F.explode(leaves_of("vector"))).withColumn("shelf", shelf_of(F.col("leaf"))), "dealt_vectors")
    sent = stored(asked.withColumn("leaves", nearest_leaves("vector"))
                  .withColumn("shelf", F.explode(F.array_distinct(F.transform("leaves", shelf_of))))
                  .withColumn("leaves", F.filter("leaves", lambda leaf: shelf_of(leaf) == F.col("shelf"))), "dealt_queries")
    # one row per shelf: into how many groups its vectors and its queries are cut
    groups = lambda table, name: table.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / group_rows).cast("int").alias(name))
    shelves = F.broadcast(stored(groups(dealt, "pieces").join(groups(sent, "blocks"), "shelf"), "searched_shelves"))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    dealt = (dealt.join(shelves, "shelf").withColumn("piece", F.pmod(F.xxhash64("vector"), F.col("pieces")).cast("int"))
             .withColumn("block", every("blocks")).drop("pieces", "blocks"))
    sent = (sent.join(shelves, "shelf").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("piece", every("pieces")).drop("pieces", "blocks"))

    def search(asking: pd.DataFrame, indexed: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or indexed.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return nearest_on_shelf(asking, indexed, k, longest)

    keys = ["shelf", "piece", "block"]
    found = sent.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInPandas(search, f"query_id {id_type}, id {id_type}, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    # trees find the same neighbour again, with the same score
    return (found.distinct().withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")
