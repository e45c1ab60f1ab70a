"""Toxicity scores from a linear classifier on character n-grams.

Features are the distinct character n-grams of a text, hashed into a fixed
number of slots. Each is scaled by its naive Bayes log-count ratio, the log of
how much more common it is in toxic than in other labelled texts, and a
logistic regression learns the weights of the scaled features.

The classifier is fitted on a bounded sample of the labelled texts; every text
is scored in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOT_BITS = 18
SIZES = (4, 5, 6)


def ngram_slots(text: str | None) -> np.ndarray:
    """The slots of the distinct character n-grams of a text, case ignored."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    slots = []
    runs = codes
    for size in range(2, SIZES[-1] + 1):
        runs = runs[:-1] * np.uint32(0x01000193) + codes[size - 1:]
        if size in SIZES:
            slots.append(((runs ^ (runs >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS))
        if not len(runs):
            break
    slots = np.concatenate(slots) if slots else np.empty(0, np.uint32)
    # of all places with the same slot, the one written last stays
    last = ngram_slots.last
    places = np.arange(len(slots))
    last[slots] = places
    return slots[last[slots] == places]


ngram_slots.last = np.zeros(1 << SLOT_BITS, np.int64)


def fit_classifier(texts: list[str | None], toxic: np.ndarray, smoothing: float = 0.5,
                   least_evidence: float = 3.0, penalty: float = 1.0, steps: int = 80) -> np.ndarray:
    """Weight per slot and, last, the intercept.

    A slot takes part if its log-count ratio is at least ``least_evidence``
    standard errors from zero. Without texts of both classes, all scores are
    the share of toxic texts.
    """
    weights = np.zeros((1 << SLOT_BITS) + 1)
    share = (toxic.sum() + 0.01) / (len(toxic) + 1)
    weights[-1] = np.log(share / (1 - share))
    if len(set(toxic.tolist())) < 2:
        return weights
    counts = np.full((2, 1 << SLOT_BITS), smoothing)
    for text, label in zip(texts, toxic):
        counts[int(label), ngram_slots(text)] += 1
    texts_of = np.array([[len(toxic) - toxic.sum()], [toxic.sum()]])
    ratio = np.log(counts[1] / texts_of[1]) - np.log(counts[0] / texts_of[0])
    used = np.abs(ratio) >= least_evidence * np.sqrt((1 / counts).sum(axis=0))
    ratio[~used] = 0.0

    slots = [found[used[found]] for found in map(ngram_slots, texts)]
    rows = np.repeat(np.arange(len(slots)), [len(found) for found in slots])
    slots, number = np.unique(np.concatenate(slots), return_inverse=True)
    scale = ratio[slots]
    # gradient descent with a step per weight that shrinks with its past gradients
    learned = np.zeros(len(slots) + 1)
    learned[-1] = weights[-1]
    past = np.full(len(learned), 1e-8)
    for _ in range(steps):
        margin = np.bincount(rows, (learned[:-1] * scale)[number], minlength=len(texts)) + learned[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        gradient = np.append(scale * np.bincount(number, error[rows], minlength=len(slots))
                             + penalty * learned[:-1], error.sum())
        past += gradient ** 2
        learned -= 0.1 * gradient / np.sqrt(past)
    weights[slots], weights[-1] = learned[:-1] * scale, learned[-1]
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   sample_rows: int = 8192) -> np.ndarray:
    """Fit the classifier on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is no label);
    ``learn_from`` limits which of its rows may be used. The sample is chosen
    by a hash of the id, so reruns learn the same. It is the only part of the
    texts that one task reads whole.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    if learn_from is not None:
        usable = usable.where(learn_from)
    sample = (usable.select(F.col("doc_id").alias("id"), F.col("toxic").cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(sample_rows))
    # at most sample_rows ids and labels go to every executor
    texts = (docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id")
             .select("id", "text", "label").repartition(1).sortWithinPartitions("id", "text"))

    def fit(batches):
        parts = [pd.DataFrame({"text": [], "label": []}), *batches]
        sampled = pd.concat([part[["text", "label"]] for part in parts])
        weights = fit_classifier(sampled["text"].tolist(), sampled["label"].to_numpy(float))
        yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    fitted = texts.mapInPandas(fit, "weights binary").first()
    if fitted is None:
        return fit_classifier([], np.empty(0)).astype(np.float32)
    return np.frombuffer(fitted["weights"], np.float32)


def toxicity_score(text: Column, weights: np.ndarray) -> Column:
    """Chance from 0 to 1 that a text is toxic; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        slots, bias = weights[:-1], float(weights[-1])
        margins = np.array([slots[ngram_slots(value)].sum(dtype=np.float64) + bias for value in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return score(text)


def document_toxicity_job(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out.

    A quarter of the ids is held out: their labels are never learned from.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose toxicity is below ``threshold``, with all their columns.

    If the labels are too few to tell toxic texts from others, all documents stay.
    """
    weights = learn_toxicity(docs, labels)
    if not weights[:-1].any():
        return docs
    return docs.where(toxicity_score(F.col("text"), weights) < threshold)
