"""Removal of passages that documents repeat word for word.

Every run of several consecutive sentences is hashed, and equal hashes meet in
one global count. The first run in order of document and place stays; the
sentences of every other one are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.joins import skew_aware_join
from comptoir.session import stored

# a sentence ends after its closing mark and white space, or with its line
_SENTENCE = re.compile(r"[^\n]*?(?:[.!?…]+[^\w\s]*\s+|\n+|$)")


def split_sentences(text: str) -> list[str]:
    """Sentences with all that follows them, so that joining them gives the text."""
    return [piece for piece in _SENTENCE.findall(text) if piece]


def sentence_runs(sentences: list[str], least_sentences: int, least_words: int) -> set[tuple[int, int]]:
    """First and end of the shortest sufficient run from every sentence on, and up to every sentence.

    A passage that is itself sufficient is covered by such runs completely.
    """
    words = np.cumsum([0, *(len(sentence.split()) for sentence in sentences)])
    places = np.arange(len(sentences) + 1)
    end = np.maximum(np.searchsorted(words, words + least_words), places + least_sentences)
    begin = np.minimum(np.searchsorted(words, words - least_words, "right") - 1, places - least_sentences)
    forward = zip(places[end < len(words)].tolist(), end[end < len(words)].tolist())
    return {*forward, *zip(begin[begin >= 0].tolist(), places[begin >= 0].tolist())}


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  least_sentences: int = 3, least_words: int = 20) -> DataFrame:
    """Every document's sentence runs that occurred before: ``id``, ``text_key`` and ``runs``.

    A run has at least ``least_sentences`` sentences and ``least_words``
    words. Case and white space around a sentence don't matter.
    """
    rows = _keyed(docs, id_column, text_column)
    id_type = rows.schema["id"].dataType.simpleString()

    def hash_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found, counts = [], []
                part = batch.iloc[at:at + 500]
                for text in part["text"]:
                    sentences = split_sentences(text)
                    plain = [sentence.strip().lower() for sentence in sentences]
                    runs, seen = sorted(sentence_runs(sentences, least_sentences, least_words)), set()
                    for a, b in runs:
                        run = xxhash.xxh3_64_intdigest("\n".join(plain[a:b]))
                        found.append((run, a, b, run in seen))
                        seen.add(run)
                    counts.append(len(runs))
                hashes = np.array([run[0] for run in found], np.uint64).view(np.int64)
                yield pd.DataFrame({"run": hashes, "first": [run[1] for run in found], "end": [run[2] for run in found],
                                    "again": [run[3] for run in found],
                                    "id": part["id"].repeat(counts).array, "text_key": part["text_key"].repeat(counts).array})

    runs = stored(rows.mapInPandas(hash_all, f"run long, first int, end int, again boolean, id {id_type}, text_key long"),
                  "sentence_runs")
    # what a document repeats from itself is settled; of each run it has one row left to compare
    once = runs.where("not again")
    place = F.struct("id", "text_key")
    origins = (once.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
               .where("origin != latest").select("run", "origin"))
    copied = skew_aware_join(once, origins, "run", "inner").where(place != F.col("origin"))
    return (copied.select("id", "text_key", "first", "end").unionByName(runs.where("again").select("id", "text_key", "first", "end"))
            .groupBy("id", "text_key").agg(F.collect_set(F.struct("first", "end")).alias("runs")))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   least_sentences: int = 3, least_words: int = 20) -> DataFrame:
    """Every document without the passages that an earlier one, or itself, already has.

    Returns one row per input row: ``id_column``, ``text_column`` (what is
    left), ``n_sentences``, ``n_removed`` and ``removed``, the passages taken
    out. Documents are in order of id, null first, then of a hash of the text.
    Rows equal in id and text are one document and share its result. Null texts
    become empty. Other columns are ignored.
    """
    rows = _keyed(docs, id_column, text_column)
    repeats = repeated_runs(docs, id_column, text_column, least_sentences, least_words).select(
        F.col("id").alias("of"), F.col("text_key").alias("of_key"), "runs")

    @F.pandas_udf("text string, n_sentences int, n_removed int, removed array<string>")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        result = []
        for text, covered in zip(texts, runs):
            sentences = split_sentences(text)
            gone = np.zeros(len(sentences) + 2, bool)
            for run in covered if covered is not None else ():
                gone[run["first"] + 1:run["end"] + 1] = True
            edges = np.flatnonzero(np.diff(gone.astype(np.int8)))
            removed = ["".join(sentences[a:b]) for a, b in zip(edges[::2], edges[1::2])]
            left = "".join(s for s, out in zip(sentences, gone[1:]) if not out)
            result.append((left, len(sentences), int(gone.sum()), removed))
        return pd.DataFrame(result, columns=["text", "n_sentences", "n_removed", "removed"])

    matched = rows.join(repeats, (F.col("text_key") == F.col("of_key")) & F.col("id").eqNullSafe(F.col("of")), "left")
    return (matched.select("id", cut("text", "runs").alias("cut"))
            .select(F.col("id").alias(id_column), F.col("cut.text").alias(text_column),
                    "cut.n_sentences", "cut.n_removed", "cut.removed"))


def documents_without_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that repeat an earlier document.

    Two whole sentences are enough: a passage copied from mid-sentence to
    mid-sentence holds few of them.
    """
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), least_sentences=2)
