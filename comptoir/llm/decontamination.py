"""Benchmark passages in training documents, found by winnowing.

Of every window of consecutive k-gram hashes of a text only the smallest is
kept as a fingerprint. Two texts that share ``span`` consecutive words share a
whole window and therefore its fingerprint, so joining the fingerprints of
documents and benchmark items misses no such span. Each hit is then extended
word by word to both sides, and counts if the common run has ``span`` words.

An item shorter than ``span`` is looked for as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.words import PUNCTUATION, hash_runs, hash_words, mix, text_slices
from comptoir.session import stored

# documents drop fingerprints that no item has before they leave Python; the
# filter has a fixed size, lets through every fingerprint of the items and few others
_FILTER_BITS = 23


def winnow(words: np.ndarray, offsets: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints of texts laid end to end.

    Every run of ``span`` words within a text holds at least one of them.
    """
    grams = mix(hash_runs(words, gram) + np.uint64(span))
    window = span - gram + 1
    if len(grams) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    count = len(grams) - window + 1
    least = grams[:count].copy()
    for offset in range(1, window):
        np.minimum(least, grams[offset:offset + count], out=least)
    chosen = np.zeros(len(grams), bool)
    for offset in range(window):
        chosen[offset:offset + count] |= grams[offset:offset + count] == least
    places = np.flatnonzero(chosen)
    text = np.searchsorted(offsets, places, "right") - 1
    places = places[places + gram <= offsets[text + 1]]
    return places, grams[places]


def surroundings(words: np.ndarray, offsets: np.ndarray, places: np.ndarray, span: int, outside: int) -> np.ndarray:
    """Per place, the words that any run of ``span`` words through its fingerprint can hold."""
    near = places[:, None] + np.arange(-span, span)
    text = np.searchsorted(offsets, places, "right") - 1
    inside = (near >= offsets[text][:, None]) & (near < offsets[text + 1][:, None])
    return np.where(inside, words[np.where(inside, near, 0)], np.uint64(outside)).view(np.int64)


def _fingerprints(texts: pd.Series, spans: list[tuple[int, int]], reach: int, outside: int,
                  keep: np.ndarray | None = None) -> pd.DataFrame:
    """Per text: its number of words and, as lists, its fingerprints, their places and surroundings."""
    words, offsets = hash_words(texts.tolist(), PUNCTUATION)
    found = []
    for span, gram in spans:
        places, prints = winnow(words, offsets, span, gram)
        if keep is not None:
            passed = keep[prints & np.uint64((1 << _FILTER_BITS) - 1)]
            places, prints = places[passed], prints[passed]
        found.append((places, prints))
    places = np.concatenate([part[0] for part in found])
    order = np.argsort(places, kind="stable")
    places, prints = places[order], np.concatenate([part[1] for part in found])[order].view(np.int64)
    around = surroundings(words, offsets, places, reach, outside)
    cuts = np.searchsorted(places, offsets)
    begins = places - np.repeat(offsets[:-1], np.diff(cuts))
    pieces = [slice(begin, end) for begin, end in zip(cuts, cuts[1:])]
    return pd.DataFrame({"n_words": np.diff(offsets), "prints": [prints[piece] for piece in pieces],
                         "places": [begins[piece] for piece in pieces],
                         "around": [list(around[piece]) for piece in pieces]}, index=texts.index)


_PRINTS = "n_words long, prints array<long>, places array<long>, around array<array<long>>"


def _each_print() -> Column:
    return F.explode(F.arrays_zip("prints", "places", "around")).alias("hit")


def find_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text", span: int = 10, gram: int = 5,
                  broadcast_rows: int = 500_000) -> DataFrame:
    """Per document, the words that lie in ``span`` consecutive words of an item.

    Returns one row per input row: ``id_column``, ``text_key`` (MD5 of the
    text), ``n_words``, ``n_hit`` (words inside a shared run) and ``item_ids``
    (sorted texts of the ids of all items that share a run). Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null
    and empty texts have no words and hit nothing. Repeated rows each get the
    full result; repeated items count once, and an item without an id marks
    words but is not listed. Other columns are ignored.
    """
    lengths = items.select(F.col(item_id).cast("string").alias("item"),
                           F.coalesce(F.col(item_text), F.lit("")).alias("text"))

    def item_prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = np.diff(hash_words(batch["text"].tolist(), PUNCTUATION)[1])
            for size in set(np.minimum(sizes, span).tolist()) - {0}:
                texts = batch.loc[np.minimum(sizes, span) == size, "text"]
                spans = [(size, gram if size == span else size)]
                yield _fingerprints(texts, spans, span, outside=1).assign(text=texts, span=size)

    texts = lengths.select("text").distinct().mapInPandas(item_prints, f"{_PRINTS}, text string, span int")
    texts = stored(texts.withColumn("item_key", F.md5("text")), "benchmark_fingerprints")
    short = [(row[0], row[0]) for row in texts.where(F.col("span") < span).select("span").distinct().collect()]
    prints = texts.select("item_key", "span", _each_print()).select(
        "item_key", "span", F.col("hit.prints").alias("print"), F.col("hit.around").alias("item_around"))
    slot = F.col("print").bitwiseAND((1 << _FILTER_BITS) - 1)
    bits = np.zeros(1 << _FILTER_BITS, bool)
    # one row per 32 slots at most, so its size is bounded whatever the number of items
    for row in (prints.select(F.floor(slot / 32).alias("word"), F.expr("shiftleft(1L, cast(print & 31 as int))").alias("bit"))
                .groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator()):
        bits[row["word"] * 32:row["word"] * 32 + 32] = [row["bits"] >> bit & 1 for bit in range(32)]
    packed = np.packbits(bits)

    def document_prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keep = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for part in text_slices(batch["text"]):
                rows = batch.iloc[part]
                found = _fingerprints(rows["text"], [(span, gram), *short], span, outside=0, keep=keep)
                yield found.assign(id=rows["id"], text_key=rows["text_key"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    scanned = stored(rows.withColumn("text_key", F.md5("text"))
                     .mapInPandas(document_prints, f"{_PRINTS}, id {id_type}, text_key string"), "fingerprint_hits")

    # copies of a text are looked up once
    hits = (scanned.where(F.size("prints") > 0).dropDuplicates(["text_key"]).select("text_key", _each_print())
            .select("text_key", F.col("hit.prints").alias("print"), "hit.places", "hit.around"))
    if prints.count() <= broadcast_rows:
        prints = F.broadcast(prints)

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                same = np.stack(batch["around"]) == np.stack(batch["item_around"])
                middle = same.shape[1] // 2
                before = np.logical_and.accumulate(same[:, :middle][:, ::-1], axis=1).sum(axis=1)
                after = np.logical_and.accumulate(same[:, middle:], axis=1).sum(axis=1)
                runs = pd.DataFrame({"text_key": batch["text_key"], "item_key": batch["item_key"],
                                     "first": batch["places"] - before, "end": batch["places"] + after})
                yield runs[(after > 0) & (before + after >= batch["span"])]

    runs = hits.join(prints, "print").mapInPandas(
        extend, "text_key string, item_key string, first long, end long")
    runs = stored(runs.distinct(), "shared_runs")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("first", "end"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda done, run: F.struct(
            (done["n"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["first"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], run["end"]).alias("upto")))
    words = runs.groupBy("text_key").agg(covered["n"].alias("n_hit"))
    named = lengths.select("item", F.md5("text").alias("item_key")).distinct()
    listed = (runs.select("text_key", "item_key").distinct().join(named, "item_key")
              .groupBy("text_key").agg(F.array_sort(F.collect_set("item")).alias("item_ids")))
    result = words.join(listed, "text_key", "left")
    return scanned.select("id", "text_key", "n_words").join(result, "text_key", "left").select(
        F.col("id").alias(id_column), "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items it shares words with."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no run of words with a benchmark item, with all their columns."""
    texts = find_passages(docs, items).where("n_hit > 0").select("text_key").distinct()
    return docs.join(texts, F.md5(F.coalesce(docs["text"], F.lit(""))) == texts["text_key"], "left_anti")
