"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, and two documents are linked if at most
``max_bits`` of them differ. Cut into ``max_bits + spare`` blocks, two such
fingerprints agree on at least ``spare`` whole blocks, so comparing only
fingerprints that share ``spare`` blocks finds every link.

Equal fingerprints are one entry from the start, however many documents share
them. Entries that share blocks are compared in tasks of bounded size, and a
task hands on one link per entry and group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.words import WHITE_SPACE
from comptoir.operators.graph import connected_components
from comptoir.session import stored

_PIECE = 1 << 16


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over the word shingles of a text; 0 for a text without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(WHITE_SPACE).split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    counts, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for begin in range(0, total, _PIECE):
        end = min(begin + _PIECE, total)
        runs = zip(*(words[begin + offset:end + offset] for offset in range(shingle)))
        hashes = np.array([xxhash.xxh64_intdigest(run, seed) for run in map(b" ".join, runs)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a (signed) long."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(value, shingle) for value in texts], np.uint64).view(np.int64))

    return compute(text)


def _block_masks(max_bits: int, spare: int) -> list[int]:
    """Masks of every choice of ``spare`` blocks, as signed longs."""
    cuts = np.linspace(0, 64, max_bits + spare + 1).astype(int)
    blocks = [(1 << int(end)) - (1 << int(begin)) for begin, end in zip(cuts, cuts[1:])]
    return [int(np.uint64(sum(chosen)).view(np.int64)) for chosen in combinations(blocks, spare)]


def _linked_groups(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by group: each fingerprint with the first one it is linked to, directly or not."""
    first = np.arange(len(prints))
    sizes = np.diff(np.append(np.flatnonzero(np.diff(groups, prepend=groups[0] - 1)), len(groups)))
    left = np.repeat(np.cumsum(sizes), sizes) - first
    rows = first[left > 1]
    step = 1
    while len(rows):
        close = np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits
        one, other = rows[close], rows[close] + step
        while len(one):
            a, b = first[one], first[other]
            apart = a != b
            one, other, a, b = one[apart], other[apart], a[apart], b[apart]
            np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
            while (first[first] != first).any():
                first = first[first]
        step += 1
        rows = rows[left[rows] > step]
    moved = np.flatnonzero(first != np.arange(len(first)))
    return prints[moved], prints[first[moved]]


def link_fingerprints(prints: DataFrame, max_bits: int = 3, spare: int = 2,
                      task_rows: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within ``max_bits``, through any chain.

    A group of entries with the same blocks that exceeds ``task_rows`` is cut
    into parts, and every two parts are compared in a task of their own.
    """
    masks = _block_masks(max_bits, spare)
    keyed = prints.select("fp", F.explode(F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(mask)).alias("blocks"))
        for i, mask in enumerate(masks)))).alias("key")).select("fp", "key.*")
    shared = keyed.groupBy("choice", "blocks").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / task_rows).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    dealt = (keyed.join(shared, ["choice", "blocks"]).withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("fp", F.xxhash64("choice", "blocks", F.least("own", "other"),
                                      F.greatest("own", "other")).alias("task")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"fp": np.empty(0, np.int64), "task": np.empty(0, np.int64)})
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            # the last group may go on in the next batch
            whole = int(np.searchsorted(rows["task"].to_numpy(), rows["task"].iloc[-1])) if len(rows) else 0
            rest = rows.iloc[whole:]
            if whole:
                yield linked(rows.iloc[:whole])
        if len(rest):
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _linked_groups(rows["task"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (dealt.repartition("task").sortWithinPartitions("task", "fp")
            .mapInPandas(compare, "a long, b long").distinct())


def _with_components(entries: DataFrame) -> DataFrame:
    """Entries of distinct ``fp`` with the ``component`` that their links put them in."""
    groups = connected_components(link_fingerprints(entries), "a", "b")
    return (entries.join(groups, entries["fp"] == groups["node"], "left")
            .select(*(entries[name] for name in entries.columns), F.coalesce("component", "fp").alias("component")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document's fingerprint and group.

    Returns one row per input row: ``id_column``, ``fp`` (the fingerprint as a
    long) and ``component_id``, the smallest id that is reachable over links of
    at most ``max_bits`` differing bits, itself included. Null and empty texts
    and texts of white space have fingerprint 0 and are linked to each other
    like any others. Rows without an id take part in links but name no group;
    a group of such rows alone has a null ``component_id``. Other columns are
    ignored.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle).alias("fp")),
                    "fingerprints")
    entries = _with_components(prints.groupBy("fp").agg(F.min("id").alias("smallest")))
    named = entries.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = entries.join(named, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_column), "fp", "component_id")


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Of every near-duplicate group, one row with all its columns.

    It is the one with the smallest id, rows without an id last, then the
    smallest hash of its text, then of all its columns.
    """
    text_key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    row_key = F.xxhash64(*(docs[name] for name, kind in docs.dtypes if "map<" not in kind))
    place = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("id"),
                     text_key.alias("text_key"), row_key.alias("row_key"))
    prints = stored(docs.select(place.alias("place"), fingerprint(docs["text"]).alias("fp")), "fingerprints")
    counted = prints.groupBy("fp", "place").agg(F.count(F.lit(1)).alias("copies"))
    entries = stored(counted.groupBy("fp").agg(F.min(F.struct("place", "copies")).alias("first")), "first_rows")
    kept = stored(_with_components(entries).groupBy("component").agg(F.min("first").alias("first"))
                  .select("first.place.text_key", "first.place.row_key", "first.copies"), "kept_rows")

    def rows_of(chosen: DataFrame) -> DataFrame:
        return docs.join(chosen, (text_key == chosen["text_key"]) & (row_key == chosen["row_key"]), "left_semi")

    # only rows that have exact repeats need to be moved to drop them
    repeated = rows_of(kept.where("copies > 1")).select(F.struct("*").alias("row"), text_key.alias("text_key"), row_key.alias("row_key"))
    return rows_of(kept.where("copies = 1")).unionByName(
        repeated.dropDuplicates(["text_key", "row_key"]).select("row.*"))
