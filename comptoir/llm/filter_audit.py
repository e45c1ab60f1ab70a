"""How quality filters interact: what each removes, in every order of applying them.

Five filters judge whole texts. Four look at a text alone; the fifth removes a
text that a document with a smaller id has too, wherever that document lies.
Copies are found with radix tries. Each task first collapses the copies among
the rows that it reads, so a text that very many documents share travels once
per block of rows. What is left is range-partitioned by text prefixes, as long
as it takes for a range to fit a task, and each range is inserted into a
compressed trie that holds the smallest id at the end of every text.

Each document then is a mask of the filters it fails. All orders follow from
the number of documents per mask, so the texts are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.session import stored

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, MARKUP, COPY = (1 << bit for bit in range(len(FILTERS)))
_CAPITALS = bytes(range(65, 91))
_NOT_CAPITALS = bytes(set(range(256)) - set(_CAPITALS))
_NOT_MARKUP = bytes(set(range(256)) - set(b"#$%&*|"))
# text prefixes grow by this factor until the texts that share one fit a task
_FIRST_PREFIX, _PREFIX_GROWTH = 8, 8


class TextTrie:
    """A compressed trie of texts with the smallest id at the end of each.

    A node is a list: its smallest id, or None where no text ends, and a
    dictionary from the first byte of each edge to the edge's label and node.
    """

    def __init__(self):
        self.root = [None, {}]

    def insert(self, text: bytes, number: int) -> list:
        """Add a text and return the node that it ends at."""
        node, at, size = self.root, 0, len(text)
        while at < size:
            edge = node[1].get(text[at])
            if edge is None:
                end = [None, {}]
                node[1][text[at]] = (text[at:], end)
                node = end
                break
            label, below = edge
            if not text.startswith(label, at):
                shared = shared_length(label, text, at)
                below = [None, {label[shared]: (label[shared:], below)}]
                node[1][text[at]] = (label[:shared], below)
                label = label[:shared]
            node, at = below, at + len(label)
        if node[0] is None or number < node[0]:
            node[0] = number
        return node


def shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` the text has at ``at``, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def text_mask(text: bytes, characters: int) -> int:
    """The filters that a text fails by itself."""
    words = text.split()
    capitals = len(text.translate(None, _NOT_CAPITALS))
    return (SHORT * (len(words) < 200) | REPETITIVE * (100 * len(set(words)) < 50 * len(words))
            | SHOUTING * (100 * capitals > 3 * characters) | MARKUP * bool(text.translate(None, _NOT_MARKUP)))


def _flag_copies(rows: pd.DataFrame, ends: list) -> pd.DataFrame:
    """Mark rows whose text a smaller id has, by their ends in a trie of all texts."""
    copy = np.fromiter((end[0] < number for end, number in zip(ends, rows["id"].tolist())), bool, len(rows))
    return rows.assign(mask=rows["mask"].to_numpy() | np.where(copy, COPY, 0).astype(np.int32))


def _judge_batch(batch: pd.DataFrame) -> pd.DataFrame:
    masks = [text_mask(text, size) for text, size in zip(batch["text"], batch["characters"])]
    batch = batch.assign(mask=np.array(masks, np.int32), rows=1)
    known, nameless = batch[batch["id"].notna()].astype({"id": "int64"}), batch[batch["id"].isna()]
    trie = TextTrie()
    ends = [trie.insert(text, number) for text, number in zip(known["text"], known["id"].tolist())]
    known = _flag_copies(known, ends)
    copies = (known["mask"] & COPY) > 0
    # repeated rows of one id go on as one
    first = known.assign(end=[id(end) for end in ends])[~copies].groupby(["end", "part"], sort=False)
    open_rows = first.agg({"id": "first", "mask": "first", "rows": "sum", "text": "first"}).reset_index()
    done = pd.concat([known[copies], nameless]).assign(text=None)
    return pd.concat([done, open_rows])[["id", "part", "mask", "rows", "text"]].astype({"id": "Int64"})


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Masks of all rows; texts go on only from rows that no other one here proves a copy."""
    # nothing of a batch is held while the next one is read
    return map(_judge_batch, batches)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Final masks of a range of texts, which only the trie holds."""
    trie, ends, rows = TextTrie(), [], []
    for batch in batches:
        ends += [trie.insert(text, number) for text, number in zip(batch["text"], batch["id"].tolist())]
        rows.append(batch[["id", "part", "mask", "rows"]].copy())
    if ends:
        yield _flag_copies(pd.concat(rows, ignore_index=True), ends)


def by_text_prefix(texts: DataFrame, range_bytes: int) -> DataFrame:
    """Range-partition rows of ``text`` and ``size`` by prefixes that few enough texts share.

    Prefixes start short and grow only where texts of more than ``range_bytes``,
    or of a 64th of everything, share one. That is the case for so few prefixes
    at a time that they can be broadcast. Copies of one text always stay
    together.
    """
    total = texts.agg(F.sum("size")).first()[0] or 0
    crowd = min(range_bytes, max(total // 64, 1 << 20))
    length = _FIRST_PREFIX
    texts = texts.withColumn("prefix", F.substring("text", 1, length)).withColumn("open", F.lit(True))
    while True:
        shared = texts.where("open").groupBy("prefix").agg(F.sum("size").alias("bytes"), F.max("size").alias("longest"))
        crowded = stored(shared.where((F.col("bytes") > crowd) & (F.col("longest") > length))
                         .select(F.col("prefix").alias("crowded")), "crowded_prefixes")
        if crowded.isEmpty():
            ranges = int(total // range_bytes) + 1
            return texts.repartitionByRange(ranges, "prefix").drop("prefix", "open")
        length *= _PREFIX_GROWTH
        texts = (texts.join(F.broadcast(crowded), F.col("open") & (F.col("prefix") == F.col("crowded")), "left")
                 .withColumn("open", F.col("crowded").isNotNull())
                 .withColumn("prefix", F.when(F.col("open"), F.substring("text", 1, length)).otherwise(F.col("prefix")))
                 .drop("crowded"))


def failed_filters(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang",
                   range_bytes: int = 64 << 20) -> DataFrame:
    """The filters that documents fail: ``id``, ``part``, ``mask`` (bit n for filter n) and ``rows``.

    Rows that agree in id, part and mask may be counted together. Null texts
    and parts are empty. A null id is neither smaller nor larger than another,
    and repeated rows of one id are no copies of each other.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    read = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"),
                       text.cast("binary").alias("text"), F.length(text).alias("characters"))
    judged = stored(read.mapInPandas(_judge, "id long, part string, mask int, rows long, text binary")
                    .withColumn("size", F.octet_length("text").cast("long")), "judged_texts")
    open_rows = by_text_prefix(judged.where("text is not null"), range_bytes)
    compared = open_rows.select("id", "part", "mask", "rows", "text").mapInPandas(
        _compare, "id long, part string, mask int, rows long")
    return compared.unionByName(judged.where("text is null").select("id", "part", "mask", "rows"))


def _audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders of the filters for one part, from its documents per mask."""
    masks = np.arange(1 << len(FILTERS))
    totals = {name: np.bincount(counts["mask"], counts[name], len(masks)).astype(np.int64) for name in ("rows", "good", "toxic")}
    failed = np.array([mask.bit_count() for mask in masks.tolist()])
    orders = list(permutations(range(len(FILTERS))))
    result = []
    for order in orders:
        gone = np.zeros(len(masks), bool)
        for step, bit in enumerate(order, 1):
            fails = masks >> bit & 1 == 1
            here = fails & ~gone
            # a mask with n filters is removed by each of them in one n-th of all orders
            shapley = (totals["rows"][fails] * (len(orders) // failed[fails])).sum()
            result.append(("".join(FILTERS[each] for each in order), step, totals["rows"][~gone & ~fails].sum(),
                           totals["rows"][here].sum(), totals["rows"][fails & gone].sum(), totals["rows"][1 << bit],
                           totals["good"][here].sum(), totals["toxic"][here].sum(), shapley))
            gone |= fails
    table = pd.DataFrame(result, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                          "good_lost", "toxic_lost", "shapley"])
    table.insert(0, "part", counts["part"].iloc[0])
    return table


def audit_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "lang", range_bytes: int = 64 << 20) -> DataFrame:
    """What each filter removes at each step of each order, per value of ``part_column``.

    The filters remove a text with: A, under 200 words; B, fewer distinct words
    than half of all; C, over 3% of its characters in A-Z; D, any of
    ``#$%&*|``; E, the text of a document with a smaller id. ``labels`` has
    ``id_column``, ``quality`` and ``toxic``; an id labelled several times
    counts as good or toxic if one label says so.

    One row per part, ``filter_order`` and ``step``: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but were gone before),
    ``unique_fails`` (fail no other filter), ``good_lost``, ``toxic_lost``
    and ``shapley``, what its filter removes in all orders together. Other
    columns are ignored; an empty table gives no rows.
    """
    masks = (failed_filters(docs, id_column, text_column, part_column, range_bytes)
             .groupBy("id", "part", "mask").agg(F.sum("rows").alias("rows")))
    told = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("of")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    counts = (masks.join(told, F.col("id") == F.col("of"), "left").groupBy("part", "mask")
              .agg(F.sum("rows").alias("rows"), F.sum(F.when(F.col("good") == 1, F.col("rows")).otherwise(0)).alias("good"),
                   F.sum(F.when(F.col("toxic") == 1, F.col("rows")).otherwise(0)).alias("toxic")))
    return counts.groupBy("part").applyInPandas(
        _audit_part, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                     "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters over all documents, by language."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
