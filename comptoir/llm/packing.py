"""Packing documents into training sequences of a fixed width.

Documents follow each other as one long run of tokens, in the order of the
table, and are cut into windows. A window may end after a document, after a
sentence or, inside long sentences, every few tokens. Dynamic programming
chooses the cuts with the least padding plus truncation penalties: the best way
to end a window at a place extends the best way to end one at most a window's
width before, and a monotone queue holds the only places that can still be that
one.

Each partition of the table is packed on its own while it is read, so nothing
is shuffled, no document is too frequent for a task, and a lost task repeats
its partition only.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comptoir.llm.words import text_slices

END_OF_DOCUMENT = 0
# how the vocabulary's texts are split before merging: English short forms, then
# letters, digits or other signs with a space before them, then white space
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_END_OF_TEXT = {"<|endoftext|>": 50256}
_WIDEST_SEQUENCE_NUMBER = 1 << 32


class ByteTokenizer:
    """The byte-level tokenizer ``byte_bpe_50k`` of a folder, and where its tokens let a sentence end."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks,
                                      special_tokens=_END_OF_TEXT)
        self.whole = os.path.join(folder, "byte_bpe_50k.json")
        self.closes = np.zeros(self.fast.n_vocab, bool)
        self.breaks = np.zeros(self.fast.n_vocab, bool)
        for token, number in ranks.items():
            self.closes[number] = token.endswith((b".", b"!", b"?", "…".encode(), b"\n"))
            self.breaks[number] = token[:1].isspace()

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for the fast tokenizer
            ids = Tokenizer.from_file(self.whole).encode(text, add_special_tokens=False).ids
            return np.array(ids, np.uint32)


@lru_cache(maxsize=1)
def load_tokenizer(folder: str) -> ByteTokenizer:
    return ByteTokenizer(folder)


def possible_cuts(ids: np.ndarray, ends: np.ndarray, tokenizer: ByteTokenizer, longest: int,
                  sentence_cost: float, inner_cost: float) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, with the penalty of each; place p is before token p.

    After a document it costs nothing. Where no sentence ends for more than
    ``longest`` tokens, places of ``inner_cost`` lie that far apart.
    """
    sentence = np.flatnonzero(tokenizer.closes[ids[:-1]] & tokenizer.breaks[ids[1:]]) + 1
    places = np.union1d(np.concatenate(([0], sentence)), ends)
    # of each stretch between places: how many more fit, and the number of each one
    fitting = (np.diff(places) - 1) // longest
    number = np.arange(fitting.sum()) - np.repeat(np.cumsum(fitting) - fitting, fitting)
    every = np.union1d(places, np.repeat(places[:-1], fitting) + (number + 1) * longest)
    costs = np.full(len(every), float(inner_cost))
    costs[np.searchsorted(every, places)] = sentence_cost
    costs[np.searchsorted(every, ends)] = 0.0
    return every, costs


def best_cuts(places: np.ndarray, costs: np.ndarray, width: int, document_ends: np.ndarray) -> np.ndarray:
    """The places to cut at, first and last included, with the least padding and penalties in all.

    Windows of a power of two tokens need no padding; shorter ones than
    ``width`` are tried where a document ends.
    """
    unpadded: dict[int, list[int]] = {}
    at_ends = np.searchsorted(places, document_ends)
    for power in range((width - 1).bit_length()):
        before = np.searchsorted(places, document_ends - (1 << power))
        for end, begin in zip(at_ends[places[before] == document_ends - (1 << power)],
                              before[places[before] == document_ends - (1 << power)]):
            unpadded.setdefault(int(end), []).append(int(begin))
    where, penalties = places.tolist(), costs.tolist()
    best, came_from = [0.0] * len(where), [0] * len(where)
    # in the queue places ascend, and so does cost plus place: the first one in reach is the best
    queue = deque([(float(where[0]), where[0], 0)])
    for at in range(1, len(where)):
        place = where[at]
        reach = place - width
        while queue[0][1] < reach:
            queue.popleft()
        cost, _, begin = queue[0]
        cost -= reach
        if at in unpadded:
            for other in unpadded[at]:
                if best[other] < cost:
                    cost, begin = best[other], other
        cost += penalties[at]
        best[at], came_from[at] = cost, begin
        key = cost + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, at))
    chosen, at = [], len(where) - 1
    while at:
        chosen.append(where[at])
        at = came_from[at]
    return np.array([where[0], *reversed(chosen)], np.int64)


class PartitionPacker:
    """Packs the documents of one partition as they come, holding no more than one slice of them."""

    def __init__(self, partition: int, tokenizer: ByteTokenizer, width: int, longest: int,
                 sentence_cost: float, inner_cost: float):
        self.tokenizer, self.width = tokenizer, width
        self.rules = (longest, sentence_cost, inner_cost)
        self.sequence = partition * _WIDEST_SEQUENCE_NUMBER
        # what the last slice left over: tokens, and of each document its id, its
        # tokens here, its tokens before these and all its tokens
        self.ids = np.empty(0, np.uint32)
        self.documents = pd.DataFrame({"id": [], "here": [], "before": [], "doc_tokens": []})

    def add(self, names: pd.Series, texts: pd.Series, last: bool = False) -> pd.DataFrame:
        """Pieces of all windows that are settled; the last one stays open until ``last``."""
        end = np.array([END_OF_DOCUMENT], np.uint32)
        encoded = [np.concatenate((self.tokenizer.encode(text), end)) for text in texts]
        sizes = np.array([len(part) for part in encoded], np.int64)
        new = pd.DataFrame({"id": names.array, "here": sizes, "before": 0, "doc_tokens": sizes})
        documents = pd.concat([self.documents, new], ignore_index=True) if len(self.documents) else new
        ids = np.concatenate([self.ids, *encoded])
        if not len(ids):
            return pd.DataFrame()
        ends = np.cumsum(documents["here"].to_numpy(np.int64))
        places, costs = possible_cuts(ids, ends, self.tokenizer, *self.rules)
        cuts = best_cuts(places, costs, self.width, ends)
        if not last:
            cuts = cuts[:-1]
        settled = cuts[-1]
        pieces = self._pieces(ids, documents, ends, cuts)
        self.sequence += len(cuts) - 1
        open_documents = documents[ends > settled].copy()
        if len(open_documents):
            first = open_documents.index[0]
            begun = settled - (ends[first] - documents["here"][first])
            open_documents.loc[first, "here"] -= begun
            open_documents.loc[first, "before"] += begun
        self.ids, self.documents = ids[settled:].copy(), open_documents
        return pieces

    def _pieces(self, ids: np.ndarray, documents: pd.DataFrame, ends: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
        edges = np.union1d(cuts, ends[ends < cuts[-1]])
        begins, lengths = edges[:-1], np.diff(edges)
        document = np.searchsorted(ends, begins, "right")
        window = np.searchsorted(cuts, begins, "right") - 1
        known = documents.iloc[document]
        within = begins - (ends - documents["here"].to_numpy(np.int64))[document]
        data = ids.astype("<u4", copy=False)
        return pd.DataFrame({
            "id": known["id"].array, "start": known["before"].to_numpy(np.int64) + within, "length": lengths,
            "ids_crc32": [zlib.crc32(data[a:b]) for a, b in zip(edges[:-1], edges[1:])],
            "doc_tokens": known["doc_tokens"].to_numpy(np.int64), "sequence_id": self.sequence + window,
            "offset": begins - cuts[window]})


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id", text_column: str = "text",
                   width: int = 1024, longest: int = 16, sentence_cost: float = 2.0,
                   inner_cost: float = 8.0) -> DataFrame:
    """Cut all documents into windows of at most ``width`` tokens with little padding.

    One row per piece, which is what one window holds of one document:
    ``id_column``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` (of its token ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` (its window) and ``offset`` (its place
    there). A document's tokens end with id 0; a null or empty text has that
    one alone. Every row is a document of its own, also with a repeated or null
    id. Other columns are ignored, and an empty table gives no rows.

    A window with fewer than ``width`` tokens is padded, unless it has a power
    of two of them. Penalties are in tokens of padding: ``sentence_cost`` for
    cutting a document between sentences, ``inner_cost`` within one. The
    tokenizer's files lie in ``tokenizer_dir`` on every machine.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.spark_partition_id().alias("part"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = None
        for batch in batches:
            if packer is None and len(batch):
                packer = PartitionPacker(int(batch["part"].iloc[0]), load_tokenizer(tokenizer_dir), width, longest,
                                         sentence_cost, inner_cost)
            for part in text_slices(batch["text"].tolist()):
                yield packer.add(batch["id"].iloc[part], batch["text"].iloc[part])
        if packer is not None:
            yield packer.add(pd.Series([], dtype=object), pd.Series([], dtype=object), last=True)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(pack, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
                                  "sequence_id long, offset long").withColumnRenamed("id", id_column)


def packed_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into windows of 1024 tokens; the tokenizer's folder defaults to TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
