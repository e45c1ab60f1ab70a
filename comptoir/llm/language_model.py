"""Scoring whole texts with a smoothed n-gram language model.

The model is a weighted backoff automaton. Every n-gram seen in training is an
arc from the state of its context, weighted with its smoothed probability;
every state has a failure arc to the state of its shorter context, weighted
with the mass left for unseen continuations. A text is scored in one
left-to-right traversal that carries the state and adds up log-probabilities.

Smoothing (Dirichlet prior of weight ``prior`` on the shorter context)::

    P(w | h) = (count(h w) + prior * P(w | shorter h)) / (count(h) + prior)

with unknown words as one class at the root. It needs no statistics beyond
the counts of n-grams, and the probabilities after any context add up to one.

The model grows with the corpus, so it is never held in one place. Documents
are dealt into blocks of bounded size. Each block asks for the counts of the
n-grams it holds; a range of n-gram hashes adds up what all blocks counted and
answers each block in its own order; and each block builds just the part of
the automaton that its texts can reach. A block writes to those ranges alone
that hold some of its n-grams, so what is exchanged grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import WHITE_SPACE, hash_runs, hash_words
from comptoir.session import stored

# the word that closes every text and, as a context, opens the next one
END = np.uint64(0x5EED0FE4D0F7E871)


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an integer array, like places together: small values take little room."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size, data = np.dtype(kind).itemsize, zstandard.decompress(data)
    places = np.frombuffer(data, np.uint8).reshape(size, len(data) // size)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Bytes of ascending keys, as the small steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def spare_bits(characters: int) -> int:
    """How many bits the hashes of longer n-grams can do without in a corpus of that size.

    What is left tells them apart but for one in thousands, at any size.
    """
    return max(0, 64 - 12 - characters.bit_length())


class BlockGrams:
    """All n-grams of a block of texts, each distinct one with a number.

    ``keys`` has the hashes of single words, then those of longer n-grams
    without their last ``spare`` bits. Both ascend, and their places are the
    numbers.
    """

    def __init__(self, texts: list[str | None], order: int, spare: int = 0):
        words, offsets = hash_words(texts, WHITE_SPACE)
        self.words = np.insert(words, offsets[1:], END)
        self.ends = offsets[1:] + np.arange(len(texts))
        self.lengths = np.diff(self.ends, prepend=-1)
        # a text starts in the context of an end; longer contexts don't reach beyond it
        padded = np.concatenate((np.full(order - 1, END), self.words))
        since_end = np.arange(len(self.words)) - np.repeat(self.ends - self.lengths + 1, self.lengths)
        hashes, valid = [], []
        for length in range(1, order + 1):
            runs = hash_runs(padded[order - length:], length)
            hashes.append(runs)
            valid.append(since_end + 2 >= length)
        longer = [grams[ok] >> np.uint64(spare) for grams, ok in zip(hashes[1:], valid[1:])]
        words, word_number = np.unique(hashes[0], return_inverse=True)
        grams, number = np.unique(np.concatenate([*longer, np.empty(0, np.uint64)]), return_inverse=True)
        self.keys, self.size = (words, grams), len(words) + len(grams)
        # per length: the number of the n-gram that ends at each word, or -1
        self.numbers, at = [word_number], 0
        for ok in valid[1:]:
            found = np.full(len(ok), -1)
            found[ok] = number[at:at + ok.sum()] + len(words)
            at += ok.sum()
            self.numbers.append(found)

    def counts(self, counted: np.ndarray) -> np.ndarray:
        """How often each distinct n-gram occurs in the texts marked ``counted``."""
        of_word = np.repeat(counted, self.lengths)
        return sum(np.bincount(found[of_word & (found >= 0)], minlength=self.size)
                   for found in self.numbers).astype(np.int64)


class BackoffAutomaton:
    """The part of the model that a block of texts can reach.

    A state is a context seen in training, named by its length, since the
    words before the current one are given. For every word and length,
    ``arcs`` has the log-probability of the n-gram that ends there, or None
    where training has no such n-gram; ``left_over`` has the weight of the
    failure arc from the context that ends there to the next shorter one. The
    empty context has an arc for every word.
    """

    def __init__(self, grams: BlockGrams, counts: np.ndarray, total: int, distinct: int, prior: float):
        word = grams.numbers[0]
        # counted words share what (distinct + 1) observations of unknown words leave
        probability = (np.where(counts[word] > 0, counts[word], distinct + 1)
                       / (total + distinct + 1))
        self.arcs = [np.log10(probability).tolist()]
        self.left_over: list[list[float]] = [[0.0] * len(word)]
        self.ends = grams.ends.tolist()
        before, first = counts[word], counts[word[grams.ends[0]]]
        for found in grams.numbers[1:]:
            # how often the context that ends one word before occurs
            context = np.concatenate(([first], before[:-1]))
            seen = np.where(found >= 0, counts[found], 0)
            self.left_over.append(np.log10(prior / (context + prior)).tolist())
            probability = (seen + prior * probability) / (context + prior)
            arcs = np.log10(probability).astype(object)
            arcs[seen == 0] = None
            self.arcs.append(arcs.tolist())
            before = seen
        self.longest = len(self.arcs) - 1

    def score(self) -> list[float]:
        """Log10 probability of each text of the block, in one traversal."""
        arcs, left_over, longest = self.arcs, self.left_over, self.longest
        scores, at = [], 0
        for end in self.ends:
            score = 0.0
            state = min(1, longest)
            for at in range(at, end + 1):
                arc = arcs[state][at]
                while arc is None:
                    score += left_over[state][at]
                    state -= 1
                    arc = arcs[state][at]
                score += arc
                if state < longest:
                    state += 1
            at = end + 1
            scores.append(score)
        return scores


def score_texts(docs: DataFrame, id_column: str, text_column: str, learn_from: Column,
                order: int = 3, prior: float = 200.0, block_chars: int = 3_000_000) -> DataFrame:
    """Score every whole text under a model of the texts marked ``learn_from``.

    One row per input row: ``id_column``, ``learned_from``, ``n_tokens`` (words
    and one end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability under single words with add-one
    smoothing) and ``score`` (log10 probability under the model). Words are
    runs of anything but ASCII white space, with A-Z lower-cased.

    Null texts count as empty, and an empty text is just its end. A null
    ``learn_from`` counts as false. Repeated rows are texts of their own, in
    training too. With nothing to learn from, every word is unknown. Columns
    other than the two named are ignored. ``block_chars`` bounds what a task
    holds (a longer text makes a longer block).
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    blocks, spare = -(-size // block_chars), spare_bits(size)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def ask(texts: pd.DataFrame) -> pd.DataFrame:
        grams = BlockGrams(texts["text"].tolist(), order, spare)
        counts = grams.counts(texts["learn"].to_numpy(bool))
        rows, begin = [], 0
        for longer, keys in enumerate(grams.keys):
            # as many ranges as blocks, of equal width; the keys are in order
            high = (keys << np.uint64(spare if longer else 0)) >> np.uint64(32)
            ranges, begins = np.unique(high * np.uint64(blocks) >> np.uint64(32), return_index=True)
            of_keys = counts[begin:begin + len(keys)]
            rows.append(pd.DataFrame({"range": ranges.astype(np.int64), "block": texts["block"].iloc[0], "longer": bool(longer),
                                      "keys": [pack_keys(part) for part in np.split(keys, begins[1:]) if len(keys)],
                                      "counts": [pack(part) for part in np.split(of_keys, begins[1:]) if len(keys)]}))
            begin += len(keys)
        return pd.concat(rows)

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_keys(data) for data in asked["keys"]]
        distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, number, np.concatenate([unpack(data, np.int64) for data in asked["counts"]]))
        ends = np.cumsum([len(part) for part in keys])[:-1]
        # the range's own sums stand in its first row
        first = (np.arange(len(asked)) == 0) & ~asked["longer"].to_numpy(bool)
        return pd.DataFrame({"range": asked["range"], "block": asked["block"], "longer": asked["longer"],
                             "counts": [pack(part) for part in np.split(totals[number], ends)],
                             "tokens": totals.sum() * first, "known": (totals > 0).sum() * first})

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values(["longer", "range"])
        grams = BlockGrams(texts["text"].tolist(), order, spare)
        counts = np.concatenate([unpack(data, np.int64) for data in answers["counts"]])
        words = grams.numbers[0]
        automaton = BackoffAutomaton(grams, counts, total, distinct, prior)
        begins = np.concatenate(([0], grams.ends[:-1] + 1))
        base = np.log10((counts[words] + 1) / (total + distinct + 1))
        return pd.DataFrame({"id": texts["id"], "learned_from": texts["learn"], "n_tokens": grams.lengths,
                             "n_known": np.add.reduceat((counts[words] > 0).astype(np.int64), begins),
                             "train_tokens": total, "base_score": np.add.reduceat(base, begins),
                             "score": automaton.score()})

    asked = rows.groupBy("block").applyInPandas(ask, "range int, block int, longer boolean, keys binary, counts binary")
    answered = stored(asked.groupBy("range", "longer").applyInPandas(
        answer, "range int, block int, longer boolean, counts binary, tokens long, known long"), "ngram_counts")
    total, distinct = answered.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    answered = answered.select("range", "block", "longer", "counts")
    id_type = rows.schema["id"].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(answered.groupBy("block")).applyInPandas(
        score, f"id {id_type}, learned_from boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
    return scored.withColumnRenamed("id", id_column)


def document_scores_job(spark, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text", ~held_out)
    return scored.select("doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
