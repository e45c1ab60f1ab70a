"""The backoff automaton against the smoothing formula applied word by word."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comptoir.llm.language_model import pack, score_texts, unpack
from comptoir.llm.words import PUNCTUATION, WHITE_SPACE, hash_words

TEXTS = ["the cat sat on the mat", "the cat sat", "The CAT\tsat\non  the rug", "", None, "a", "the cat sat",
         "the " * 300, "É é x\x00y", "dog the cat dog", "sat on the mat the cat", "the cat sat on the cat"]


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def expected(texts, learned, order, prior):
    counts, total = Counter(), 0
    for text, counted in zip(texts, learned):
        words = [None, *tokens(text)]
        if counted:
            total += len(words) - 1
            for i in range(1, len(words)):
                for n in range(1, order + 1):
                    if i - n + 1 >= 0:
                        counts[tuple(words[i - n + 1:i + 1])] += 1
    distinct = sum(len(gram) == 1 for gram in counts)

    def probability(context, word):
        if not context:
            return (counts[(word,)] or distinct + 1) / (total + distinct + 1)
        seen = counts[context]
        return (counts[(*context, word)] + prior * probability(context[1:], word)) / (seen + prior)

    result = []
    for text in texts:
        words = [None, *tokens(text)]
        score = sum(math.log10(probability(tuple(words[max(0, i - order + 1):i]), words[i]))
                    for i in range(1, len(words)))
        base = sum(math.log10((counts[(word,)] + 1) / (total + distinct + 1)) for word in words[1:])
        known = sum(counts[(word,)] > 0 for word in words[1:])
        result.append((len(words) - 1, known, total, base, score))
    return result


@pytest.mark.parametrize("order, block_chars", [(1, 10 ** 6), (2, 10 ** 6), (2, 60), (3, 60), (4, 10 ** 6)])
def test_scores_follow_the_formula(spark, order, block_chars):
    learned = [i % 4 != 3 for i in range(len(TEXTS))]
    docs = spark.createDataFrame([(i, t, c, 1) for i, (t, c) in enumerate(zip(TEXTS, learned))],
                                 "key long, body string, learn boolean, block int")
    rows = score_texts(docs, "key", "body", F.col("learn"), order=order, prior=2.5,
                       block_chars=block_chars).orderBy("key").collect()
    assert [row.key for row in rows] == list(range(len(TEXTS)))
    for row, want in zip(rows, expected(TEXTS, learned, order, 2.5)):
        assert (row.n_tokens, row.n_known, row.train_tokens) == want[:3]
        assert (row.base_score, row.score) == pytest.approx(want[3:])


def test_nothing_to_learn_from_null_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "x y"), (None, "x y"), (1, None)], "id long, text string")
    rows = score_texts(docs, "id", "text", F.lit(None).cast("boolean")).collect()
    assert sorted((row.id or 0, row.n_tokens, row.n_known, row.train_tokens, row.score) for row in rows) == \
        [(0, 3, 0, 0, 0.0), (0, 3, 0, 0, 0.0), (1, 1, 0, 0, 0.0)]
    assert score_texts(docs.limit(0), "id", "text", F.lit(True)).count() == 0


def test_words_split_and_hash_alike_in_any_company():
    alone, _ = hash_words(["émile"], PUNCTUATION)
    together, offsets = hash_words([None, "A b", "x,Émile-émile", "", "a"], PUNCTUATION)
    assert offsets.tolist() == [0, 0, 2, 5, 5, 6]
    assert together[4] == alone[0] and together[0] == together[5] and together[3] != alone[0]
    assert len(hash_words(["x,émile-émile"], WHITE_SPACE)[0]) == 1
    assert unpack(pack(together), type(together[0])).tolist() == together.tolist()
