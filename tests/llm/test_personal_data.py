"""Identifiers against plain regular expressions, and disclosing words in invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re

from comptoir.llm import personal_data
from comptoir.llm.personal_data import documents_personal_data_job, find_personal_data, remove_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits[::-1])]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern.replace("\\x20-]", " -]"), text or "") if valid(kind, m.group())]
    return [span[2] for span in sorted(spans)]


def test_identifiers_match_plain_search(spark, scratch):
    # invented addresses and numbers, whole and damaged
    rng = random.Random(4)
    parts = ["a.b@c.de", "@", "x@y", "1.2.3.4", "256.1.1.1", ".5", "4111 1111 1111 1111", "4111111111111112", "-", " ", "é",
             "+1 (234) 555-1234", "+12", "0001.02.3.4", "_", "7", "79927398713", "a@b.c_d@e.f", "\n", "😀", "5500-0000-0000-0004", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400)]
    texts += [None, "", "a" * 60000, "1" * 60000, "a@b" + ".c" * 6000, "1.2.3.4 " * 500]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in documents_personal_data_job(spark, scratch).collect():
        want = plain(texts[row.doc_id])
        base = [span for span in row.spans.split(",") if span and not span.startswith("word:")]
        assert base == want, texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert row.n_ip == sum(span.startswith("ip") for span in want)


def test_words_that_give_an_identifier_away(spark, monkeypatch):
    # invented people: one word only ever stands beside one address
    rows = [(i, f"filler{i} text the captain bluebeard writes from ann@sea.example the day {i}") for i in range(5)]
    rows += [(i, f"the day was text and the captain slept {i}") for i in range(10, 200)] + [(300, None), (301, rows[0][1])]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, words string")
    cleaned = {row.doc_id: row.text for row in remove_personal_data(docs).collect()}
    assert len(cleaned) == len(rows) and cleaned[300] == ""
    assert "bluebeard" not in cleaned[1] and "ann@" not in cleaned[1] and "the captain" in cleaned[1]
    assert cleaned[150] == dict(rows)[150]
    assert find_personal_data(docs.limit(0)).count() == 0
    few = find_personal_data(docs)
    expected = sorted(map(str, few.collect()))
    for name in ("IDS_BROADCAST_MAX_ROWS", "TEXTS_BROADCAST_MAX_ROWS"):
        monkeypatch.setattr(personal_data, name, 0)
    assert sorted(map(str, find_personal_data(docs).collect())) == expected


def disclosed(texts, values, threshold=0.8, least_texts=3):
    """Words that disclose one of the values, counted over distinct texts."""
    texts = set(texts)
    held = {text: set(re.split(r"[\x20\x09-\x0D]+", text.lower())) - {""} for text in texts}
    result = set()
    for value in values:
        often = [text for text in texts if value in text.lower()]
        if len(often) < least_texts or len(often) == len(texts):
            continue
        information = -math.log(len(often) / len(texts))
        for word in set().union(*(held[text] for text in often)):
            together, total = sum(word in held[text] for text in often), sum(word in held[text] for text in texts)
            if value not in word and together >= least_texts and (math.log(together / total) + information) / information >= threshold:
                result.add(word)
    return result


def test_disclosing_words_go_wherever_they_stand(spark):
    # invented people: the name also stands far from the address, later in the text, and in other texts
    far = "the day was long and the text went on " * 8
    rows = [f"{i} the captain bluebeard of ann@sea.example. {far} and bluebeard slept {i}" for i in range(5)]
    rows += ["a text where bluebeard stands without an address", "\tBluebeard\n\n  again"]
    rows += [f"the day was text and the captain slept {i} ." for i in range(400)] + [rows[0]] * 60 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    cleaned = [row.text for row in remove_personal_data(docs).orderBy("doc_id").collect()]
    words = disclosed([text or "" for text in rows], ["ann@sea.example"])
    assert "bluebeard" in words and "captain" not in words
    for text, after in zip(rows, cleaned):
        kept = re.split(r"([\x20\x09-\x0D])", text or "")
        expected = [piece for piece in kept if piece.lower() not in words and "ann@" not in piece]
        changed = [piece for piece in re.split(r"([\x20\x09-\x0D])", after) if piece != "[removed]" and "*" not in piece and "[email]" not in piece]
        assert changed == expected
