"""Shared passages against a plain search for every window of words."""

from __future__ import annotations

import random
import re

from comptoir.llm.decontamination import contaminated_documents_job, drop_contaminated, find_passages


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_search(docs, items):
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[i:i + size]), set()).add(item_id)
    sizes = {len(window) for window in windows}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (items_here := windows.get(tuple(words[i:i + size]))):
                    hit.update(range(i, i + size))
                    found |= items_here
        yield doc_id, len(words), len(hit), sorted(str(item) for item in found if item is not None)


def check(spark, docs, items, broadcast_rows=500_000):
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string, n_words string"),
                          spark.createDataFrame(items, "item_id long, text string"), broadcast_rows=broadcast_rows)
    got = sorted((row.doc_id or 0, row.n_words, row.n_hit, row.item_ids) for row in found.collect())
    want = sorted((doc_id or 0, *rest) for doc_id, *rest in plain_search([doc[:2] for doc in docs], items))
    assert got == want
    return got


def test_every_window_is_found_whatever_surrounds_it(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(12)] + ["É", "x1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 9, 10, 11, 40])))) for i in range(3, 30)]
    items += [(1, None), (2, ""), (7, items[5][1]), (8, items[5][1].upper()), (None, "only here " * 6), items[0]]
    docs = []
    for i in range(80):
        text = rng.choices(vocabulary + ["y", "z"], k=rng.randint(0, 60))
        begin = rng.randint(0, 12)
        piece = words_of(rng.choice(items)[1])[begin:begin + rng.randint(1, 14)]
        docs.append((i, ", ".join(text[:20] + piece + text[20:]), "c"))
    docs += [(90, None, None), (91, " .,", None), (None, "only here only here only here only here only here", None),
             (92, " ".join(vocabulary) * 3000, "long"), docs[0], docs[0]]
    got = check(spark, docs, items)
    assert any(row[2] for row in got)


def test_join_without_broadcast_and_items_of_ten_words_only(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"before {item} after", ""), (2, item.replace("six", "6"), ""), (3, "ONE-two " + item[8:], ""),
            (4, "ten " + item[:48], "")]
    assert [row[2] for row in check(spark, docs, [(5, item)], broadcast_rows=0)] == [11, 0, 11, 10]


def test_filter_keeps_clean_rows_and_columns(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, item, "a"), (None, item, "b"), (None, "clean", "c"), (2, None, "d")],
                                 "doc_id long, text string, text_key string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(row.text_key for row in kept.collect()) == ["c", "d"]
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert find_passages(docs.limit(0), items).count() == 0


def test_given_tables_match_plain_search(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    want = {row[0]: row[1:] for row in plain_search([(d.doc_id, d.text) for d in docs], [(i.item_id, i.text) for i in items])}
    got = contaminated_documents_job(spark, sf0001).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row.n_items) for row in got} == \
        {key: (n, hit, len(found)) for key, (n, hit, found) in want.items()}
    assert sum(row.contaminated for row in got) == sum(row[1] > 0 for row in want.values()) > 0
