"""The conversation trie against one built node by node in memory."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest

from comptoir.llm.conversation_trie import conversation_trie_job, prefix_trie
from tests.conftest import data_root


def build_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn, role or "", text or ""))
    turns = {conv: [turn[2:] for turn in sorted(own)] for conv, own in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        taken = zlib.crc32(str(conv).encode()) % 4
        rebuilt = (*turns.get(conv - conv % 20, [])[:taken], *turns[conv][taken:])
        for depth in range(len(rebuilt) + 1):
            members[rebuilt[:depth]].append(conv)
        ends[rebuilt].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, convs in members.items()}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_given_conversations(spark, folder):
    folder = os.path.join(data_root(), folder)
    rows = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    got = [tuple(row) for row in conversation_trie_job(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == build_trie(rows)


def test_shared_openings_copies_ties_and_nulls(spark):
    # chat turns made up for the test: long and short conversations over few distinct turns
    rows = [(conv, turn, "user" if turn % 2 else "assistant", f"word {(conv // 7 * turn) % 3} more") for conv in range(90) for turn in range(conv % 6)]
    rows += [(100 + conv, turn, "user", "hello there") for conv in range(50) for turn in range(3)]
    rows += [(200, None, None, None), (200, None, None, None), (200, 1, "user", ""), (201, 5, "b", "x"), (201, 5, "a", "y"), (201, 5, "a", "x"),
             (None, 1, "user", "nobody's"), (3, 0, "user", "one more of an old turn")]
    frame = spark.createDataFrame([(*row, 9) for row in rows], "conv_id long, turn long, role string, text string, depth int")
    got = [tuple(row) for row in prefix_trie(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == build_trie(rows)
    assert prefix_trie(frame.limit(0)).count() == 0
