"""The prefix trie of conversations: what they share from their first turn on.

Conversations that agree in their first turns can share the work done on them.
The trie's nodes are the distinct openings of all depths. Equal conversations
are collapsed first, into one weighted sequence with the list of those that end
there; sequences that others continue are told from leaves by an anti-join; and
the weighted prefixes of the distinct sequences are added up per node.

Turns stand for themselves only while they are read: after that a prefix is its
depth and two 64-bit sums over the hashes of its turns, so no text is compared
or moved again. Sums over subtrees need no walk through the trie either. The
smallest conversation that reaches a node owns it, so every distinct node
counts once if each sequence adds up what it owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.operators.joins import skew_aware_join
from comptoir.session import stored

_WORD = r"[^\x20\x09-\x0D]+"
_LONGEST_OPENING = 3


def _opening_turns(conv: Column) -> Column:
    """How many turns a conversation takes from the one that its family starts with."""
    return (F.crc32(conv.cast("string")) % (_LONGEST_OPENING + 1)).cast("int")


def rebuild_conversations(turns: DataFrame, family_size: int = 20) -> DataFrame:
    """Conversations with the opening of their family's first one in place of their own.

    Returns ``family``, ``conv_id``, ``depth`` (from 1, and a row of depth 0
    for each conversation), ``turn_hash`` (two numbers) and ``words``. Turns
    are in order of ``turn``, null first; equal ones by role, then by the
    beginning of their text and a hash of it. Null roles and texts are empty.
    """
    conv, role, text = F.col("conv_id"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    thin = turns.where(conv.isNotNull()).select(
        (conv - conv % family_size).alias("family"), conv.cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.substring(text, 1, 32).alias("start"),
        F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b")).alias("turn_hash"),
        F.regexp_count(text, F.lit(_WORD)).alias("words"))
    in_order = Window.partitionBy("family", "conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "start", "turn_hash")
    numbered = thin.repartition("family").withColumn("place", F.row_number().over(in_order))
    turn = F.struct(F.col("place").alias("depth"), "turn_hash", "words")
    opening = F.array_sort(F.collect_list(F.when((F.col("conv_id") == F.col("family")) & (F.col("place") <= _LONGEST_OPENING), turn))
                           .over(Window.partitionBy("family")))
    taken = F.slice("opening", 1, F.col("n_taken"))
    root = F.struct(F.lit(0).alias("depth"), F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("turn_hash"),
                    F.lit(0).alias("words"))
    own = F.struct((F.col("place") - F.col("n_taken") + F.size(taken)).alias("depth"), "turn_hash", "words")
    nothing = F.filter(F.array(root), lambda each: F.lit(False))
    rows = F.concat(F.when(F.col("place") == 1, F.concat(F.array(root), taken)).otherwise(nothing),
                    F.when(F.col("place") > F.col("n_taken"), F.array(own)).otherwise(nothing))
    return (numbered.withColumns({"opening": opening, "n_taken": _opening_turns(F.col("conv_id"))})
            .select("family", "conv_id", F.explode(rows).alias("row")).select("family", "conv_id", "row.*"))


def conversation_prefixes(rebuilt: DataFrame) -> DataFrame:
    """Every prefix of every conversation: ``conv_id``, ``node``, its ``parent``, ``depth``, ``words`` and ``is_whole``."""
    so_far = Window.partitionBy("family", "conv_id").orderBy("depth")
    sums = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.col("turn_hash")
    node = F.struct("depth", F.bit_xor(F.xxhash64("depth", turn["a"], turn["b"])).over(sums).alias("a"),
                    F.bit_xor(F.xxhash64(turn["b"], turn["a"], "depth")).over(sums).alias("b"))
    return (rebuilt.withColumn("node", node)
            .select("conv_id", "node", F.lag("node").over(so_far).alias("parent"), "depth", "words",
                    F.lead("depth").over(so_far).isNull().alias("is_whole")))


def _hash_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node, ascending and comma-joined.

    Rows stream through a sorted partition, so a list is never held as a whole.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, sha = None, None
        for batch in batches:
            done = []
            for node, part in batch.groupby("key", sort=False):
                names = ",".join(map(str, part["conv_id"].tolist()))
                if node != key:
                    if key is not None:
                        done.append((key, sha.hexdigest()))
                    key, sha = node, hashlib.sha256(names.encode())
                else:
                    sha.update(f",{names}".encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, sha.hexdigest())], columns=["key", "ends_sha256"])

    key = F.concat_ws(":", "node.depth", "node.a", "node.b").alias("key")
    return (ends.select(key, "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInPandas(digest, "key string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, family_size: int = 20) -> DataFrame:
    """One row per node of the trie of all rebuilt conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows without a
    ``conv_id`` are left out, other columns are ignored, and an empty table
    gives no rows. A node is its smallest member ``conv_id`` and its
    ``depth``. Members (``n_convs``) are the conversations that start with it.
    ``parent_conv_id`` is the parent's ``conv_id``, null for the root.
    ``n_leaves`` counts the childless nodes of its subtree, itself included.
    ``saved_tokens`` is what sharing the subtree saves: per node the words of
    its last turn for all members but one. ``ends_sha256`` hashes the list of
    conversations that end at the node.
    """
    prefixes = stored(conversation_prefixes(rebuild_conversations(turns, family_size)), "conversation_prefixes")
    whole = prefixes.where("is_whole")
    sequences = whole.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    continued = prefixes.where("not is_whole").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    of_sequence = stored(sequences.join(leaves, "conv_id", "left").select("conv_id", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf")),
                         "conversation_sequences")
    weighted = stored(prefixes.drop("is_whole").join(of_sequence, "conv_id"), "weighted_prefixes")

    owners = stored(weighted.groupBy("node").agg(F.min("conv_id").alias("owner")), "trie_owners")
    first_owned = owners.groupBy(F.col("owner").alias("conv_id")).agg(F.min("node.depth").alias("first_owned"))
    weighted = weighted.join(first_owned, "conv_id", "left")
    owned = F.coalesce(F.col("depth") >= F.col("first_owned"), F.lit(False)).cast("int")
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = onwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = weighted.withColumn("owned", owned).withColumns({
        "saved": F.sum(F.col("words") * (F.col("weight") - F.col("owned"))).over(below),
        "owns_next": F.coalesce(F.lag("owned").over(onwards), F.lit(0))})
    nodes = summed.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("owns_next").alias("n_children"),
        F.sum("leaf").cast("long").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    # only where a conversation leaves an older one has a node a parent with another owner
    branches = stored(weighted.where((F.col("depth") == F.col("first_owned")) & F.col("parent").isNotNull())
                      .select("conv_id", F.col("parent").alias("node")), "trie_branches")
    branches = skew_aware_join(branches, owners, "node", "inner").select(
        F.col("conv_id").alias("branch"), F.col("owner").alias("parent_owner"))
    branch_depth = first_owned.select(F.col("conv_id").alias("branch"), "first_owned").join(branches, "branch", "left")
    key = F.concat_ws(":", "node.depth", "node.a", "node.b")
    parent = (F.when(F.col("node.depth") == 0, None).when(F.col("node.depth") > F.col("first_owned"), F.col("conv_id"))
              .otherwise(F.col("parent_owner")))
    return (nodes.join(branch_depth, F.col("conv_id") == F.col("branch")).withColumn("key", key)
            .join(_hash_ends(whole), "key", "left")
            .select("conv_id", F.col("node.depth").cast("long").alias("depth"), parent.alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_trie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return prefix_trie(spark.read.parquet(f"{data_dir}/conversations.parquet"))
