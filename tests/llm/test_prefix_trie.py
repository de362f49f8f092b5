"""The conversation trie against a plain dictionary of all openings."""

import random

import pytest
from pyspark.sql import functions as F

from manyfold.llm.prefix_trie import packed_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(convs):
    """convs: id -> list of (role, text)."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, ids in members.items():
        subtree = [m for m in members if m[:len(node)] == node]
        childless = lambda m: not any(len(o) == len(m) + 1 and o[:-1] == m for o in members)
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                    sum(len(m) == len(node) + 1 for m in subtree), sum(map(childless, subtree)),
                    sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in subtree if m),
                    sorted(c for c in ids if len(convs[c]) == len(node))))
    return sorted(out)


def found(nodes):
    return sorted((r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_bytes"],
                   list(r["ends"])) for r in nodes.collect())


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_nodes_equal_a_plain_trie_however_rows_are_split(spark, partitions):
    rng = random.Random(partitions)
    # Chat turns made up for the test; a third of the conversations are copies of one.
    turns = [(rng.choice(["user", "assistant"]), text) for text in ("hello", "", "how are you", "fine é中", "bye")]
    convs = {i: [rng.choice(turns[:2 + i % 4]) for _ in range(rng.randint(1, 6))] for i in range(90)}
    convs |= {i: [turns[0], turns[2], turns[3]] for i in range(90, 135)}
    rows = [(c, k, role, text) for c, ts in convs.items() for k, (role, text) in enumerate(ts)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(prefix_trie(packed_turns(table))) == plain_trie(convs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_conversations(spark):
    # Chat turns made up for the test.
    rows = spark.createDataFrame([(1, None, None, "a"), (1, 0, "user", None), (2, 5, "", "a"), (2, 9, "user", ""), (2, 9, "user", ""),
                                  (None, 1, "user", "lost"), (3, 0, "user", "x" * 100_000)], SCHEMA).withColumn("path", F.lit("clash"))
    packed = packed_turns(rows)
    convs = {1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", ""), ("user", "")], 3: [("user", "x" * 100_000)], 4: []}
    without_turns = packed.limit(1).select(F.lit(4).cast("long"), F.slice("turns", 1, 0))
    assert found(prefix_trie(packed.union(without_turns))) == plain_trie(convs)
    assert prefix_trie(packed_turns(rows.where("false"))).count() == 0


def test_a_very_long_conversation(spark):
    rows = spark.range(30_000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("again").alias("text"))
    nodes = prefix_trie(packed_turns(rows))
    assert nodes.agg(F.count("*"), F.max("depth"), F.sum("n_leaves"), F.sum("saved_bytes")).first() == (30_001, 30_000, 30_001, 0)
