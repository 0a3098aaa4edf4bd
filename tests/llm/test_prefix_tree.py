"""The tree of beginnings against one built turn by turn."""

import hashlib

import numpy as np
import pytest

from cohortkit.llm import prefix_tree


def built(conversations):
    """Expected rows from a dictionary of all beginnings; ``conversations`` are (id, list of turns)."""
    members = {}
    for i, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((i, len(turns)))
    rows = []
    for node, found in members.items():
        below = [k for k in members if k[:len(node)] == node]
        inner = {k[:-1] for k in members if k}
        ends = ",".join(str(i) for i in sorted(i for i, n in found if n == len(node)))
        rows.append((min(found)[0], len(node), min(members[node[:-1]])[0] if node else None, len(found),
                     sum(len(k) == len(node) + 1 for k in below), sum(k not in inner for k in below),
                     sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture
def small_batches(spark):
    """Few rows at a time, so that nodes reach over many blocks."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(name)
    yield lambda n: spark.conf.set(name, n)
    spark.conf.set(name, old)


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 1000])
def test_tree_equals_one_built_turn_by_turn(spark, small_batches, rows):
    small_batches(rows)
    rng = np.random.default_rng(rows)
    turns, conversations = [], []
    for i in range(120):  # made-up chat turns
        length = 0 if i % 50 == 7 else 1 + int(rng.integers(0, 6))
        talk = [("user" if d % 2 else "", ["", "hé", "ok then"][int(rng.integers(0, 3)) if i % 4 else 2]) for d in range(length)]
        conversations.append((i, talk))
    conversations += [(200 + i, conversations[4][1]) for i in range(30)] + [(300, conversations[5][1] * 40)]
    for i, talk in conversations:
        turns += [(i, d if d else None, r or None, t or None, "x") for d, (r, t) in enumerate(talk)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, size string")
    paths = prefix_tree.conversation_paths(frame)
    silent = spark.createDataFrame([(i,) for i, talk in conversations if not talk], "conv_id long")
    found = prefix_tree.prefix_tree(paths.unionByName(silent, allowMissingColumns=True).selectExpr(
        "conv_id", "coalesce(turns, array()) turns"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == built(conversations)


def test_none_and_silent_conversations(spark):
    schema = "conv_id long, turns array<struct<digest:binary,size:long>>"
    assert prefix_tree.prefix_tree(spark.createDataFrame([], schema)).collect() == []
    found = prefix_tree.prefix_tree(spark.createDataFrame([(3, []), (1, [])], schema)).collect()
    assert [tuple(r) for r in found] == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,3").hexdigest())]


def test_odd_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a"), (2, None, None, None)]
    paths = prefix_tree.conversation_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [t["size"] for t in r.turns] for r in paths.collect()} == {1: [1, 1], 2: [0]}
