"""The prefix trie of made-up conversations against one that is built from all openings."""

import hashlib
import random
from collections import defaultdict

import pytest

from barwatch.llm import prefixes

TURNS = "conv_id long, turns array<struct<role string, text string>>, depth string"  # "depth" clashes with a result column


def plain(conversations):
    members = defaultdict(list)
    for conv_id, turns, _ in sorted(conversations, key=lambda row: row[0]):
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    found = []
    for opening, ids in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        with_children = {o[:-1] for o in members if o}
        parent = members[opening[:-1]][0][0] if opening else None
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(str(i) for i, length in ids if length == len(opening))
        children = sum(len(o) == len(opening) + 1 for o in below)
        leaves = sum(o not in with_children for o in below)
        found.append((ids[0][0], len(opening), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("batch", ["2", "10000"])
def test_nodes_equal_all_openings(spark, batch):
    rng = random.Random(6)
    made_up = [("user", "hi"), ("assistant", "hello é"), ("user", None), (None, ""), ("user", "hi there"), *(("user", f"question {i}") for i in range(90))]
    rows = [(i, [rng.choice(made_up[: rng.choice([2, 5, 95])]) for _ in range(rng.choice([0, 1, 2, 5]))], "x") for i in range(300)]
    rows += [(1000 + i, [made_up[0]] * 4, "x") for i in range(40)] + [(7, None, "x"), (2000, [made_up[1]] * 70, "x"), (2001, [made_up[1]] * 69, "x")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # so few that copies and openings span blocks
    try:
        got = prefixes.prefix_nodes(spark.createDataFrame(rows, TURNS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_rows_become_ordered_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, "b"), (None, 1, "user", "x"), (2, None, None, None)]
    got = prefixes.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {1: [("user", "a"), (None, "b"), ("user", "c")], 2: [(None, None)]}


def test_no_conversations_give_no_nodes(spark):
    assert prefixes.prefix_nodes(spark.createDataFrame([(None, None, None)], TURNS)).collect() == []
