"""The conversation trie compared with one built in plain Python. The turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cirrus.llm.prefix_trie import _component_totals, prefix_trie


def expected(turns: list[tuple], extra: list[int]) -> tuple[list[tuple], list[tuple]]:
    logs: dict[int, list] = {c: [] for c in extra}
    for conv, turn, role, text in turns:
        if conv is not None:
            logs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(x[2:] for x in sorted(log)) for c, log in logs.items()}
    members = defaultdict(list)
    for c, log in told.items():
        for depth in range(len(log) + 1):
            members[log[:depth]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    nodes = [
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node])
        for node, convs in members.items()
    ]
    return nodes, [(min(members[log]), len(log), c) for c, log in told.items()]


def made_up_turns() -> list[tuple]:
    rng = random.Random(3)
    turns: list[tuple] = []
    for conv in range(60):
        length = rng.choice([0, 1, 3, 5, 40])
        turns += [(conv, i, rng.choice(["user", "user", "bot"]), rng.choice(["ja", "é", None])) for i in range(length)]
    loop = [(conv, i, "user", "same again") for conv in range(100, 140) for i in range(6)]
    odd = [(None, 1, "user", "no id"), (200, None, None, None), (200, None, None, None), (201, 1, "", ""), (202, 5, "user", "x" * 50_000), (202, 5, "bot", "tie")]
    return turns + loop + odd


@pytest.mark.parametrize("task_nodes", [25, 20_000])
def test_trie_matches_plain_python(spark, task_nodes):
    turns = made_up_turns()
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    table = table.withColumns({"depth": F.lit("clash"), "chunk": F.lit("clash"), "owner": F.lit(0)})
    ids = spark.createDataFrame([(i,) for i in [*range(60), 300, 300]], "conv_id long")
    nodes, ends = prefix_trie(table, ids, task_nodes)
    expected_nodes, expected_ends = expected(turns, [*range(60), 300])
    assert sorted(map(tuple, nodes.collect()), key=repr) == sorted(expected_nodes, key=repr)
    assert sorted(map(tuple, ends.collect())) == sorted(expected_ends)


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == ends.count() == 0


def test_totals_of_a_deep_component():
    size = 20_000
    rows = [(1, depth, 1, size - depth, int(depth == size - 1), 1) for depth in range(size)]
    assert _component_totals(rows) == [(1, size - depth) for depth in range(size)]
