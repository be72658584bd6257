"""Periodic runs compared with a search over all places and periods. The texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cirrus.llm.periodic_runs import REPEATS, SHORTEST, periodic_runs, with_periodic_runs


def expected_runs(words: list) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // REPEATS + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(words[at + p : at + length] == words[at : at + length - p] for p in range(1, period))
            if end > at and length >= max(SHORTEST, REPEATS * period) and not smaller:
                found.add((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda x: (x[0], x[2]))


def made_up(rng: random.Random) -> list[bytes]:
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(70))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randrange(1, 9)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = b"odd"
    return words


@pytest.mark.parametrize("seed", range(20))
def test_runs_match_a_search_over_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(100):
        words = made_up(rng)
        assert periodic_runs(words) == expected_runs(words)


def test_odd_rows(spark):
    long = ("a b c d " * 5_000).strip()
    rows = [(1, "x y " * 4 + "end"), (1, "x y " * 4 + "end"), (None, "no loop here"), (2, None), (3, ""), (4, " \n\t"), (5, long), (6, "k k " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("Runs", F.lit("clash"))
    got = [(r.doc_id, r.text, [tuple(x) for x in r.runs], r.collapsed) for r in with_periodic_runs(docs).collect()]
    assert got == [
        (1, rows[0][1], [(0, 8, 2)], "x y end"),
        (1, rows[0][1], [(0, 8, 2)], "x y end"),
        (None, "no loop here", [], "no loop here"),
        (2, None, [], ""),
        (3, "", [], ""),
        (4, " \n\t", [], ""),
        (5, long, [(0, 20_000, 4)], "a b c d"),
        (6, rows[7][1], [(0, 6, 1)], "k k"),
    ]
    assert with_periodic_runs(docs.limit(0)).count() == 0
