"""Shared lines compared with a plain count. The texts are made up for the tests."""

from __future__ import annotations

import random
import string
from collections import defaultdict

from pyspark.sql import functions as F

from cirrus.llm.line_dedup import LineRuns, without_repeated_lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows: list[tuple[int | None, str | None]], shortest: int, documents: int) -> list[tuple]:
    def key(line: str) -> str:
        return line.strip(WHITE).translate(LOWER)

    order = {i: (i is not None, i) for i, _ in rows}
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= shortest:
                held[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < documents or max(held[key(x)], key=order.get) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_matches_a_plain_count(spark):
    rng = random.Random(5)
    shared = [f"Shared line {i} É {'x' * rng.randrange(4, 12)}" for i in range(30)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(300):
        lines = [rng.choice([" ", "", "\t"]) + rng.choice([str.upper, str])(rng.choice(shared)) for _ in range(rng.randrange(5))]
        lines += [f"only in document {i} of these" for _ in range(rng.randrange(3))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    hot = "this line stands in a third of all documents"
    rows = [(i, f"{text}\n{hot}" if i % 3 == 0 else text) for i, text in rows]
    rows += [(None, hot), (None, hot), (7, hot), (7, hot), (8, None), (9, ""), (400, "\n".join([shared[0]] * 5_000)), (401, "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lines": F.lit("clash"), "Doc": F.lit(1), "at": F.lit(2)})
    got = without_repeated_lines(docs, shortest=16, documents=5)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, 16, 5)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_full_levels_are_merged(spark):
    runs = LineRuns(spark)
    for number in range(7):
        keys = spark.range(number, number + 3).select(F.col("id").alias("key_a"), F.lit(0).alias("key_b"))
        runs.add(keys.withColumns({"docs": F.lit(1).cast("long"), "last": F.lit(-number).cast("long")}))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert {r.key_a: (r.docs, r.last) for r in runs.merged().collect()}[3] == (3, -1)
    keys = spark.createDataFrame([(8, 0), (9, 0), (3, 1)], "key_a long, key_b int")
    assert sorted(map(tuple, runs.unseen(keys).collect())) == [(3, 1), (9, 0)]
