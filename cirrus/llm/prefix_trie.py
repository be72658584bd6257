"""The trie of conversations: one node for every beginning that conversations share.

Each node is named by its depth and the smallest conversation that passes it. Totals over the
subtree of every node come from a centroid decomposition of the parent edges: a component is
split at the node that leaves no more than half of its weight below or beside it, the total of
what lies below that node is added to every node on the way from it to the component's top, and
the parts are split in turn. The work is balanced however deep or wide the trie is. Components too
large for one task are split by Spark, the others within tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import joined_evenly, landed

TASK_NODES = 20_000
"""Nodes of a component that one task splits on its own."""

BATCH_ROWS = 10_000

PREFIX = ["depth", "hash_a", "hash_b"]
NODE = ["conv_id", "depth"]
TOP = ["top_conv", "top_depth"]
STATE = [*TOP, *NODE, "parent_conv_id", "n_convs", "n_children", "weight", "leaf", "saved", "n_leaves", "saved_bytes"]
"""A node with the top of its component, its own leaves and savings, and the totals found so far."""


def _running(rows: DataFrame, order: list[str], total, values: dict[str, Column], join) -> DataFrame:
    """Adds `total` of each value over the rows of a conversation so far, in the order of `chunk`
    and `order`; `join` adds two such totals. No task orders a whole conversation."""
    parts = rows.groupBy("conv_id", "chunk").agg(*[total(v).alias(name) for name, v in values.items()])
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "chunk", *[F.coalesce(total(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in values])
    within = Window.partitionBy("conv_id", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({name: total(v).over(within) for name, v in values.items()}).join(parts, ["conv_id", "chunk"])
    return rows.withColumns({name: join(F.col(name), F.col(f"_{name}")) for name in values}).drop(*[f"_{n}" for n in values])


def numbered(turns: DataFrame) -> DataFrame:
    """The turns of each conversation numbered from 1: `conv_id`, `at`, `role`, `text`, `chunk`.

    They follow by `turn`, null first, then by role and text; a null role or text is empty. Rows
    without a conversation id are left out. `chunk` tells stretches of a long conversation apart.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    rows = landed(rows.repartitionByRange("conv_id", "turn").withColumn("chunk", F.spark_partition_id()), "turns")
    placed = _running(rows, ["turn", "role", "text"], F.sum, {"at": F.lit(1).cast("long")}, lambda a, b: a + b)
    return placed.select("conv_id", "at", "role", "text", "chunk")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes that every conversation passes, with their figures.

    `owner` is the node's smallest conversation and `above` that of its parent, so `owner` and
    `depth` name the node. `weight` counts, over all its members, the nodes from here to their ends.
    """
    rows = landed(numbered(turns), "numbered-turns")
    hashes = {"hash_a": F.xxhash64("at", "role", "text"), "hash_b": F.xxhash64("text", "role", "at")}
    rows = _running(rows, ["at"], F.bit_xor, hashes, lambda a, b: a.bitwiseXOR(b))
    none = [F.lit(0).cast("long").alias(c) for c in ("depth", "hash_a", "hash_b", "bytes")]
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
    below = rows.select("conv_id", F.col("at").alias("depth"), "hash_a", "hash_b", F.octet_length("text").cast("long").alias("bytes"))
    prefixes = landed(below.union(every.union(rows.select("conv_id")).distinct().select("conv_id", *none)), "prefixes")
    total = prefixes.count()
    sizes = landed(prefixes.groupBy("conv_id").agg(F.count("*").alias("nodes")), "sizes")
    prefixes = landed(joined_evenly(prefixes, sizes, ["conv_id"], "nodes", total), "sized-prefixes")
    groups = prefixes.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.sum(F.col("nodes") - F.col("depth")).alias("weight")
    )
    members = landed(joined_evenly(prefixes, landed(groups, "trie-nodes"), PREFIX, "n_convs", total).drop("hash_a", "hash_b"), "members")
    above = members.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("above"))
    return landed(members.join(above, NODE, "left"), "paths")


def _component_totals(rows: list[tuple]) -> list[tuple[int, int]]:
    """Leaves and saved bytes in the subtree of each node of a component, its top first.

    Rows hold the node's conversation and depth, its parent's conversation, its weight with all
    below it, and its own leaves and saved bytes.
    """
    place = {row[:2]: i for i, row in enumerate(rows)}
    parent = [0] + [place[above, depth - 1] for _, depth, above, *_ in rows[1:]]
    children: list[list[int]] = [[] for _ in rows]
    for i, above in enumerate(parent[1:], 1):
        children[above].append(i)
    weight = [row[3] for row in rows]
    leaves, saved, split = [0] * len(rows), [0] * len(rows), [False] * len(rows)
    tops = [0]
    while tops:
        top = centre = tops.pop()
        while (heavy := next((x for x in children[centre] if not split[x] and 2 * weight[x] >= weight[top]), None)) is not None:
            centre = heavy
        below = [centre]
        for node in below:
            below += [x for x in children[node] if not split[x]]
        more_leaves, more_saved = sum(rows[x][4] for x in below), sum(rows[x][5] for x in below)
        node, removed = centre, weight[centre]
        while True:
            leaves[node] += more_leaves
            saved[node] += more_saved
            weight[node] -= removed
            if node == top:
                break
            node = parent[node]
        split[centre] = True
        tops += [x for x in children[centre] if not split[x]]
        if centre != top:
            tops.append(top)
    return list(zip(leaves, saved))


def _totals_in_tasks(nodes: DataFrame) -> DataFrame:
    """`nodes` with their subtree totals, component by component."""
    given = [*TOP, *NODE, "parent_conv_id", "weight", "leaf", "saved"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], [*NODE, "more_leaves", "more_saved"])

        found: list[tuple] = []
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, group in groupby(every, lambda row: row[:2]):
            rows = [row[2:] for row in group]
            found += [(*row[:2], *totals) for row, totals in zip(rows, _component_totals(rows), strict=True)]
            if len(found) >= BATCH_ROWS:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    sorted_rows = nodes.select(*given).repartition(*TOP).sortWithinPartitions(*TOP, "depth")
    totals = sorted_rows.mapInArrow(run, "conv_id long, depth long, more_leaves long, more_saved long")
    return nodes.join(totals, NODE).withColumns(
        {"n_leaves": F.col("n_leaves") + F.col("more_leaves"), "saved_bytes": F.col("saved_bytes") + F.col("more_saved")}
    )


def _split_once(nodes: DataFrame, large: DataFrame, paths: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """Split each component of `nodes` at its centroid: the centroids, now done, and the other nodes.

    `large` has one row for each component. Each has more nodes than one task takes, so they are few.
    """
    heavy = nodes.join(F.broadcast(large), TOP).where(2 * F.col("weight") >= F.col("whole"))
    centre = F.struct(F.col("conv_id").alias("centre"), F.col("depth").alias("centre_depth"), F.col("weight").alias("removed"))
    lowest = heavy.groupBy(*TOP).agg(F.min_by(centre, F.struct("weight", -F.col("depth"))).alias("c"))
    centres = landed(lowest.select(*TOP, "c.*"), "centroids")
    nodes = landed(nodes.join(F.broadcast(centres), TOP), "components")
    # A node lies below the centroid if its conversation passes it. The next node on that way is
    # the top of its new component.
    asked = nodes.where("depth > centre_depth").groupBy("conv_id", *TOP, "centre", (F.col("centre_depth") + 1).alias("new_depth"))
    way = paths.select("conv_id", F.col("depth").alias("new_depth"), F.col("owner").alias("new_conv"), "above")
    passing = asked.agg(F.count("*").alias("times")).join(way, ["conv_id", "new_depth"]).where("above = centre")
    passing = landed(passing.select("conv_id", *TOP, "new_conv", "new_depth", "times"), "turnings")
    below = joined_evenly(nodes, passing, ["conv_id", *TOP], "times", total).where("depth >= new_depth")
    below = landed(below, "below-centroids")
    itself = nodes.where("conv_id = centre and depth = centre_depth")
    parts = below.select(*TOP, "leaf", "saved").union(itself.select(*TOP, "leaf", "saved"))
    totals = parts.groupBy(*TOP).agg(F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    totals = landed(centres.join(totals, TOP).withColumnRenamed("centre", "conv_id"), "component-totals")
    to_top = paths.join(F.broadcast(totals), "conv_id").where("depth between top_depth and centre_depth")
    to_top = to_top.select(F.col("owner").alias("conv_id"), "depth", F.col("removed").alias("less"), "more_leaves", "more_saved")
    changed = {
        "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
        "saved_bytes": F.col("saved_bytes") + F.coalesce("more_saved", F.lit(0)),
        "weight": F.col("weight") - F.coalesce("less", F.lit(0)),
    }
    beside = nodes.join(below.select(*NODE), NODE, "left_anti").join(to_top, NODE, "left").withColumns(changed)
    beside = landed(beside, "beside-centroids")
    is_centre = (F.col("conv_id") == F.col("centre")) & (F.col("depth") == F.col("centre_depth"))
    moved = below.withColumns({"top_conv": F.col("new_conv"), "top_depth": F.col("new_depth")})
    return beside.where(is_centre).select(*STATE), moved.select(*STATE).union(beside.where(~is_centre).select(*STATE))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    The first table has one row per node, that is, per distinct sequence of first turns, from the
    empty one at depth 0: `conv_id` (the smallest conversation that begins with it), `depth`,
    `parent_conv_id` (null for the root), `n_convs` (conversations that begin with it),
    `n_children`, `n_leaves` (nodes without children in its subtree, itself included) and
    `saved_bytes` (UTF-8 bytes of text that need not be kept twice, in its subtree). The second
    tells where each conversation ends: `conv_id` and `depth` of the node, and `member`.

    Turns follow by `turn`, null first, then by role and text; repeated rows are turns of their
    own. A null role or text is empty. Rows without a conversation id are left out. Conversations
    without turns count if `conversations` lists their `conv_id`. Without any conversation both
    tables are empty. Other columns are not read.
    """
    paths = _paths(turns, turns if conversations is None else conversations)
    total = paths.count()
    ends = paths.where(F.col("nodes") == F.col("depth") + 1).select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    own = paths.where(F.col("conv_id") == F.col("owner")).withColumnRenamed("above", "parent_conv_id")
    children = own.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    own = own.join(children.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, ["n_children"])
    root = F.broadcast(paths.where("depth = 0").agg(F.min("owner").alias("top_conv"), F.min("depth").alias("top_depth")))
    own = own.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")})
    waiting = landed(own.withColumns({"n_leaves": F.lit(0).cast("long"), "saved_bytes": F.lit(0).cast("long")}).join(root).select(*STATE), "trie")

    done, small = [], []
    while True:
        sizes = waiting.groupBy(*TOP).agg(F.count("*").alias("size"), F.max("weight").alias("whole"))
        large = landed(sizes.where(F.col("size") > task_nodes).drop("size"), "large-components")
        if large.isEmpty():
            break
        small.append(waiting.join(F.broadcast(large), TOP, "left_anti"))
        centres, rest = _split_once(waiting.join(F.broadcast(large), TOP, "left_semi"), large, paths, total)
        done.append(centres)
        waiting = landed(rest, "split-components")
    for more in small:
        waiting = waiting.union(more)
    result = [*NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    nodes = _totals_in_tasks(waiting).select(*result)
    for more in done:
        nodes = nodes.union(more.select(*result))
    return nodes, ends
