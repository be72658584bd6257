"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of each source are shuffled and laid end to end in a line, which begins again at
its end. Golden-ratio points, mapped through the cumulative shares of the sources, deal the slots
of the mix. The slots of a source, ranked, take equally long blocks of its line in turn, which
together make up its target. Blocks are about as long for all sources but the small ones, which
get shorter blocks instead of few slots. Every stretch of the mix thus holds the sources near their
shares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.common import landed

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 65_536
"""Slots of the mix, at least."""

SOURCE_SLOTS = 64
"""Slots of each source, at least, give or take a few."""

LARGEST_BLOCK = 1_000_000
"""Words of a block, at most, give or take a few; a larger corpus has more slots."""

CHUNK = 10_000
"""Rows that one task puts in order together."""

CELLS = 4_096
"""Equal parts of the range of points, at least, by which points find their source."""

GOLDEN = 0.6180339887498949


def _running(rows: DataFrame, order: list[str], value: Column) -> DataFrame:
    """Adds `before`: the sum of `value` over earlier rows of the same `source_no`.

    Earlier means a lower `chunk` or, within it, earlier by `order`. Chunks are summed first, so
    no task orders a whole source.
    """
    sums = rows.groupBy("source_no", "chunk").agg(F.sum(value).alias("sum"))
    sums = sums.select(
        "source_no",
        "chunk",
        (F.sum("sum").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("sum")).alias("chunks_before"),
    )
    within = Window.partitionBy("source_no", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("within", F.sum(value).over(within) - value)
        .join(sums, ["source_no", "chunk"])
        .withColumn("before", F.col("chunks_before") + F.col("within"))
        .drop("within", "chunks_before")
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], epochs: float, most: float) -> DataFrame:
    """Words to take of each source: `source`, `source_no`, `documents`, `source_size`, `target`.

    `sizes` has `source` and `size` per document. Sources in code-point order, null last, get
    `weights` in turn and share `epochs` times all words. A target stops at `most` times its
    source's size, and the others share the excess by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    table = (
        sizes.groupBy("source")
        .agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
        .withColumn("source_no", number)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1).cast("double"))
        .withColumn("limit", most * F.col("source_size"))
    )
    # By the level (words per weight) at which a source fills up: those that fill first are full
    # at the common level, which the others then share.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = epochs * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    table = table.withColumn("level", level).withColumn(
        "common", F.first(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")), True).over(everything)
    )
    target = F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit")))
    return table.select("source", "source_no", "documents", "source_size", target.alias("target"))


def _schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: `source_no`, `rank` among the slots of its source from 0, and `slot`.

    A source's share of the slots is that of its target, but at least a third of an equal share.
    """
    sources, words = targets.agg(F.count("*"), F.sum("target")).first()
    slots = max(SLOTS, 3 * SOURCE_SLOTS * sources, -(-int(words or 0) // LARGEST_BLOCK))
    cells = max(CELLS, 16 * sources)
    share = F.greatest(F.col("target") / F.lit(float(words or 1)), F.lit(0.5 / max(1, sources)))
    up_to = F.sum("share").over(Window.orderBy("source_no"))
    shares = (
        targets.select("source_no", share.alias("share"))
        .withColumn("high", up_to)
        .withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("source_no")))
        .withColumn("whole", F.sum("share").over(Window.partitionBy()))
        .select("source_no", (F.col("low") / F.col("whole")).alias("low"), (F.col("high") / F.col("whole")).alias("high"))
    )
    in_cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("point"))
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") * cells))
        .join(in_cells, "cell")
        .where("point >= low and point < high")
        .select("source_no", "slot", F.floor(F.col("slot") / CHUNK).alias("chunk"))
    )
    return _running(dealt, ["slot"], F.lit(1)).select("source_no", F.col("before").alias("rank"), "slot")


def mixed(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    epochs: float = 1.5,
    most: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How much of every document the mix takes, and where.

    Returns one row per input row: `doc_id`, `size` (words; 0 for null), `source_size`,
    `target` (words to take of its source), `taken` (words taken, repeats counted; at most
    `most` times the size) and `places`, where the mix has its first word, once for each time that
    it is taken: the number of the slot and, as its fraction, the part of the slot before the word.
    The mix is the documents in the order of their places. A document without words has one
    place. A null source is a source of its own. Equal inputs give equal results. Other
    columns of `docs` are not read.
    """
    sizes = landed(
        docs.select(
            F.col(f"`{id_column}`").alias("doc_id"),
            F.col(f"`{source_column}`").alias("source"),
            F.coalesce(F.regexp_count(f"`{text_column}`", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = landed(source_targets(sizes, weights, epochs, most), "targets")
    schedule = landed(_schedule(targets), "schedule")
    words = F.least(F.round("target"), most * F.col("source_size")).cast("long")
    sources = targets.join(schedule.groupBy("source_no").agg(F.count("*").alias("slots")), "source_no").withColumn("words", words)

    order = F.xxhash64("doc_id", "size")
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id",
        "size",
        "source_no",
        "source_size",
        "target",
        "words",
        "slots",
        order.alias("order"),
        F.pmod(order, F.ceil(F.col("documents") / CHUNK)).alias("chunk"),
    )
    lines = _running(placed, ["order", "doc_id", "size"], F.col("size"))

    def with_place(rows: DataFrame, turn: int) -> DataFrame:
        """Adds the words taken, and the place, when the mix takes the line for the `turn`th time."""
        start = F.col("before") + turn * F.col("source_size")
        part = start * F.col("slots") / F.col("words")
        # Documents without words take no room in the line, so they are dealt to all slots.
        at = F.when(F.col("size") == 0, F.pmod("order", "slots") if turn == 0 else None).when(start < F.col("words"), part)
        rank = F.least(F.floor(at), F.col("slots") - 1)
        slots = schedule.select("source_no", F.col("rank").alias(f"rank_{turn}"), F.col("slot").alias(f"slot_{turn}"))
        return (
            rows.withColumn(f"taken_{turn}", F.least(F.greatest(F.col("words") - start, F.lit(0)), F.col("size")))
            .withColumn(f"rank_{turn}", rank)
            .withColumn(f"within_{turn}", at - rank)
            .join(slots, ["source_no", f"rank_{turn}"], "left")
            .withColumn(f"place_{turn}", F.col(f"slot_{turn}") + F.col(f"within_{turn}"))
        )

    turns = range(most)
    return reduce(with_place, turns, lines).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sum((F.col(f"taken_{i}") for i in turns), F.lit(0)).cast("long").alias("taken"),
        F.array_compact(F.array(*(f"place_{i}" for i in turns))).alias("places"),
    )
