"""Document fingerprints: bottom-k sketches of word-shingle hashes, as plain column expressions.

A sketch is the ascending array of the `KEPT` least distinct shingle hashes of a text. The
sketch of texts taken together follows from their sketches alone, and two sketches estimate
resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT = 128
WORDS = 5


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, evaluating `value` once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, words: int = WORDS) -> Column:
    """The sketch of a text; null counts as empty, and a text without words has an empty sketch.

    Words are runs without ASCII white space, in lower case. A text of fewer than `words` words
    is one shingle.
    """
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def each(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - words, F.lit(0)) + F.least(F.size(hashes), F.lit(1))
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(words))))

    shingles = once(F.transform(found, lambda w: F.xxhash64(w)), each)
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, KEPT)


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity: the share of the joint sketch that is in both. Two empty
    sketches are alike (1), an empty and another one are not (0)."""
    return once(
        merged(a, b),
        lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below KEPT."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < KEPT, F.size(a).cast("double")).otherwise((KEPT - 1) / share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that are in the second; 1 if it has none."""
    common = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a)))


def merged_by(rows: DataFrame, keys: list[str], column: str) -> DataFrame:
    """One sketch for each group of rows, from the rows' sketches.

    Only the least hashes of a group leave each task, so a group may hold any share of the rows.
    A group without hashes is not returned.
    """
    hashes = rows.select(*keys, F.explode(column).alias("hash")).distinct()
    least = hashes.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))).where(f"rank <= {KEPT}")
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias(column))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")
