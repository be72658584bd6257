"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import landed


def _large_star(links: DataFrame) -> DataFrame:
    """Each node points its larger neighbours to the smallest node it knows."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.join(least, "node").where("other > node").select("other", "least").distinct().toDF("high", "low")


def _small_star(links: DataFrame) -> DataFrame:
    """Each node points its smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select("low", "least")
    return moved.union(least).distinct().toDF("high", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns `node` and `component`, its smallest node.

    `links` holds two columns of node ids, in any order; links of a node to itself and rows
    with a null are no links. Nodes without a link are not returned. Each round is landed, so
    its cost does not depend on the rounds before, and only two totals reach the driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = landed(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.toDF("node", "component").union(
                now.select("low", "low").distinct()
            )
        before = state
        now = landed(_small_star(_large_star(now)), "links")
