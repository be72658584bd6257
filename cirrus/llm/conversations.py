"""Chat logs as training texts: conversations logged turn by turn are collapsed, then rendered.

A log that saves the whole conversation after every turn holds each one many times, as ever
longer prefixes. Rolling hashes over the turns identify every prefix; a conversation whose full
hash is a shorter prefix of another is dropped, and the maximal ones are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _prefixes(turns: DataFrame) -> DataFrame:
    """Adds to each turn its place `at` (from 1) and two hashes of all turns up to it.

    Each turn is hashed with its place, so the running XOR depends on the order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("at", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("hash_a", F.bit_xor(F.xxhash64("at", "has_role", "role", "has_text", "text")).over(so_far)).withColumn(
        "hash_b", F.bit_xor(F.xxhash64("text", "has_text", "role", "has_role", "at")).over(so_far)
    )


def rendered(role: Column, text: Column) -> Column:
    """One turn in the chat template: the role between marks, the text, an end mark."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("\n<|end|>\n"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """The maximal conversations of `turns` (`conv_id`, `turn`, `role`, `text`), as chat text.

    Returns `conv_id`, `n_turns` and `chat`. A conversation that is the beginning of a longer one
    is left out; of equal ones the least id stays. Repeated rows count once. Turns of one number
    follow in the order of role and text; a null role is rendered as "unknown", a null text as
    empty, and both differ from any value when conversations are compared. Turns without a
    conversation id are left out. Other columns of `turns` are not read.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    marked = rows.withColumns({"has_role": F.col("role").isNotNull(), "has_text": F.col("text").isNotNull()})
    prefixes = _prefixes(marked).select("conv_id", "at", "hash_a", "hash_b")
    keys = ["at", "hash_a", "hash_b"]
    ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*keys), "at").alias("end")).select("conv_id", "end.*")
    longer = prefixes.join(ends.select("conv_id", F.col("at").alias("turns")), "conv_id").where("at < turns").select(*keys).distinct()
    maximal = ends.groupBy(*keys).agg(F.min("conv_id").alias("conv_id")).join(longer, keys, "left_anti")
    kept = rows.join(maximal.select("conv_id", F.col("at").cast("long").alias("n_turns")), "conv_id")
    told = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return kept.groupBy("conv_id", "n_turns").agg(
        F.array_join(F.transform(told, lambda x: rendered(x["role"], x["text"])), "").alias("chat")
    )
