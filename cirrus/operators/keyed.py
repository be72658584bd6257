"""Keyed row selection: drop landing copies, keep the first or last row per key.

All selections are aggregations with partial (map-side) combining, so a hot key is reduced
on every mapper before the shuffle and no single task ever sees all of a key's rows.
Windows with row_number would instead sort each key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_landing_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one of each set of rows landed twice; such copies are identical and share `keys`.

    Because copies are whole-row identical (and every column here is computed from the row
    alone), removing duplicate rows equals keeping one row per key. It runs as a hash
    aggregate grouped on the row, combined on the mappers before the shuffle; keeping the
    first row per key would need a sort-based aggregate instead, since text columns cannot
    live in a hash aggregate's buffers. Project to the needed columns before calling this so
    the shuffle carries only them. `keys` names the landing key the rows are unique on.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"landing key columns {missing} are not among {df.columns}")
    return df.distinct()


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str], latest: bool) -> DataFrame:
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)])
    row = F.struct(*[F.col(c) for c in values])
    picker = F.max_by if latest else F.min_by
    out = df.groupBy(*keys).agg(picker(row, order_struct).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """For each key, the `values` of the row with the greatest `order` (compared left to right)."""
    return _pick(df, keys, order, values, latest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """For each key, the `values` of the row with the least `order` (compared left to right)."""
    return _pick(df, keys, order, values, latest=False)
