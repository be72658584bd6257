"""Batch readers for the landed tables, always with their fixed schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cirrus.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table `name` under `root` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_topic(spark: SparkSession, root: str, topic: str | None = "weather") -> DataFrame:
    """The landed topic envelopes, optionally for one topic (the filter reaches the scan)."""
    df = read_table(spark, root, "topic_messages")
    return df if topic is None else df.where(df.topic == topic)
