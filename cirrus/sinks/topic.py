"""Publish readings to the topic.

With a broker, messages go through Spark's Kafka sink (`bootstrap_servers` given). Without
one, the topic is a folder of Parquet segments in the Kafka envelope shape: each publish
appends a segment whose rows carry a topic partition and an offset above every offset
already in the folder, so a file-stream reader sees a log that only grows.

Messages may carry headers. Those of `version_headers` tell which response a reading comes from and
when it was fetched, so that consumers can order readings of one key whatever order they arrive in.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.schemas import TOPIC_ENVELOPE, TOPIC_HEADERS
from cirrus.session import Files

DEFAULT_TOPIC_PARTITIONS = 8
# Kafka's create-time timestamp type.
CREATE_TIME = 0
# Spark's increasing ids leave so many numbers to each partition.
PARTITION_OFFSETS = 1 << 33


def version_headers(response_id: Column, fetched_at: Column) -> Column:
    """Headers that order the readings of one key: the latest fetch (in epoch microseconds) wins, then
    the greatest response id."""
    pairs = {"response_id": response_id.cast("string"), "fetched_at": F.unix_micros(fetched_at).cast("string")}
    return F.array(*[F.struct(F.lit(key).alias("key"), F.encode(text, "UTF-8").alias("value")) for key, text in pairs.items()])


def header(name: str) -> Column:
    """The text of a message's header `name`, or null."""
    return F.get(F.filter("headers", lambda x: x["key"] == name), 0)["value"].cast("string")


def to_kafka(messages: DataFrame, topic: str, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Write `value` (and optional `key` and `headers`) columns to a Kafka topic."""
    (
        messages.select(*kafka_columns(messages))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**(options or {}))
        .save()
    )


def kafka_columns(messages: DataFrame) -> list[str]:
    """The columns that Spark's Kafka sink takes."""
    return [c for c in ("key", "value", "headers") if c in messages.columns]


NEXT_OFFSET_DIR = "_next_offset"


def _next_offset(spark: SparkSession, topic_dir: str) -> int:
    """The first offset free for the next segment, kept in a one-row record in the folder.

    The record lives under a folder whose name starts with '_', which readers skip.
    """
    path, files = posixpath.join(topic_dir, NEXT_OFFSET_DIR), Files(spark, topic_dir)
    if files.exists(path):
        return spark.read.schema("next_offset bigint").parquet(path).first()[0]
    if not files.exists(topic_dir):
        return 0
    # A folder landed without a record (say, copied from a broker): start above its offsets.
    top = spark.read.schema(TOPIC_ENVELOPE).parquet(topic_dir).agg(F.max("topic_offset")).first()[0]
    return 0 if top is None else top + 1


def _record_next_offset(spark: SparkSession, topic_dir: str, value: int) -> None:
    path = posixpath.join(topic_dir, NEXT_OFFSET_DIR)
    spark.createDataFrame([(value,)], "next_offset bigint").coalesce(1).write.mode("overwrite").parquet(path)


def append_envelopes(envelopes: DataFrame, topic_dir: str) -> None:
    """Append envelope rows as they are (a landed log) as one new segment of the topic folder."""
    envelopes.select(*[f.name for f in TOPIC_ENVELOPE.fields]).write.mode("append").parquet(topic_dir)


def _envelopes(messages: DataFrame, topic: str, partitions: int, base: int) -> DataFrame:
    """Messages in the envelope shape. Each Spark partition feeds one topic partition; offsets
    are increasing and unique within the topic without any shuffle or global sort, and may have
    gaps, as in a compacted Kafka topic. The broker time is the publish time."""
    key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
    headers = F.col("headers") if "headers" in messages.columns else F.lit(None)
    return messages.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("topic_partition"),
        (F.lit(base).cast("long") + F.monotonically_increasing_id()).alias("topic_offset"),
        key.alias("msg_key"),
        F.col("value").cast("binary").alias("msg_value"),
        F.current_timestamp().alias("broker_time"),
        F.lit(CREATE_TIME).alias("broker_time_type"),
        headers.cast(TOPIC_HEADERS).alias("headers"),
    )


def publish_values(
    messages: DataFrame, topic_dir: str, topic: str, partitions: int = DEFAULT_TOPIC_PARTITIONS, segment: str | None = None
) -> None:
    """Append messages (`value` column, optional `key` and `headers`) to an offline topic folder, once per `segment`.

    The segment is first written beside the topic, where readers do not look, and then moved in
    file by file. Publishing the same segment again only finishes a move that was cut short, so
    every message appears exactly once.
    """
    spark, name = messages.sparkSession, segment or uuid.uuid4().hex
    files, staged = Files(spark, topic_dir), posixpath.join(topic_dir, "_segments", name)
    if files.exists(posixpath.join(staged, "_SUCCESS")):
        last = spark.read.schema(TOPIC_ENVELOPE).parquet(staged).agg(F.max("topic_offset")).first()[0]
    else:
        first = _next_offset(spark, topic_dir)
        _envelopes(messages, topic, partitions, first).write.mode("overwrite").parquet(staged)
        # Each file is numbered after its Spark partition, so the last one tells which offsets may be taken.
        numbers = [int(file.split("-")[1]) for file in files.names(staged) if file.startswith("part-")]
        last = first + (max(numbers) + 1) * PARTITION_OFFSETS - 1 if numbers else None
    if last is not None and last >= _next_offset(spark, topic_dir):
        _record_next_offset(spark, topic_dir, last + 1)
    for file in files.names(staged):
        if file.endswith(".parquet"):
            files.rename(posixpath.join(staged, file), posixpath.join(topic_dir, f"{name}-{file}"))
