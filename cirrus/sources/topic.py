"""Topic sources: the reading topic as a stream, from Kafka or from an offline topic folder.

Both forms yield the envelope columns topic, topic_partition, topic_offset, msg_key,
msg_value, broker_time and broker_time_type, so everything downstream is shared.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.schemas import TOPIC_ENVELOPE, TOPIC_HEADERS
from cirrus.session import folder_exists

EARLIEST = "earliest"
LATEST = "latest"


def rate_limited(reader, max_files_per_trigger: int | None, max_bytes_per_trigger: int | None = None):
    """A file-stream reader, limited to so many files or bytes a micro-batch if either is given."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        return reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = EARLIEST, headers: bool = False) -> DataFrame:
    """Subscribe to a Kafka topic, with the messages' `headers` if wanted; a checkpoint's offsets
    take precedence over `starting`."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("includeHeaders", str(headers).lower())
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_time"),
        F.col("timestampType").alias("broker_time_type"),
        *(["headers"] if headers else []),
    )


def folder_stream(
    spark: SparkSession,
    topic_dir: str,
    topic: str | None = "weather",
    max_files_per_trigger: int | None = None,
    headers: bool = False,
) -> DataFrame:
    """Stream an offline topic folder (Parquet segments in the envelope shape) from its start, with
    the messages' `headers` if wanted (null where a segment has none)."""
    schema = T.StructType([*TOPIC_ENVELOPE.fields, *([T.StructField("headers", TOPIC_HEADERS)] if headers else [])])
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    df = rate_limited(reader, max_files_per_trigger).parquet(topic_dir)
    return df if topic is None else df.where(F.col("topic") == topic)


def start_offsets(spark: SparkSession, topic_dir: str, topic: str, first_start, state_dir: str) -> DataFrame:
    """Each partition's last offset at the query's first start, recorded once under `state_dir`.

    This gives the offline folder Kafka's `latest` semantics: the first start records where
    each partition ends, and every restart reads that record instead of the current end.
    The record holds one row per topic partition, so it is small by construction.
    """
    path = posixpath.join(state_dir, "start_offsets")
    if not folder_exists(spark, path):
        log = spark.read.schema(TOPIC_ENVELOPE).parquet(topic_dir)
        offsets = (
            log.where((F.col("topic") == topic) & (F.col("broker_time") < F.lit(first_start)))
            .groupBy("topic_partition")
            .agg(F.max("topic_offset").alias("start_offset"))
        )
        offsets.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema("topic_partition int, start_offset bigint").parquet(path)


def after_start(stream: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages above their partition's start offset (all of a partition that had none).

    The few start offsets become a plain filter, so files that hold only older messages are skipped.
    """
    partition, offset = F.col("topic_partition"), F.col("topic_offset")
    starts = [(r.topic_partition, r.start_offset) for r in offsets.collect()]
    wanted = ~partition.isin([p for p, _ in starts]) if starts else F.lit(True)
    for p, start in starts:
        wanted = wanted | ((partition == p) & (offset > start))
    return stream.where(wanted)
