"""Streaming pipelines over the reading topic, the landed responses and the archive.

Each function takes input streams or folders and output folders as arguments, runs its
streaming queries to completion (or for a bounded time) and returns the sink read back
as a batch DataFrame. Transformations are the batch ones: decoding is a narrow projection
and needs no state, so micro-batches produce exactly the rows of the batch query.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.reading import encode_reading
from cirrus.operators.keyed import drop_landing_copies
from cirrus.operators.readings import decode_envelopes, warehouse_rows
from cirrus.operators.report import archive_report
from cirrus.plans.responses import COMPACT_READING_COLUMNS, compact_readings_from_responses, reading_candidates
from cirrus.schemas import API_RESPONSES, OBSERVATION_ARCHIVE, READING_STORE, WAREHOUSE
from cirrus.session import folder_exists
from cirrus.sinks.csv import WAREHOUSE_CSV_OPTIONS, read_warehouse_csv
from cirrus.sinks.segments import CsvSegments
from cirrus.sinks.serving import ServingTable, split_null_keys, version, write_readings
from cirrus.sinks.topic import header, publish_values, to_kafka, version_headers
from cirrus.sources.topic import after_start, folder_stream, rate_limited, start_offsets
from cirrus.streaming.runner import (
    LIVE_TRIGGER,
    appending,
    checkpoint_for,
    drain,
    finish_all,
    run_live,
    run_until_caught_up,
    start_available,
    stop_after_batches,
)


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed table in `folder` as a stream: the files, or folders of part files, that match
    `pattern` (by default `<table>*.parquet`)."""
    schemas = {"api_responses": API_RESPONSES, "observation_archive": OBSERVATION_ARCHIVE, "reading_store": READING_STORE}
    reader = spark.readStream.schema(schemas[table])
    return rate_limited(reader, max_files_per_trigger).parquet(posixpath.join(folder, pattern or f"{table}*.parquet"))


def warehouse_stream(topic_stream: DataFrame) -> DataFrame:
    """Decoded readings with their creation date, one row per message."""
    return warehouse_rows(decode_envelopes(topic_stream))


# ---- topic → warehouse files -------------------------------------------------------------


def csv_stream_sink(spark: SparkSession, topic_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append decoded readings as headerless CSV with a paired checkpoint; read the folder back."""
    rows = warehouse_stream(folder_stream(spark, topic_dir, max_files_per_trigger=max_files_per_trigger))
    files = posixpath.join(out_dir, "files")
    drain(appending(rows, "csv", files, WAREHOUSE_CSV_OPTIONS), checkpoint_for(out_dir, "csv"))
    return read_warehouse_csv(spark, files)


def trigger_append(spark: SparkSession, topic_dir: str, out_dir: str, interval: str = LIVE_TRIGGER, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded readings on a fixed processing-time trigger in append mode, run until caught up."""
    rows = warehouse_stream(folder_stream(spark, topic_dir, max_files_per_trigger=max_files_per_trigger))
    sink = posixpath.join(out_dir, "rows")
    query = run_live(appending(rows, "parquet", sink), checkpoint_for(out_dir, "append"), interval)
    run_until_caught_up(query)
    return spark.read.schema(WAREHOUSE).parquet(sink)


def checkpoint_resume(spark: SparkSession, topic_dir: str, out_dir: str, first_batches: int = 2) -> DataFrame:
    """Stop the reading stream after some micro-batches, restart from its checkpoint, drain.

    A topic of fewer micro-batches is read to its end before the restart.

    The file sink commits each micro-batch through its log, so a batch cut short by the stop
    is redone on restart: the sink ends with every message exactly once.
    """
    def rows():
        decoded = decode_envelopes(folder_stream(spark, topic_dir, max_files_per_trigger=1))
        return decoded.select("topic_partition", "topic_offset", "city_name", "temperature", "humidity", "creation_time")

    sink = posixpath.join(out_dir, "rows")
    checkpoint = checkpoint_for(out_dir, "resume")
    first = appending(rows(), "parquet", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    stop_after_batches(first, first_batches)
    drain(appending(rows(), "parquet", sink), checkpoint)
    return spark.read.parquet(sink)


def fanout(spark: SparkSession, topic_dir: str, out_dir: str, table: str) -> DataFrame:
    """One decoded stream feeding CSV files and a managed table, each with its own checkpoint."""
    rows = warehouse_stream(folder_stream(spark, topic_dir))
    files = posixpath.join(out_dir, "files")
    to_files = start_available(appending(rows, "csv", files, WAREHOUSE_CSV_OPTIONS), checkpoint_for(out_dir, "files"))
    to_table = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_for(out_dir, "table"))
    finish_all([to_files, to_table.trigger(availableNow=True).toTable(table)])
    cols = WAREHOUSE.fieldNames()
    from_files = read_warehouse_csv(spark, files).select(F.lit("files").alias("sink"), *cols)
    return from_files.unionByName(spark.table(table).select(F.lit("table").alias("sink"), *cols))


def segments_writer(topic_stream: DataFrame, segments: CsvSegments) -> DataStreamWriter:
    """Appends decoded readings to the CSV segments of a warehouse folder."""
    return warehouse_stream(topic_stream).writeStream.foreachBatch(segments.append)


def console_writer(rows: DataFrame, rows_per_batch: int = 20) -> DataStreamWriter:
    """Prints the first rows of each micro-batch; only these reach the driver."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows_per_batch, truncate=False)

    return rows.writeStream.foreachBatch(show)


def console_feed(spark: SparkSession, topic_dir: str, out_dir: str, rows_per_batch: int = 20, interval: str = LIVE_TRIGGER) -> DataFrame:
    """Print each micro-batch of decoded readings to the console on a fixed trigger, until
    caught up; returns the rows that were streamed."""
    rows = warehouse_stream(folder_stream(spark, topic_dir))
    run_until_caught_up(run_live(console_writer(rows, rows_per_batch), checkpoint_for(out_dir, "console"), interval))
    return warehouse_rows(decode_envelopes(spark.read.parquet(topic_dir).where(F.col("topic") == "weather")))


# ---- topic reads ---------------------------------------------------------------------------


def read_earliest(spark: SparkSession, topic_dir: str, out_dir: str, topic: str = "weather") -> DataFrame:
    """Every message of the topic from its first offset, landed through a checkpointed sink."""
    stream = folder_stream(spark, topic_dir, topic)
    sink = posixpath.join(out_dir, "messages")
    drain(appending(stream, "parquet", sink), checkpoint_for(out_dir, "earliest"))
    return spark.read.parquet(sink)


def read_latest(spark: SparkSession, topic_dir: str, out_dir: str, first_start, topic: str = "weather") -> DataFrame:
    """Only messages after each partition's end at the query's first start."""
    checkpoint = checkpoint_for(out_dir, "latest")
    offsets = start_offsets(spark, topic_dir, topic, first_start, checkpoint_for(out_dir, "latest-start"))
    stream = after_start(folder_stream(spark, topic_dir, topic), offsets)
    sink = posixpath.join(out_dir, "messages")
    drain(appending(stream, "parquet", sink), checkpoint)
    return spark.read.parquet(sink)


# ---- serving table -------------------------------------------------------------------------


def message_version(batch: Column, with_headers: bool) -> Column:
    """The order of messages that share a key: by the fetch that their headers tell, else by broker
    time, partition and offset."""
    broker = version(batch, F.col("broker_time"), F.col("topic_partition"), F.col("topic_offset"))
    if not with_headers:
        return broker
    fetched = version(batch, F.timestamp_micros(header("fetched_at").cast("long")), F.lit(-1), header("response_id"))
    return F.when(header("fetched_at").isNotNull(), fetched).otherwise(broker)


def serving_writer(
    topic_stream: DataFrame, target: str, options: dict[str, str], rejected_dir: str | None = None
) -> DataStreamWriter:
    """Upserts decoded readings into the serving store (see `write_readings`); the latest message per key wins.

    A replayed micro-batch changes nothing. Messages without a city or a creation time are
    rejected; with `rejected_dir` they are kept there, per batch, with their topic position.
    """
    with_headers = "headers" in topic_stream.columns
    columns = ["city_name", "temperature", "humidity", "creation_time", "broker_time", "topic_partition", "topic_offset"]
    decoded = decode_envelopes(topic_stream, keep=("headers",) if with_headers else ())
    decoded = decoded.select(*columns, *(["headers"] if with_headers else []))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            write_readings(rows, message_version(F.lit(batch_id), with_headers), target, options)
            if rejected_dir:
                _, rejected = split_null_keys(rows)
                rejected.drop("headers").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).partitionBy("batch_id").parquet(rejected_dir)
        finally:
            rows.unpersist()

    return decoded.writeStream.foreachBatch(write)


def topic_readings_to_serving(
    topic_stream: DataFrame, target: str, options: dict[str, str], checkpoint: str, rejected_dir: str | None = None
) -> None:
    """Upsert all decoded readings that are there into the serving store, then stop."""
    drain(serving_writer(topic_stream, target, options, rejected_dir), checkpoint)


def readings_to_serving(readings_stream: DataFrame, table: ServingTable, checkpoint: str) -> None:
    """Stream rows that already have the serving columns into the table, last write winning."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version(F.lit(batch_id)))

    drain(readings_stream.writeStream.foreachBatch(write), checkpoint)


# ---- producer and archive streams -----------------------------------------------------------


def published_schema() -> T.StructType:
    kinds = {"response_id": "bigint", "temperature": "double", "humidity": "int"}
    columns = [f"{c} {kinds.get(c, 'string')}" for c in COMPACT_READING_COLUMNS]
    return T.StructType.fromDDL(", ".join([*columns, "value binary", "fetch_date string", "batch_id bigint"]))


def not_published_before(spark: SparkSession, rows: DataFrame, published: str, batch_id: int) -> DataFrame:
    """Rows whose response no earlier micro-batch published.

    Copies of a response share its fetch date, so only the batch's dates are looked up.
    """
    if not folder_exists(spark, published):
        return rows
    days = [r[0] for r in rows.select("fetch_date").distinct().collect()]
    earlier = spark.read.schema(published_schema()).parquet(published)
    earlier = earlier.where(F.col("fetch_date").isin(days) & (F.col("batch_id") < batch_id)).select("response_id")
    return rows.join(earlier, "response_id", "left_anti")


def publish_writer(
    spark: SparkSession, responses_stream: DataFrame, topic_dir: str, topic: str, out_dir: str, bootstrap_servers: str | None = None
) -> DataStreamWriter:
    """Turns landed responses into compact readings and publishes each once.

    Each micro-batch publishes its messages with a null key and headers that tell the response and
    its fetch time, records what it published (with the response id) so the publication can be
    audited, and sets responses that cannot become readings aside under `rejected/`, so a bad
    response never stops the producer. A replayed micro-batch adds no message to a topic folder;
    Kafka may get its messages again, with the same headers.
    """
    producer = hashlib.sha256(out_dir.encode()).hexdigest()[:16]
    candidates = reading_candidates(responses_stream).withColumn(
        "value",
        F.when(
            F.col("publishable"),
            encode_reading(F.col("city_name"), F.col("temperature"), F.col("humidity"), F.col("creation_time")),
        ),
    )
    fetch_date = F.substring("creation_time", 1, 10)
    published = posixpath.join(out_dir, "published")
    rejected = posixpath.join(out_dir, "rejected")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            good = drop_landing_copies(
                rows.where(F.col("publishable")).select(*COMPACT_READING_COLUMNS, "value", "answered_at", fetch_date.alias("fetch_date")),
                ["response_id"],
            )
            good = not_published_before(spark, good, published, batch_id).persist()
            messages = good.select("value", version_headers(F.col("response_id"), F.col("answered_at")).alias("headers"))
            if bootstrap_servers:
                to_kafka(messages, topic, bootstrap_servers)
            else:
                publish_values(messages, topic_dir, topic, segment=f"{producer}-{batch_id}")
            for frame, path in ((good.drop("answered_at"), published), (rows.where(~F.col("publishable")).drop("value", "answered_at"), rejected)):
                folders = [c for c in ("fetch_date",) if c in frame.columns] + ["batch_id"]
                frame.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).partitionBy(*folders).parquet(path)
            good.unpersist()
        finally:
            rows.unpersist()

    return candidates.writeStream.foreachBatch(write)


def publish_stream(
    spark: SparkSession, responses_stream: DataFrame, topic_dir: str, topic: str, out_dir: str, bootstrap_servers: str | None = None
) -> DataFrame:
    """Publish the readings of all landed responses, then stop; returns what this producer has published."""
    writer = publish_writer(spark, responses_stream, topic_dir, topic, out_dir, bootstrap_servers)
    drain(writer, checkpoint_for(out_dir, "publish"))
    published = posixpath.join(out_dir, "published")
    return spark.read.schema(published_schema()).parquet(published).drop("batch_id", "fetch_date")


def bounded_readings(spark: SparkSession, responses_stream: DataFrame, out_dir: str) -> DataFrame:
    """Compact readings of the landed responses, drained and stopped."""
    readings = compact_readings_from_responses(responses_stream)
    sink = posixpath.join(out_dir, "readings")
    drain(appending(readings, "parquet", sink), checkpoint_for(out_dir, "bounded"))
    return drop_landing_copies(spark.read.parquet(sink), ["response_id"])


def report_stream(spark: SparkSession, archive_stream: DataFrame, out_dir: str) -> DataFrame:
    """Archive rows flattened to report rows, appended to Parquet files with a checkpoint."""
    rows = archive_report(archive_stream)
    sink = posixpath.join(out_dir, "report")
    drain(appending(rows, "parquet", sink), checkpoint_for(out_dir, "report"))
    return spark.read.parquet(sink)
