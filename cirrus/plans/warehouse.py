"""Queries that land results: CSV reports, catalog tables, the serving table and the topic.

Each query writes under a fresh folder below the session's shared folder and returns what
it wrote, read back, so the returned rows are the sink's contents and not the input.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.observation import REPORT_LABELS, kelvin_to_celsius
from cirrus.functions.reading import creation_text, decode_utf8, encode_reading, reading_fields, with_parsed_reading
from cirrus.functions.time import day_first_stamp, whole_seconds
from cirrus.operators.keyed import drop_landing_copies, latest_per_key
from cirrus.operators.report import labelled, observation_report, unlabelled, usable_report
from cirrus.plans.readings import warehouse
from cirrus.schemas import WAREHOUSE
from cirrus.session import run_folder
from cirrus.sinks import catalog
from cirrus.sinks.csv import (
    WAREHOUSE_CSV_OPTIONS,
    read_report_snapshot,
    read_run_reports,
    write_report_snapshot,
    write_run_reports,
)
from cirrus.sinks.serving import BEFORE_ALL, ServingTable, count_rejected, version
from cirrus.sinks.topic import publish_values
from cirrus.sources.tables import read_table


def csv_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The labelled report written as a CSV snapshot and read back."""
    out = posixpath.join(run_folder(spark, "csv-snapshot"), "current_weather_data")
    report = labelled(observation_report(read_table(spark, root, "observation_archive")).drop("obs_id"))
    write_report_snapshot(report, out)
    return unlabelled(read_report_snapshot(spark, out))


def run_reports(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Labelled report rows of usable responses, each with its attempt's run stamp."""
    usable = drop_landing_copies(usable_report(responses, keep=("response_id", "attempt_id")), ["response_id"])
    stamps = runs.select("attempt_id", day_first_stamp(F.col("started_at")).alias("run_stamp"))
    joined = usable.join(stamps, "attempt_id")
    return joined.select(*[F.col(n).alias(lbl) for n, lbl in REPORT_LABELS], "run_stamp")


def csv_run_archive(spark: SparkSession, root: str) -> DataFrame:
    """Each run's report in its own stamped folder."""
    out = posixpath.join(run_folder(spark, "csv-runs"), "reports")
    runs = read_table(spark, root, "poll_runs")
    rows = run_reports(read_table(spark, root, "api_responses"), runs)
    write_run_reports(rows, out)
    back = read_run_reports(spark, out)
    return back.select("run_stamp", *[F.col(f"`{lbl}`").alias(n) for n, lbl in REPORT_LABELS])


def table_overwrite(spark: SparkSession, root: str, table: str = catalog.WAREHOUSE_TABLE) -> DataFrame:
    """Snapshot all warehouse rows into a managed table, replacing it (run twice), read back."""
    catalog.ensure_namespace(spark, table.rsplit(".", 1)[0])
    rows = warehouse(spark, root)
    for _ in range(2):
        catalog.overwrite_managed_table(rows, table)
    return spark.table(table)


def external_text_table(spark: SparkSession, root: str, table: str = catalog.WAREHOUSE_TABLE) -> DataFrame:
    """Headerless CSV warehouse files exposed as a 5-column external table, queried with SELECT *."""
    folder = posixpath.join(run_folder(spark, "warehouse-files"), "weather_detail")
    warehouse(spark, root).write.mode("overwrite").options(**WAREHOUSE_CSV_OPTIONS).csv(folder)
    catalog.ensure_namespace(spark, table.rsplit(".", 1)[0])
    catalog.ensure_external_csv_table(spark, table, folder)
    return spark.sql(f"SELECT * FROM {catalog.quote_name(table)}")


def warehouse_day_read(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Warehouse rows written partitioned by creation date; one day read back (partition pruned)."""
    folder = posixpath.join(run_folder(spark, "warehouse-days"), "weather_detail")
    rows = warehouse(spark, root).hint("rebalance", "creation_date")
    rows.write.mode("overwrite").partitionBy("creation_date").parquet(folder)
    back = spark.read.schema(WAREHOUSE).parquet(folder)
    return back.where(F.col("creation_date") == F.lit(day)).select(*[f.name for f in WAREHOUSE.fields])


def checksum(rows: DataFrame) -> Row:
    """The number of rows and an order-free sum of their hashes."""
    return rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()


def namespace_create(spark: SparkSession, root: str) -> DataFrame:
    """Ensure the warehouse and serving namespaces; a second run changes nothing.

    A serving table with the stored readings, held in the serving namespace meanwhile, must come
    out unchanged.
    """
    wanted = [catalog.WAREHOUSE_NAMESPACE, catalog.SERVING_NAMESPACE]
    catalog.ensure_namespace(spark, catalog.SERVING_NAMESPACE)
    folder = run_folder(spark, "serving-table")
    held = f"{catalog.SERVING_NAMESPACE}.weather_{posixpath.basename(folder).rsplit('-', 1)[1]}"
    catalog.serving_table(spark, held, folder).merge(read_table(spark, root, "reading_store"), version(F.lit(BEFORE_ALL)))
    before = checksum(spark.table(held))
    for _ in range(2):
        for ns in wanted:
            catalog.ensure_namespace(spark, ns)
    if checksum(spark.table(held)) != before:
        raise RuntimeError(f"{held} changed while namespaces were created")
    spark.sql(f"DROP VIEW {held}")
    listed = spark.sql("SHOW NAMESPACES").select(F.lower(F.col("namespace")).alias("namespace"))
    return listed.where(F.col("namespace").isin(wanted))


def serving_table_create(spark: SparkSession, root: str, table: str = catalog.SERVING_TABLE_NAME) -> DataFrame:
    """Ensure the keyed serving table, made with the stored readings if missing, and describe its columns.

    Ensuring it again must leave its rows as they are.
    """
    catalog.ensure_namespace(spark, table.rsplit(".", 1)[0])
    if not spark.catalog.tableExists(table):
        store = catalog.serving_table(spark, table, run_folder(spark, "serving-table"))
        store.merge(read_table(spark, root, "reading_store"), version(F.lit(BEFORE_ALL)))
    before = checksum(spark.table(table))
    catalog.serving_table(spark, table, run_folder(spark, "serving-table"))
    if checksum(spark.table(table)) != before:
        raise RuntimeError(f"{table} changed while it was ensured")
    return catalog.describe_columns(spark, table)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The serving table registered in the catalog and read whole with SELECT *."""
    read_table(spark, root, "reading_store").createOrReplaceTempView("reading_store")
    return spark.sql("SELECT * FROM reading_store")


def table_preview(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The first rows of a catalog table, in no defined order."""
    read_table(spark, root, "reading_store").createOrReplaceTempView("reading_store")
    return spark.table("reading_store").limit(rows)


def serving_latest_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Current reading per city: the stored row with the latest creation time."""
    store = read_table(spark, root, "reading_store")
    return latest_per_key(store, ["city_name"], [F.col("creation_time")], ["creation_time", "temperature", "humidity"])


def reading_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each stored reading as UTF-8 JSON message bytes in the writer's spelling."""
    store = read_table(spark, root, "reading_store")
    value = encode_reading(F.col("city_name"), F.col("temperature"), F.col("humidity"), creation_text(F.col("creation_time")))
    return store.select("city_name", "creation_time", value.alias("value"))


def topic_publish(spark: SparkSession, root: str, topic: str = "weather") -> DataFrame:
    """Publish stored readings as keyless JSON messages, then read the messages back."""
    topic_dir = posixpath.join(run_folder(spark, "topic"), topic)
    store = read_table(spark, root, "reading_store")
    value = encode_reading(F.col("city_name"), F.col("temperature"), F.col("humidity"), creation_text(F.col("creation_time")))
    publish_values(store.select(value.alias("value")), topic_dir, topic)
    back = spark.read.parquet(topic_dir).where(F.col("topic") == topic)
    text = decode_utf8(F.col("msg_value"))
    parsed = with_parsed_reading(back.select("topic", "msg_key", "msg_value", text.alias("t")), F.col("t"), "p")
    return parsed.select("topic", "msg_key", *reading_fields(F.col("p"), F.col("t")), "msg_value").select(
        "topic", "msg_key", "city_name", "temperature", "humidity",
        F.col("creation_time_text").alias("creation_time"), "msg_value",
    )


def archive_readings(archive: DataFrame) -> DataFrame:
    """Readings backfilled from archived observations, keyed by city and whole-second landing time."""
    return archive.select(
        "obs_id",
        F.col("name").alias("city_name"),
        kelvin_to_celsius(F.col("main.temp")).alias("temperature"),
        F.col("main.humidity").alias("humidity"),
        whole_seconds(F.col("received_at")).alias("creation_time"),
    )


def serving_batch_insert(spark: SparkSession, root: str) -> DataFrame:
    """Backfill archive readings into an empty serving table; the greatest obs_id wins per key."""
    table = ServingTable(spark, posixpath.join(run_folder(spark, "serving-backfill"), "weather"))
    readings = archive_readings(read_table(spark, root, "observation_archive"))
    count_rejected(readings, "serving backfill")
    table.merge(readings, version(F.lit(0), o=F.col("obs_id")))
    return table.read()
