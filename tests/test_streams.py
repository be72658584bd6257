"""Streaming pipelines: stream output equals batch output, restarts lose and repeat nothing,
replayed micro-batches are harmless, and sinks round-trip odd text."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from functools import partial

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from cirrus.operators.readings import decode_envelopes, warehouse_rows
from cirrus.sinks.csv import read_report_snapshot, write_report_snapshot
from cirrus.sinks.serving import KEYED_FILES, ServingTable, version, write_readings
from cirrus.sinks.topic import append_envelopes, publish_values
from cirrus.sources.tables import read_table
from cirrus.streaming import jobs as streams
from cirrus.streaming.runner import checkpoint_for, stop_after_batches
from compare import same_rows


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"cirrus-{prefix}-")


@pytest.fixture(scope="module")
def topic_dir(spark, data_dir):
    """The sf0.01 topic landed as a log: one record per position, four offset-range segments."""
    envelopes = read_table(spark, os.path.join(data_dir, "sf0.01"), "topic_messages").dropDuplicates(
        ["topic", "topic_partition", "topic_offset"]
    )
    folder = os.path.join(fresh("topic"), "weather")
    bounds = [0, 100, 200, 300, 10**12]
    for lo, hi in zip(bounds, bounds[1:]):
        append_envelopes(envelopes.where((F.col("topic_offset") >= lo) & (F.col("topic_offset") < hi)).coalesce(1), folder)
    return folder


def batch_rows(spark, topic_dir):
    log = spark.read.parquet(topic_dir).where(F.col("topic") == "weather")
    return [tuple(r) for r in warehouse_rows(decode_envelopes(log)).collect()]


def test_csv_stream_equals_batch(spark, topic_dir):
    got = streams.csv_stream_sink(spark, topic_dir, fresh("csv"), max_files_per_trigger=1)
    assert same_rows([tuple(r) for r in got.collect()], batch_rows(spark, topic_dir)) is None


def test_restart_neither_loses_nor_repeats(spark, topic_dir):
    got = streams.checkpoint_resume(spark, topic_dir, fresh("resume"), first_batches=1).collect()
    positions = [(r.topic_partition, r.topic_offset) for r in got]
    assert len(positions) == len(set(positions))
    assert len(positions) == spark.read.parquet(topic_dir).where(F.col("topic") == "weather").count()


def test_restart_of_a_topic_with_a_single_file(spark, topic_dir, monkeypatch):
    monkeypatch.setattr(streams, "stop_after_batches", partial(stop_after_batches, timeout_s=20))
    folder = os.path.join(fresh("single"), "weather")
    spark.read.parquet(topic_dir).coalesce(1).write.parquet(folder)
    got = streams.checkpoint_resume(spark, folder, fresh("resume"), first_batches=2)
    assert got.count() == spark.read.parquet(folder).where(F.col("topic") == "weather").count()


def test_fanout_sinks_hold_the_same_rows(spark, topic_dir):
    got = streams.fanout(spark, topic_dir, fresh("fanout"), table="fanout_test").collect()
    files = [tuple(r)[1:] for r in got if r.sink == "files"]
    table = [tuple(r)[1:] for r in got if r.sink == "table"]
    assert same_rows(files, table) is None
    assert same_rows(files, batch_rows(spark, topic_dir)) is None


def test_latest_skips_the_backlog_and_resumes_from_checkpoint(spark, topic_dir):
    out = fresh("latest")
    start = dt.datetime(2025, 4, 15, tzinfo=dt.timezone.utc)
    first = streams.read_latest(spark, topic_dir, out, start).collect()
    log = spark.read.parquet(topic_dir).where(F.col("topic") == "weather")
    before = {r.topic_partition: r.m for r in log.where(F.col("broker_time") < F.lit(start)).groupBy("topic_partition").agg(F.max("topic_offset").alias("m")).collect()}
    assert all(r.topic_offset > before.get(r.topic_partition, -1) for r in first)
    # New messages arrive; a restart reads them, and only them, from the checkpoint.
    publish_values(spark.createDataFrame([(b'{"CityName": "Late", "Temperature": 1.0, "Humidity": 1, "CreationTime": "2025-05-01 00:00:00"}',)], "value binary"), topic_dir, "weather")
    second = streams.read_latest(spark, topic_dir, out, start).collect()
    assert len(second) == len(first) + 1


def test_replayed_serving_batch_changes_nothing(spark):
    table = ServingTable(spark, os.path.join(fresh("serving"), "t"))
    # Made-up readings for the test; the last one has a null key and must be rejected.
    rows = spark.createDataFrame(
        [("Hue", dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), 20.5, 70),
         ("Hue", dt.datetime(2025, 4, 2, tzinfo=dt.timezone.utc), None, None),
         (None, dt.datetime(2025, 4, 2, tzinfo=dt.timezone.utc), 1.0, 1)],
        "city_name string, creation_time timestamp, temperature double, humidity int",
    )
    table.merge(rows, version(F.lit(0)))
    newer = spark.createDataFrame([("Hue", dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), 21.0, 71)], rows.schema)
    table.merge(newer, version(F.lit(1)))
    once = sorted(tuple(r) for r in table.read().collect())
    table.merge(rows, version(F.lit(0)))
    assert sorted(tuple(r) for r in table.read().collect()) == once
    assert [r[2:] for r in once] == [(21.0, 71), (None, None)]


def test_serving_upsert_latest_message_wins(spark, topic_dir):
    table = ServingTable(spark, os.path.join(fresh("upsert"), "t"))
    streams.topic_readings_to_serving(streams.folder_stream(spark, topic_dir), KEYED_FILES, {"path": table.path}, checkpoint_for(fresh("upsert-ck"), "s"))
    decoded = decode_envelopes(spark.read.parquet(topic_dir).where(F.col("topic") == "weather"))
    keyed = decoded.where(F.col("city_name").isNotNull() & F.col("creation_time").isNotNull())
    expected = {}
    for r in keyed.collect():
        k = (r.city_name, r.creation_time)
        order = (r.broker_time, r.topic_partition, r.topic_offset)
        if k not in expected or order > expected[k][0]:
            expected[k] = (order, (r.temperature, r.humidity))
    got = {(r.city_name, r.creation_time): (r.temperature, r.humidity) for r in table.read().collect()}
    assert got == {k: v[1] for k, v in expected.items()}


def test_csv_snapshot_round_trips_odd_text(spark):
    # Made-up report rows for the test: commas, quotes, line breaks, spaces and accents.
    from cirrus.operators.report import labelled, unlabelled

    rows = [
        ("Hue, VN", 'say "hi"', 17.629999999999995, None, -0.1, 1e-17, 1019, None, 1.26,
         dt.datetime(2024, 1, 4, 0, 51, 47), None, dt.datetime(2100, 1, 1)),
        ("  Huế  ", "two\nlines", 0.0, 1.0, 2.0, 3.0, None, 68, None, None, None, None),
    ]
    schema = ("city string, description string, temperature_c double, feels_like_c double, min_temp_c double, "
              "max_temp_c double, pressure int, humidity int, wind_speed double, time_of_record timestamp_ntz, "
              "sunrise_local timestamp_ntz, sunset_local timestamp_ntz")
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(fresh("snapshot"), "report")
    write_report_snapshot(labelled(df), path)
    write_report_snapshot(labelled(df.limit(1)), path)
    back = unlabelled(read_report_snapshot(spark, path)).collect()
    assert [tuple(r) for r in back] == [rows[0]]
    write_report_snapshot(labelled(df), path)
    back = unlabelled(read_report_snapshot(spark, path)).collect()
    assert sorted((tuple(r) for r in back), key=repr) == sorted(rows, key=repr)


# The published sample report for the golden payload, byte for byte (CRLF line endings).
GOLDEN_CSV = (
    "City,Description,Temperature (C),Feels Like (C),Minimum Temp (C),Maximum Temp (C),Pressure,Humidity,"
    "Wind Speed,Time of Record,Sunrise (Local Time),Sunset (Local Time)\r\n"
    "Hanoi,overcast clouds,18.0,17.629999999999995,18.0,18.0,1019,68,1.26,2024-01-04 00:51:47,"
    "2024-01-04 06:34:16,2024-01-04 17:27:40\r\n"
)


READINGS = "city_name string, creation_time timestamp, temperature double, humidity int"
T1, T2, T3 = (dt.datetime(2025, 4, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3))


def message(offset, day, temperature):
    text = f'{{"CityName": "Hue", "Temperature": {temperature}, "Humidity": 70, "CreationTime": "2025-04-0{day} 00:00:00"}}'
    return ("weather", 0, offset, None, bytearray(text.encode()), T3, 0)


def test_response_landed_in_two_batches_is_published_once(spark, data_dir):
    responses = read_table(spark, os.path.join(data_dir, "sf0.001"), "api_responses")
    folder, topic, out = fresh("landed"), fresh("topic"), fresh("publish")
    for part in ("a", "b"):
        responses.write.parquet(os.path.join(folder, f"api_responses_{part}.parquet"))
        stream = streams.table_stream(spark, folder, "api_responses")
        rows = streams.publish_stream(spark, stream, topic, "weather", out)
    sent = spark.read.parquet(topic)
    assert rows.count() == rows.select("response_id").distinct().count() == sent.count() > 0
    streams.publish_stream(spark, streams.table_stream(spark, folder, "api_responses"), topic, "weather", fresh("again"))
    sent = spark.read.parquet(topic)
    assert sent.count() == 2 * rows.count() == sent.select("topic_offset").distinct().count()


def test_one_failing_sink_does_not_stop_the_other(spark):
    from pyspark.errors import StreamingQueryException

    from cirrus.streaming.runner import finish_all

    folder, out = os.path.join(fresh("in"), "rows"), fresh("out")
    spark.range(5).write.parquet(folder)
    stream = spark.readStream.schema("id long").parquet(folder)

    def fail(batch, batch_id):
        raise ValueError("made up for the test")

    bad = stream.writeStream.foreachBatch(fail).option("checkpointLocation", f"{out}/a").trigger(availableNow=True).start()
    good = stream.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/b").trigger(availableNow=True).start()
    with pytest.raises(StreamingQueryException):
        finish_all([bad, good])
    assert spark.read.parquet(f"{out}/rows").count() == 5


def test_csv_keeps_empty_text_nulls_and_line_ends(spark):
    from cirrus.schemas import WAREHOUSE
    from cirrus.sinks.csv import WAREHOUSE_CSV_OPTIONS, read_warehouse_csv

    texts = ["a\r\nb", "", None, ' "q", ', "c\nd", "\\"]
    path = os.path.join(fresh("csv-text"), "rows")
    spark.createDataFrame([(x, None, None, None, None) for x in texts], WAREHOUSE).coalesce(1).write.options(**WAREHOUSE_CSV_OPTIONS).csv(path)
    assert [r.city_name for r in read_warehouse_csv(spark, path).collect()] == texts


def test_report_stream_restart_adds_only_new_rows(spark, data_dir):
    archive = read_table(spark, os.path.join(data_dir, "sf0.01"), "observation_archive")
    folder = fresh("archive")
    out = fresh("report-stream")
    # Two landings: what arrived before mid-April, then the rest.
    cut = F.lit(dt.datetime(2025, 4, 15, tzinfo=dt.timezone.utc))
    first = archive.where(F.col("received_at") < cut)
    second = archive.where(F.col("received_at") >= cut)
    first.write.mode("append").parquet(folder)
    got = streams.report_stream(spark, streams.table_stream(spark, folder, "observation_archive", pattern="*.parquet"), out)
    assert got.count() == first.count()
    second.write.mode("append").parquet(folder)
    got = streams.report_stream(spark, streams.table_stream(spark, folder, "observation_archive", pattern="*.parquet"), out)
    assert got.count() == archive.count()
    assert got.select("obs_id").distinct().count() == archive.select("obs_id").distinct().count()


def test_after_start_keeps_later_offsets_and_partitions_without_a_start(spark):
    from cirrus.schemas import TOPIC_ENVELOPE
    from cirrus.sources.topic import after_start

    # Made-up envelopes for the test: partition 0 has a recorded start offset, partition 1 none.
    rows = [("weather", p, o, None, b"{}", dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), 0)
            for p, offsets in ((0, range(3, 8)), (1, range(0, 3))) for o in offsets]
    envelopes = spark.createDataFrame(rows, TOPIC_ENVELOPE)
    starts = spark.createDataFrame([(0, 5)], "topic_partition int, start_offset bigint")
    kept = sorted((r.topic_partition, r.topic_offset) for r in after_start(envelopes, starts).collect())
    assert kept == [(0, 6), (0, 7), (1, 0), (1, 1), (1, 2)]


def test_merge_rewrites_only_the_days_it_touches_and_a_failed_one_changes_nothing(spark, monkeypatch):
    table = ServingTable(spark, os.path.join(fresh("incremental"), "t"))
    # Made-up readings for the test.
    table.merge(spark.createDataFrame([("Hue", T1, 1.0, 1), ("Hue", T2, 2.0, 2)], READINGS), version(F.lit(0)))
    runs = {r.day: r.run for r in spark.read.parquet(table.current_path).collect()}
    newer = spark.createDataFrame([("Hue", T2, 5.0, 5), ("Vinh", T3, 3.0, 3)], READINGS)

    def cut_short(*args, **kwargs):
        raise OSError("made up for the test")

    create = spark.createDataFrame
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda self, data, schema: cut_short() if data else create(data, schema))
        with pytest.raises(OSError):
            table.merge(newer, version(F.lit(1)))
    assert sorted((r.creation_time.day, r.temperature) for r in table.read().collect()) == [(1, 1.0), (2, 2.0)]
    table.merge(newer, version(F.lit(1)))
    table.merge(spark.createDataFrame([("Hue", T2, 9.0, 9)], READINGS), version(F.lit(0)))
    assert sorted((r.creation_time.day, r.temperature) for r in table.read().collect()) == [(1, 1.0), (2, 5.0), (3, 3.0)]
    listed = spark.read.parquet(table.current_path)
    assert [r.run for r in listed.where(F.col("day") == F.lit(T1.date())).collect()] == [runs[T1.date()]]


def test_any_connector_gets_one_row_per_key(spark):
    path = os.path.join(fresh("connector"), "rows")
    # Made-up readings for the test.
    rows = spark.createDataFrame([("Hue", T1, 1.0, 1), ("Hue", T1, 2.0, 2), (None, T1, 3.0, 3)], READINGS)
    write_readings(rows, version(F.lit(0), o=F.col("humidity")), "json", {"path": path})
    assert [(r.city_name, r.humidity) for r in spark.read.json(path).collect()] == [("Hue", 2)]


def test_replayed_publication_adds_no_message(spark):
    topic = os.path.join(fresh("replay"), "weather")
    messages = spark.range(100).select(F.col("id").cast("string").cast("binary").alias("value")).repartition(4)
    for segment in ("a", "b"):
        publish_values(messages, topic, "weather", segment=segment)
    # As if the second publication had been cut short after some of its files.
    moved = sorted(x for x in os.listdir(topic) if x.startswith("b-"))
    os.rename(os.path.join(topic, moved[0]), os.path.join(topic, "_segments", "b", moved[0].removeprefix("b-")))
    publish_values(messages.limit(0), topic, "weather", segment="b")
    sent = spark.read.parquet(topic)
    assert sent.count() == sent.select("topic_offset").distinct().count() == 200


def test_published_messages_are_not_read_back(spark, monkeypatch):
    topic, read = os.path.join(fresh("publish"), "weather"), []
    messages = spark.range(10).select(F.col("id").cast("string").cast("binary").alias("value"))
    parquet = DataFrameReader.parquet
    with monkeypatch.context() as watched:
        watched.setattr(DataFrameReader, "parquet", lambda self, *paths: read.extend(paths) or parquet(self, *paths))
        for some in (messages, messages.limit(0), messages):
            publish_values(some, topic, "weather")
    assert not [path for path in read if "_segments" in path]
    sent = spark.read.parquet(topic)
    assert sent.count() == sent.select("topic_offset").distinct().count() == 20
