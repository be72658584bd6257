"""The live feed and the warehouse segments: restarts, replays and merges change no row.

All responses and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from cirrus.schemas import API_RESPONSES, WAREHOUSE
from cirrus.sinks.segments import CsvSegments
from cirrus.streaming.runner import checkpoint_for, drain, keep_running

NOON = dt.datetime(2025, 4, 1, 12, tzinfo=dt.timezone.utc)


def fresh(purpose: str) -> str:
    return tempfile.mkdtemp(prefix=f"cirrus-{purpose}-")


def land(spark, folder: str, *responses: tuple[int, int, float | str]) -> None:
    """Land responses given as id, microseconds after noon and temperature."""
    rows = [
        {
            "response_id": number,
            "status": 200,
            "fetched_at": NOON + dt.timedelta(microseconds=micros),
            "body": json.dumps({"name": "Hue", "main": {"temp": kelvin, "humidity": number}}),
        }
        for number, micros, kelvin in responses
    ]
    name = f"api_responses_{len(os.listdir(folder))}.parquet"
    spark.createDataFrame(rows, API_RESPONSES).coalesce(1).write.parquet(os.path.join(folder, name))


def test_a_failed_part_starts_again_alone(spark):
    folder, out = os.path.join(fresh("in"), "rows"), fresh("out")
    spark.range(5).write.parquet(folder)
    seen: dict[str, list[int]] = {"good": [], "bad": []}

    def part(name: str):
        def write(batch, batch_id):
            seen[name].append(batch.count())
            if name == "bad" and len(seen[name]) == 1:
                raise ValueError("made up for the test")

        return lambda: spark.readStream.schema("id long").parquet(folder).writeStream.foreachBatch(write)

    keep_running({n: part(n) for n in seen}, out, lambda: len(seen["bad"]) == 2 and bool(seen["good"]), "1 second", pause_s=0.1)
    assert seen == {"good": [5], "bad": [5, 5]}


def test_a_part_ends_with_its_micro_batch(spark):
    folder, out = os.path.join(fresh("in"), "rows"), fresh("out")
    spark.range(5).write.parquet(folder)
    begun, counted = [], []

    def slowly(batches):
        time.sleep(3)
        yield from batches

    def write(batch, batch_id):
        begun.append(batch_id)
        counted.append(batch.mapInPandas(slowly, "id long").count())

    def part():
        return spark.readStream.schema("id long").parquet(folder).writeStream.foreachBatch(write)

    keep_running({"slow": part}, out, lambda: bool(begun), "1 second", pause_s=0.1)
    drain(part(), checkpoint_for(out, "slow"))
    assert begun == [0] and counted == [5]


def test_merged_segments_hold_each_row_once(spark, monkeypatch):
    segments = CsvSegments(spark, fresh("segments"))
    assert segments.read().count() == 0

    def batch(number: int):
        rows = [(f'city "{number}"\n', 1.5, number, NOON, NOON.date()), (None, None, number, None, None), ("", 0.0, number, None, None)]
        return spark.createDataFrame(rows, WAREHOUSE)

    def held():
        return sorted((r.humidity, repr(r.city_name)) for r in segments.read().collect())

    for number in range(5):
        segments.append(batch(number), number)
    before = held()
    with monkeypatch.context() as broken:  # the merge stops after it has written its files
        broken.setattr(segments.files, "size", lambda path: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            segments.merge()
    assert held() == before
    assert segments.merge() == 5
    assert held() == before and len(segments.current()) == 1
    segments.append(batch(4), 4)  # delivered again after the merge
    assert held() == before
    segments.append(batch(5), 5)
    assert segments.merge(large=1) == 0 and segments.merge() == 2
    assert len(held()) == 18 and segments.read().agg(F.max("creation_time")).first()[0] is not None


def test_a_merged_segment_waits_for_newer_ones_of_its_size(spark):
    segments = CsvSegments(spark, fresh("tiers"))

    def append(number):
        # Made-up readings for the test.
        rows = spark.range(20).selectExpr("'hue' city_name", "20.5D temperature", "cast(id as int) humidity", "timestamp'2025-04-01' creation_time", "date'2025-04-01' creation_date")
        segments.append(rows, number)

    for number in range(4):
        append(number)
    assert segments.merge(small=1) == 4
    for number, merged in ((4, 0), (5, 2), (6, 0), (7, 4)):
        append(number)
        assert segments.merge(small=1) == merged, number
    assert [(x.first, x.last) for x in segments.current()] == [(0, 7)] and segments.read().count() == 160
