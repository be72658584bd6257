"""The location fetcher: one response row per request, failures kept as rows, key never leaked."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from cirrus.session import with_setting
from cirrus.sources import api
from cirrus.streaming.runner import appending, run_live, stop_after_batches

REQUEST = "location_id bigint, query string, url string"


def test_fetch_keeps_failures_as_rows(spark):
    # Made-up requests and a made-up transport for the test: one location fails in transport.
    requests = spark.createDataFrame(
        [(1, "hanoi", "https://api.weather.invalid/data/2.5/weather?q=hanoi", 200, '{"name":"Hanoi"}', None),
         (2, "hue", "https://api.weather.invalid/data/2.5/weather?q=hue", None, None, None),
         (3, "boom", "https://api.weather.invalid/data/2.5/weather?q=boom", 500, "oops", None)],
        "location_id bigint, query string, url string, recorded_status int, recorded_body string, recorded_error string",
    )

    def transport(request):
        if request["query"] == "boom":
            raise RuntimeError("connection reset")
        return api.recorded_transport(request)

    rows = {r.location_id: r for r in api.fetch(requests, transport, partitions=2).collect()}
    assert rows.keys() == {1, 2, 3}
    assert (rows[1].status, rows[1].body, rows[1].error) == (200, '{"name":"Hanoi"}', None)
    assert (rows[2].status, rows[2].body, rows[2].error) == (None, None, "no recorded response")
    assert (rows[3].status, rows[3].error) == (None, "RuntimeError")
    assert all(r.fetched_at is not None and r.latency_ms >= 0 for r in rows.values())
    assert rows[1].requested_name == "hanoi" and rows[1].request_url.endswith("q=hanoi")


def test_http_transport_never_puts_the_key_in_errors(monkeypatch):
    # A made-up key for the test; the endpoint does not resolve, so every try fails.
    monkeypatch.setenv("WEATHER_API_KEY", "made-up-key-123")
    call = api.http_transport(timeout_s=0.5, retries=1, retry_pause_s=0.0)
    status, body, error = call({"url": "https://api.weather.invalid/data/2.5/weather?q=x"})
    assert status is None and body is None
    assert error and "made-up-key-123" not in error


def test_tasks_share_one_rate(spark):
    # Made-up requests for the test.
    requests = spark.createDataFrame([(i, "hue", "https://api.weather.invalid") for i in range(24)], REQUEST)
    for tasks in (1, 4):
        rows = api.fetch(requests.limit(6 * tasks), lambda request: (200, "{}", None), partitions=tasks, seconds=0.1).collect()
        times = sorted(r.fetched_at for r in rows)
        spans = [b - a for a, b in zip(times, times[tasks:])]
        assert len(times) == 6 * tasks and min(spans) > dt.timedelta(seconds=0.09 * tasks)


def test_answer_time_follows_the_answer(spark):
    import time

    def slow(request):
        time.sleep(0.3)
        return 200, str(time.time()), None

    (row,) = api.fetch(spark.createDataFrame([(1, "hue", "https://api.weather.invalid")], REQUEST), slow).collect()
    assert row.fetched_at.timestamp() >= float(row.body) - 1e-3 and row.latency_ms >= 300


def test_polling_goes_on_after_a_restart(spark):
    # Made-up locations for the test.
    requests = spark.createDataFrame([(i, "hue", "https://api.weather.invalid") for i in (7, 8, 9)], REQUEST)
    out = tempfile.mkdtemp(prefix="cirrus-polls-")
    sink = os.path.join(out, "answers")
    for _ in range(2):
        stream = api.poll_stream(spark, requests, lambda request: (200, "{}", None), per_batch=4, tasks=2)
        stop_after_batches(run_live(appending(stream, "parquet", sink), os.path.join(out, "checkpoint"), "0 seconds"), 2)
    got = sorted((r.number, r.round, r.location_id) for r in spark.read.parquet(sink).collect())
    assert len(got) >= 16 and got == [(k, k // 3 + 1, 7 + k % 3) for k in range(len(got))]


def test_polling_keeps_its_rate_with_more_tasks_than_cores(spark):
    # Made-up locations for the test.
    requests = spark.createDataFrame([(i, "hue", "https://api.weather.invalid") for i in range(160)], REQUEST)
    out = tempfile.mkdtemp(prefix="cirrus-polls-")
    tasks = 2 * spark.sparkContext.defaultParallelism
    stream = api.poll_stream(spark, requests, lambda request: (200, "{}", None), per_batch=160, seconds=0.05, tasks=tasks)
    stop_after_batches(run_live(appending(stream, "parquet", os.path.join(out, "answers")), os.path.join(out, "checkpoint"), "0 seconds"), 1)
    rows = spark.read.parquet(os.path.join(out, "answers")).where("round = 1").collect()
    times = [r.fetched_at for r in sorted(rows, key=lambda r: r.number)]
    assert [r.location_id for r in sorted(rows, key=lambda r: r.number)] == list(range(160))
    # One request every 0.05 s takes 8 s; tasks that wait for a free core would double that.
    assert 7 < (max(times) - min(times)).total_seconds() < 12


def test_requests_are_numbered_in_location_order_in_parallel(spark):
    # Made-up locations for the test, one of them twice and one without an id.
    ids = [(i * 7919) % 5003 for i in range(5000)] + [17, None]
    requests = spark.createDataFrame([(i, "hue", "https://api.weather.invalid") for i in ids], REQUEST)
    with with_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        slots = api.indexed(requests)
        rows = slots.withColumn("task", F.spark_partition_id()).collect()
    assert [r.location_id for r in sorted(rows, key=lambda r: r.slot)] == sorted(ids, key=lambda i: -1 if i is None else i)
    assert sorted(r.slot for r in rows) == list(range(len(ids))) and len({r.task for r in rows}) > 1
