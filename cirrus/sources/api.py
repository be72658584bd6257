"""Fetch current-weather observations for a table of locations, as a batch or a stream.

The fetch runs on the executors with `mapInPandas`: requests are spread over partitions,
each task fetches its rows one by one through a transport and emits one raw response row per
request. Tasks that run side by side share one rate: each starts in its own turn and then leaves
the others their turns between its requests. A transport is any callable taking a request row
(a dict with at least `url`) and returning `(status, body, error)`; `http_transport` talks to
the real endpoint, adding the API key on the executor so it never appears in a column, a plan
or an error text.
"""

from __future__ import annotations

import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.urls import request_url
from cirrus.sources.polls import polls

Transport = Callable[[dict], "tuple[int | None, str | None, str | None]"]

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("requested_name", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

API_KEY_ENV = "WEATHER_API_KEY"

# A wake-up late by up to this share of a task's pause is made good by the next pause.
LATE = 0.05


def http_transport(
    api_key_env: str = API_KEY_ENV,
    timeout_s: float = 10.0,
    retries: int = 2,
    retry_pause_s: float = 2.0,
) -> Transport:
    """GET the request URL with the key from the executor's environment, with bounded retries.

    Transport errors and 5xx answers are retried; the key is stripped from any error text.
    """

    def call(request: dict):
        key = os.environ.get(api_key_env, "")
        url = request["url"] + ("&" + urllib.parse.urlencode({"appid": key}) if key else "")
        last_error = None
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace"), None
            except urllib.error.HTTPError as e:
                body = e.read().decode("utf-8", "replace") if e.fp else None
                if e.code < 500 or attempt == retries:
                    return e.code, body, None
                last_error = f"HTTP {e.code}"
            except (urllib.error.URLError, TimeoutError, OSError) as e:
                last_error = type(e).__name__ + ": " + str(e)
            if key:
                last_error = (last_error or "").replace(key, "***")
            time.sleep(retry_pause_s * (attempt + 1))
        return None, None, last_error

    return call


def recorded_transport(request: dict):
    """Replay a recorded response carried by the request row (`recorded_status`, `recorded_body`,
    `recorded_error`), as for backfills and dry runs; rows without one get a transport error."""
    def value(name):
        v = request.get(name)
        return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v

    status, body, error = value("recorded_status"), value("recorded_body"), value("recorded_error")
    if status is None and body is None and error is None:
        return None, None, "no recorded response"
    return (None if status is None else int(status)), body, error


def _fetch_batches(transport: Transport, seconds: float, tasks: int, schema: T.StructType, keep: tuple[str, ...], order: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if order is not None:
            received = list(batches)
            batches = [pd.concat(received).sort_values(order)] if received else []
        turn = TaskContext.get().partitionId() % tasks + 1
        due = time.monotonic() + turn * seconds
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                time.sleep(max(0.0, due - time.monotonic()))
                started = time.monotonic()
                # A slow answer puts off the requests after it; a slightly late wake-up does not.
                due = max(due, started - LATE * tasks * seconds) + tasks * seconds
                try:
                    status, body, error = transport(request)
                except Exception as e:  # a failed fetch becomes a row, never a failed task
                    status, body, error = None, None, type(e).__name__
                out.append(
                    {
                        "location_id": request["location_id"],
                        "requested_name": request["query"],
                        "request_url": request["url"],
                        "status": status,
                        "body": body,
                        "error": error,
                        "fetched_at": pd.Timestamp.now(tz="UTC"),
                        "latency_ms": int((time.monotonic() - started) * 1000),
                        **{c: request[c] for c in keep},
                    }
                )
            frame = pd.DataFrame(out, columns=schema.fieldNames())
            yield frame.astype({"status": "Int32", "latency_ms": "Int32", "location_id": "Int64"})

    return run


def fetch(
    requests: DataFrame,
    transport: Transport,
    partitions: int | None = None,
    seconds: float = 0.0,
    tasks: int | None = None,
    keep: tuple[str, ...] = (),
    order: str | None = None,
) -> DataFrame:
    """One raw response row per request row (columns location_id, query, url and any others).

    Requests are spread over `partitions` tasks, by default as many as the cluster runs at once;
    rows that are already dealt to a number of `tasks` stay there. All tasks together
    make at most one request in `seconds`. Request columns named in `keep` are copied to
    the response rows. With `order`, a task holds all its requests and makes them in the order of that column.
    """
    # Ship this module's code with the task so executors need no installed copy of it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = T.StructType(list(RESPONSE_SCHEMA.fields) + [requests.schema[c] for c in keep])
    if tasks is None:
        tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
        requests = requests.repartition(tasks)
    return requests.mapInPandas(_fetch_batches(transport, seconds, tasks, schema, keep, order), schema)


def poll_requests(locations: DataFrame) -> DataFrame:
    """Enabled locations as requests: location_id, the query as stored, and its URL."""
    return locations.where(F.col("enabled")).select(
        "location_id", F.col("query_name").alias("query"), request_url(F.col("query_name")).alias("url")
    )


def indexed(requests: DataFrame) -> DataFrame:
    """Requests numbered 0..n-1 in location order (`slot`), kept for repeated use.

    They are cut into ranges of locations, and numbered in each range after the ranges before it.
    """
    ranges = requests.repartitionByRange("location_id").withColumn("range", F.spark_partition_id())
    within = F.row_number().over(Window.partitionBy("range").orderBy("location_id"))
    placed = ranges.withColumn("within", within).persist()
    sizes = placed.groupBy("range").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    starts = sizes.select("range", before.alias("start"))
    return placed.join(F.broadcast(starts), "range").withColumn("slot", F.col("start") + F.col("within") - 1).drop("range", "within", "start")


def poll_stream(
    spark: SparkSession, requests: DataFrame, transport: Transport, per_batch: int, seconds: float = 0.0, tasks: int = 8, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Poll the requests in turn, round after round, as a stream of raw responses.

    Each micro-batch makes the next `per_batch` requests in `tasks` tasks that share one rate, or in
    as many as the cluster runs at once: tasks that wait for others would leave their turns unused. Each
    response row carries the request's `number` in the whole job, from 0, and its `round`, from 1.
    `requests` that already have these two columns are made once, in that order, and the stream has
    then no more to give.
    """
    tasks = min(tasks, spark.sparkContext.defaultParallelism)
    keep = ("number", "round", *keep)
    if "number" in requests.columns:
        # Only the numbers of one micro-batch are held for the join, never the requests with their answers.
        due = polls(spark, per_batch, tasks, requests.count()).hint("shuffle_hash").join(requests, "number")
        return fetch(due, transport, seconds=seconds, tasks=tasks, keep=keep)
    slots = indexed(requests)
    n = slots.count()
    number = F.col("number")
    due = polls(spark, per_batch, tasks).select("number", (number % n).alias("slot"), (F.floor(number / n) + 1).cast("int").alias("round"))
    # The numbers of one micro-batch go to the requests, so that only the requests that are due
    # move, each to the task whose turn it is.
    due = slots.join(F.broadcast(due), "slot").drop("slot")
    due = due.repartitionById(tasks, (number % per_batch % tasks).cast("int"))
    return fetch(due, transport, seconds=seconds, tasks=tasks, keep=keep, order="number")
