"""Running streaming queries: triggers, drains, bounded runs and checkpoint layout.

Every query gets its own checkpoint folder paired with its sink. Jobs that must end by
themselves use the available-now trigger, which processes what exists at start in one or
more micro-batches (respecting rate limits such as maxFilesPerTrigger) and then stops.
"""

from __future__ import annotations

import logging
import posixpath
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

LIVE_TRIGGER = "10 seconds"


def checkpoint_for(folder: str, query_name: str) -> str:
    return posixpath.join(folder, "_checkpoints", query_name)


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start with the available-now trigger and wait until everything available is processed."""
    query = start_available(writer, checkpoint)
    query.awaitTermination()
    _raise_if_failed(query)


def run_live(writer: DataStreamWriter, checkpoint: str, interval: str = LIVE_TRIGGER) -> StreamingQuery:
    """Start on a fixed processing-time trigger (append output), returning the running query."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _raise_if_failed(query)


def stop_after_backlog(query: StreamingQuery) -> None:
    """Stop once the query has been through the input that was there at its start.

    That is its first micro-batch, for sources without a limit a micro-batch; without any input
    it is the first report of an idle source. Input that keeps arriving does not hold it up.
    """
    while query.isActive and query.lastProgress is None:
        time.sleep(0.1)
    query.stop()
    _raise_if_failed(query)


def start_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that ends by itself once everything available now is processed."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def keep_running(
    parts: dict[str, Callable[[], DataStreamWriter]],
    checkpoints: str,
    done: Callable[[], bool],
    interval: str = LIVE_TRIGGER,
    pause_s: float = 1.0,
) -> None:
    """Run streams side by side until `done`, each with a checkpoint of its own below `checkpoints`.

    One that fails is started again from its checkpoint; the others go on meanwhile. Once `done`, each
    stops after the micro-batch it is in: one cut short would have to be made again from its start.
    """
    running: dict[str, StreamingQuery] = {}
    try:
        while not done():
            for name, writer in parts.items():
                query = running.get(name)
                if query is not None and query.isActive:
                    continue
                if query is not None:
                    log.error("%s stopped and starts again: %s", name, query.exception())
                running[name] = run_live(writer(), checkpoint_for(checkpoints, name), interval)
            time.sleep(pause_s)
        for query in running.values():
            finish_batch(query)
    finally:
        for query in running.values():
            query.stop()


def finish_batch(query: StreamingQuery) -> None:
    """Wait for the end of the micro-batch that a running query is in, if any."""
    before = query.lastProgress
    while query.isActive and query.status["isTriggerActive"] and query.lastProgress == before:
        time.sleep(0.1)


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Time-boxed run: stop after `seconds` even if more input keeps arriving."""
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()
    _raise_if_failed(query)


def finish_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query, then raise the first failure: one that fails does not stop the others."""
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException:
            log.exception("query %s failed", query.name or query.id)
    for query in queries:
        _raise_if_failed(query)


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 3600.0) -> int:
    """Stop a running query once it has completed at least `batches` micro-batches with rows.

    Raises TimeoutError if it takes longer than `timeout_s`.
    """
    deadline = time.monotonic() + timeout_s
    seen: set[int] = set()
    done = 0
    reached = None
    while query.isActive:
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"{done} of {batches} micro-batches in {timeout_s:g} s")
        # Spark keeps only the latest progress reports, so they are gathered as they come.
        seen |= {p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0}
        done = len(seen)
        if done >= batches:
            reached = reached or time.monotonic()
            # Stop between micro-batches when possible (a batch cut short is redone on
            # restart), but do not wait long for a pause in a busy stream.
            if not query.status.get("isTriggerActive", False) or time.monotonic() - reached > 2.0:
                break
        time.sleep(0.05)
    query.stop()
    _raise_if_failed(query)
    return done


def _raise_if_failed(query: StreamingQuery) -> None:
    err = query.exception()
    if err is not None:
        raise err


def appending(df: DataFrame, fmt: str, path: str, options: dict[str, str] | None = None) -> DataStreamWriter:
    """An append-mode file sink writer."""
    return df.writeStream.outputMode("append").format(fmt).options(**(options or {})).option("path", path)
