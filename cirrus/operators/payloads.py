"""The fields of JSON payloads, whatever they are, to notice changes that the fixed schemas hide."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def fields_of(text: str | None) -> list[tuple[str, str]] | None:
    """Path and JSON type of every value in a JSON object, sorted, each pair once; None for other text.

    Keys are joined by dots, and list elements have `[]` after the list's path.
    """
    try:
        top = json.loads(text or "", parse_constant=no_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, dict):
        return None
    found = set()
    waiting = [(key, value) for key, value in top.items()]
    while waiting:
        path, value = waiting.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", x) for key, x in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", x) for x in value]
    return sorted((path.encode("utf-8", "replace").decode(), kind) for path, kind in found)


def _with_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())]))
    for batch in batches:
        fields = pa.array([fields_of(text) for text in batch.column(2).to_pylist()], kind)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), fields], ["response_id", "fetched_at", "fields"])


def payload_fields(responses: DataFrame) -> DataFrame:
    """Every field of the bodies of responses with status 200, with its JSON type, how many responses
    have it, and when it was first and last seen.

    Most responses share one of a few lists of fields, so they are counted by list first.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = "response_id bigint, fetched_at timestamp, fields array<struct<path string, json_type string>>"
    rows = responses.where(F.col("status") == 200).select("response_id", "fetched_at", "body").mapInArrow(_with_fields, schema)
    alike = rows.where("fields is not null").distinct().groupBy("fields").agg(
        F.count("*").alias("responses"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    return alike.select(F.inline("fields"), "responses", "first_seen", "last_seen").groupBy("path", "json_type").agg(
        F.sum("responses").alias("responses"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
