"""Decode topic envelopes into typed readings, and set aside messages that cannot be readings.

Decoding is a narrow projection, so it runs in the same stage as the scan for batch and
streaming inputs alike. Copies of an envelope landed twice are removed after decoding, so the
shuffle moves a few small columns instead of the message bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.json import CORRUPT_FIELD, object_check
from cirrus.functions.reading import (
    creation_date,
    creation_time,
    decode_utf8,
    parse_reading_raw,
    reading_fields,
    with_parsed_reading,
)
from cirrus.operators.keyed import drop_landing_copies

POSITION = ["topic", "topic_partition", "topic_offset"]

DECODED_COLUMNS = [
    "topic",
    "topic_partition",
    "topic_offset",
    "broker_time",
    "city_name",
    "temperature",
    "humidity",
    "creation_time_text",
    "corrupt",
    "creation_time",
    "creation_date",
]

WAREHOUSE_COLUMNS = ["city_name", "temperature", "humidity", "creation_time", "creation_date"]


def decode_envelopes(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of the envelopes, one output row per input row (streaming-safe), with the
    envelope columns `keep`."""
    text = decode_utf8(F.col("msg_value"))
    decoded = envelopes.select(*POSITION, "broker_time", *keep, text.alias("value_text"))
    return (
        with_parsed_reading(decoded, F.col("value_text"), "_p")
        .withColumn("_obj", object_check(F.col("_p"), F.col("value_text")))
        .select(*POSITION, "broker_time", *keep, *reading_fields(F.col("_p"), F.col("value_text"), F.col("_obj")))
        .withColumn("creation_time", creation_time(F.col("creation_time_text")))
        .withColumn("creation_date", creation_date(F.col("creation_time")))
    )


def decoded_messages(envelopes: DataFrame) -> DataFrame:
    """Decoded readings, one per topic position (envelopes landed twice count once)."""
    return drop_landing_copies(decode_envelopes(envelopes), POSITION)


def warehouse_rows(decoded: DataFrame) -> DataFrame:
    """The five warehouse columns of decoded readings; nothing is dropped."""
    return decoded.select(*WAREHOUSE_COLUMNS)


# Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = ("empty", "bad_json", "missing_field", "bad_type", "bad_time")


def quarantine_reasons(envelopes: DataFrame) -> DataFrame:
    """Every envelope with `value_text` and `reason` (null for a valid reading)."""
    text = F.col("value_text")
    typed = F.col("_typed")
    raw = F.col("_raw")
    decoded = envelopes.select(*POSITION, decode_utf8(F.col("msg_value")).alias("value_text"))
    typed_parsed = with_parsed_reading(decoded, text, "_typed")
    # A value of the wrong type reads as null in the typed parse, just like a missing one. Only
    # messages the typed parse flagged are read a second time, as raw text, to tell the two
    # apart; the raw parse sits behind its own generator so the reason filter never re-runs it.
    flagged = typed[CORRUPT_FIELD].isNotNull()
    base = typed_parsed.withColumn("_raw", F.explode(F.array(F.when(flagged, parse_reading_raw(text))))).withColumn(
        "_object", F.explode(F.array(object_check(typed, text)))
    )

    def present(*slots: str):
        typed_present = F.coalesce(*[typed[s] for s in slots]).isNotNull()
        return typed_present | (flagged & F.coalesce(*[raw[s] for s in slots]).isNotNull())

    def typed_value(*slots: str):
        return F.coalesce(*[typed[s] for s in slots])

    all_present = (
        present("city_0", "city_1")
        & present("temp_0", "temp_1")
        & present("hum_0", "hum_1")
        & present("time_0", "time_1", "time_2", "time_3")
    )
    all_typed = (
        typed_value("city_0", "city_1").isNotNull()
        & typed_value("temp_0", "temp_1").isNotNull()
        & typed_value("hum_0", "hum_1").isNotNull()
        & typed_value("time_0", "time_1", "time_2", "time_3").isNotNull()
    )
    time_text = typed_value("time_0", "time_1", "time_2", "time_3")
    reason = (
        F.when(text.isNull() | (F.length(text) == 0), F.lit("empty"))
        .when(~F.col("_object"), F.lit("bad_json"))
        .when(~all_present, F.lit("missing_field"))
        .when(~all_typed, F.lit("bad_type"))
        .when(creation_time(time_text).isNull(), F.lit("bad_time"))
    )
    return base.select(*POSITION, reason.alias("reason"), "value_text")


def quarantined_messages(envelopes: DataFrame) -> DataFrame:
    """Messages that cannot become valid readings, one per topic position, with the first reason."""
    flagged = quarantine_reasons(envelopes).where(F.col("reason").isNotNull())
    return drop_landing_copies(flagged, POSITION)
