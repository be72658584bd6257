"""Column expressions for compact reading messages: decode, parse in four spellings, encode.

Producers have written the reading under four field spellings over time. We read all of
them and write one: CityName, Temperature, Humidity, CreationTime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.json import (
    CORRUPT_FIELD,
    STRICT,
    json_text,
    looks_not_text,
    not_json_text,
    object_check,
    parse_json_object,
)
from cirrus.functions.time import parse_utc_time_text, utc_date, utc_text

# Key names as they appear in messages; matching is exact (case-sensitive).
CITY_KEYS = ["CityName", "cityName"]
TEMPERATURE_KEYS = ["Temperature", "temperature"]
HUMIDITY_KEYS = ["Humidity", "humidity"]
# Time keys in order of preference.
TIME_KEYS = ["CreationTime", "CreatedAt", "CreatOnTime", "creationTime"]

ALL_KEYS = CITY_KEYS + TEMPERATURE_KEYS + HUMIDITY_KEYS + TIME_KEYS

# The spelling this library writes.
WRITER_KEYS = ("CityName", "Temperature", "Humidity", "CreationTime")

# Parse schema: the exact message keys, typed. Both case variants of a key live in one schema;
# the parsed struct is then cast by position to distinct, case-insensitively unique names.
_TYPED = T.StructType(
    [T.StructField(k, T.StringType()) for k in CITY_KEYS]
    + [T.StructField(k, T.DoubleType()) for k in TEMPERATURE_KEYS]
    + [T.StructField(k, T.IntegerType()) for k in HUMIDITY_KEYS]
    + [T.StructField(k, T.StringType()) for k in TIME_KEYS]
)
READING_SLOTS = _SLOTS = ["city_0", "city_1", "temp_0", "temp_1", "hum_0", "hum_1", "time_0", "time_1", "time_2", "time_3"]
_TYPED_SLOTS = T.StructType(
    [T.StructField(slot, f.dataType) for slot, f in zip(_SLOTS, _TYPED.fields)]
    + [T.StructField(CORRUPT_FIELD, T.StringType())]
)
# Spark's JSON reader reads any value into a text column, a number or an object as its JSON
# text, and reads a value of the wrong type as null. Messages where either may have happened
# are rare; only these are read again with all keys as VARIANT, which keeps the JSON type, so
# that a number or an object where text is due is rejected, and the first key that holds a value
# counts even if the value is of the wrong type.
_TEXT_SLOTS = ["city_0", "city_1", "time_0", "time_1", "time_2", "time_3"]
_GROUPS = [_SLOTS[0:2], _SLOTS[2:4], _SLOTS[4:6], _SLOTS[6:10]]
_EXACT = T.StructType([T.StructField(k, T.VariantType()) for k in ALL_KEYS])
_EXACT_SLOTS = T.StructType([T.StructField(slot, T.VariantType()) for slot in _SLOTS])
# Recorded in the corrupt field when a text key holds a value of another JSON type.
TEXT_TYPE_ERROR = "text key holds a value of another JSON type"
# Same keys read as raw text, to tell a missing key from a value of the wrong type.
_RAW = T.StructType([T.StructField(k, T.StringType()) for k in ALL_KEYS])
_RAW_SLOTS = T.StructType(
    [T.StructField(slot, T.StringType()) for slot in _SLOTS] + [T.StructField(CORRUPT_FIELD, T.StringType())]
)


def decode_utf8(value: Column) -> Column:
    """Message bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def with_parsed_reading(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the parsed message as struct column `name`, parsed once per row.

    The struct holds the slots city_0/1, temp_0/1, hum_0/1 and time_0..3, typed (a value of the
    wrong JSON type reads as null), and the corrupt field, set when any slot held a value of
    the wrong type or the text is not valid JSON. A slot is also null when an earlier spelling of
    its key holds a value. Null or empty text gives a null struct.
    Both parses sit behind generators, so later filters never run them again.
    """
    typed_col, exact_col = f"{name}_typed", f"{name}_exact"
    typed = F.col(typed_col)
    exact = F.col(exact_col)
    suspicious = typed[CORRUPT_FIELD].isNotNull()
    for slot in _TEXT_SLOTS:
        suspicious = suspicious | looks_not_text(typed[slot])
    exact_parse = F.from_json(text, _EXACT, STRICT).cast(_EXACT_SLOTS)
    parsed = (
        df.withColumn(typed_col, F.explode(F.array(parse_json_object(text, _TYPED).cast(_TYPED_SLOTS))))
        .withColumn(exact_col, F.explode(F.array(F.when(suspicious, exact_parse))))
    )
    wrong_text = F.lit(False)
    for slot in _TEXT_SLOTS:
        wrong_text = wrong_text | not_json_text(exact[slot])
    corrupt = F.coalesce(typed[CORRUPT_FIELD], F.when(wrong_text, F.lit(TEXT_TYPE_ERROR)))

    def slot_value(group: list[str], slot: str) -> Column:
        value = F.when(exact.isNotNull(), json_text(exact[slot])).otherwise(typed[slot]) if slot in _TEXT_SLOTS else typed[slot]
        earlier = F.lit(False)
        for other in group[: group.index(slot)]:
            earlier = earlier | F.coalesce(exact[other].isNotNull() & ~F.is_variant_null(exact[other]), F.lit(False))
        return F.when(~earlier, value).alias(slot)

    slots = [slot_value(group, slot) for group in _GROUPS for slot in group]
    struct = F.when(typed.isNotNull(), F.struct(*slots, corrupt.alias(CORRUPT_FIELD)))
    return parsed.withColumn(name, struct).drop(typed_col, exact_col)


def parse_reading_raw(text: Column) -> Column:
    """Parse message text with every key read as raw text; non-null means the key holds a value."""
    return parse_json_object(text, _RAW).cast(_RAW_SLOTS)


def reading_fields(parsed: Column, text: Column, is_object: Column | None = None) -> list[Column]:
    """city_name, temperature, humidity, creation_time_text and corrupt from a parsed message.

    Pass `is_object` (see `object_check`) when it is already a column, so that it is not
    evaluated once per field.
    """
    is_object = object_check(parsed, text) if is_object is None else is_object
    empty = text.isNull() | (F.length(text) == 0)
    corrupt = (
        F.when(empty, F.lit(False))
        .when(~is_object, F.lit(True))
        .otherwise(parsed[CORRUPT_FIELD].isNotNull())
    )

    def field(*slots: str) -> Column:
        # Text that is not a whole object (say, truncated) yields no fields at all.
        return F.when(is_object, F.coalesce(*[parsed[s] for s in slots]))

    return [
        field("city_0", "city_1").alias("city_name"),
        field("temp_0", "temp_1").alias("temperature"),
        field("hum_0", "hum_1").alias("humidity"),
        field("time_0", "time_1", "time_2", "time_3").alias("creation_time_text"),
        corrupt.alias("corrupt"),
    ]


def creation_time(time_text: Column) -> Column:
    """The producer's creation-time text as a UTC instant; null if impossible or malformed."""
    return parse_utc_time_text(time_text)


def creation_date(creation_ts: Column) -> Column:
    """UTC date of a creation time."""
    return utc_date(creation_ts)


def encode_reading(city: Column, temperature: Column, humidity: Column, creation_text: Column) -> Column:
    """A reading as UTF-8 JSON bytes in the writer's spelling; nulls are written as JSON null."""
    body = F.struct(
        city.alias(WRITER_KEYS[0]),
        temperature.alias(WRITER_KEYS[1]),
        humidity.alias(WRITER_KEYS[2]),
        creation_text.alias(WRITER_KEYS[3]),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def creation_text(ts: Column) -> Column:
    """An instant as the producer's creation-time text, UTC, whole seconds."""
    return utc_text(ts)
