"""Fixed schemas of the landed tables, the provider observation and the reading message.

Every table is read with an explicit schema so that a drifted file fails loudly
instead of silently changing types, and so that no job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS, BIN, DATE = T.TimestampType(), T.BinaryType(), T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, typ) for name, typ in fields])


LOCATIONS = struct(
    ("location_id", L), ("query_name", S), ("country_code", S), ("lat", D), ("lon", D),
    ("city_id", L), ("enabled", B), ("added_at", TS),
)

POLL_RUNS = struct(
    ("attempt_id", L), ("run_id", L), ("job", S), ("logical_date", TS), ("try_number", I),
    ("state", S), ("started_at", TS), ("ended_at", TS),
)

API_RESPONSES = struct(
    ("response_id", L), ("attempt_id", L), ("location_id", L), ("requested_name", S),
    ("request_url", S), ("status", I), ("body", S), ("error", S), ("fetched_at", TS), ("latency_ms", I),
)

# The provider's current-weather observation. Temperatures are Kelvin, dt/sunrise/sunset are
# epoch seconds and timezone is the UTC offset in seconds. cod is text so that both 200 and "404" fit.
OBSERVATION = struct(
    ("coord", struct(("lon", D), ("lat", D))),
    ("weather", T.ArrayType(struct(("id", I), ("main", S), ("description", S), ("icon", S)))),
    ("base", S),
    ("main", struct(
        ("temp", D), ("feels_like", D), ("temp_min", D), ("temp_max", D),
        ("pressure", I), ("humidity", I), ("sea_level", I), ("grnd_level", I),
    )),
    ("visibility", I),
    ("wind", struct(("speed", D), ("deg", I), ("gust", D))),
    ("rain", struct(("1h", D))),
    ("clouds", struct(("all", I))),
    ("dt", L),
    ("sys", struct(("type", I), ("id", L), ("country", S), ("sunrise", L), ("sunset", L))),
    ("timezone", I),
    ("id", L),
    ("name", S),
    ("cod", S),
)
OBSERVATION_FIELDS = [f.name for f in OBSERVATION.fields]


def _pick(schema: T.StructType, names: list[str]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name in names])


# The part of the observation the report reads; parsing only these keys skips conversions of
# the rest (the text is still tokenised whole, so a truncated body is still caught).
REPORT_FIELDS = struct(
    ("weather", OBSERVATION["weather"].dataType),
    ("main", _pick(OBSERVATION["main"].dataType, ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity"])),
    ("wind", _pick(OBSERVATION["wind"].dataType, ["speed"])),
    ("dt", L),
    ("sys", _pick(OBSERVATION["sys"].dataType, ["sunrise", "sunset"])),
    ("timezone", I),
    ("name", S),
)

OBSERVATION_ARCHIVE = T.StructType(
    list(struct(("obs_id", L), ("location_id", L), ("received_at", TS)).fields) + list(OBSERVATION.fields)
)

# Measurements of earlier years, loaded from the provider's monthly exports.
OBSERVATION_HISTORY = struct(
    ("obs_id", L), ("location_id", L), ("received_at", TS), ("id", L), ("name", S), ("dt", L), ("timezone", I), ("temp", D), ("humidity", I),
)

# Spark's Kafka source schema, with the column names used by the landed topic table.
TOPIC_ENVELOPE = struct(
    ("topic", S), ("topic_partition", I), ("topic_offset", L), ("msg_key", BIN), ("msg_value", BIN),
    ("broker_time", TS), ("broker_time_type", I),
)

# Kafka's message headers; a topic folder may hold them as an eighth column.
TOPIC_HEADERS = T.ArrayType(struct(("key", S), ("value", BIN)))

READING_STORE = struct(("city_name", S), ("creation_time", TS), ("temperature", D), ("humidity", I))

# Column order of the serving table as declared by the serving job.
SERVING_COLUMNS = ["city_name", "temperature", "humidity", "creation_time"]
SERVING_KEY = ["city_name", "creation_time"]
SERVING_TABLE = struct(("city_name", S), ("temperature", D), ("humidity", I), ("creation_time", TS))

# Warehouse rows: the streamed CSV files and the catalog table share this column order.
WAREHOUSE = struct(
    ("city_name", S), ("temperature", D), ("humidity", I), ("creation_time", TS), ("creation_date", DATE)
)

TABLE_SCHEMAS = {
    "locations": LOCATIONS,
    "poll_runs": POLL_RUNS,
    "api_responses": API_RESPONSES,
    "observation_archive": OBSERVATION_ARCHIVE,
    "observation_history": OBSERVATION_HISTORY,
    "topic_messages": TOPIC_ENVELOPE,
    "reading_store": READING_STORE,
}

# Keys under which a landed table may hold the same row twice.
LANDING_KEYS = {
    "api_responses": ["response_id"],
    "observation_archive": ["obs_id"],
    "topic_messages": ["topic", "topic_partition", "topic_offset"],
    "reading_store": ["city_name", "creation_time"],
}
