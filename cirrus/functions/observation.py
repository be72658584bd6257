"""Column expressions over provider observations: JSON parsing, unit and time conversion, flattening.

The same expressions serve a parsed response body (a struct column) and the archive table
(top-level columns), so one report definition covers batch and streaming inputs alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.json import object_check, parse_json_object
from cirrus.functions.time import epoch_to_local
from cirrus.schemas import OBSERVATION, OBSERVATION_FIELDS

KELVIN_OFFSET = 273.15

# Report columns in display order with their CSV labels.
REPORT_LABELS = [
    ("city", "City"),
    ("description", "Description"),
    ("temperature_c", "Temperature (C)"),
    ("feels_like_c", "Feels Like (C)"),
    ("min_temp_c", "Minimum Temp (C)"),
    ("max_temp_c", "Maximum Temp (C)"),
    ("pressure", "Pressure"),
    ("humidity", "Humidity"),
    ("wind_speed", "Wind Speed"),
    ("time_of_record", "Time of Record"),
    ("sunrise_local", "Sunrise (Local Time)"),
    ("sunset_local", "Sunset (Local Time)"),
]
REPORT_COLUMNS = [name for name, _ in REPORT_LABELS]

_NTZ = T.TimestampNTZType()
REPORT_SCHEMA = T.StructType(
    [
        T.StructField(name, typ)
        for name, typ in [
            ("city", T.StringType()),
            ("description", T.StringType()),
            ("temperature_c", T.DoubleType()),
            ("feels_like_c", T.DoubleType()),
            ("min_temp_c", T.DoubleType()),
            ("max_temp_c", T.DoubleType()),
            ("pressure", T.IntegerType()),
            ("humidity", T.IntegerType()),
            ("wind_speed", T.DoubleType()),
            ("time_of_record", _NTZ),
            ("sunrise_local", _NTZ),
            ("sunset_local", _NTZ),
        ]
    ]
)

Field = Callable[[str], Column]


def top_level(path: str) -> Column:
    """Observation fields stored as top-level columns (the archive)."""
    return F.col(path)


def under(struct_col: str) -> Field:
    """Observation fields nested under one struct column (a parsed body)."""
    return lambda path: F.col(f"{struct_col}.{path}")


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Kelvin to Celsius in binary double precision, unrounded (290.78 gives 17.629999999999995)."""
    return kelvin.cast("double") - F.lit(KELVIN_OFFSET)


def first_condition(weather: Column) -> Column:
    """The first element of the weather list; null for a null or empty list, never an error."""
    return F.get(weather, 0)


def report_columns(field: Field = top_level) -> list[Column]:
    """The twelve report columns: Celsius temperatures and city-local date-times."""
    tz = field("timezone")
    return [
        field("name").alias("city"),
        first_condition(field("weather"))["description"].alias("description"),
        kelvin_to_celsius(field("main.temp")).alias("temperature_c"),
        kelvin_to_celsius(field("main.feels_like")).alias("feels_like_c"),
        kelvin_to_celsius(field("main.temp_min")).alias("min_temp_c"),
        kelvin_to_celsius(field("main.temp_max")).alias("max_temp_c"),
        field("main.pressure").alias("pressure"),
        field("main.humidity").alias("humidity"),
        field("wind.speed").alias("wind_speed"),
        epoch_to_local(field("dt"), tz).alias("time_of_record"),
        epoch_to_local(field("sys.sunrise"), tz).alias("sunrise_local"),
        epoch_to_local(field("sys.sunset"), tz).alias("sunset_local"),
    ]


def parse_observation(body: Column) -> Column:
    """Parse a response body against the observation schema.

    Fields whose JSON type does not fit are null while the rest are kept; the struct's
    `_corrupt_record` holds the body whenever something did not fit. Null or empty input
    gives a null struct.
    """
    return parse_json_object(body, OBSERVATION)


def observation_is_object(parsed: Column, body: Column) -> Column:
    """True when the body is a JSON object, never null."""
    return object_check(parsed, body)


def observation_corrupt(parsed: Column, body: Column) -> Column:
    """True when the body is not a JSON object or a schema key holds a value of the wrong type.

    Null for null or empty bodies; error bodies such as {"cod":"404"} are not corrupt.
    """
    return (
        F.when(body.isNull() | (F.length(body) == 0), F.lit(None).cast("boolean"))
        .when(~observation_is_object(parsed, body), F.lit(True))
        .otherwise(parsed["_corrupt_record"].isNotNull())
    )


def observation_struct(parsed: Column) -> list[Column]:
    """The observation fields of a parsed body, as top-level columns in schema order."""
    return [parsed[name].alias(name) for name in OBSERVATION_FIELDS]


# Fields a usable observation must carry with the right JSON type.
REQUIRED_PATHS = [
    "name",
    "main.temp",
    "main.feels_like",
    "main.temp_min",
    "main.temp_max",
    "wind.speed",
    "main.pressure",
    "main.humidity",
    "dt",
    "timezone",
    "sys.sunrise",
    "sys.sunset",
]


def has_report_fields(field: Field) -> Column:
    """True when every field the report needs is present with the right type, never null."""
    present = first_condition(field("weather"))["description"].isNotNull()
    for path in REQUIRED_PATHS:
        present = present & field(path).isNotNull()
    return F.coalesce(present, F.lit(False))
