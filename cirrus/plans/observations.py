"""Queries over the observation archive.

Each function takes a session and the folder holding the landed tables and returns a
DataFrame; nothing is collected. Per-row conversions run first, in the scan's stage, and
copies landed twice are then dropped on the narrow result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.observation import REPORT_LABELS, first_condition, kelvin_to_celsius, report_columns
from cirrus.functions.reading import creation_text
from cirrus.functions.time import epoch_to_local
from cirrus.operators.keyed import drop_landing_copies, earliest_per_key, latest_per_key
from cirrus.operators.report import labelled
from cirrus.operators.report import observation_report as flatten_archive
from cirrus.session import run_folder
from cirrus.sinks.csv import READ_OPTIONS, write_report_snapshot
from cirrus.sources.tables import read_table


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observation_archive")


def kelvin_to_celsius_query(spark: SparkSession, root: str) -> DataFrame:
    """Every archived Kelvin temperature in Celsius, unrounded."""
    a = archive(spark, root)
    out = a.select(
        "obs_id",
        kelvin_to_celsius(F.col("main.temp")).alias("temperature_c"),
        kelvin_to_celsius(F.col("main.feels_like")).alias("feels_like_c"),
        kelvin_to_celsius(F.col("main.temp_min")).alias("min_temp_c"),
        kelvin_to_celsius(F.col("main.temp_max")).alias("max_temp_c"),
    )
    return drop_landing_copies(out, ["obs_id"])


def epoch_to_local_query(spark: SparkSession, root: str) -> DataFrame:
    """Measurement, sunrise and sunset times as zone-less city-local date-times."""
    a = archive(spark, root)
    tz = F.col("timezone")
    out = a.select(
        "obs_id",
        epoch_to_local(F.col("dt"), tz).alias("time_of_record"),
        epoch_to_local(F.col("sys.sunrise"), tz).alias("sunrise_local"),
        epoch_to_local(F.col("sys.sunset"), tz).alias("sunset_local"),
    )
    return drop_landing_copies(out, ["obs_id"])


def first_condition_query(spark: SparkSession, root: str) -> DataFrame:
    """The first weather condition of each observation; the rest are ignored."""
    a = archive(spark, root)
    first = first_condition(F.col("weather"))
    out = a.select(
        "obs_id",
        first["description"].alias("description"),
        first["main"].alias("condition_main"),
        first["id"].alias("condition_id"),
        F.array_size("weather").alias("conditions"),
    )
    return drop_landing_copies(out, ["obs_id"])


def observation_report(spark: SparkSession, root: str) -> DataFrame:
    """The twelve-column Celsius, city-local report of every archived observation."""
    return flatten_archive(archive(spark, root))


def compact_reading(spark: SparkSession, root: str) -> DataFrame:
    """City, Celsius temperature, humidity and creation-time text of each observation."""
    a = archive(spark, root)
    out = a.select(
        "obs_id",
        F.col("name").alias("city_name"),
        kelvin_to_celsius(F.col("main.temp")).alias("temperature"),
        F.col("main.humidity").alias("humidity"),
        creation_text(F.col("received_at")).alias("creation_time"),
    )
    return drop_landing_copies(out, ["obs_id"])


def report_labels(spark: SparkSession, root: str) -> DataFrame:
    """Position, display label and source column of each report column, as the CSV shows them.

    The labelled report of the archive is written as CSV and its header is read back, so the
    rows describe exactly what a reader of the report sees.
    """
    out = run_folder(spark, "report-labels")
    write_report_snapshot(labelled(flatten_archive(archive(spark, root)).drop("obs_id")), out)
    header = spark.read.options(**READ_OPTIONS).option("header", "true").csv(out).columns
    source = {label: name for name, label in REPORT_LABELS}
    rows = [(i + 1, label, source[label]) for i, label in enumerate(header)]
    return spark.createDataFrame(rows, "position int, label string, source string")


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Latest archived observation per provider city id, flattened to report columns."""
    a = archive(spark, root).where(F.col("id").isNotNull())
    flat = a.select("id", "obs_id", "dt", "received_at", *report_columns())
    values = ["obs_id"] + [c for c in flat.columns if c not in ("id", "obs_id", "dt", "received_at")]
    return latest_per_key(flat, ["id"], [F.col("dt"), F.col("received_at"), F.col("obs_id")], values)


def observation_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per (provider city id, measurement time): the first one received."""
    a = archive(spark, root).where(F.col("id").isNotNull() & F.col("dt").isNotNull())
    narrow = a.select("id", "dt", "obs_id", "location_id", "received_at")
    return earliest_per_key(
        narrow,
        ["id", "dt"],
        [F.col("received_at"), F.col("obs_id")],
        ["obs_id", "location_id", "received_at"],
    )


LATE_LANDING_SECONDS = 3600


def observation_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per location: how long archived observations took to land after they were measured.

    lag = received_at minus the measurement time dt, in seconds (fraction kept). One row per
    location with at least one observation carrying dt: observations, mean and maximum lag,
    and how many landed more than an hour after measurement. Each obs_id counts once.
    """
    a = archive(spark, root).where(F.col("dt").isNotNull())
    lag = (F.unix_micros("received_at") - F.col("dt") * F.lit(1_000_000)) / F.lit(1_000_000.0)
    rows = drop_landing_copies(a.select("obs_id", "location_id", lag.alias("lag")), ["obs_id"])
    return rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("lag") > F.lit(LATE_LANDING_SECONDS), F.lit(1))).alias("late_observations"),
    )


def timezone_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per provider city and UTC offset: the span of measurements reported under that offset.

    Cities that shift their offset (daylight saving) show two or more periods. One row per
    (id, timezone) with non-null id, timezone and dt; each obs_id counts once.
    """
    a = archive(spark, root).where(F.col("id").isNotNull() & F.col("timezone").isNotNull() & F.col("dt").isNotNull())
    rows = drop_landing_copies(a.select("obs_id", "id", "timezone", "dt"), ["obs_id"])
    return rows.groupBy("id", "timezone").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("observations"),
    )
