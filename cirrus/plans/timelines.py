"""Queries that follow each city's measurements through time, and the audit of the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.observation import kelvin_to_celsius
from cirrus.operators.keyed import latest_per_key
from cirrus.operators.timelines import day_of, first_received, monthly_normals, on_full_hours, trailing_extremes, value_changes, with_last_before
from cirrus.plans.readings import decoded
from cirrus.schemas import SERVING_KEY
from cirrus.sources.tables import read_table


def measurements(spark: SparkSession, root: str, values: list[str]) -> DataFrame:
    """The history and the archive as one timeline: `id`, `dt` and `values`, none null, one row per measurement."""
    columns = ["id", "dt", "timezone", "received_at", "obs_id"]
    history = read_table(spark, root, "observation_history").select(*columns, "temp")
    rows = history.union(read_table(spark, root, "observation_archive").select(*columns, "main.temp"))
    return first_received(rows.dropna(subset=["id", "dt", *values]), ["id", "dt"], values)


def job_climate(spark: SparkSession, root: str) -> DataFrame:
    """Each city's daily mean temperature against the same calendar month of earlier years."""
    measured = measurements(spark, root, ["timezone", "temp"])
    local_date = F.date_from_unix_date(day_of(F.col("dt") + F.col("timezone")).cast("int"))
    days = measured.groupBy("id", local_date.alias("local_date")).agg(
        F.count("*").alias("measurements"), F.avg(kelvin_to_celsius(F.col("temp"))).alias("mean_c")
    )
    return monthly_normals(days, "mean_c").select(
        "id", "local_date", "measurements", "mean_c", F.col("normal").alias("normal_c"), "normal_days", (F.col("mean_c") - F.col("normal")).alias("anomaly_c")
    )


def job_hourly_series(spark: SparkSession, root: str, longest_gap: int = 6 * 3600) -> DataFrame:
    """Each city's temperature on full hours, bridging gaps of at most `longest_gap` seconds."""
    measured = measurements(spark, root, ["temp"]).select("id", "dt", kelvin_to_celsius(F.col("temp")).alias("temperature_c"))
    return on_full_hours(measured, "temperature_c", longest_gap)


def timezone_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a city's UTC offset, with the measurement just before it.

    The history and the archive form one timeline. An offset that returns is a change again, so
    daylight saving shows twice a year.
    """
    columns = ["id", "dt", "timezone", "received_at", "obs_id"]
    history, archive = (read_table(spark, root, t).select(*columns) for t in ("observation_history", "observation_archive"))
    rows = history.union(archive).dropna(subset=["id", "dt", "timezone"])
    return value_changes(first_received(rows, ["id", "dt"], ["timezone"]), "timezone")


def trailing_day_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement with the city's lowest and highest temperature over the 24 hours up to it."""
    rows = read_table(spark, root, "observation_archive").select("id", "dt", "main.temp", "received_at", "obs_id").dropna(subset=["id", "dt", "temp"])
    measured = first_received(rows, ["id", "dt"], ["temp"]).select("id", "dt", kelvin_to_celsius(F.col("temp")).alias("temperature_c"))
    return trailing_extremes(measured, "temperature_c").withColumnsRenamed({"least": "min_24h_c", "greatest": "max_24h_c"})


def reading_measurement_age(spark: SparkSession, root: str) -> DataFrame:
    """Each served reading with the city's last measurement before it: its age and how far off it was."""
    rows = read_table(spark, root, "observation_archive").select("name", "dt", "obs_id", "received_at", "main.temp").dropna(subset=["name", "dt"])
    measured = first_received(rows, ["name", "dt"], ["obs_id", "temp"])
    store = read_table(spark, root, "reading_store")
    found = with_last_before(store, "city_name", F.unix_seconds("creation_time"), measured, ["obs_id", "temp"])
    return found.select(
        "city_name",
        "creation_time",
        "last.obs_id",
        "last.dt",
        ((F.unix_micros("creation_time") - F.col("last.dt") * 1_000_000) / 1_000_000.0).alias("age_seconds"),
        (F.col("temperature") - kelvin_to_celsius(F.col("last.temp"))).alias("temperature_gap"),
    )


def serving_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where the serving table and the topic disagree, after an outage of the consumer.

    Per key: `missing` (sent, not stored), `unsent` (stored without a message) or `differs`.
    """
    values = ["temperature", "humidity"]
    order = ["broker_time", "topic_partition", "topic_offset"]
    sent = latest_per_key(decoded(spark, root).dropna(subset=SERVING_KEY), SERVING_KEY, [F.col(c) for c in order], values)
    stored = read_table(spark, root, "reading_store").select(*SERVING_KEY, *values).distinct()

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*SERVING_KEY, *[F.col(v).alias(f"{name}_{v}") for v in values], F.lit(True).alias(name))

    same = F.col("sent_temperature").eqNullSafe(F.col("stored_temperature")) & F.col("sent_humidity").eqNullSafe(F.col("stored_humidity"))
    finding = F.when(F.col("stored").isNull(), "missing").when(F.col("sent").isNull(), "unsent").when(~same, "differs")
    both = side(sent, "sent").join(side(stored, "stored"), SERVING_KEY, "full")
    return both.withColumn("finding", finding).where("finding is not null").select(
        *SERVING_KEY, "finding", "sent_temperature", "stored_temperature", "sent_humidity", "stored_humidity"
    )
