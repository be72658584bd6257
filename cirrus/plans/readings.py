"""Queries over the reading topic: decoding, quarantine and reading monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.reading import decode_utf8
from cirrus.operators.keyed import drop_landing_copies
from cirrus.operators.monitoring import (
    daily_city_summary,
    daily_distinct_cities,
    daily_temperature_quantiles,
    duplicate_values,
    late_readings,
)
from cirrus.operators.readings import (
    POSITION,
    decoded_messages,
    quarantined_messages,
    warehouse_rows,
)
from cirrus.sources.tables import read_topic

WEATHER_TOPIC = "weather"


def decoded(spark: SparkSession, root: str, topic: str | None = WEATHER_TOPIC) -> DataFrame:
    return decoded_messages(read_topic(spark, root, topic))


def warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows of the weather topic: one per message, nothing else dropped."""
    return warehouse_rows(decoded(spark, root))


def reading_parse(spark: SparkSession, root: str) -> DataFrame:
    """Readings of all topics in any spelling, typed, with a corrupt flag."""
    return decoded(spark, root, topic=None).select(
        *POSITION, "city_name", "temperature", "humidity", "creation_time_text", "corrupt"
    )


def envelope_decode(spark: SparkSession, root: str) -> DataFrame:
    """Message bytes as UTF-8 text with position and record time; repeats kept."""
    t = read_topic(spark, root, topic=None)
    return t.select("topic_partition", "topic_offset", decode_utf8(F.col("msg_value")).alias("value_text"), "broker_time")


def struct_expand(spark: SparkSession, root: str) -> DataFrame:
    """Parsed reading fields lifted to top-level columns, record time kept."""
    return decoded(spark, root).select(
        "topic_partition", "topic_offset", "city_name", "temperature", "humidity", "creation_time_text", "broker_time"
    )


def detail_projection(spark: SparkSession, root: str) -> DataFrame:
    """City, temperature, humidity and creation date of each reading; both timestamps dropped."""
    return decoded(spark, root).select("city_name", "temperature", "humidity", "creation_date")


def creation_date_query(spark: SparkSession, root: str) -> DataFrame:
    """Creation date of each reading; null for impossible or undecodable times."""
    return decoded(spark, root).select("topic_partition", "topic_offset", "creation_date")


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot become valid readings, with the first reason that applies."""
    q = quarantined_messages(read_topic(spark, root))
    return q.select("topic_partition", "topic_offset", "reason", "value_text")


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Values sent at two or more offsets, with the number of copies and their time span."""
    t = read_topic(spark, root).select(*POSITION, "msg_value", "broker_time")
    return duplicate_values(drop_landing_copies(t, POSITION))


def late_messages(spark: SparkSession, root: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Readings that reached the topic more than ten minutes after their creation."""
    return late_readings(decoded(spark, root), threshold_seconds)


def warehouse_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature and humidity summary per city."""
    return daily_city_summary(warehouse(spark, root))


def temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median and 90th percentile of reading temperatures."""
    return daily_temperature_quantiles(warehouse(spark, root))


def distinct_cities(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct cities reporting each day."""
    return daily_distinct_cities(warehouse(spark, root))
