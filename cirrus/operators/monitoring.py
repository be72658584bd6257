"""Monitoring aggregates over fetches and readings.

Every aggregate here combines partially on the mappers (counts, min/max, sums, quantile and
distinct-count sketches), so a hot city or job is reduced before the shuffle and the final
merge per group handles one small partial per mapper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.time import utc_date

# percentile_approx accuracy: the rank error is at most n / accuracy, far inside 1% of n.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 5% error is five deviations away.
DISTINCT_RSD = 0.01


def rejects_by_reason(gated: DataFrame) -> DataFrame:
    """Daily count of rejected responses per reason (gated: one row per distinct response)."""
    return (
        gated.where(~F.col("ok"))
        .groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"), "reason")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def daily_city_summary(warehouse: DataFrame) -> DataFrame:
    """Per city and creation date: readings, min/max/mean temperature and mean humidity."""
    return (
        warehouse.where(F.col("city_name").isNotNull() & F.col("creation_date").isNotNull())
        .groupBy("city_name", "creation_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.avg("temperature").alias("avg_temp"),
            F.avg(F.col("humidity").cast("double")).alias("avg_humidity"),
        )
    )


def daily_temperature_quantiles(warehouse: DataFrame) -> DataFrame:
    """Per creation date: exact reading count and approximate median and 90th percentile."""
    rows = warehouse.where(F.col("temperature").isNotNull() & F.col("creation_date").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        rows.groupBy("creation_date")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("creation_date", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def daily_distinct_cities(warehouse: DataFrame) -> DataFrame:
    """Per creation date: approximate number of distinct city texts."""
    rows = warehouse.where(F.col("city_name").isNotNull() & F.col("creation_date").isNotNull())
    return rows.groupBy("creation_date").agg(F.approx_count_distinct("city_name", DISTINCT_RSD).alias("cities"))


def latency_histogram(responses: DataFrame) -> DataFrame:
    """Responses counted per (attempt_id, latency_ms): one row per distinct latency of an attempt.

    Latencies are whole milliseconds below the fetch timeout, so an attempt holding any share
    of the responses collapses to at most that many rows, combined on the mappers.
    """
    return responses.groupBy("attempt_id", "latency_ms").agg(F.count(F.lit(1)).alias("n"))


def histogram_quantiles(histogram: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles per group from (group, value, n) counts: the smallest value whose
    cumulative count reaches ceil(q * total), for each named quantile q.

    The running sum orders each group's distinct values, whose number is bounded by the value
    domain (here the latency range), not by the number of responses.
    """
    by_value = histogram.groupBy(group, value).agg(F.sum("n").alias("n"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    ranked = by_value.select(
        group, value, F.sum("n").over(running).alias("_cum"), F.sum("n").over(whole).alias("_total")
    )
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(q)), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(group).agg(F.first("_total").alias("responses"), *picks)


def latency_quantiles(histogram_with_job: DataFrame) -> DataFrame:
    """Per job: response count and exact median and 95th percentile latency (from the
    histogram of latencies per job, so well within any stated rank error)."""
    out = histogram_quantiles(histogram_with_job, "job", "latency_ms", {"p50": 0.5, "p95": 0.95})
    return out.select("job", F.col("responses").cast("long"), F.col("p50").cast("int"), F.col("p95").cast("int"))


def duplicate_values(messages: DataFrame) -> DataFrame:
    """Message values found at two or more topic positions (messages: one row per position)."""
    return (
        messages.where(F.col("msg_value").isNotNull() & (F.length("msg_value") > 0))
        .groupBy("msg_value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .where(F.col("copies") >= 2)
    )


def late_readings(decoded: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Readings whose broker time is more than `threshold_seconds` after their creation time."""
    lateness = (F.unix_micros("broker_time") - F.unix_micros("creation_time")) / F.lit(1_000_000.0)
    return (
        decoded.where(F.col("creation_time").isNotNull())
        .select(
            "topic_partition",
            "topic_offset",
            "city_name",
            "creation_time",
            "broker_time",
            lateness.alias("lateness_seconds"),
        )
        .where(F.col("lateness_seconds") > F.lit(threshold_seconds))
    )
