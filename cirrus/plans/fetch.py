"""Queries that plan and describe fetches: request URLs, fetch rounds, run stamps, city ids."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.observation import observation_is_object
from cirrus.functions.time import day_first_stamp
from cirrus.functions.urls import normalise_query, request_url
from cirrus.operators.keyed import drop_landing_copies, latest_per_key
from cirrus.operators.responses import PARSED, with_parsed_body
from cirrus.schemas import LOCATIONS
from cirrus.session import run_folder
from cirrus.sources.tables import read_table

REPORT_FILE_PREFIX = "current_weather_data_"


def request_url_query(spark: SparkSession, root: str) -> DataFrame:
    """The request URL of each location's query name exactly as stored; no credential."""
    loc = read_table(spark, root, "locations")
    return loc.select("location_id", request_url(F.col("query_name")).alias("url"))


def fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """One request per distinct normalised query among enabled locations."""
    loc = read_table(spark, root, "locations").where(F.col("enabled"))
    return (
        loc.select(normalise_query(F.col("query_name")).alias("query"), "location_id")
        .groupBy("query")
        .agg(F.min("location_id").alias("location_id"), F.sort_array(F.collect_list("location_id")).alias("location_ids"))
        .withColumn("url", request_url(F.col("query")))
    )


def run_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Day-first run stamp and report file name of each scheduled attempt."""
    runs = read_table(spark, root, "poll_runs")
    stamp = day_first_stamp(F.col("started_at"))
    return runs.select(
        "attempt_id",
        stamp.alias("run_stamp"),
        F.concat(F.lit(REPORT_FILE_PREFIX), stamp, F.lit(".csv")).alias("file_name"),
    )


def returned_city_ids(responses: DataFrame) -> DataFrame:
    """Per location, the provider city id returned most often (ties to the smallest id)."""
    r = responses.where(F.col("status") == 200)
    parsed = with_parsed_body(r.select("response_id", "location_id", "status", "body"))
    o = F.col(PARSED)
    ids = parsed.where(observation_is_object(o, F.col("body")) & o["id"].isNotNull()).select(
        "response_id", "location_id", o["id"].alias("city_id")
    )
    counts = drop_landing_copies(ids, ["response_id"]).groupBy("location_id", "city_id").agg(F.count(F.lit(1)).alias("n"))
    return latest_per_key(counts, ["location_id"], [F.col("n"), -F.col("city_id")], ["city_id"])


def merge_city_ids(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Locations with unknown provider city ids filled from the ids the provider returned."""
    found = returned_city_ids(responses).withColumnRenamed("city_id", "found_id")
    # locations does not grow with the data (tens of thousands of rows at most) and the found
    # ids are at most one per location, so this join is small on both sides.
    merged = locations.join(found, "location_id", "left")
    return merged.select(
        "location_id",
        "query_name",
        "country_code",
        "lat",
        "lon",
        F.coalesce(F.col("city_id"), F.col("found_id")).alias("city_id"),
        "enabled",
        "added_at",
    )


def location_city_id_merge(spark: SparkSession, root: str) -> DataFrame:
    """The locations table replaced by its merged rows (written under a fresh run folder), read back."""
    merged = merge_city_ids(read_table(spark, root, "locations"), read_table(spark, root, "api_responses"))
    out = posixpath.join(run_folder(spark, "locations"), "locations.parquet")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(LOCATIONS).parquet(out)
