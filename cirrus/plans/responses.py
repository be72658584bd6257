"""Queries over landed API responses: parsing, gating and fetch monitoring.

The body is the widest column of the largest table. Every query parses it once, projects
the few fields it needs, and only then removes copies landed twice, so shuffles carry
narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.observation import (
    kelvin_to_celsius,
    observation_is_object,
    observation_struct,
)
from cirrus.functions.json import json_text, looks_not_text, object_check, with_parsed
from cirrus.functions.reading import creation_text
from cirrus.functions.time import utc_date
from cirrus.operators.keyed import drop_landing_copies, latest_per_key
from cirrus.operators.monitoring import latency_histogram, latency_quantiles, rejects_by_reason
from cirrus.operators.payloads import payload_fields
from cirrus.operators.responses import (
    PARSED,
    WRONG_TEXT,
    publishable,
    with_gate,
    with_observation_text_checked,
    with_parsed_body,
)
from cirrus.schemas import OBSERVATION
from cirrus.sources.tables import read_table

# The body paths read by `nested_field`, typed as in the observation schema.
NESTED_PATHS = T.StructType(
    [
        T.StructField("main", T.StructType([OBSERVATION["main"].dataType["temp"], OBSERVATION["main"].dataType["humidity"]])),
        T.StructField("wind", T.StructType([OBSERVATION["wind"].dataType["speed"]])),
        T.StructField("sys", T.StructType([OBSERVATION["sys"].dataType["country"]])),
    ]
)
COUNTRY_KEY = T.StructType([T.StructField("sys", T.StructType([T.StructField("country", T.VariantType())]))])


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def nested_field(spark: SparkSession, root: str) -> DataFrame:
    """Fields read by path from status-200 bodies; a missing or mistyped path gives null."""
    r = responses(spark, root).where(F.col("status") == 200)
    # Parse only the four paths; a body that is not a whole object yields no fields.
    p = F.col("p")
    is_object = F.col("_obj")
    parsed = with_parsed(r.select("response_id", "body"), F.col("body"), NESTED_PATHS, "p")
    # A country that reads like the JSON text of a number or object is checked once more with
    # the key as VARIANT, which keeps the JSON type; only text is kept.
    exact = F.col("_country")
    country = p["sys"]["country"]
    checked = parsed.withColumn(
        "_country", F.explode(F.array(F.when(looks_not_text(country), F.from_json(F.col("body"), COUNTRY_KEY))))
    )
    out = checked.withColumn("_obj", object_check(p, F.col("body"))).select(
        "response_id",
        F.when(is_object, p["main"]["temp"]).alias("temp"),
        F.when(is_object, p["main"]["humidity"]).alias("humidity"),
        F.when(is_object, p["wind"]["speed"]).alias("wind_speed"),
        F.when(is_object, F.when(exact.isNull(), country).otherwise(json_text(exact["sys"]["country"]))).alias("country"),
    )
    return drop_landing_copies(out, ["response_id"])


def observation_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every body parsed against the observation schema, with a corrupt flag."""
    r = responses(spark, root)
    parsed = with_observation_text_checked(with_parsed_body(r.select("response_id", "body")))
    o = F.col(PARSED)
    with_object = parsed.withColumn("_obj", observation_is_object(o, F.col("body")))
    is_object = F.col("_obj")
    empty = F.col("body").isNull() | (F.length("body") == 0)
    mistyped = o["_corrupt_record"].isNotNull() | F.col(WRONG_TEXT)
    corrupt = F.when(empty, F.lit(None).cast("boolean")).when(~is_object, F.lit(True)).otherwise(mistyped)
    out = with_object.select(
        "response_id",
        corrupt.alias("corrupt"),
        F.when(is_object, o["name"]).alias("name"),
        F.when(is_object, o["dt"]).alias("dt"),
        F.when(is_object, o["main"]["temp"]).alias("temp"),
    )
    return drop_landing_copies(out, ["response_id"])


def observation_scan(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 JSON-object bodies as typed observation rows."""
    r = responses(spark, root).where(F.col("status") == 200)
    parsed = with_observation_text_checked(with_parsed_body(r.select("response_id", "body")))
    o = F.col(PARSED)
    out = parsed.where(observation_is_object(o, F.col("body"))).select("response_id", *observation_struct(o))
    return drop_landing_copies(out, ["response_id"])


def creation_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each fetch time as creation-time text: UTC, whole seconds, fraction dropped."""
    r = responses(spark, root)
    out = r.select("response_id", creation_text(F.col("fetched_at")).alias("creation_time"))
    return drop_landing_copies(out, ["response_id"])


def gated(spark: SparkSession, root: str, keep: tuple[str, ...] = (), with_attempt: bool = False, usable_only: bool = False) -> DataFrame:
    """One row per distinct response with ok, reason and the `keep` columns.

    Copies landed twice are identical, so filters on the response itself (an attempt id
    present, usable only) are applied before copies are dropped: the attempt filter reaches
    the scan and the shuffle carries only the rows that are kept.
    """
    r = responses(spark, root)
    if with_attempt:
        r = r.where(F.col("attempt_id").isNotNull())
    g = with_gate(r)
    if usable_only:
        g = g.where(F.col("ok"))
    return drop_landing_copies(g.select("response_id", "status", "ok", "reason", *keep), ["response_id"])


def response_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct response split into usable (ok) and rejected with the first reason."""
    return gated(spark, root)


def rejects_by_reason_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of rejected responses per reason."""
    return rejects_by_reason(gated(spark, root, keep=("fetched_at",)))


def attempt_health(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduled attempt: responses landed, usable, rejected and the slowest fetch."""
    runs = read_table(spark, root, "poll_runs").select("attempt_id", "job", "state")
    g = gated(spark, root, keep=("attempt_id", "latency_ms"), with_attempt=True)
    per_attempt = g.groupBy("attempt_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("usable"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    joined = runs.join(per_attempt, "attempt_id", "left")
    return joined.select(
        "attempt_id",
        "job",
        "state",
        F.coalesce("responses", F.lit(0)).alias("responses"),
        F.coalesce("usable", F.lit(0)).alias("usable"),
        (F.coalesce("responses", F.lit(0)) - F.coalesce("usable", F.lit(0))).alias("rejected"),
        "max_latency_ms",
    )


def run_final_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per run and location, the usable response of the last try."""
    runs = read_table(spark, root, "poll_runs").select("attempt_id", "run_id", "try_number")
    usable = gated(
        spark, root, keep=("attempt_id", "location_id", "fetched_at"), with_attempt=True, usable_only=True
    ).select("response_id", "attempt_id", "location_id", "fetched_at")
    joined = usable.join(runs, "attempt_id")
    return latest_per_key(
        joined,
        ["run_id", "location_id"],
        [F.col("try_number"), F.col("fetched_at"), F.col("response_id")],
        ["try_number", "response_id"],
    )


def response_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile fetch latency per job ('ad_hoc' without a known attempt).

    Responses are first counted per attempt and latency, so the join with the attempts reads
    one row per distinct latency of an attempt, however many responses an attempt holds.
    """
    runs = read_table(spark, root, "poll_runs").select("attempt_id", "job")
    r = drop_landing_copies(responses(spark, root).select("response_id", "attempt_id", "latency_ms"), ["response_id"])
    with_job = latency_histogram(r).join(runs, "attempt_id", "left").select(
        F.coalesce(F.col("job"), F.lit("ad_hoc")).alias("job"), "latency_ms", "n"
    )
    return latency_quantiles(with_job)


COMPACT_READING_COLUMNS = ["response_id", "city_name", "temperature", "humidity", "creation_time"]


def reading_candidates(r: DataFrame) -> DataFrame:
    """Every response with `publishable`, its compact reading (null when not publishable) and,
    for the others, the raw response columns to set aside. One row per input row (streaming-safe)."""
    p = publishable(r)
    o = F.col(PARSED)
    ok = F.col("publishable")
    raw = [F.when(~ok, F.col(c)).alias(c) for c in ("attempt_id", "location_id", "status", "body", "error", "fetched_at")]
    return p.select(
        "response_id",
        F.when(ok, o["name"]).alias("city_name"),
        F.when(ok, kelvin_to_celsius(o["main"]["temp"])).alias("temperature"),
        F.when(ok, o["main"]["humidity"]).alias("humidity"),
        F.when(ok, creation_text(F.col("fetched_at"))).alias("creation_time"),
        F.col("fetched_at").alias("answered_at"),
        "publishable",
        *raw,
    )


def compact_readings_from_responses(r: DataFrame) -> DataFrame:
    """Compact readings of publishable responses, one per input row (streaming-safe)."""
    return reading_candidates(r).where(F.col("publishable")).select(*COMPACT_READING_COLUMNS)


def location_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per enabled location and UTC fetch day: responses landed, usable and rejected.

    Days without any response for a location give no row. Each response_id counts once;
    responses for unknown or disabled locations are left out.
    """
    enabled = read_table(spark, root, "locations").where(F.col("enabled")).select("location_id")
    g = gated(spark, root, keep=("location_id", "fetched_at"))
    # The location table does not grow with the data, so the enabled ids are broadcast.
    known = g.join(F.broadcast(enabled), "location_id")
    return known.groupBy("location_id", utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("usable"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("rejected"),
    )


def job_schema_watch(spark: SparkSession, root: str) -> DataFrame:
    """Every field the provider sends, with its JSON types and when each was seen."""
    return payload_fields(responses(spark, root))
