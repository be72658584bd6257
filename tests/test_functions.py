"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cirrus.functions.observation import kelvin_to_celsius
from cirrus.functions.reading import (
    creation_date,
    creation_time,
    decode_utf8,
    encode_reading,
    reading_fields,
    with_parsed_reading,
)
from cirrus.functions.time import day_first_stamp, epoch_to_local, utc_text
from cirrus.functions.urls import normalise_query, request_url

GOLDEN = {
    "coord": {"lon": 105.8412, "lat": 21.0245},
    "weather": [{"id": 804, "main": "Clouds", "description": "overcast clouds", "icon": "04n"}],
    "base": "stations",
    "main": {"temp": 291.15, "feels_like": 290.78, "temp_min": 291.15, "temp_max": 291.15,
             "pressure": 1019, "humidity": 68, "sea_level": 1019, "grnd_level": 1017},
    "visibility": 10000, "wind": {"speed": 1.26, "deg": 44, "gust": 1.77}, "clouds": {"all": 100},
    "dt": 1704304307,
    "sys": {"type": 1, "id": 9308, "country": "VN", "sunrise": 1704324856, "sunset": 1704364060},
    "timezone": 25200, "id": 1581130, "name": "Hanoi", "cod": 200,
}
GOLDEN_ROW = (
    "Hanoi", "overcast clouds", 18.0, 17.629999999999995, 18.0, 18.0, 1019, 68, 1.26,
    dt.datetime(2024, 1, 4, 0, 51, 47), dt.datetime(2024, 1, 4, 6, 34, 16), dt.datetime(2024, 1, 4, 17, 27, 40),
)


def test_kelvin_is_unrounded_double(spark):
    row = spark.createDataFrame([(290.78,)], "k double").select(kelvin_to_celsius(F.col("k"))).first()
    assert row[0] == 17.629999999999995


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_epoch_to_local_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(1704304307, 25200), (4102444800, 0), (1704304307, -12600), (1704304307, 20700), (None, 0)],
            "e bigint, tz int",
        )
        got = [r[0] for r in df.select(epoch_to_local(F.col("e"), F.col("tz"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        dt.datetime(2024, 1, 4, 0, 51, 47),
        dt.datetime(2100, 1, 1, 0, 0, 0),
        dt.datetime(2024, 1, 3, 14, 21, 47),
        dt.datetime(2024, 1, 3, 23, 36, 47),
        None,
    ]


READING_SPELLINGS = [
    '{"CityName": "Hanoi", "Temperature": 18.0, "Humidity": 68, "CreatedAt": "2024-01-04 00:51:47"}',
    '{"CityName": "Hanoi", "Temperature": 18.0, "Humidity": 68, "CreatOnTime": "2024-01-04 00:51:47"}',
    '{"CityName": "Hanoi", "Temperature": 18.0, "Humidity": 68, "CreationTime": "2024-01-04 00:51:47"}',
    '{"cityName": "Hanoi", "temperature": 18.0, "humidity": 68, "creationTime": "2024-01-04 00:51:47"}',
]


def _readings(spark, values: list[bytes | None]):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    text = df.select("i", decode_utf8(F.col("v")).alias("t"))
    parsed = with_parsed_reading(text, F.col("t"), "p")
    out = parsed.select("i", *reading_fields(F.col("p"), F.col("t")))
    out = out.withColumn("creation_time", creation_time(F.col("creation_time_text")))
    out = out.withColumn("creation_date", creation_date(F.col("creation_time")))
    return [r for r in out.orderBy("i").collect()]


def test_four_spellings_decode_to_the_same_row(spark):
    rows = _readings(spark, [s.encode() for s in READING_SPELLINGS])
    assert {(r.city_name, r.temperature, r.humidity, r.creation_time, r.corrupt) for r in rows} == {
        ("Hanoi", 18.0, 68, dt.datetime(2024, 1, 4, 0, 51, 47), False)
    }


def test_odd_reading_messages(spark):
    # Made-up messages for the test, covering the malformed shapes a producer can send.
    values = [
        b'{"CityName":',
        b"",
        None,
        b'{"CityName": "Hue", "Temperature": "hot", "Humidity": 70, "CreatedAt": "2024-01-04 00:51:47"}',
        b'{"CityName": "Hue", "Temperature": 20, "Humidity": 70.5, "CreatedAt": "2024-02-30 00:00:00"}',
        b'{"CityName": "Hue", "Temperature": 20, "Humidity": "70", "CreatedAt": "2024-01-04T00:51:47"}',
        '{"CityName": "Huế", "Temperature": 1.5, "Humidity": 1, "CreatedAt": "2024-01-04 00:51:47", "x": 1}'.encode(),
        b'{\xffCityName": "Hue"}',
        b'{"CITYNAME": "Hue"}',
        b'{"CityName": 123, "Temperature": 1.0, "Humidity": 1, "CreatedAt": ["2024-01-04 00:51:47"]}',
        b'{"CityName": null, "cityName": "Hue", "Temperature": 1.0, "Humidity": 1, "CreatedAt": null, "creationTime": "2024-01-04 00:51:47"}',
    ]
    r = _readings(spark, values)
    assert (r[0].city_name, r[0].corrupt) == (None, True)
    assert (r[1].city_name, r[1].corrupt) == (None, False)
    assert (r[2].city_name, r[2].corrupt) == (None, False)
    assert (r[3].temperature, r[3].humidity, r[3].corrupt) == (None, 70, True)
    assert (r[4].temperature, r[4].humidity, r[4].creation_date, r[4].corrupt) == (20.0, None, None, True)
    assert (r[5].humidity, r[5].creation_time, r[5].corrupt) == (None, dt.datetime(2024, 1, 4, 0, 51, 47), True)
    assert (r[6].city_name, r[6].corrupt) == ("Huế", False)
    assert (r[7].city_name, r[7].corrupt) == (None, True)
    assert (r[8].city_name, r[8].corrupt) == (None, False)
    assert (r[9].city_name, r[9].creation_time_text, r[9].temperature, r[9].corrupt) == (None, None, 1.0, True)
    assert (r[10].city_name, r[10].creation_time_text, r[10].corrupt) == ("Hue", "2024-01-04 00:51:47", False)


def test_invalid_utf8_becomes_replacement_characters(spark):
    raw = [b"a\xffb", b"\xe2\x82", "Huế".encode()]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in raw], "v binary").select(decode_utf8(F.col("v"))).collect()]
    assert got == [v.decode("utf-8", "replace") for v in raw]


def test_encode_round_trips_exact_values_and_nulls(spark):
    df = spark.createDataFrame(
        [("Hue, VN", 17.629999999999995, 68, "2024-01-04 00:51:47"), ('Say "hi"', None, None, None)],
        "c string, t double, h int, ts string",
    )
    got = [bytes(r[0]) for r in df.select(encode_reading(F.col("c"), F.col("t"), F.col("h"), F.col("ts"))).collect()]
    assert [json.loads(g) for g in got] == [
        {"CityName": "Hue, VN", "Temperature": 17.629999999999995, "Humidity": 68, "CreationTime": "2024-01-04 00:51:47"},
        {"CityName": 'Say "hi"', "Temperature": None, "Humidity": None, "CreationTime": None},
    ]


def test_stamps_and_text_are_utc_and_truncated(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 6, 59, 59, 999999, tzinfo=dt.timezone.utc),)], "ts timestamp")
        row = df.select(utc_text(F.col("ts")), day_first_stamp(F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2025-03-09 06:59:59", "09032025065959")


def test_request_url_form_encoding_and_normalised_query(spark):
    df = spark.createDataFrame([("  Hà  Nội,vn ~*._-'! ",)], "q string")
    row = df.select(request_url(F.col("q")).alias("u"), normalise_query(F.col("q")).alias("n")).first()
    assert row.u == "https://api.weather.invalid/data/2.5/weather?q=++H%C3%A0++N%E1%BB%99i%2Cvn+%7E*._-%27%21+"
    assert row.n == "hà nội,vn ~*._-'!"


def test_nested_field_keeps_only_text_country(spark, tmp_path):
    from cirrus.plans import responses
    from cirrus.schemas import API_RESPONSES

    # Made-up responses for the test: the country as text, as a number, and as digits in text.
    bodies = [GOLDEN, {**GOLDEN, "sys": {**GOLDEN["sys"], "country": 44}}, {**GOLDEN, "sys": {**GOLDEN["sys"], "country": "44"}}]
    rows = [(i, None, 1, "hanoi", "u", 200, json.dumps(b), None, None, 5) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, API_RESPONSES).write.parquet(str(tmp_path / "api_responses.parquet"))
    got = {r.response_id: r.country for r in responses.nested_field(spark, str(tmp_path)).collect()}
    assert got == {0: "VN", 1: None, 2: "44"}


def test_observation_text_keys_must_hold_text(spark, tmp_path):
    from cirrus.plans import responses
    from cirrus.schemas import API_RESPONSES

    # Made-up responses for the test: text keys holding numbers, objects and booleans.
    odd = {**GOLDEN, "name": 123, "base": {"x": 1}, "sys": {**GOLDEN["sys"], "country": "44"},
           "weather": [{"id": 1, "main": 5, "description": "ok", "icon": True}]}
    digits = {**GOLDEN, "name": "123"}
    rows = [(i, None, 1, "hanoi", "u", 200, json.dumps(b), None, None, 5) for i, b in enumerate([GOLDEN, odd, digits])]
    spark.createDataFrame(rows, API_RESPONSES).write.parquet(str(tmp_path / "api_responses.parquet"))
    parsed = {r.response_id: (r.corrupt, r.name) for r in responses.observation_parse(spark, str(tmp_path)).collect()}
    assert parsed == {0: (False, "Hanoi"), 1: (True, None), 2: (False, "123")}
    scanned = {r.response_id: r for r in responses.observation_scan(spark, str(tmp_path)).collect()}
    assert (scanned[1].name, scanned[1].base, scanned[1].sys.country) == (None, None, "44")
    assert tuple(scanned[1].weather[0]) == (1, None, "ok", None)
    assert scanned[0].weather[0].description == "overcast clouds" and scanned[2].name == "123"


def test_payload_fields():
    from cirrus.operators.payloads import fields_of

    # A made-up payload for the test.
    text = '{"a": {"b c": [1, 2.5, null, {"\\u00e9": true}]}, "A": "x", "list": [[], []], "empty": {}}'
    assert fields_of(text) == sorted([
        ("a", "object"), ("a.b c", "array"), ("a.b c[]", "number"), ("a.b c[]", "null"), ("a.b c[]", "object"), ("a.b c[].é", "boolean"),
        ("A", "string"), ("list", "array"), ("list[]", "array"), ("empty", "object"),
    ])
    assert fields_of("{}") == []
    assert [fields_of(x) for x in (None, "", "[1]", "{} x", '{"a": NaN}', "{'a': 1}", '{"a"')] == [None] * 7
