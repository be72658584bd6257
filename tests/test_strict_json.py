"""Only whole, standard JSON objects count as readings and observations. All texts are made up."""

from __future__ import annotations

import json

import pytest

from cirrus.operators.readings import decode_envelopes, quarantine_reasons

READING = '{"CityName": "Oslo", "Temperature": 1.5, "Humidity": 80, "CreationTime": "2025-04-01 10:00:00"}'

BODY = {
    "name": "Oslo",
    "weather": [{"description": "rain"}],
    "main": {"temp": 280.0, "feels_like": 279.0, "temp_min": 279.0, "temp_max": 281.0, "pressure": 1000, "humidity": 80},
    "wind": {"speed": 1.0},
    "sys": {"sunrise": 1, "sunset": 2},
    "dt": 3,
    "timezone": 0,
}

MESSAGES = [
    (READING, None),
    (READING + " \n", None),
    (READING.replace('"', "'"), "bad_json"),
    (READING.replace("1.5", "NaN"), "bad_json"),
    (READING.replace("1.5", '"NaN"'), "bad_type"),
    (READING + " junk", "bad_json"),
    (READING + "{}", "bad_json"),
    (READING + "," + READING, "bad_json"),
    (f"[{READING}]", "bad_json"),
    (READING.replace('"2025-04-01 10:00:00"', '5, "CreatedAt": "2025-04-01 10:00:00"'), "bad_type"),
    (READING.replace('"2025-04-01 10:00:00"', 'null, "CreatedAt": "2025-04-01 10:00:00"'), None),
    (READING.replace('"Oslo"', '{}, "cityName": "Oslo"'), "bad_type"),
]


def test_messages(spark):
    rows = [("weather", 0, i, None, bytearray(x.encode())) for i, (x, _) in enumerate(MESSAGES)]
    table = spark.createDataFrame(
        rows, "topic string, topic_partition int, topic_offset long, broker_time timestamp, msg_value binary"
    )
    reasons = {r.topic_offset: r.reason for r in quarantine_reasons(table).collect()}
    assert [reasons[i] for i in range(len(MESSAGES))] == [x for _, x in MESSAGES]
    decoded = {r.topic_offset: r for r in decode_envelopes(table).collect()}
    for i, (_, reason) in enumerate(MESSAGES):
        assert decoded[i].corrupt == (reason is not None)
        assert (decoded[i].creation_time is not None) == (reason is None or (reason == "bad_type" and i != 9))
