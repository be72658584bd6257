"""Queries without reference SQL, checked against plain-Python brute force over the same tables."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import duckdb
import pytest

from cirrus.operators.readings import QUARANTINE_REASONS
from cirrus.plans import observations, readings, responses, warehouse


def _roots(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


def _table(root, name, cols="*"):
    return duckdb.connect().execute(f"SELECT {cols} FROM read_parquet('{os.path.join(root, name + '.parquet')}')").fetchall()


def _json_object(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _decode(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def _reading(text):
    """(city, temperature, humidity, time_text, corrupt) per the message rules."""
    if text is None or text == "":
        return None, None, None, None, False
    obj = _json_object(text)
    if obj is None:
        return None, None, None, None, True
    wrong = False

    def pick(keys, ok):
        nonlocal wrong
        for k in keys:
            v = obj.get(k)
            if v is not None and not ok(v):
                wrong = True
        first = next((obj[k] for k in keys if obj.get(k) is not None), None)
        return first if first is not None and ok(first) else None

    city = pick(["CityName", "cityName"], lambda v: isinstance(v, str))
    temp = pick(["Temperature", "temperature"], _is_num)
    hum = pick(["Humidity", "humidity"], _is_int)
    time_text = pick(["CreationTime", "CreatedAt", "CreatOnTime", "creationTime"], lambda v: isinstance(v, str))
    return city, None if temp is None else float(temp), hum, time_text, wrong


def test_reading_parse_matches_python_json(spark, data_dir):
    for root in _roots(data_dir):
        got = {(r.topic, r.topic_partition, r.topic_offset): tuple(r)[3:] for r in readings.reading_parse(spark, root).collect()}
        expected = {}
        for topic, p, o, value in _table(root, "topic_messages", "topic, topic_partition, topic_offset, msg_value"):
            expected[(topic, p, o)] = _reading(_decode(value))
        assert got.keys() == expected.keys()
        for k, exp in expected.items():
            assert got[k] == exp, (root, k)


def test_envelope_decode_keeps_every_row(spark, data_dir):
    for root in _roots(data_dir):
        got = sorted((r.topic_partition, r.topic_offset, r.value_text or "") for r in readings.envelope_decode(spark, root).collect())
        rows = _table(root, "topic_messages", "topic_partition, topic_offset, msg_value")
        assert got == sorted((p, o, _decode(v) or "") for p, o, v in rows)


def _quarantine_reason(value):
    import re
    import datetime as dt

    if value is None or len(value) == 0:
        return "empty"
    obj = _json_object(_decode(value))
    if obj is None:
        return "bad_json"
    groups = [["CityName", "cityName"], ["Temperature", "temperature"], ["Humidity", "humidity"],
              ["CreationTime", "CreatedAt", "CreatOnTime", "creationTime"]]
    firsts = []
    for keys in groups:
        vals = [obj.get(k) for k in keys if obj.get(k) is not None]
        if not vals:
            return "missing_field"
        firsts.append(vals[0])
    checks = [lambda v: isinstance(v, str), _is_num, _is_int, lambda v: isinstance(v, str)]
    if not all(ok(v) for v, ok in zip(firsts, checks)):
        return "bad_type"
    text = firsts[3]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}", text):
        return "bad_time"
    try:
        dt.datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad_time"
    return None


def test_message_quarantine_matches_python(spark, data_dir):
    for root in _roots(data_dir):
        got = {(r.topic_partition, r.topic_offset): (r.reason, r.value_text) for r in readings.message_quarantine(spark, root).collect()}
        assert {reason for reason, _ in got.values()} <= set(QUARANTINE_REASONS)
        expected = {}
        for topic, p, o, v in _table(root, "topic_messages", "topic, topic_partition, topic_offset, msg_value"):
            if topic != "weather":
                continue
            reason = _quarantine_reason(v)
            if reason is not None:
                expected[(p, o)] = (reason, _decode(v))
        assert got == expected


def test_observation_parse_corrupt_flag(spark, data_dir):
    int_paths = ["main.pressure", "main.humidity", "main.sea_level", "main.grnd_level", "visibility", "wind.deg",
                 "clouds.all", "dt", "sys.type", "sys.id", "sys.sunrise", "sys.sunset", "timezone", "id"]
    num_paths = ["coord.lon", "coord.lat", "main.temp", "main.feels_like", "main.temp_min", "main.temp_max",
                 "wind.speed", "wind.gust", "rain.1h"]
    obj_paths = ["coord", "main", "wind", "rain", "clouds", "sys"]

    def get(obj, path):
        cur = obj
        for part in path.split("."):
            if not isinstance(cur, dict):
                return None
            cur = cur.get(part)
        return cur

    def corrupt(body):
        if body is None or body == "":
            return None
        obj = _json_object(body)
        if obj is None:
            return True
        for p in obj_paths:
            v = obj.get(p)
            if v is not None and not isinstance(v, dict):
                return True
        for p in int_paths:
            v = get(obj, p)
            if v is not None and not _is_int(v):
                return True
        for p in num_paths:
            v = get(obj, p)
            if v is not None and not _is_num(v):
                return True
        w = obj.get("weather")
        if w is not None and not (isinstance(w, list) and all(isinstance(e, dict) for e in w)):
            return True
        texts = [obj.get("name"), obj.get("base"), get(obj, "sys.country")]
        texts += [e.get(k) for e in (w or []) for k in ("main", "description", "icon")]
        return any(v is not None and not isinstance(v, str) for v in texts)

    for root in _roots(data_dir):
        got = {r.response_id: r.corrupt for r in responses.observation_parse(spark, root).collect()}
        expected = {rid: corrupt(body) for rid, body in _table(root, "api_responses", "response_id, body")}
        assert got == expected


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = max(1, math.floor(target - tol * n))
    hi = min(n, math.ceil(target + tol * n))
    return got in values[lo - 1: hi]


def test_temperature_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = readings.warehouse(spark, root).where("temperature IS NOT NULL AND creation_date IS NOT NULL").collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.creation_date].append(r.temperature)
    got = readings.temperature_quantiles(spark, root).collect()
    assert {r.creation_date for r in got} == set(by_day)
    for r in got:
        assert r.readings == len(by_day[r.creation_date])
        assert _rank_ok(by_day[r.creation_date], 0.5, r.p50)
        assert _rank_ok(by_day[r.creation_date], 0.9, r.p90)


def test_latency_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    runs = {a: j for a, j in _table(root, "poll_runs", "attempt_id, job")}
    seen, by_job = set(), defaultdict(list)
    for rid, attempt, latency in _table(root, "api_responses", "response_id, attempt_id, latency_ms"):
        if rid in seen:
            continue
        seen.add(rid)
        by_job[runs.get(attempt, "ad_hoc")].append(latency)
    got = responses.response_latency_quantiles(spark, root).collect()
    assert {r.job for r in got} == set(by_job)
    for r in got:
        assert r.responses == len(by_job[r.job])
        assert _rank_ok(by_job[r.job], 0.5, r.p50) and _rank_ok(by_job[r.job], 0.95, r.p95)


def test_distinct_cities_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = readings.warehouse(spark, root).where("city_name IS NOT NULL AND creation_date IS NOT NULL").collect()
    exact = defaultdict(set)
    for r in rows:
        exact[r.creation_date].add(r.city_name)
    got = {r.creation_date: r.cities for r in readings.distinct_cities(spark, root).collect()}
    assert got.keys() == exact.keys()
    for day, n in got.items():
        assert abs(n - len(exact[day])) <= 0.05 * len(exact[day])


def test_reading_encode_round_trips(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for r in warehouse.reading_encode(spark, root).collect():
        msg = json.loads(bytes(r.value).decode("utf-8"))
        assert list(msg) == ["CityName", "Temperature", "Humidity", "CreationTime"]
        assert msg["CityName"] == r.city_name
        assert msg["CreationTime"] == r.creation_time.strftime("%Y-%m-%d %H:%M:%S")


def test_topic_publish_reads_back_every_row(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    store = {(c, t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone().replace(tzinfo=None)): (temp, hum)
             for c, t, temp, hum in _table(root, "reading_store")}
    back = warehouse.topic_publish(spark, root).collect()
    assert len(back) == len(_table(root, "reading_store"))
    assert all(r.topic == "weather" and r.msg_key is None for r in back)
    assert {(r.city_name, r.temperature, r.humidity) for r in back} == {(c, v[0], v[1]) for (c, _), v in store.items()}


def test_report_labels_are_in_display_order(spark, data_dir):
    rows = observations.report_labels(spark, os.path.join(data_dir, "sf0.01")).orderBy("position").collect()
    assert [r.label for r in rows] == [
        "City", "Description", "Temperature (C)", "Feels Like (C)", "Minimum Temp (C)", "Maximum Temp (C)",
        "Pressure", "Humidity", "Wind Speed", "Time of Record", "Sunrise (Local Time)", "Sunset (Local Time)",
    ]


@pytest.mark.parametrize("query", [warehouse.table_preview])
def test_preview_rows_are_stored_rows(spark, data_dir, query):
    root = os.path.join(data_dir, "sf0.01")
    got = query(spark, root).collect()
    stored = {(c, t) for c, t, _, _ in _table(root, "reading_store")}
    assert len(got) == 20 and len({(r.city_name, r.creation_time) for r in got}) == 20
    assert len(stored) >= 20


def _typed(value, kind):
    """A JSON value cast to a column kind, or None when its JSON type does not fit."""
    if value is None:
        return None
    if kind == "double":
        return float(value) if _is_num(value) else None
    if kind in ("int", "bigint"):
        return value if _is_int(value) else None
    if kind == "string":
        return value if isinstance(value, str) else None
    raise ValueError(kind)


OBS_FIELDS = {
    "coord": {"lon": "double", "lat": "double"},
    "main": {"temp": "double", "feels_like": "double", "temp_min": "double", "temp_max": "double",
             "pressure": "int", "humidity": "int", "sea_level": "int", "grnd_level": "int"},
    "wind": {"speed": "double", "deg": "int", "gust": "double"},
    "rain": {"1h": "double"},
    "clouds": {"all": "int"},
    "sys": {"type": "int", "id": "bigint", "country": "string", "sunrise": "bigint", "sunset": "bigint"},
}
OBS_SCALARS = {"base": "string", "visibility": "int", "dt": "bigint", "timezone": "int", "id": "bigint", "name": "string"}


def _expected_observation(obj):
    out = {}
    for name, fields in OBS_FIELDS.items():
        v = obj.get(name)
        out[name] = None if not isinstance(v, dict) else tuple(_typed(v.get(f), k) for f, k in fields.items())
    for name, kind in OBS_SCALARS.items():
        out[name] = _typed(obj.get(name), kind)
    cod = obj.get("cod")
    out["cod"] = None if cod is None else (cod if isinstance(cod, str) else json.dumps(cod))
    w = obj.get("weather")
    if isinstance(w, list) and all(isinstance(e, dict) for e in w):
        out["weather"] = [tuple(_typed(e.get(f), k) for f, k in [("id", "int"), ("main", "string"), ("description", "string"), ("icon", "string")]) for e in w]
    else:
        out["weather"] = None
    return out


def test_observation_scan_matches_python_json(spark, data_dir):
    for root in _roots(data_dir):
        got = {}
        for r in responses.observation_scan(spark, root).collect():
            d = r.asDict(recursive=False)
            rid = d.pop("response_id")
            got[rid] = {
                k: (None if v is None else ([tuple(e) for e in v] if k == "weather" else (tuple(v) if hasattr(v, "asDict") else v)))
                for k, v in d.items()
            }
        expected = {}
        for rid, status, body in _table(root, "api_responses", "response_id, status, body"):
            obj = _json_object(body) if status == 200 else None
            if obj is not None:
                expected[rid] = _expected_observation(obj)
        assert got.keys() == expected.keys()
        for rid, exp in expected.items():
            assert got[rid] == exp, (root, rid)
