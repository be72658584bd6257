"""Physical plans: each body is parsed once, filters and column pruning reach the scan, and
keyed selections aggregate partially instead of sorting a key's rows in one task."""

from __future__ import annotations

import os

import pytest

from cirrus.plans import observations, readings, responses


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


# Parse sites per plan. Only the first runs for every row. The others are conditional: one for
# rows whose text values look like the JSON text of numbers or objects, and one for texts that
# the first parse flagged, to tell a value of the wrong type from text that is no object. The
# quarantine has another for flagged messages.
PARSE_SITES = {
    responses.response_gate: 3,
    responses.observation_parse: 3,
    responses.nested_field: 3,
    readings.reading_parse: 3,
    readings.detail_projection: 3,
    readings.message_quarantine: 4,
}


@pytest.mark.parametrize("query", list(PARSE_SITES), ids=[q.__name__ for q in PARSE_SITES])
def test_each_body_is_parsed_once_per_parse_site(spark, root, capsys, query):
    text = plan_text(query(spark, root), capsys)
    assert text.count("from_json(") == PARSE_SITES[query]


def test_filters_and_pruning_reach_the_scan(spark, root, capsys):
    text = plan_text(responses.nested_field(spark, root), capsys)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in text
    assert "ReadSchema: struct<response_id:bigint,status:int,body:string>" in text
    text = plan_text(readings.detail_projection(spark, root), capsys)
    assert "EqualTo(topic,weather)" in text


def test_landing_copies_drop_in_a_hash_aggregate(spark, root, capsys):
    text = plan_text(readings.reading_parse(spark, root), capsys)
    assert "SortAggregate" not in text and text.count("HashAggregate") >= 2


def test_keyed_selection_aggregates_partially_without_windows(spark, root, capsys):
    text = plan_text(observations.current_conditions(spark, root), capsys)
    assert "Window" not in text
    assert text.count("HashAggregate") + text.count("ObjectHashAggregate") + text.count("SortAggregate") >= 2
