"""Payloads that are not one JSON object, or have fields of the wrong type.
All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from buildmeter.sources.documents import parse_details, parse_listings

AT = dt.datetime(2024, 3, 10)
PARAMETERS = '{"parameters":[{"name":"X","value":1.5}]}'


def _details(spark, payloads):
    rows = [(i, "j", i, AT, p) for i, p in enumerate(payloads)]
    docs = spark.createDataFrame(rows, "detail_id long, job string, number long, fetched_at timestamp, payload string")
    return sorted(parse_details(docs).collect(), key=lambda r: r.detail_id)


def test_only_one_whole_object_parses(spark):
    payloads = ['{"result":"A"} {"x":1}', '{"result":"A"} junk', "{'result':'A'}", '{"result":"A"', "[1]", "null", "5", "", None, "<html>"]
    assert [r.parsed for r in _details(spark, payloads)] == [False] * len(payloads)
    assert _details(spark, ["{}"])[0].parsed


@pytest.mark.parametrize("value", ["7", "false", '{"a":1}'])
def test_a_field_of_the_wrong_type_is_null(spark, value):
    row = _details(spark, [f'{{"result":{value},"builtOn":{value},"duration":5}}'])[0]
    assert (row.parsed, row.result, row.built_on, row.duration_ms) == (True, None, None, 5)


def test_actions_that_are_no_objects_count(spark):
    plain, mixed = _details(spark, [f'{{"actions":[{{}},{PARAMETERS}]}}', f'{{"actions":["x",{PARAMETERS}]}}'])
    assert (plain.actions, [tuple(p) for p in plain.params]) == (2, [("X", "1.5")])
    assert (mixed.actions, mixed.params[0].name) == (2, "X")


def test_listing_entries_without_an_integer_number_are_skipped(spark):
    payload = '{"allBuilds":[5,{"number":3},{"number":"4"},{"number":2.5},{"x":1},{"number":7}]}'
    docs = spark.createDataFrame([(1, "j", AT, payload)], "listing_id long, job string, fetched_at timestamp, payload string")
    assert parse_listings(docs).first().numbers == [3, 7]
