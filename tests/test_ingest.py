"""Admission, normalization, listings and store rules of a collection run on
small documents built here.  All documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from buildmeter.operators import ingest
from buildmeter.operators.store import latest_lines, store_builds
from buildmeter.schemas import RECORD_DDL

BASE = {
    "result": "SUCCESS",
    "duration": 60200,
    "timestamp": 1709802000900,
    "builtOn": "a",
    "actions": [
        {},
        {
            "parameters": [
                {"name": "ZUUL_PROJECT", "value": "demo/api"},
                {"name": "ZUUL_BRANCH", "value": "main"},
                {"name": "ZUUL_CHANGE", "value": "4711"},
                {"name": "ZUUL_PIPELINE", "value": "gate"},
            ]
        },
    ],
}

FETCHED = dt.datetime(2024, 3, 8, 0, 0, 0)
DOC_DDL = "detail_id bigint, job string, number bigint, fetched_at timestamp, payload string"
JOBS_DDL = "job string, server_url string, review_url string, tz string, range_hours int"


def _params(doc, params):
    doc = json.loads(json.dumps(doc))
    doc["actions"][1]["parameters"] = params
    return doc


def _variant(name):
    d = json.loads(json.dumps(BASE))
    p = d["actions"][1]["parameters"]
    if name == "base":
        return json.dumps(d)
    if name == "unfinished_null":
        d["result"] = None
    elif name == "unfinished_zero":
        d["duration"] = 0
    elif name == "short":
        d["duration"] = 999
    elif name == "no_pipeline":
        d = _params(d, [x for x in p if x["name"] != "ZUUL_PIPELINE"])
    elif name == "empty_pipeline":
        d = _params(d, [x if x["name"] != "ZUUL_PIPELINE" else {**x, "value": ""} for x in p])
    elif name == "third_action":
        d["actions"] = [{}, {}, {"parameters": p}]
    elif name == "one_action":
        d["actions"] = [{"parameters": p}]
    elif name == "branch_twice":
        d = _params(d, [*p, {"name": "ZUUL_BRANCH", "value": "stable/2024.2"}])
    elif name == "no_change":
        d = _params(d, [x for x in p if x["name"] != "ZUUL_CHANGE"])
    elif name == "no_project":
        d = _params(d, [x for x in p if x["name"] != "ZUUL_PROJECT"])
    elif name == "unstable":
        d["result"] = "UNSTABLE"
    elif name == "no_node":
        del d["builtOn"]
    elif name == "boolean_value":
        d = _params(d, [*p, {"name": "DEBUG", "value": True}, {"name": "TIMEOUT", "value": 7200000}])
    elif name == "malformed":
        return json.dumps(d)[:40]
    elif name == "html":
        return "<html><body>Service Unavailable</body></html>"
    return json.dumps(d)


CASES = [
    "base",
    "unfinished_null",
    "unfinished_zero",
    "short",
    "no_pipeline",
    "empty_pipeline",
    "third_action",
    "one_action",
    "branch_twice",
    "no_change",
    "no_project",
    "unstable",
    "no_node",
    "boolean_value",
    "malformed",
    "html",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "demo", i, FETCHED, _variant(name)) for i, name in enumerate(CASES, start=1)]
    rows.append((len(CASES) + 1, "demo", len(CASES) + 1, FETCHED, None))
    return spark.createDataFrame(rows, DOC_DDL)


@pytest.fixture(scope="module")
def jobs(spark):
    return spark.createDataFrame(
        [
            ("demo", "https://ci.example.test", "https://review.example.test/", "UTC", 336),
            ("demo-ny", "https://ci.example.test", "https://review.example.test/", "America/New_York", 24),
        ],
        JOBS_DDL,
    )


def _by_number(df):
    return {r["number"]: r for r in df.collect()}


def test_rejection_reasons(docs):
    got = {r["number"]: r["reason"] for r in ingest.rejected_documents(ingest.screened_details(docs)).collect()}
    n = {name: i for i, name in enumerate(CASES, start=1)}
    assert got == {
        n["unfinished_null"]: "unfinished",
        n["unfinished_zero"]: "unfinished",
        n["no_pipeline"]: "no_queue",
        n["empty_pipeline"]: "no_queue",
        n["third_action"]: "no_queue",
        n["one_action"]: "no_queue",
        n["malformed"]: "corrupt",
        n["html"]: "corrupt",
        len(CASES) + 1: "corrupt",
    }


def test_normalized_records(docs, jobs):
    got = _by_number(ingest.normalized_builds(docs, jobs))
    n = {name: i for i, name in enumerate(CASES, start=1)}
    base = got[n["base"]]
    assert base["start_time"] == dt.datetime(2024, 3, 7, 9, 0, 0)
    assert base["end_time"] == dt.datetime(2024, 3, 7, 9, 1, 1)
    assert base["duration_sec"] == 60
    assert base["change_url"] == "https://review.example.test/4711"
    assert base["queue"] == "gate" and base["node"] == "a" and base["project"] == "demo/api"
    assert got[n["short"]]["duration_sec"] == 0
    assert got[n["branch_twice"]]["branch"] == "stable/2024.2"
    assert got[n["no_change"]]["change_id"] is None and got[n["no_change"]]["change_url"] is None
    assert got[n["no_project"]]["project"] is None
    assert got[n["unstable"]]["result"] == "UNSTABLE"
    assert got[n["no_node"]]["node"] is None


def test_wall_clock_follows_the_job_zone(spark, jobs):
    doc = spark.createDataFrame([(1, "demo-ny", 1, FETCHED, _variant("base"))], DOC_DDL)
    row = ingest.normalized_builds(doc, jobs).collect()[0]
    assert row["start_time"] == dt.datetime(2024, 3, 7, 4, 0, 0)


def test_results_do_not_depend_on_session_zone(spark, docs, jobs):
    before = sorted(ingest.normalized_builds(docs, jobs).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted(ingest.normalized_builds(docs, jobs).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_non_text_parameter_values_keep_their_json_text(docs):
    n = CASES.index("boolean_value") + 1
    d = ingest.screened_details(docs).where(F.col("number") == n)
    params = {p["name"]: p["value"] for p in d.collect()[0]["params"]}
    assert params["DEBUG"] == "true" and params["TIMEOUT"] == "7200000"


def _listing(spark, rows):
    return spark.createDataFrame(
        [(i, job, FETCHED, json.dumps(payload)) for i, (job, payload) in enumerate(rows)],
        "listing_id bigint, job string, fetched_at timestamp, payload string",
    )


def _records(spark, rows):
    return spark.createDataFrame(
        [
            (job, line, number, None, None, None, None, result, "2024-03-01 00:00:00",
             "2024-03-01 00:01:00", 60, "a", "gate")
            for job, line, number, result in rows
        ],
        RECORD_DDL,
    )


def _keys(df):
    return sorted((r["job"], r["number"]) for r in df.collect())


def test_missing_store_adds_every_listed_build(spark):
    listed = ingest.listed_builds(_listing(spark, [("x", {"allBuilds": [{"number": 3}, {"number": 2}, {"number": 1}]})]))
    assert _keys(ingest.new_builds(listed, _records(spark, []))) == [("x", 1), ("x", 2), ("x", 3)]


def test_store_wins_and_repeats_count_once(spark):
    listed = ingest.listed_builds(
        _listing(spark, [("x", {"builds": [{"number": 3}, {"number": 2}, {"number": 3}]}), ("y", {"builds": [{"number": 1}]})])
    )
    stored = _records(spark, [("x", 1, 1, "SUCCESS"), ("x", 2, 2, "SUCCESS")])
    assert _keys(ingest.new_builds(listed, stored)) == [("x", 3), ("y", 1)]


def test_later_store_line_wins(spark):
    stored = _records(spark, [("x", 1, 1, "FAILURE"), ("x", 2, 1, "SUCCESS")])
    row = latest_lines(stored).collect()[0]
    assert (row["result"], row["lines"]) == ("SUCCESS", 2)
    assert store_builds(stored).collect()[0]["result"] == "SUCCESS"


def test_collection_is_idempotent(spark, docs, jobs):
    listing = _listing(spark, [("demo", {"allBuilds": [{"number": i} for i in range(1, len(CASES) + 2)]})])
    empty = _records(spark, [])
    first = ingest.collect_new_builds(listing, docs, empty, jobs)
    admitted = first.count()
    assert admitted == 8
    stored = first.select(
        "job", F.lit(1).cast("long").alias("line_no"), "number", "project", "branch", "change_id",
        "change_url", "result", F.lit("2024-03-07 09:00:00").alias("start_time"),
        F.lit("2024-03-07 09:01:00").alias("end_time"), "duration_sec", F.col("node").alias("slave"), "queue",
    )
    assert ingest.collect_new_builds(listing, docs, stored, jobs).count() == 0


def test_wrongly_typed_field_still_parses(spark):
    # A well-formed document whose duration is text and whose building flag
    # is a number, made up for the test.
    doc = json.loads(json.dumps(BASE))
    doc["duration"] = "60200"
    doc["building"] = 3
    rows = [(1, "demo", 1, FETCHED, json.dumps(doc)), (2, "demo", 2, FETCHED, "[1, 2]"), (3, "demo", 3, FETCHED, "")]
    d = {r["detail_id"]: r for r in ingest.screened_details(spark.createDataFrame(rows, DOC_DDL)).collect()}
    assert d[1]["parsed"] and d[1]["result"] == "SUCCESS"
    assert d[1]["duration_ms"] is None and d[1]["reason"] == "unfinished"
    assert d[1]["actions"] == 2
    assert not d[2]["parsed"] and not d[3]["parsed"]
