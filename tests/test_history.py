"""Spells of failures, server load, recovery and a failing one-job run on builds made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from buildmeter.operators import ingest
from buildmeter.operators.store import store_builds
from buildmeter.schemas import BUILD_DDL, RECORD_DDL
from buildmeter.sources.documents import schema_drift

T0 = dt.datetime(2024, 3, 1)


def builds(spark, outcomes):
    rows = [
        ("j", n, None, None, None, None, result, T0 + dt.timedelta(hours=n), T0 + dt.timedelta(hours=n, minutes=1), 60, node, "gate")
        for n, result, node in outcomes
    ]
    return spark.createDataFrame(rows, BUILD_DDL)


def documents(spark, actions_by_number):
    rows = [
        (n, "j", n, T0, json.dumps({"result": "SUCCESS", "duration": 1000, "timestamp": 0, "builtOn": "a", "actions": actions}))
        for n, actions in actions_by_number.items()
    ]
    details = spark.createDataFrame(rows, "detail_id long, job string, number long, fetched_at timestamp, payload string")
    listed = json.dumps({"allBuilds": [{"number": n} for n in actions_by_number]})
    listings = spark.createDataFrame([(1, "j", T0, listed)], "listing_id long, job string, fetched_at timestamp, payload string")
    jobs = spark.createDataFrame(
        [("j", "s", "r/", "UTC", 48)], "job string, server_url string, review_url string, tz string, range_hours int"
    )
    return listings, details, jobs


def queue(value):
    return {"parameters": [{"name": "ZUUL_PIPELINE", "value": value}]}


def test_recovery_reads_parameters_of_every_action(spark):
    listings, details, jobs = documents(
        spark,
        {1: [{}, queue("gate")], 2: [{}, {}, queue("check")], 3: [queue("post")], 4: [{}, {}], 5: ["text", {}, queue("post")], 6: [queue("gate"), {}, queue("")]},
    )
    stored = spark.createDataFrame([], RECORD_DDL)
    got = ingest.recover_skipped_builds(listings, details, stored, jobs).collect()
    assert {(r.number, r.queue) for r in got} == {(2, "check"), (3, "post"), (5, "post")}


def test_schema_drift(spark):
    payloads = [  # made up, with fields of odd types
        '{"result":null,"duration":1.5,"timestamp":true,"builtOn":{"a":1},"actions":[1]}', '{"result":"X","duration":"7"}', '{"result":"X"', None, "[1]",
    ]
    rows = [(i, "j", T0 + dt.timedelta(days=i), p) for i, p in enumerate(payloads)]
    rows += [rows[0], (9, "other", T0, "{}")]
    docs = spark.createDataFrame(rows, "detail_id long, job string, fetched_at timestamp, payload string")
    jobs = spark.createDataFrame([("j", "s")], "job string, server_url string")
    got = {(r.field, r.json_type, r.documents, r.expected) for r in schema_drift(docs, jobs).collect()}
    assert got == {
        ("result", "null", 1, True), ("result", "string", 1, True), ("duration", "number", 1, True), ("duration", "string", 1, False),
        ("timestamp", "boolean", 1, False), ("timestamp", "absent", 1, False), ("builtOn", "object", 1, False), ("builtOn", "absent", 1, True),
        ("actions", "array", 1, True), ("actions", "absent", 1, False),
    }
