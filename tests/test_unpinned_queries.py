"""Queries whose output SQL cannot pin down exactly: approximate quantiles
against a brute-force rank bound, the JSON-lines export against its line
format, and the report publication against version replacement."""

from __future__ import annotations

import json
import os
import re

import pytest
import support
from pyspark.sql import functions as F

from buildmeter.plans import jobs
from buildmeter.sources import jsonl


def test_approximate_quantiles_are_within_one_percent_of_rank(spark):
    path = support.data_dir("sf0.01")
    approx = {r["job"]: r for r in jobs.approx_success_duration_quantiles(spark, path).collect()}
    builds = jobs.store_builds(spark, path).where(F.col("result") == "SUCCESS")
    values: dict[str, list[int]] = {}
    for r in builds.select("job", "duration_sec").collect():
        values.setdefault(r["job"], []).append(r["duration_sec"])
    assert set(approx) == set(values)
    for job, xs in values.items():
        n = len(xs)
        row = approx[job]
        assert row["successes"] == n
        for q, got in ((0.5, row["p50_sec"]), (0.9, row["p90_sec"])):
            assert got in xs
            below = sum(x < got for x in xs)
            at_or_below = sum(x <= got for x in xs)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_jsonl_lines_have_the_record_keys_and_explicit_nulls(spark):
    path = support.data_dir("odd")
    lines = jobs.export_jsonl_store(spark, path).collect()
    store = {(r["job"], r["number"]) for r in jobs.store_builds(spark, path).collect()}
    assert {(r["job"], r["number"]) for r in lines} == store
    keys = {"number", "project", "branch", "change_id", "change_url", "result", "start_time", "end_time",
            "duration_sec", "slave", "queue"}
    for r in lines:
        outside_strings = re.sub(r'"(?:[^"\\]|\\.)*"', '""', r["line"])
        assert not re.search(r"\s", outside_strings)
        doc = json.loads(r["line"])
        assert set(doc) == keys
        assert isinstance(doc["number"], int) and isinstance(doc["duration_sec"], int)


def test_jsonl_reader_fails_on_a_line_that_is_not_json(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "store")
    os.makedirs(folder)
    with open(os.path.join(folder, "demo.json"), "w") as f:
        f.write('{"number": 1, "result": "SUCCESS", "duration_sec": 5}\n{"number": 2, "resu\n')
    with pytest.raises(Exception):
        jsonl.read_jsonl_store(spark, folder).collect()


def test_jsonl_reader_lets_the_last_line_of_a_number_win(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "store")
    os.makedirs(folder)
    with open(os.path.join(folder, "demo.json"), "w") as f:
        f.write('{"number": 1, "result": "FAILURE", "start_time": "2024-03-01 10:00:00"}\n')
        f.write('{"number": 1, "result": "SUCCESS", "start_time": "2024-03-01 10:00:00"}\n')
    rows = jsonl.read_jsonl_store(spark, folder).collect()
    assert [(r["job"], r["number"], r["result"]) for r in rows] == [("demo", 1, "SUCCESS")]
    assert str(rows[0]["start_time"]) == "2024-03-01 10:00:00"


def test_build_report_has_a_row_per_registered_job(spark):
    path = support.data_dir("sf0.001")
    report = jobs.build_report(spark, path)
    assert report.count() == jobs.report_settings(spark, path).count()
    titled = report.where(F.col("title").endswith(" days") | F.col("title").endswith(" hours")).count()
    assert titled == report.count()
