"""Plan shape: every job stays in JVM expressions (no Python UDFs), and scans
read only the columns a job uses."""

from __future__ import annotations

import inspect

import pytest
import support

from buildmeter.operators import ingest
from buildmeter.plans import jobs
from buildmeter.sources import tables
from buildmeter.sources.landed_details import land_details

READ_ONLY_JOBS = [
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__
    and not n.startswith("_")
    and n
    not in {"append_builds", "ingest_increment", "collect_and_report", "build_report", "export_jsonl_store", "jsonl_roundtrip"}
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, support.data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_statistics_read_only_the_columns_they_use(spark):
    plan = _plan(jobs.overall_daily_stats(spark, support.data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for unused in ("project", "branch", "change_url", "change_id", "queue", "end_time"):
        assert all(unused not in s for s in schemas), unused


def test_detail_parsing_reads_only_the_document_columns(spark):
    plan = _plan(jobs.normalized_builds(spark, support.data_dir("sf0.001")))
    assert "payload" in plan and "PythonUDF" not in plan


def test_only_documents_of_new_builds_are_parsed(spark):
    plan = _plan(jobs.pending_details(spark, support.data_dir("sf0.001")))
    assert plan.index("from_json") < plan.index("LeftSemi")  # printed from the top of the plan


def test_bucketed_documents_are_joined_where_they_lie(spark):
    path = support.data_dir("sf0.001")
    docs = tables.detail_docs(spark, path)
    for part in docs.randomSplit([0.5, 0.5], 1):
        land_details(part, "landed_details", 8)
    run = lambda landed: ingest.collect_new_builds(
        tables.listing_docs(spark, path), landed, tables.build_records(spark, path), tables.ci_jobs(spark, path)
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(run(spark.table("landed_details")))
        assert sorted(run(spark.table("landed_details")).collect()) == sorted(run(docs).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    _assert_joined_in_place(*plan[: plan.index("landed_details")].rsplit("\n", 1), "FileScan")


def test_looking_builds_up_moves_no_payloads(spark):
    listings = spark.createDataFrame([], "listing_id long, job string, fetched_at timestamp, payload string")
    details = spark.createDataFrame([], "detail_id long, job string, number long, fetched_at timestamp, payload string")
    stored = spark.createDataFrame([], "job string, number long")
    jobs = spark.createDataFrame([], "job string, server_url string, review_url string, tz string, range_hours int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(ingest.recover_skipped_builds(listings, details, stored, jobs))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Scan ExistingRDD[detail_id") == 1
    _assert_joined_in_place(*plan[: plan.index("ExistingRDD[detail_id")].rsplit("\n", 1), "Scan")


def _assert_joined_in_place(above, scan, node):
    """No exchange between a scan and the semi-join above it."""
    depth = scan.index(node)
    for line in reversed(above.splitlines()):  # the way up from the scan to the join
        at = len(line) - len(line.lstrip(" :+-"))
        if at < depth:
            depth = at
            assert "Exchange" not in line
            if "LeftSemi" in line:
                break
    else:
        raise AssertionError("no join above the documents")
