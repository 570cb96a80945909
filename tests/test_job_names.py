"""JSON-lines files of jobs whose names are no plain file names."""

from __future__ import annotations

from buildmeter.sources.jsonl import read_jsonl_store, write_jsonl_store


def test_any_job_name_survives_the_round_trip(spark, scratch_dir):
    jobs = ["_nightly", "folder/unit", "a:b", ".x", "50% off + more", "plain-job_1"]
    lines = spark.createDataFrame([(j, 1, '{"number":1}') for j in jobs], "job string, number bigint, line string")
    files = write_jsonl_store(lines, f"{scratch_dir}/lines")
    assert any(f.endswith("/plain-job_1.json") for f in files)
    assert sorted(r["job"] for r in read_jsonl_store(spark, f"{scratch_dir}/lines").collect()) == sorted(jobs)
