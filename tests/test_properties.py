"""Properties of the statistics on the sample tables and on generated
builds: per-node counts add up to the overall counts, grids have no holes,
and results do not depend on how the data is partitioned."""

from __future__ import annotations

import datetime as dt

import support
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buildmeter.functions.columns import ntz_literal, range_start
from buildmeter.operators.stats import bucket_stats
from buildmeter.plans import jobs

BUILD_DDL = "job string, number bigint, node string, result string, start_time timestamp_ntz, duration_sec bigint"


def test_node_counts_add_up_to_overall(spark):
    path = support.data_dir("sf0.01")
    overall = jobs.overall_daily_stats(spark, path).select("job", "bucket", "success", "failure", "aborted")
    nodes = (
        jobs.node_daily_stats(spark, path)
        .groupBy("job", "bucket")
        .agg(F.sum("success").alias("s"), F.sum("failure").alias("f"), F.sum("aborted").alias("a"))
    )
    joined = overall.join(nodes, ["job", "bucket"])
    bad = joined.where((F.col("success") != F.col("s")) | (F.col("failure") != F.col("f")) | (F.col("aborted") != F.col("a")))
    assert joined.count() > 0 and bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    path = support.data_dir("sf0.01")
    before = sorted(jobs.node_hourly_stats(spark, path).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(jobs.node_hourly_stats(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


results = st.sampled_from(["SUCCESS", "FAILURE", "ABORTED", "UNSTABLE"])
builds = st.lists(
    st.tuples(
        st.sampled_from(["j1", "j2"]),
        st.sampled_from(["a", "b", None, ""]),
        results,
        st.integers(0, 20 * 24 * 60),
        st.integers(0, 5000),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(builds)
def test_grids_have_no_holes_and_counts_match(spark, rows):
    base = dt.datetime(2024, 3, 1)
    data = [
        (job, i, node, result, base + dt.timedelta(minutes=minute), secs)
        for i, (job, node, result, minute, secs) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, BUILD_DDL)
    as_of = "2024-03-15 00:00:00"
    out = bucket_stats(df, ["job", "node"], "day", range_start(ntz_literal(as_of), 120)).collect()
    kept_from = dt.datetime(2024, 3, 11)
    groups: dict = {}
    for r in out:
        groups.setdefault((r["job"], r["node"]), []).append(r)
    for (job, node), got in groups.items():
        known = [d for d in data if d[0] == job and d[2] == node and d[3] != "UNSTABLE"]
        days = sorted({d[4].replace(hour=0, minute=0) for d in known})
        first = max(days[0], kept_from)
        expected = [first + dt.timedelta(days=k) for k in range((days[-1] - first).days + 1)]
        assert sorted(r["bucket"] for r in got) == expected
        for r in got:
            same = [d for d in known if d[4].replace(hour=0, minute=0) == r["bucket"]]
            assert r["success"] == sum(d[3] == "SUCCESS" for d in same)
            assert r["aborted"] == sum(d[3] == "ABORTED" for d in same)
    expected_groups = {
        (d[0], d[2])
        for d in data
        if d[3] != "UNSTABLE"
        and max(x[4] for x in data if x[0] == d[0] and x[2] == d[2] and x[3] != "UNSTABLE") >= kept_from
    }
    assert set(groups) == expected_groups
