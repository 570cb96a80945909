"""Bucket statistics on hand-checked builds: range cut, grid span, rounding,
zero fill, per-node grids and the latest summary."""

from __future__ import annotations

from fractions import Fraction

import golden
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buildmeter.functions.columns import ntz_literal, range_start, tenths
from buildmeter.operators import report, stats
from buildmeter.operators.store import store_builds
from buildmeter.plans import jobs
from buildmeter.schemas import RECORD_DDL
from support import data_dir


@pytest.fixture(scope="module")
def builds(spark):
    records = spark.createDataFrame(golden.record_rows(), RECORD_DDL)
    return store_builds(records)


def _start(as_of, hours):
    return range_start(ntz_literal(as_of), hours)


def _by_bucket(df, keys=()):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in keys) + (r["bucket"],)
        out[k] = tuple(r[m] for m in stats.MEASURES)
    return out


def test_overall_daily_matches_hand_computed(builds):
    df = stats.bucket_stats(builds, ["job"], "day", _start(golden.AS_OF, golden.RANGE_HOURS))
    got = _by_bucket(df, ["job"])
    want = {(golden.JOB, golden.day(d)): m for d, m in golden.OVERALL.items()}
    assert got == want


def test_per_node_grids_and_node_without_rows_in_range(builds):
    df = stats.bucket_stats(builds, ["job", "node"], "day", _start(golden.AS_OF, golden.RANGE_HOURS))
    got = _by_bucket(df, ["job", "node"])
    want = {(golden.JOB, n, golden.day(d)): m for (n, d), m in golden.PER_NODE.items()}
    assert got == want


@pytest.mark.parametrize(
    "as_of,hours,expected",
    [
        ("2024-03-09 12:00:00", 3, ["03-09 10:00:00", "03-09 11:00:00", "03-09 12:00:00"]),
        ("2024-03-09 12:00:00", 2, ["03-09 11:00:00", "03-09 12:00:00"]),
        ("2024-04-10 12:00:00", 120, []),
    ],
)
def test_range_start_is_strict_on_the_bucket_label(builds, as_of, hours, expected):
    width = "hour" if hours <= 24 else "day"
    df = stats.bucket_stats(builds, ["job"], width, _start(as_of, hours))
    assert sorted(r["bucket"] for r in df.collect()) == [golden.start(e) for e in expected]


def test_latest_summary_is_the_last_bucket(builds):
    df = stats.bucket_stats(builds, ["job"], "day", _start(golden.AS_OF, golden.RANGE_HOURS))
    row = report.latest_summary(df).collect()[0]
    assert (row["bucket"], row["success"], row["failure"], row["success_pct"], row["failure_pct"]) == (
        golden.day("03-09"),
        1,
        2,
        33.3,
        66.7,
    )


def test_full_history_grid_has_no_holes(builds):
    df = stats.bucket_stats(builds, ["job"], "day")
    buckets = sorted(r["bucket"] for r in df.collect())
    assert buckets[0] == golden.day("03-01") and buckets[-1] == golden.day("03-09")
    assert len(buckets) == 9


def test_unknown_results_drop_or_fail(spark):
    rows = golden.record_rows()
    odd = list(rows[0])
    odd[1], odd[2], odd[7] = 99, 99, "UNSTABLE"
    records = spark.createDataFrame([*rows, tuple(odd)], RECORD_DDL)
    b = store_builds(records)
    assert stats.unknown_results(b).count() == 1
    kept = stats.bucket_stats(b, ["job"], "day").agg(F.sum("success") + F.sum("failure") + F.sum("aborted"))
    assert kept.collect()[0][0] == len(rows)
    with pytest.raises(Exception, match="unknown build result"):
        stats.bucket_stats(b, ["job"], "day", on_unknown="error").collect()


@pytest.mark.parametrize(
    "name",
    [
        "overall_daily_stats",
        "overall_hourly_stats",
        "node_daily_stats",
        "node_hourly_stats",
        "full_history_daily_stats",
        "unknown_results",
    ],
)
def test_statistics_can_stop_at_unknown_results(spark, name):
    with pytest.raises(Exception, match="unknown build result .* for job .* build [0-9]+"):
        getattr(jobs, name)(spark, data_dir("sf0.001"), on_unknown="error").collect()


def _half_even_tenths(n: int, d: int) -> float:
    q = Fraction(n, d) * 10
    fl = q.numerator // q.denominator
    rem = q - fl
    up = rem > Fraction(1, 2) or (rem == Fraction(1, 2) and fl % 2 == 1)
    return (fl + int(up)) / 10


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_tenths_rounds_exactly_half_to_even(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(tenths(F.col("n"), F.col("d"))).collect()]
    assert got == [_half_even_tenths(n, d) for n, d in pairs]


def test_key_selection_and_time_order(spark, builds):
    with_null = builds.withColumn("node", F.when(F.col("number") == 12, F.lit(None)).otherwise(F.col("node")))
    stats_df = stats.bucket_stats(with_null, ["job", "node"], "day")
    assert {r["node"] for r in report.for_keys(stats_df, golden.JOB, None, any_node=False).collect()} == {None}
    assert report.for_keys(stats_df, "other").count() == 0
    ordered = [r["bucket"] for r in report.chronological(report.for_keys(stats_df, node="b", any_node=False)).collect()]
    assert ordered == sorted(ordered) and len(ordered) == 2
