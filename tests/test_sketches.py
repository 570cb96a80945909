"""Merged sketches against exact values."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
import support

from buildmeter.operators.sketches import daily_duration_sketches, rolling_duration_quantiles, shared_nodes
from buildmeter.plans import jobs


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rolling_quantiles_are_within_one_percent_of_rank(spark, name):
    path = support.data_dir(name)
    durations = defaultdict(lambda: defaultdict(list))
    for r in jobs.store_builds(spark, path).where("result = 'SUCCESS' and start_time is not null").collect():
        durations[r.job][r.start_time.date()].append(r.duration_sec)
    got = {(r.job, r.day): r for r in jobs.rolling_duration_quantiles(spark, path).collect()}
    seen = 0
    for job, days in durations.items():
        day = min(days)
        while day <= max(days):
            covered = [x for back in range(28) for x in days.get(day - dt.timedelta(back), [])]
            row, n = got[job, day], len(covered)
            assert row.successes == n
            for q, value in ((0.5, row.p50_sec), (0.9, row.p90_sec)):
                assert (value is None) if not n else value in covered
                if n:
                    assert sum(x < value for x in covered) <= (q + 0.01) * n and sum(x <= value for x in covered) >= (q - 0.01) * n
            day, seen = day + dt.timedelta(1), seen + 1
    assert seen == len(got) > 100


def test_rolling_quantiles_of_many_builds(spark):
    """More values than a sketch holds; a pause longer than the window leaves nulls."""
    builds = spark.range(60_000).selectExpr(
        "'j' job", "'SUCCESS' result", "timestamp_ntz '2024-01-01' + make_dt_interval(cast(id % 30 as int) + if(id % 30 = 29, 40, 0)) start_time", "id * 7919 % 60000 duration_sec"
    )
    got = {r.day: r for r in rolling_duration_quantiles(daily_duration_sketches(builds)).collect()}
    assert len(got) == 70 and got[dt.date(2024, 1, 28)].successes == 56_000
    assert abs(got[dt.date(2024, 1, 28)].p50_sec - 30_000) <= 600 and abs(got[dt.date(2024, 1, 28)].p90_sec - 54_000) <= 600
    assert got[dt.date(2024, 3, 1)].successes == 0 and got[dt.date(2024, 3, 1)].p50_sec is None


def test_shared_nodes(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), ("b", None), ("b", ""), ("c", ""), ("d", "Y")]
    got = shared_nodes(spark.createDataFrame(rows, "job string, node string")).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 2, 1, 1), ("a", "d", 2, 1, 0), ("b", "d", 1, 1, 0)]
    many = spark.range(100_000).selectExpr("id % 2 = 0 or id > 60000 a", "id < 80000 b", "concat('n', id) node").selectExpr("explode(array(if(a, 'a', null), if(b, 'b', null))) job", "node")
    row = shared_nodes(many.where("job is not null")).first()
    assert abs(row.nodes_a - 70_000) <= 3500 and abs(row.nodes_b - 80_000) <= 4000 and abs(row.shared - 50_000) <= 5000
