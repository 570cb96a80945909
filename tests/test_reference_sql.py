"""Every job with reference SQL returns exactly the rows DuckDB computes from
the same tables, on regular and on dirty sample tables."""

from __future__ import annotations

import pytest
import support

from buildmeter.plans import jobs, jobs_sql

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), getattr(jobs_sql, name))
    for name in dir(jobs_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = support.data_dir(request.param)
    return path, support.duck(path)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, tables, name, sql):
    path, con = tables
    df = getattr(jobs, name)(spark, path)
    assert support.diff(df, con, sql) is None


def test_jsonl_roundtrip_recovers_store_builds(spark, tables):
    path, con = tables
    assert support.diff(jobs.jsonl_roundtrip(spark, path), con, jobs_sql.STORE_BUILDS_SQL) is None
