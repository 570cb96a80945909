"""A compacted store holds the same builds in fewer files."""

from __future__ import annotations

import golden
import pytest
from pyspark.sql import functions as F

from buildmeter.operators.store import latest_lines
from buildmeter.plans import compaction
from buildmeter.plans.compaction import compact_store, first_generation, store_generation
from buildmeter.schemas import RECORD_COLUMNS, RECORD_DDL
from buildmeter.sources.store_table import read_store


def test_compaction(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/store"
    rows = [(job, *row[1:]) for job in ("a", "b/c") for row in golden.record_rows()]
    lines = lambda part: spark.createDataFrame(part, RECORD_DDL)
    store = first_generation(lines(rows[:5]), root)
    again = [(r[0], r[1] + 100, r[2], None, "", *r[5:7], "ABORTED", *r[8:]) for r in rows[2:4]]
    for part in (rows[5:9], rows[9:], again):
        lines(part).repartition(3).write.mode("append").partitionBy("job").parquet(store)
    expected = sorted(map(str, latest_lines(lines(rows + again)).select(*RECORD_COLUMNS).collect()))
    before = read_store(spark, store)

    def dies(*_):
        raise RuntimeError("lost before the switch")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(compaction, "mark_complete", dies)
        compact_store(spark, root, 5)
    assert store_generation(spark, root) == store

    compacted = compact_store(spark, root, 5)
    assert store_generation(spark, root) == compacted
    now = read_store(spark, compacted, with_file=True)
    assert sorted(map(str, now.select(*RECORD_COLUMNS).collect())) == expected
    assert all(r["n"] <= 3 for r in now.groupBy("job").agg(F.count_distinct("file").alias("n")).collect())
    assert before.count() == len(rows) + len(again)  # a reader under way
    assert compact_store(spark, root, 5) is None

    late = [(*rows[0][:1], 500, 500, *rows[0][3:])]
    lines(late).write.mode("append").partitionBy("job").parquet(compacted)
    assert compact_store(spark, root, 100) is not None
    assert read_store(spark, store_generation(spark, root)).count() == len(rows) + 1
