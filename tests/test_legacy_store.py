"""Following files that grow at their end, on record lines made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from buildmeter.sources.growing_lines import GrowingLinesReader
from buildmeter.streaming.legacy import follow_legacy_store, followed_builds


def _line(number, result="SUCCESS", project="démo/😀"):
    record = {"number": number, "project": project, "branch": None, "change_id": "7", "change_url": "", "result": result}
    times = {"start_time": "2024-03-07 08:00:00", "end_time": "2024-03-07 08:01:00", "duration_sec": 60, "slave": "a", "queue": "gate"}
    return json.dumps(record | times, ensure_ascii=False).encode() + b"\n"


def _grow(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "ab") as file:
        file.write(data)


def test_only_appended_lines_are_read(spark, scratch_dir):
    growing, store = f"{scratch_dir}/growing", f"{scratch_dir}/store"

    def follow():
        follow_legacy_store(spark, growing, store, f"{scratch_dir}/checkpoint").awaitTermination()
        return {(r.job, r.number): (r.result, r.project, r.start_time.hour) for r in followed_builds(spark, store).collect()}

    late = _line(1, "FAILURE")
    cut = late.index("😀".encode()) + 2
    _grow(growing, "a%2Fb.json", _line(1) + _line(2) + late[:cut])
    first = {("a/b", 1): ("SUCCESS", "démo/😀", 8), ("a/b", 2): ("SUCCESS", "démo/😀", 8)}
    assert follow() == first
    _grow(growing, "c.json", _line(1)[:-1])
    assert follow() == first  # neither line is complete
    _grow(growing, "a%2Fb.json", late[cut:])
    _grow(growing, "c.json", b"\n")
    assert follow() == first | {("a/b", 1): ("FAILURE", "démo/😀", 8), ("c", 1): ("SUCCESS", "démo/😀", 8)}
    assert spark.read.parquet(store).count() == 4  # each line was read once
    _grow(growing, "c.json", _line(2)[:-1] + b" trailing\n")
    with pytest.raises(Exception, match="(?i)malformed|not a build record"):
        follow()


@pytest.mark.parametrize("span_bytes", [1, 7, 1000])
def test_spans_share_out_the_lines(scratch_dir, span_bytes):
    lines = [b"", "é".encode(), b"a" * 20, b"", b"b"]
    _grow(scratch_dir, "x.log", b"".join(line + b"\n" for line in lines) + b"open")
    _grow(scratch_dir, "ignored.txt", b"z\n")
    reader = GrowingLinesReader(scratch_dir, ".log", span_bytes)
    end = reader.latestOffset()
    read = lambda start: [line for span in reader.partitions(start, end) for batch in reader.read(span) for line in batch["line"].to_pylist()]
    assert read(reader.initialOffset()) == [line.decode() for line in lines] and read(end) == []
    assert read({"x.log": 1}) == [line.decode() for line in lines[1:]]
