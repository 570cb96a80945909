"""Twelve hand-checked builds of one job that exercise the bucket rules: an
old build anchoring the grid, a node with nothing in range, a build in the
bucket that the range start cuts, bucket edges, interpolation, an abort-only
bucket and rates in thirds."""

from __future__ import annotations

import datetime as dt
import json

JOB = "golden"

# number, start (UTC wall clock, 2024), result, duration in seconds, node
BUILDS = [
    (1, "03-01 09:00:00", "SUCCESS", 600, "a"),
    (2, "03-02 09:00:00", "FAILURE", 50, "c"),
    (3, "03-05 18:00:00", "SUCCESS", 300, "a"),
    (4, "03-07 00:00:00", "SUCCESS", 60, "a"),
    (5, "03-07 08:00:00", "SUCCESS", 120, "a"),
    (6, "03-07 09:00:00", "SUCCESS", 600, "b"),
    (7, "03-07 10:00:00", "FAILURE", 30, "b"),
    (8, "03-07 23:59:59", "ABORTED", 900, "a"),
    (9, "03-08 10:00:00", "ABORTED", 45, "b"),
    (10, "03-09 10:00:00", "SUCCESS", 15, "a"),
    (11, "03-09 11:00:00", "FAILURE", 20, "a"),
    (12, "03-09 12:00:00", "FAILURE", 21, "a"),
]

AS_OF = "2024-03-10 12:00:00"
RANGE_HOURS = 120

ZERO = (0, 0, 0, 0, 0.0, 0.0, 0, 0, 0.0, 0.0, 0.0, 0.0)

# bucket day -> measures in MEASURES order
OVERALL = {
    "03-06": ZERO,
    "03-07": (3, 1, 1, 4, 75.0, 25.0, 30, 900, 342.0, 4.3, 8.4, 2.0),
    "03-08": (0, 0, 1, 0, 0.0, 0.0, 45, 45, 45.0, 0.0, 0.0, 0.0),
    "03-09": (1, 2, 0, 3, 33.3, 66.7, 15, 21, 18.7, 0.2, 0.2, 0.2),
}

PER_NODE = {
    ("a", "03-06"): ZERO,
    ("a", "03-07"): (2, 0, 1, 2, 100.0, 0.0, 60, 900, 360.0, 1.5, 1.9, 1.5),
    ("a", "03-08"): ZERO,
    ("a", "03-09"): (1, 2, 0, 3, 33.3, 66.7, 15, 21, 18.7, 0.2, 0.2, 0.2),
    ("b", "03-07"): (1, 1, 0, 2, 50.0, 50.0, 30, 600, 315.0, 10.0, 10.0, 10.0),
    ("b", "03-08"): (0, 0, 1, 0, 0.0, 0.0, 45, 45, 45.0, 0.0, 0.0, 0.0),
}


def day(label: str) -> dt.datetime:
    return dt.datetime.strptime(f"2024-{label}", "%Y-%m-%d")


def start(label: str) -> dt.datetime:
    return dt.datetime.strptime(f"2024-{label}", "%Y-%m-%d %H:%M:%S")


def end(label: str, seconds: int) -> dt.datetime:
    return start(label) + dt.timedelta(seconds=seconds)


def record_rows():
    """The builds as store lines (record form, times as text)."""
    rows = []
    for number, when, result, secs, node in BUILDS:
        rows.append(
            (
                JOB,
                number,
                number,
                "demo/api",
                "main",
                str(4700 + number),
                f"https://review.example.test/{4700 + number}",
                result,
                start(when).strftime("%Y-%m-%d %H:%M:%S"),
                end(when, secs).strftime("%Y-%m-%d %H:%M:%S"),
                secs,
                node,
                "gate",
            )
        )
    return rows


def epoch_ms(when: str) -> int:
    return int(start(when).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def detail_payload(number: int, finished: bool = True) -> str:
    """A build-detail document for a golden build, made up for the tests."""
    _, when, result, secs, node = BUILDS[number - 1]
    params = [
        {"name": "ZUUL_PROJECT", "value": "demo/api"},
        {"name": "ZUUL_BRANCH", "value": "main"},
        {"name": "ZUUL_CHANGE", "value": str(4700 + number)},
        {"name": "ZUUL_PIPELINE", "value": "gate"},
    ]
    doc = {
        "result": result if finished else None,
        "duration": secs * 1000 if finished else 0,
        "building": not finished,
        "timestamp": epoch_ms(when),
        "builtOn": node,
        "actions": [{}, {"parameters": params}],
    }
    return json.dumps(doc)
