"""Schemas of the documents, records and tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Payloads are parsed as the value of ``d`` in ``{"d": payload, "end": 1}``.  A
# variant keeps the JSON type of a value, so that wrong types can be told apart.

# A build-server job listing: the full form lists every build under
# ``allBuilds``; the recent form lists the newest builds under ``builds``.
LISTING_PAYLOAD_DDL = "d struct<allBuilds:array<variant>, builds:array<variant>>, end int"

# The fields of a build-detail document the collector reads.
DETAIL_PAYLOAD_DDL = (
    "d struct<result:variant, duration:bigint, timestamp:bigint, builtOn:variant, building:boolean, "
    "actions:array<struct<parameters:array<struct<name:string,value:string>>>>>, end int"
)
# The actions of a document as JSON texts, for lists that hold more than objects.
ACTION_TEXTS_DDL = "d struct<actions:array<string>>, end int"
ACTION_DDL = "parameters array<struct<name:string,value:string>>"

# One line of the JSON-lines store, as the older collector writes it.
JSONL_RECORD_DDL = (
    "number bigint, project string, branch string, change_id string, change_url string, "
    "result string, start_time timestamp_ntz, end_time timestamp_ntz, duration_sec bigint, "
    "slave string, queue string"
)

# The stored record form: one row per store line, times as text.
RECORD_COLUMNS = (
    "job",
    "line_no",
    "number",
    "project",
    "branch",
    "change_id",
    "change_url",
    "result",
    "start_time",
    "end_time",
    "duration_sec",
    "slave",
    "queue",
)

RECORD_DDL = (
    "job string, line_no bigint, number bigint, project string, branch string, change_id string, "
    "change_url string, result string, start_time string, end_time string, duration_sec bigint, "
    "slave string, queue string"
)

# The typed build table.
BUILD_COLUMNS = (
    "job",
    "number",
    "project",
    "branch",
    "change_id",
    "change_url",
    "result",
    "start_time",
    "end_time",
    "duration_sec",
    "node",
    "queue",
)

BUILD_DDL = (
    "job string, number bigint, project string, branch string, change_id string, "
    "change_url string, result string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "duration_sec bigint, node string, queue string"
)


def ddl_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
