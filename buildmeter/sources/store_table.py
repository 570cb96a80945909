"""The Parquet build store: record lines partitioned by job.

The store is append-only.  Appends are idempotent because the lines to add
are always computed as an anti-join against the store as it stands, so a
replayed batch or a rerun adds nothing.  Only one writer may append to a store
at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildmeter.operators.ingest import to_record_form
from buildmeter.operators.store import latest_lines
from buildmeter.schemas import RECORD_COLUMNS, RECORD_DDL, ddl_schema
from buildmeter.session import path_exists


def import_records(records: DataFrame, store_path: str) -> None:
    """Creates a store from existing record lines (for example the older
    collector's JSON-lines store).

    The store keeps one line per build, the one that counts (the largest
    line number), with its line number; the lines it supersedes stay in the
    source records.  Appends never repeat a build, so readers of the store
    need no deduplication.
    """
    winners = latest_lines(records.select(*RECORD_COLUMNS)).drop("lines")
    winners.select(*RECORD_COLUMNS).write.mode("errorifexists").partitionBy("job").parquet(store_path)


def read_store(spark: SparkSession, store_path: str, with_file: bool = False) -> DataFrame:
    """The store's record lines; a missing store is an empty table.

    ``with_file`` adds a line's ``file`` and when that was written, ``file_time``; a
    filter on these skips files."""
    if not path_exists(spark, store_path):
        return spark.createDataFrame([], ddl_schema(RECORD_DDL + (", file string, file_time timestamp" if with_file else "")))
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("file_time")] if with_file else []
    return spark.read.schema(ddl_schema(RECORD_DDL)).parquet(store_path).select(*RECORD_COLUMNS, *file)


def with_line_numbers(new_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Lines in record form, one per build, numbered after each job's existing ones.

    A job's new lines get ``last + 1 + (number - first new number)``: unique,
    larger than every existing line and ordered by build number, computed
    from two per-job aggregates instead of a window over the whole job.
    """
    last = records.groupBy("job").agg(F.max("line_no").alias("_last"))
    first = new_lines.groupBy("job").agg(F.min("number").alias("_first"))
    lines = new_lines.join(first, "job").join(last, "job", "left")
    return lines.select(
        "job",
        (F.coalesce("_last", F.lit(0).cast("long")) + F.lit(1) + F.col("number") - F.col("_first")).alias(
            "line_no"
        ),
        *[c for c in RECORD_COLUMNS if c not in ("job", "line_no")],
    )


def append_builds(new_builds: DataFrame, records: DataFrame, store_path: str) -> DataFrame:
    """Appends new builds to the store in record form and returns the lines
    written.  Of ``records``, only the last ``line_no`` of each ``job`` counts."""
    return append_lines(to_record_form(new_builds), records, store_path)


def append_lines(new_lines: DataFrame, records: DataFrame, store_path: str) -> DataFrame:
    """Appends lines in record form, one per build, and returns them as written.

    They are materialized once (a reliable checkpoint, which also cuts the lineage
    back to the documents); when there are none, nothing is written.  Lines of
    builds that the store has supersede the older ones: until the store is
    compacted, it then has to be read with ``store_builds``."""
    lines = with_line_numbers(new_lines, records).checkpoint(eager=True)
    if not lines.isEmpty():
        lines.write.mode("append").partitionBy("job").parquet(store_path)
    return lines
