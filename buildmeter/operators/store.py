"""The build store: append-only record lines, one or more per build.

Within the store the later line of a build wins.  All operators here group
by the build key ``(job, number)``, which never concentrates on one task: a
build has only a handful of lines however large a job grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildmeter.functions.columns import parse_store_time
from buildmeter.schemas import BUILD_COLUMNS, RECORD_COLUMNS

KEY = ("job", "number")

_RECORD_TO_BUILD = {
    "start_time": lambda: parse_store_time("start_time"),
    "end_time": lambda: parse_store_time("end_time"),
    "node": lambda: F.col("slave"),
}


def latest_lines(records: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """One row per ``(job, number)``: the listed columns of the line with the
    largest ``line_no``, plus ``lines``, the number of lines of that build.

    Pass only the columns a caller needs; the shuffle then carries just those.
    """
    rest = [c for c in columns if c not in KEY]
    picked = records.groupBy(*KEY).agg(
        F.max_by(F.struct(*rest), "line_no").alias("_line"), F.count(F.lit(1)).alias("lines")
    )
    return picked.select(*KEY, *[F.col("_line")[c].alias(c) for c in rest], "lines")


def store_builds(
    records: DataFrame, columns: Sequence[str] = BUILD_COLUMNS, one_line_per_build: bool = False
) -> DataFrame:
    """The typed build table: one row per build, the later line winning,
    times parsed as zoneless wall clock and ``slave`` renamed ``node``.

    ``one_line_per_build`` skips the deduplication shuffle for stores known
    to hold a single line per build (the Parquet store this library writes).
    """
    needed = []
    for c in columns:
        if c == "node":
            needed.append("slave")
        elif c not in (*KEY, "line_no"):
            needed.append(c)
    latest = records if one_line_per_build else latest_lines(records, [*KEY, "line_no", *needed])
    return latest.select(
        *[(_RECORD_TO_BUILD[c]() if c in _RECORD_TO_BUILD else F.col(c)).alias(c) for c in columns]
    )


def duplicate_lines(records: DataFrame) -> DataFrame:
    """Every line of a build stored more than once: whether it is the line
    that counts, and whether it equals that line apart from its position."""
    payload = [c for c in RECORD_COLUMNS if c not in (*KEY, "line_no")]
    winners = (
        records.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.max_by(F.struct(*payload), "line_no").alias("_w"),
            F.max("line_no").alias("_win_line"),
        )
        .where(F.col("_lines") >= 2)
    )
    joined = records.join(winners, list(KEY), "inner")
    same = F.lit(True)
    for c in payload:
        same = same & F.col(c).eqNullSafe(F.col("_w")[c])
    return joined.select(
        *KEY,
        "line_no",
        "result",
        (F.col("line_no") == F.col("_win_line")).alias("wins"),
        same.alias("same_as_winner"),
    )


def stored_keys(records: DataFrame) -> DataFrame:
    """Build keys on any store line, whatever the line holds."""
    return records.select(*KEY)
