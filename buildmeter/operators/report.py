"""Report datasets: the tables behind a job's report page.

Each chart of the page becomes a projection of the bucket statistics, so a
dashboard or notebook can draw it with any tool.  All inputs are already
aggregated to buckets; nothing here touches build-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildmeter.functions.columns import (
    day_label,
    hour_label,
    range_start,
    report_title,
    total_label,
    width_for_range,
)
from buildmeter.operators.stats import latest_bucket

SUMMARY_COLUMNS = ("success", "failure", "success_pct", "failure_pct")


def for_keys(df: DataFrame, job: str | None = None, node: str | None = None, any_node: bool = True) -> DataFrame:
    """Rows of one job and, unless ``any_node``, one node (``None`` selects
    the builds that ran on no recorded node)."""
    if job is not None:
        df = df.where(F.col("job") == F.lit(job))
    if not any_node:
        df = df.where(F.col("node").eqNullSafe(F.lit(node)))
    return df


def chronological(stats: DataFrame, by: tuple[str, ...] = ("job",)) -> DataFrame:
    """Bucket rows in time order within each group, for presentation; use it
    last, on bucket-level results, since it is a global sort."""
    return stats.orderBy(*by, "bucket")


def latest_summary(stats: DataFrame) -> DataFrame:
    """Per job, counts and rates of the latest bucket in range (which may be
    an earlier day than the report time, and may hold zeros)."""
    return latest_bucket(stats, ["job"], SUMMARY_COLUMNS)


def status_series(stats: DataFrame) -> DataFrame:
    return stats.select("job", "bucket", "success_pct", "failure_pct", "total")


def node_failure_series(node_stats: DataFrame) -> DataFrame:
    return node_stats.select(
        "job", "node", "bucket", "failure_pct", "total", total_label("total").alias("total_label")
    )


def duration_series(stats: DataFrame) -> DataFrame:
    return stats.select("job", "bucket", "success_duration_min_50th", "success_duration_min_90th")


def node_duration_series(node_stats: DataFrame) -> DataFrame:
    return node_stats.select("job", "node", "bucket", "success_duration_min_90th")


def bucket_labels(stats: DataFrame) -> DataFrame:
    """Axis labels of each bucket: ``04-Nov-2024`` and ``HH:mm``."""
    return stats.select(
        "job", "bucket", day_label("bucket").alias("label"), hour_label("bucket").alias("hour_label")
    )


def report_settings(jobs: DataFrame, as_of: str) -> DataFrame:
    """Per registered job: range start, bucket width, title and the
    generation label for report time ``as_of``."""
    t = F.lit(as_of).cast("timestamp_ntz")
    return jobs.select(
        "job",
        range_start(t, "range_hours").alias("range_start"),
        width_for_range("range_hours").alias("bucket_width"),
        report_title("job", "range_hours").alias("title"),
        F.concat(
            F.lit("Generated at "), hour_label(t), F.lit(" on "), day_label(t)
        ).alias("generated_label"),
    )


def report_tables(
    settings: DataFrame, stats: DataFrame, node_stats: DataFrame
) -> dict[str, DataFrame]:
    """The full report as named tables: settings (title and generation
    label), latest summary and the four chart series."""
    return {
        "settings": settings,
        "latest_summary": latest_summary(stats),
        "status_series": status_series(stats),
        "node_failure_series": node_failure_series(node_stats),
        "duration_series": duration_series(stats),
        "node_duration_series": node_duration_series(node_stats),
    }
