"""Ready-to-run jobs over a folder of landed tables.

Each function takes a session and the folder holding ``listing_docs``,
``detail_docs``, ``build_records`` (the older collector's store lines) and
``ci_jobs`` (the job registry) as Parquet, and returns a DataFrame.  Jobs
that write (exports, appends, reports) put their tables in a fresh folder
under the session's checkpoint directory.

Report times are arguments.  Their defaults describe the sample deployment:
the stored history ends at midnight of 2024-11-17, and documents landed up to
2024-12-01 are collected afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buildmeter.functions.columns import floor_div, ntz_literal, wall_clock
from buildmeter.operators import history, ingest, report, sketches, stats, store
from buildmeter.plans import collect
from buildmeter.plans.publish import StoreLock
from buildmeter.schemas import BUILD_COLUMNS
from buildmeter.session import saved, shared_work_dir
from buildmeter.sources import jsonl, tables
from buildmeter.sources.documents import parse_details
from buildmeter.sources.store_table import append_builds as append_to_store
from buildmeter.sources.store_table import append_lines, import_records, read_store

# Report time of the daily report over the stored history.
DAILY_AS_OF = "2024-11-17 00:00:00"
# Report time of the hourly report over the stored history.
HOURLY_AS_OF = "2024-11-16 12:00:00"
# Report time after collecting every landed document.
COLLECTED_AS_OF = "2024-12-01 00:00:00"

DAILY_RANGE_HOURS = 336
HOURLY_RANGE_HOURS = 24

STAT_COLUMNS = ("bucket", *stats.MEASURES)


def _range_start(as_of: str, range_hours: int):
    return F.timestamp_add("HOUR", F.lit(-range_hours), ntz_literal(as_of))


def _store(spark: SparkSession, tables_dir: str, columns=BUILD_COLUMNS) -> DataFrame:
    return store.store_builds(tables.build_records(spark, tables_dir), columns)


# -- statistics over the stored history ---------------------------------------
# Builds with results that the statistics do not know are left out, or fail the
# query with ``on_unknown="error"``.


def _stats(spark, tables_dir, by, width, as_of, range_hours, extra=(), on_unknown="drop"):
    builds = _store(spark, tables_dir, ("job", "number", "result", "start_time", "duration_sec", *extra))
    start = None if range_hours is None else _range_start(as_of, range_hours)
    return stats.bucket_stats(builds, by, width, start, on_unknown)


def overall_daily_stats(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS, on_unknown="drop"):
    """Per job, gap-free daily counts, rates and durations over the range."""
    return _stats(spark, tables_dir, ["job"], "day", as_of, range_hours, on_unknown=on_unknown)


def overall_hourly_stats(spark, tables_dir, as_of=HOURLY_AS_OF, range_hours=HOURLY_RANGE_HOURS, on_unknown="drop"):
    return _stats(spark, tables_dir, ["job"], "hour", as_of, range_hours, on_unknown=on_unknown)


def node_daily_stats(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS, on_unknown="drop"):
    return _stats(spark, tables_dir, ["job", "node"], "day", as_of, range_hours, ("node",), on_unknown=on_unknown)


def node_hourly_stats(spark, tables_dir, as_of=HOURLY_AS_OF, range_hours=HOURLY_RANGE_HOURS, on_unknown="drop"):
    return _stats(spark, tables_dir, ["job", "node"], "hour", as_of, range_hours, ("node",), on_unknown=on_unknown)


def queue_daily_stats(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return _stats(spark, tables_dir, ["job", "queue"], "day", as_of, range_hours, ("queue",))


def project_daily_stats(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return _stats(spark, tables_dir, ["job", "project"], "day", as_of, range_hours, ("project",))


def branch_daily_stats(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return _stats(spark, tables_dir, ["job", "branch"], "day", as_of, range_hours, ("branch",))


def fleet_daily_stats(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    """All jobs together: one grid from the earliest to the latest build."""
    return _stats(spark, tables_dir, [], "day", as_of, range_hours)


def full_history_daily_stats(spark, tables_dir, on_unknown="drop"):
    """Daily statistics over every job's whole history, for backfills."""
    return _stats(spark, tables_dir, ["job"], "day", None, None, on_unknown=on_unknown)


def registry_stats(spark, tables_dir, as_of=DAILY_AS_OF):
    """Every registered job under its own report range and bucket width."""
    builds = _store(spark, tables_dir, ("job", "number", "result", "start_time", "duration_sec"))
    return collect.registry_stats(builds, tables.ci_jobs(spark, tables_dir), as_of)


def outcome_counts(spark, tables_dir):
    return stats.outcome_counts(_store(spark, tables_dir, ("job", "number", "result", "start_time")))


def duration_extremes(spark, tables_dir):
    return stats.duration_extremes(
        _store(spark, tables_dir, ("job", "number", "result", "start_time", "duration_sec"))
    )


def success_duration_quantiles(spark, tables_dir):
    return stats.success_duration_quantiles(
        _store(spark, tables_dir, ("job", "number", "result", "start_time", "duration_sec"))
    )


def approx_success_duration_quantiles(spark, tables_dir):
    return stats.approx_success_duration_quantiles(
        _store(spark, tables_dir, ("job", "number", "result", "duration_sec"))
    )


def rolling_duration_quantiles(spark, tables_dir, days=28):
    """Median and 90th percentile duration of the last ``days`` days, every day;
    answered from a stored table of daily summaries."""
    builds = _store(spark, tables_dir, ("job", "number", "result", "start_time", "duration_sec"))
    return sketches.rolling_duration_quantiles(saved(sketches.daily_duration_sketches(builds), "daily-durations"), days)


def node_failure_totals(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return stats.range_totals(node_daily_stats(spark, tables_dir, as_of, range_hours))


def node_hourly_failure_totals(spark, tables_dir, as_of=HOURLY_AS_OF, range_hours=HOURLY_RANGE_HOURS):
    """Outcome totals per node over a short range, from its hourly buckets."""
    return stats.range_totals(node_hourly_stats(spark, tables_dir, as_of, range_hours))


def bucket_grid(spark, tables_dir):
    return stats.bucket_grid(_store(spark, tables_dir, ("job", "number", "result", "start_time")))


def classified_builds(spark, tables_dir):
    b = _store(spark, tables_dir, ("job", "number", "result", "start_time", "duration_sec", "node"))
    return stats.classify_results(b).select(
        "job", "number", "start_time", "success", "failure", "aborted", "duration_sec", "node"
    )


def unknown_results(spark, tables_dir, on_unknown="drop"):
    """Stored builds with a result that the statistics leave out; with
    ``on_unknown="error"`` the first one fails the query."""
    b = _store(spark, tables_dir, ("job", "number", "result", "start_time", "node"))
    return stats.unknown_results(b if on_unknown == "drop" else stats.checked_builds(b))


def unknown_result_counts(spark, tables_dir):
    """The validation backlog: builds per job, day and unknown result."""
    return stats.unknown_result_counts(_store(spark, tables_dir, ("job", "number", "result", "start_time")))


def bucketed_builds(spark, tables_dir):
    b = _store(spark, tables_dir, ("job", "number", "result", "start_time", "node"))
    return stats.with_buckets(stats.known_builds(b)).select(
        "job", "number", "node", "start_time", "day_bucket", "hour_bucket"
    )


def distinct_nodes(spark, tables_dir):
    return stats.distinct_nodes(_store(spark, tables_dir, ("job", "number", "node")))


def shared_nodes(spark, tables_dir):
    """Which jobs use the same build nodes."""
    return sketches.shared_nodes(_store(spark, tables_dir, ("job", "number", "node")))


# -- questions about the history ----------------------------------------------


def breakages(spark, tables_dir):
    """Every spell of failures in a row per job, and what ended it."""
    return history.breakages(_store(spark, tables_dir, ("job", "number", "result", "start_time", "end_time", "node")))


def stuck_builds(spark, tables_dir):
    """Builds last seen running for longer than their job normally takes."""
    parsed = parse_details(tables.detail_docs(spark, tables_dir))
    return history.stuck_builds(parsed, _store(spark, tables_dir, ("job", "number", "result", "duration_sec")))


def suspect_nodes(spark, tables_dir):
    """Build nodes that fail more often than their jobs explain."""
    return history.suspect_nodes(_store(spark, tables_dir, ("job", "number", "result", "node")))


def change_verdicts(spark, tables_dir):
    """Per code change, how many jobs it passes or fails, and its rechecks."""
    return history.change_verdicts(_store(spark, tables_dir, ("job", "number", "result", "change_id")))


def range_comparison(spark, tables_dir, as_of=DAILY_AS_OF):
    """Per job, the last 14 days against the 14 days before."""
    b = _store(spark, tables_dir, ("job", "number", "result", "start_time", "duration_sec"))
    return history.range_comparison(b, as_of)


def server_load(spark, tables_dir, first_hour=DAILY_AS_OF, hours=DAILY_RANGE_HOURS):
    """How many builds each build server ran at once, hour by hour."""
    runs = ingest.first_run(parse_details(tables.detail_docs(spark, tables_dir)))
    return history.server_load(runs, tables.ci_jobs(spark, tables_dir), first_hour, hours)


def store_audit(spark, tables_dir):
    """Stored fields that differ from the build's document."""
    return history.store_audit(_store(spark, tables_dir, (*BUILD_COLUMNS, "line_no")), normalized_builds(spark, tables_dir))


def collection_gaps(spark, tables_dir):
    """Every stretch of build numbers the store lacks, and what can be restored."""
    details = tables.detail_docs(spark, tables_dir)
    known = history.known_numbers(
        _store(spark, tables_dir, ("job", "number", "start_time")), listed_builds(spark, tables_dir), details, normalized_builds(spark, tables_dir)
    )
    return history.collection_gaps(saved(known, "known-numbers"))


def change_lead_times(spark, tables_dir):
    """How long code changes took from their first build through the gate."""
    runs = ingest.earliest_admitted(_screened(spark, tables_dir)).withColumnRenamed("pipeline", "queue")
    return history.change_lead_times(runs.join(tables.ci_jobs(spark, tables_dir).select("job"), "job"))


def repair_projects(spark, tables_dir):
    """Supersedes stored builds that inherited another build's project, in a copy
    of the store; returns the lines appended."""
    path = _working_store(spark, tables_dir)
    with StoreLock(spark, path):
        records = read_store(spark, path)
        lines = history.corrected_projects(records, normalized_builds(spark, tables_dir))
        return append_lines(lines, records, path).drop("line_no")


# -- report datasets ----------------------------------------------------------


def latest_summary(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return report.latest_summary(overall_daily_stats(spark, tables_dir, as_of, range_hours))


def status_series(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return report.status_series(overall_daily_stats(spark, tables_dir, as_of, range_hours))


def node_failure_series(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return report.node_failure_series(node_daily_stats(spark, tables_dir, as_of, range_hours))


def duration_series(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return report.duration_series(overall_daily_stats(spark, tables_dir, as_of, range_hours))


def node_duration_series(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return report.node_duration_series(node_daily_stats(spark, tables_dir, as_of, range_hours))


def bucket_labels(spark, tables_dir, as_of=DAILY_AS_OF, range_hours=DAILY_RANGE_HOURS):
    return report.bucket_labels(overall_daily_stats(spark, tables_dir, as_of, range_hours))


def report_settings(spark, tables_dir, as_of=DAILY_AS_OF):
    return report.report_settings(tables.ci_jobs(spark, tables_dir), as_of)


def build_report(spark, tables_dir, as_of=DAILY_AS_OF):
    """Publishes every registered job's report over the stored history and
    returns one row per job: its settings and latest summary."""
    jobs = tables.ci_jobs(spark, tables_dir)
    builds = _store(spark, tables_dir)
    out = shared_work_dir(spark, "report")
    collect.publish_report(builds, jobs, as_of, out)
    settings = collect.read_published(spark, out, "settings")
    summary = collect.read_published(spark, out, "latest_summary")
    return settings.join(summary, "job", "left").select(
        "job",
        "title",
        "generated_label",
        "range_start",
        "bucket_width",
        "bucket",
        *report.SUMMARY_COLUMNS,
    )


# -- the store ----------------------------------------------------------------


def store_builds(spark, tables_dir):
    return _store(spark, tables_dir)


def latest_records(spark, tables_dir):
    return store.latest_lines(tables.build_records(spark, tables_dir))


def duplicate_store_lines(spark, tables_dir):
    return store.duplicate_lines(tables.build_records(spark, tables_dir))


def export_jsonl_store(spark, tables_dir):
    """Writes the store as one JSON-lines file per job and returns the lines."""
    lines = jsonl.jsonl_lines(_store(spark, tables_dir))
    out = shared_work_dir(spark, "jsonl")
    jsonl.write_jsonl_store(lines, out)
    return spark.read.text(f"{out}/*.json").select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1).alias("job"),
        F.get_json_object("value", "$.number").cast("long").alias("number"),
        F.col("value").alias("line"),
    )


def jsonl_roundtrip(spark, tables_dir):
    """Exports the store to JSON lines and reads it back as the build table."""
    out = shared_work_dir(spark, "jsonl")
    jsonl.write_jsonl_store(jsonl.jsonl_lines(_store(spark, tables_dir)), out)
    return jsonl.read_jsonl_store(spark, out)


# -- documents and collection -------------------------------------------------


def listed_builds(spark, tables_dir):
    return ingest.listed_builds(tables.listing_docs(spark, tables_dir))


def full_listing_builds(spark, tables_dir):
    return ingest.full_listing_builds(tables.listing_docs(spark, tables_dir))


def recent_listing_builds(spark, tables_dir):
    return ingest.recent_listing_builds(tables.listing_docs(spark, tables_dir))


def _screened(spark, tables_dir):
    return ingest.screened_details(tables.detail_docs(spark, tables_dir))


def _documents(spark, tables_dir, condition):
    """Distinct documents that meet a condition; copies of one meet it alike."""
    return ingest.distinct_documents(_screened(spark, tables_dir).where(condition))


def parsed_details(spark, tables_dir):
    d = ingest.distinct_documents(_screened(spark, tables_dir))
    return d.select(
        "detail_id",
        "job",
        "number",
        "fetched_at",
        "parsed",
        "result",
        "duration_ms",
        "start_ms",
        "built_on",
        "building",
        "actions",
    )


def corrupt_details(spark, tables_dir):
    d = _documents(spark, tables_dir, ~F.col("parsed"))
    return d.select(
        "detail_id",
        "job",
        "number",
        "fetched_at",
        F.when(F.col("_null_payload"), F.lit("null payload")).otherwise(F.lit("malformed")).alias("reason"),
        "payload_chars",
    )


def build_parameters(spark, tables_dir):
    d = _documents(spark, tables_dir, F.col("parsed"))
    return d.select("detail_id", F.posexplode("params").alias("pos", "p")).select(
        "detail_id", "pos", F.col("p.name").alias("name"), F.col("p.value").alias("value")
    )


def trigger_parameters(spark, tables_dir):
    d = _documents(spark, tables_dir, F.col("parsed"))
    return d.select("detail_id", "job", "number", "project", "branch", "change_id", "pipeline")


def finished_details(spark, tables_dir):
    d = _documents(spark, tables_dir, F.col("parsed") & ingest.is_finished())
    return d.select(
        "detail_id", "job", "number", "fetched_at", "result", "duration_ms"
    )


def queue_triggered_details(spark, tables_dir):
    d = _documents(spark, tables_dir, F.col("parsed") & ingest.is_queue_triggered())
    return d.select(
        "detail_id", "job", "number", "pipeline"
    )


def wall_clock_times(spark, tables_dir):
    d = _documents(spark, tables_dir, F.col("parsed") & F.col("start_ms").isNotNull())
    d = d.join(tables.ci_jobs(spark, tables_dir).select("job", "tz"), "job", "inner")
    return d.select(
        "detail_id",
        "job",
        "tz",
        wall_clock("start_ms", "tz").alias("start_time"),
        wall_clock(F.col("start_ms") + F.col("duration_ms"), "tz").alias("end_time"),
        floor_div("duration_ms", 1000).alias("duration_sec"),
    )


def normalized_builds(spark, tables_dir):
    return ingest.normalized_builds(tables.detail_docs(spark, tables_dir), tables.ci_jobs(spark, tables_dir))


def rejected_builds(spark, tables_dir):
    return ingest.rejected_documents(_screened(spark, tables_dir))


def rejection_counts(spark, tables_dir):
    return ingest.rejection_counts(ingest.rejected_documents(_screened(spark, tables_dir)))


def _new(spark, tables_dir):
    listed = ingest.listed_builds(tables.listing_docs(spark, tables_dir))
    return ingest.new_builds(listed, tables.build_records(spark, tables_dir))


def new_builds(spark, tables_dir):
    return _new(spark, tables_dir)


def pending_details(spark, tables_dir):
    return ingest.pending_documents(tables.detail_docs(spark, tables_dir), _new(spark, tables_dir))


def unfinished_builds(spark, tables_dir):
    return ingest.unfinished_builds(tables.detail_docs(spark, tables_dir), _new(spark, tables_dir))


def _increment(spark, tables_dir):
    return ingest.collect_new_builds(
        tables.listing_docs(spark, tables_dir),
        tables.detail_docs(spark, tables_dir),
        tables.build_records(spark, tables_dir),
        tables.ci_jobs(spark, tables_dir),
    )


def merged_builds(spark, tables_dir):
    return ingest.merge_builds(_store(spark, tables_dir), _increment(spark, tables_dir))


def ingest_summary(spark, tables_dir):
    return ingest.ingest_summary(
        tables.ci_jobs(spark, tables_dir), tables.build_records(spark, tables_dir), _increment(spark, tables_dir)
    )


def request_plan(spark, tables_dir):
    records = tables.build_records(spark, tables_dir)
    unfinished = ingest.unfinished_builds(tables.detail_docs(spark, tables_dir), _new(spark, tables_dir))
    return ingest.request_plan(tables.ci_jobs(spark, tables_dir), records, unfinished)


def _working_store(spark, tables_dir) -> str:
    """A writable store seeded with the stored record lines."""
    path = f"{shared_work_dir(spark, 'store')}/store"
    import_records(tables.build_records(spark, tables_dir), path)
    return path


def _append_run(spark, tables_dir):
    """One collection into a copy of the store, its quarantine beside it."""
    path = _working_store(spark, tables_dir)
    with StoreLock(spark, path):
        return collect.collect_builds(
            read_store(spark, path),
            path,
            tables.listing_docs(spark, tables_dir),
            tables.detail_docs(spark, tables_dir),
            tables.ci_jobs(spark, tables_dir),
            f"{path}-runs",
        )


def append_builds(spark, tables_dir):
    """Runs one collection into a copy of the store; returns the appended
    lines in record form."""
    lines = _append_run(spark, tables_dir)
    return lines.drop("line_no")


def ingest_increment(spark, tables_dir):
    """Runs one collection into a copy of the store; returns the new builds."""
    lines = _append_run(spark, tables_dir)
    return store.store_builds(lines)


def collect_and_report(spark, tables_dir, as_of=COLLECTED_AS_OF):
    """Collects every landed document into a copy of the store, publishes
    all reports, and returns the published per-job statistics."""
    path = _working_store(spark, tables_dir)
    out = shared_work_dir(spark, "collect")
    result = collect.collect_and_report(
        spark,
        path,
        tables.listing_docs(spark, tables_dir),
        tables.detail_docs(spark, tables_dir),
        tables.ci_jobs(spark, tables_dir),
        as_of,
        out,
    )
    return result.select("job", *STAT_COLUMNS, "bucket_width")


def one_job_report(
    spark,
    tables_dir,
    job="gate-orbit-integration",
    as_of=COLLECTED_AS_OF,
    range_hours=DAILY_RANGE_HOURS,
    on_unknown="drop",
):
    """Collects one job's new builds, replaces its report, and returns its
    statistics in time order, overall and per node."""
    work = shared_work_dir(spark, "one-job")
    import_records(report.for_keys(tables.build_records(spark, tables_dir), job), f"{work}/store")
    collect.collect_and_report(
        spark,
        f"{work}/store",
        tables.listing_docs(spark, tables_dir),
        tables.detail_docs(spark, tables_dir),
        tables.ci_jobs(spark, tables_dir).withColumn("range_hours", F.lit(range_hours)),
        as_of,
        work,
        job,
        on_unknown,
    )
    overall = collect.read_published(spark, f"{work}/reports", "stats").withColumn("node", F.lit(None).cast("string"))
    per_node = collect.read_published(spark, f"{work}/reports", "node_stats")
    both = overall.withColumn("scope", F.lit("job")).unionByName(per_node.withColumn("scope", F.lit("node")))
    position = F.row_number().over(Window.partitionBy("scope", "node").orderBy("bucket")).cast("long")
    series = both.select("scope", "node", "bucket", position.alias("position"), *stats.MEASURES)
    return report.chronological(series, ("scope", "node"))


def recover_skipped_builds(spark, tables_dir):
    """Collects builds whose trigger parameters stand in an unusual action into
    a copy of the store; returns the builds added."""
    path = _working_store(spark, tables_dir)
    records = read_store(spark, path)
    new = ingest.recover_skipped_builds(
        tables.listing_docs(spark, tables_dir),
        tables.detail_docs(spark, tables_dir),
        records,
        tables.ci_jobs(spark, tables_dir),
    )
    return store.store_builds(append_to_store(new, records, path), one_line_per_build=True)
