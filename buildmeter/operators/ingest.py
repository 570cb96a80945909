"""Collecting builds: from landed listings and detail documents to new build
records the store lacks.

A collection run lists builds, keeps those the store does not hold
(an anti-join on ``(job, number)``), picks for each the earliest admitted
detail document, and normalizes it into a flat record.  A document is
admitted when it parses, the build had finished (a result and a non-zero
duration) and the gating system triggered it (a non-empty pipeline
parameter).  Skipped documents are not remembered, so their builds are
considered again by the next run.

Shuffles are keyed by the build key, which spreads evenly.  A run joins the
documents with the builds it is to collect before it parses them, so the rest is
never parsed.  The builds come as bitmaps of their numbers, small enough to be sent to
the documents, so that join moves no payloads.  The
registered-job table is joined last, to the per-build rows; adaptive execution broadcasts it
when its measured size allows and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildmeter.functions.columns import (
    BRANCH_PARAMETER,
    CHANGE_PARAMETER,
    PIPELINE_PARAMETER,
    PROJECT_PARAMETER,
    change_url,
    floor_div,
    format_store_time,
    parameter,
    wall_clock,
)
from buildmeter.operators.numbers import number_bitmaps, with_stored
from buildmeter.schemas import BUILD_COLUMNS
from buildmeter.sources.documents import listing_numbers, parse_details

KEY = ["job", "number"]

REJECT_CORRUPT = "corrupt"
REJECT_UNFINISHED = "unfinished"
REJECT_NO_QUEUE = "no_queue"


# What a run keeps of a screened document.
DOCUMENT_COLUMNS = (
    *KEY,
    "detail_id",
    "fetched_at",
    "parsed",
    "admitted",
    "reason",
    "result",
    "duration_ms",
    "start_ms",
    "built_on",
    "project",
    "branch",
    "change_id",
    "pipeline",
)


# -- listings -----------------------------------------------------------------


def listed_builds(listing_docs: DataFrame) -> DataFrame:
    """Distinct ``(job, number)`` named by any listing, with the earliest
    fetch time of a listing naming it."""
    return (
        listing_numbers(listing_docs)
        .groupBy(*KEY)
        .agg(F.min("fetched_at").alias("first_listed_at"))
    )


def full_listing_builds(listing_docs: DataFrame) -> DataFrame:
    """Builds named by full listings, with the number of distinct listings."""
    return (
        listing_numbers(listing_docs)
        .where(F.col("full"))
        .groupBy(*KEY)
        .agg(F.count_distinct("listing_id").alias("listings"))
    )


def recent_listing_builds(listing_docs: DataFrame) -> DataFrame:
    """Builds named by recent listings, with the number of distinct listings
    and the latest fetch time among them."""
    return (
        listing_numbers(listing_docs)
        .where(F.col("recent"))
        .groupBy(*KEY)
        .agg(
            F.count_distinct("listing_id").alias("listings"),
            F.max("fetched_at").alias("last_listed_at"),
        )
    )


# -- detail documents ---------------------------------------------------------


def with_trigger_parameters(details: DataFrame) -> DataFrame:
    """Adds ``project``, ``branch``, ``change_id`` and ``pipeline`` from the
    parameters of the second action (the last occurrence of a name wins)."""
    return details.withColumns(
        {
            "project": parameter("params", PROJECT_PARAMETER),
            "branch": parameter("params", BRANCH_PARAMETER),
            "change_id": parameter("params", CHANGE_PARAMETER),
            "pipeline": parameter("params", PIPELINE_PARAMETER),
        }
    )


def is_finished() -> Column:
    return (
        F.col("result").isNotNull()
        & F.col("duration_ms").isNotNull()
        & (F.col("duration_ms") != F.lit(0))
    )


def is_queue_triggered() -> Column:
    return F.col("pipeline").isNotNull() & (F.col("pipeline") != F.lit(""))


def rejection_reason() -> Column:
    """The first reason a document is skipped, or null when it is admitted."""
    return (
        F.when(~F.col("parsed"), F.lit(REJECT_CORRUPT))
        .when(~is_finished(), F.lit(REJECT_UNFINISHED))
        .when(~is_queue_triggered(), F.lit(REJECT_NO_QUEUE))
    )


def screened_details(detail_docs: DataFrame) -> DataFrame:
    """Parsed detail documents with trigger parameters, ``reason`` and
    ``admitted``; one row per landed row (copies included)."""
    d = with_trigger_parameters(parse_details(detail_docs))
    return d.withColumn("reason", rejection_reason()).withColumn(
        "admitted", F.col("reason").isNull()
    )


def distinct_documents(details: DataFrame) -> DataFrame:
    """One row per ``detail_id``; rows sharing an id are copies of one
    document, so any of them will do."""
    return details.dropDuplicates(["detail_id"])


def first_run(parsed: DataFrame) -> DataFrame:
    """Start and duration of each build seen finished, whatever triggered it,
    from the document fetched first that has both."""
    ran = parsed.where(F.col("parsed") & is_finished() & F.col("start_ms").isNotNull() & (F.col("duration_ms") > 0))
    picked = ran.groupBy(*KEY).agg(F.min(F.struct("fetched_at", "detail_id", "start_ms", "duration_ms")).alias("_d"))
    return picked.select(*KEY, "_d.start_ms", "_d.duration_ms")


def earliest_admitted(screened: DataFrame, unless: Column | None = None) -> DataFrame:
    """Per build, the admitted document fetched first (ties: smallest
    ``detail_id``).  Builds with any document that meets ``unless`` are left out."""
    fields = [
        "detail_id",
        "fetched_at",
        "result",
        "duration_ms",
        "start_ms",
        "built_on",
        "project",
        "branch",
        "change_id",
        "pipeline",
    ]
    unless = F.lit(False) if unless is None else unless
    arrival = F.when(F.col("admitted"), F.struct("fetched_at", "detail_id"))
    picked = (
        screened.where(F.col("admitted") | unless)
        .groupBy(*KEY)
        .agg(F.min_by(F.struct(*fields), arrival).alias("_d"), F.bool_or(unless).alias("_left_out"))
        .where(F.col("_d").isNotNull() & ~F.col("_left_out"))
    )
    return picked.select(*KEY, *[F.col("_d")[c].alias(c) for c in fields])


def normalize(admitted: DataFrame, jobs: DataFrame) -> DataFrame:
    """Flat build records from admitted documents, using each job's time
    zone and review URL; jobs missing from ``jobs`` are dropped."""
    settings = jobs.select("job", "tz", "review_url")
    d = admitted.join(settings, "job", "inner")
    return d.select(
        "job",
        "number",
        "project",
        "branch",
        "change_id",
        change_url("review_url", "change_id").alias("change_url"),
        "result",
        wall_clock("start_ms", "tz").alias("start_time"),
        wall_clock(F.col("start_ms") + F.col("duration_ms"), "tz").alias("end_time"),
        floor_div("duration_ms", 1000).alias("duration_sec"),
        F.col("built_on").alias("node"),
        F.col("pipeline").alias("queue"),
    )


def normalized_builds(detail_docs: DataFrame, jobs: DataFrame) -> DataFrame:
    """One record per registered build with an admitted document."""
    return normalize(earliest_admitted(screened_details(detail_docs)), jobs)


def rejected_documents(screened: DataFrame) -> DataFrame:
    """Distinct documents that are not admitted, with the reason."""
    return distinct_documents(screened.where(~F.col("admitted"))).select(
        "detail_id", "job", "number", "fetched_at", "reason", "result", "duration_ms"
    )


def rejection_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("job", "reason").agg(
        F.count_distinct("detail_id").alias("documents"),
        F.count_distinct("number").alias("builds"),
    )


# -- collection run -----------------------------------------------------------


def new_builds(listed: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Listed builds the store does not hold under the same job."""
    return listed.select(*KEY).join(stored_keys.select(*KEY), KEY, "left_anti")


def pending_builds(listed: DataFrame, stored_keys: DataFrame, jobs: DataFrame) -> DataFrame:
    """New builds of registered jobs: what a collection run fetches."""
    return new_builds(listed, stored_keys).join(jobs.select("job"), "job", "left_semi")


def attach_details(detail_docs: DataFrame, builds: DataFrame) -> DataFrame:
    """Screened documents of ``builds``; only those are parsed, and no payload is moved."""
    return screened_details(with_stored(detail_docs, number_bitmaps(builds)))


def pending_documents(detail_docs: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct documents of builds still to collect."""
    return distinct_documents(attach_details(detail_docs, new)).select(
        *KEY, "detail_id", "fetched_at", "parsed"
    )


def unfinished_builds(detail_docs: DataFrame, new: DataFrame) -> DataFrame:
    """New builds without an admitted document, with their document count,
    how many of those show a running build, and the latest fetch time."""
    docs = distinct_documents(attach_details(detail_docs, new))
    running = F.col("parsed") & (F.col("result").isNull() | (F.col("duration_ms") == F.lit(0)))
    per_build = docs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.coalesce(running, F.lit(False))).alias("running"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.col("admitted").cast("int")).alias("_admitted"),
    )
    joined = new.select(*KEY).join(per_build, KEY, "left")
    return joined.where(F.coalesce(F.col("_admitted"), F.lit(0)) == 0).select(
        *KEY,
        F.coalesce("documents", F.lit(0).cast("long")).alias("documents"),
        F.coalesce("running", F.lit(0).cast("long")).alias("running"),
        "last_fetched_at",
    )


def collect_new_builds(
    listing_docs: DataFrame, detail_docs: DataFrame, records: DataFrame, jobs: DataFrame
) -> DataFrame:
    """One idempotent collection run: the new build records the store lacks.

    Re-running after appending the result yields no rows, because every
    appended build becomes a stored key.
    """
    stored = records.select(*KEY)
    pending = pending_builds(listed_builds(listing_docs), stored, jobs)
    return normalize(earliest_admitted(attach_details(detail_docs, pending)), jobs)


def recover_skipped_builds(
    listing_docs: DataFrame, detail_docs: DataFrame, records: DataFrame, jobs: DataFrame
) -> DataFrame:
    """New build records that :func:`collect_new_builds` misses because their
    trigger parameters stand in another action than the second.

    Parameters of all actions count here, the last one of a name winning.
    Builds that an ordinary run collects are left to it."""
    pending = pending_builds(listed_builds(listing_docs), records.select(*KEY), jobs)
    usual = attach_details(detail_docs, pending).withColumnRenamed("admitted", "_usual")
    every = with_trigger_parameters(usual.withColumn("params", F.col("all_params")))
    screened = every.withColumn("admitted", rejection_reason().isNull())
    return normalize(earliest_admitted(screened, unless=F.col("_usual")), jobs)


def merge_builds(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored builds plus new ones, tagged with their ``source``.  The keys
    are disjoint by construction; a stored record is never replaced."""
    cols = list(BUILD_COLUMNS)
    return stored.select(*cols, F.lit("stored").alias("source")).unionByName(
        new.select(*cols, F.lit("new").alias("source"))
    )


def ingest_summary(jobs: DataFrame, records: DataFrame, new: DataFrame) -> DataFrame:
    """Per registered job: builds stored before the run, builds it adds, and
    whether the job had no store yet."""
    stored = records.groupBy("job").agg(F.count_distinct("number").alias("stored"))
    added = new.groupBy("job").agg(F.count(F.lit(1)).alias("added"))
    zero = F.lit(0).cast("long")
    return (
        jobs.select("job")
        .join(stored, "job", "left")
        .join(added, "job", "left")
        .select(
            "job",
            F.coalesce("stored", zero).alias("stored"),
            F.coalesce("added", zero).alias("added"),
            F.col("stored").isNull().alias("new_job"),
        )
    )


def request_plan(jobs: DataFrame, records: DataFrame, unfinished: DataFrame) -> DataFrame:
    """Documents to fetch next: a listing per registered job (the full form
    for jobs without a store) and a detail per build still unfinished."""
    has_store = records.select("job").distinct().withColumn("_stored", F.lit(True))
    j = jobs.select("job", "server_url").join(has_store, "job", "left")
    base = F.concat(F.col("server_url"), F.lit("/job/"), F.col("job"))
    listings = j.select(
        "job",
        F.lit("listing").alias("kind"),
        F.lit(None).cast("long").alias("number"),
        F.concat(
            base,
            F.lit("/api/json"),
            F.when(F.col("_stored").isNull(), F.lit("?tree=allBuilds[number]")).otherwise(F.lit("")),
        ).alias("url"),
    )
    details = unfinished.select(*KEY).join(jobs.select("job", "server_url"), "job", "inner").select(
        "job",
        F.lit("detail").alias("kind"),
        "number",
        F.concat(base, F.lit("/"), F.col("number").cast("string"), F.lit("/api/json")).alias("url"),
    )
    return listings.unionByName(details)


def to_record_form(builds: DataFrame) -> DataFrame:
    """Build rows in the store's record form: ``node`` as ``slave`` and
    times as ``yyyy-MM-dd HH:mm:ss`` text."""
    return builds.select(
        "job",
        "number",
        "project",
        "branch",
        "change_id",
        "change_url",
        "result",
        format_store_time("start_time").alias("start_time"),
        format_store_time("end_time").alias("end_time"),
        "duration_sec",
        F.col("node").alias("slave"),
        "queue",
    )
