"""Outcome and duration statistics over time buckets.

The central operator is :func:`bucket_stats`.  For every group (a job, a job
and node, a job and queue, ... or the whole fleet) it produces one row per
hourly or daily bucket on a gap-free grid that runs from the group's first
build to its last build over *all* history, cut to the buckets that start
strictly after the report range start.

Plan shape, designed to read the build table once:

* one ``groupBy(group, bucket).agg(...)`` over all history with map-side
  partial aggregation; the exact percentiles are fed only in-range builds and
  keep a value -> count map per group, and durations are whole seconds, so a
  hot group's buffer is bounded by its distinct durations rather than its
  build count;
* a ``lag`` window per group over those bucket rows (never over builds)
  finds each bucket's predecessor, and ``explode(sequence(...))`` fills the
  empty buckets between them, so the grid needs no join and a null node or
  project stays a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildmeter.functions.columns import (
    KNOWN_RESULTS,
    bucket_start,
    bucket_step,
    col,
    day_bucket,
    hour_bucket,
    next_bucket_after,
    percent,
    tenths,
)

MEASURES = (
    "success",
    "failure",
    "aborted",
    "total",
    "success_pct",
    "failure_pct",
    "duration_sec_min",
    "duration_sec_max",
    "duration_sec_avg",
    "success_duration_min_avg",
    "success_duration_min_90th",
    "success_duration_min_50th",
)

ON_UNKNOWN = ("drop", "error")


def classify_results(builds: DataFrame) -> DataFrame:
    """Adds one-hot ``success`` / ``failure`` / ``aborted`` flags; an exact,
    case-sensitive match, so any other result has all three false."""
    r = F.col("result")
    return builds.withColumns(
        {
            "success": F.coalesce(r == F.lit("SUCCESS"), F.lit(False)),
            "failure": F.coalesce(r == F.lit("FAILURE"), F.lit(False)),
            "aborted": F.coalesce(r == F.lit("ABORTED"), F.lit(False)),
        }
    )


def is_known_result(result: Column | str = "result") -> Column:
    return F.coalesce(col(result).isin(*KNOWN_RESULTS), F.lit(False))


def unknown_results(builds: DataFrame) -> DataFrame:
    """Builds whose result is none of the three the statistics understand."""
    return builds.where(~is_known_result())


def unknown_result_counts(builds: DataFrame) -> DataFrame:
    """Per job, day and result, how many builds carry a result the
    statistics leave out; builds without a readable start time fall in a
    null day."""
    return (
        unknown_results(builds)
        .groupBy("job", day_bucket("start_time").alias("bucket"), "result")
        .agg(F.count(F.lit(1)).alias("builds"))
    )


def checked_builds(builds: DataFrame) -> DataFrame:
    """The same builds; reading the result of one that is unknown fails and names
    the build."""
    message = F.concat(
        F.lit("unknown build result "),
        F.coalesce(F.to_json(F.array(F.col("result"))), F.lit("null")),
        F.lit(" for job "),
        F.col("job"),
        F.lit(" build "),
        F.col("number").cast("string"),
    )
    return builds.withColumn("result", F.when(is_known_result(), F.col("result")).otherwise(F.raise_error(message).cast("string")))


def known_builds(builds: DataFrame, on_unknown: str = "drop") -> DataFrame:
    """Builds the statistics count: a known result and a start time.

    ``on_unknown="drop"`` leaves other results out (list them with
    :func:`unknown_results`); ``"error"`` fails the query on the first one,
    naming the build.
    """
    if on_unknown not in ON_UNKNOWN:
        raise ValueError(f"on_unknown must be one of {ON_UNKNOWN}, not {on_unknown!r}")
    if on_unknown == "error":
        builds = checked_builds(builds)
    return builds.where(is_known_result() & F.col("start_time").isNotNull())


def with_buckets(builds: DataFrame) -> DataFrame:
    """Adds the hourly and daily buckets a build's start time falls into."""
    return builds.withColumns(
        {"day_bucket": day_bucket("start_time"), "hour_bucket": hour_bucket("start_time")}
    )


def _measure_aggregates(in_range: Column, n: Column) -> list[Column]:
    """Measures of rows that stand for ``n`` builds each."""
    r = F.col("result")
    d = F.col("duration_sec")
    ok = r == F.lit("SUCCESS")
    return [
        F.sum(F.when(ok, n)).alias("success"),
        F.sum(F.when(r == F.lit("FAILURE"), n)).alias("failure"),
        F.sum(F.when(r == F.lit("ABORTED"), n)).alias("aborted"),
        F.min(d).alias("_dmin"),
        F.max(d).alias("_dmax"),
        F.sum(d * n).alias("_dsum"),
        F.sum(F.when(d.isNotNull(), n)).alias("_dcnt"),
        F.sum(F.when(ok, d * n)).alias("_ssum"),
        F.sum(F.when(ok & d.isNotNull(), n)).alias("_scnt"),
        F.percentile(F.when(ok & in_range, d), F.array(F.lit(0.5), F.lit(0.9)), n).alias("_sq"),
    ]


def quantile_minutes(q: Column) -> Column:
    # An exact median or 90th percentile of whole seconds is a multiple of a
    # tenth of a second; rounding to tenths removes floating-point noise
    # before the exact conversion to minutes.
    return tenths(F.round(q * F.lit(10)).cast("long"), F.lit(600))


def _finish_measures() -> list[Column]:
    """Derive, round and zero-fill; the order matches :data:`MEASURES`."""
    zero_l = F.lit(0).cast("long")
    zero_d = F.lit(0.0)
    s = F.coalesce(F.col("success"), zero_l)
    f = F.coalesce(F.col("failure"), zero_l)
    a = F.coalesce(F.col("aborted"), zero_l)
    total = s + f
    return [
        s.alias("success"),
        f.alias("failure"),
        a.alias("aborted"),
        total.alias("total"),
        F.coalesce(percent(s, total), zero_d).alias("success_pct"),
        F.coalesce(percent(f, total), zero_d).alias("failure_pct"),
        F.coalesce(F.col("_dmin"), zero_l).alias("duration_sec_min"),
        F.coalesce(F.col("_dmax"), zero_l).alias("duration_sec_max"),
        F.coalesce(tenths(F.col("_dsum"), F.col("_dcnt")), zero_d).alias("duration_sec_avg"),
        F.coalesce(tenths(F.col("_ssum"), F.col("_scnt") * F.lit(60)), zero_d).alias(
            "success_duration_min_avg"
        ),
        F.coalesce(quantile_minutes(F.col("_sq")[1]), zero_d).alias("success_duration_min_90th"),
        F.coalesce(quantile_minutes(F.col("_sq")[0]), zero_d).alias("success_duration_min_50th"),
    ]


def bucket_stats(
    builds: DataFrame,
    by: Sequence[str] = ("job",),
    width: str | Column = "day",
    range_start: Column | None = None,
    on_unknown: str = "drop",
    weight: str | None = None,
) -> DataFrame:
    """Gap-free bucket statistics per group.

    ``builds`` needs ``result``, ``start_time`` (``timestamp_ntz``),
    ``duration_sec`` and the ``by`` columns (plus ``job`` and ``number`` for
    error messages when ``on_unknown="error"``).  ``range_start`` is a
    zoneless timestamp column or literal; buckets are kept when they start
    strictly after it.  It may reference a column of ``builds`` (for
    per-job report ranges), in which case it must be constant within a
    group.  ``None`` keeps every bucket of the grid.  ``width`` may also be
    a column of ``builds`` that is constant within a group (it must then be
    one of the ``by`` columns), so groups with different widths share one
    pass.  ``weight`` names a column that tells how many builds a row stands for
    (one without it); a row for none still counts for the grid.

    One pass over the builds: they are aggregated per group and bucket over
    all history (the exact percentiles only for buckets in range).  A window
    per group then gives every bucket its predecessor; the window sees
    bucket-level rows only, at most one per bucket of the group's history.
    Each bucket in range emits the empty buckets since its predecessor (but
    not before the range) followed by itself, so the grid has no holes,
    starts at the later of the group's first bucket and the first bucket in
    range, and ends at the group's last bucket.

    Output: the ``by`` columns, ``bucket`` and :data:`MEASURES`.
    """
    by = list(by)
    step = bucket_step(width)
    known = known_builds(builds, on_unknown)
    kept_from = None if range_start is None else next_bucket_after(range_start, width)
    b = known.select(
        *by,
        bucket_start("start_time", width).alias("bucket"),
        "result",
        "duration_sec",
        (F.lit(True) if kept_from is None else kept_from <= bucket_start("start_time", width)).alias(
            "_in_range"
        ),
        (F.lit(None).cast("timestamp_ntz") if kept_from is None else kept_from).alias("_kept_from"),
        (F.lit(1) if weight is None else F.col(weight)).cast("long").alias("_n"),
    )
    per_bucket = b.groupBy(*by, "bucket").agg(
        *_measure_aggregates(F.col("_in_range"), F.col("_n")),
        F.max("_in_range").alias("_in_range"),
        F.min("_kept_from").alias("_kept_from"),
    )
    order = Window.partitionBy(*by).orderBy("bucket") if by else Window.orderBy("bucket")
    with_prev = per_bucket.withColumn("_prev", F.lag("bucket").over(order)).where(F.col("_in_range"))
    first = F.when(F.col("_prev").isNull(), F.col("bucket")).otherwise(
        F.col("_prev") + step
        if kept_from is None
        else F.greatest(F.col("_prev") + step, F.col("_kept_from"))
    )
    grid = with_prev.withColumn("_at", F.explode(F.sequence(first, F.col("bucket"), step)))
    here = F.col("_at") == F.col("bucket")
    blanked = grid.select(
        *by,
        F.col("_at").alias("bucket"),
        *[
            F.when(here, F.col(c)).alias(c)
            for c in ("success", "failure", "aborted", "_dmin", "_dmax", "_dsum", "_dcnt", "_ssum", "_scnt", "_sq")
        ],
    )
    return blanked.select(*by, "bucket", *_finish_measures())


def outcome_counts(builds: DataFrame, by: Sequence[str] = ("job",), width: str = "day") -> DataFrame:
    """Success, failure and abort counts per group and bucket over all
    history, for buckets with at least one known-result build (no grid)."""
    b = known_builds(builds).select(*by, bucket_start("start_time", width).alias("bucket"), "result")
    r = F.col("result")
    return (
        b.groupBy(*by, "bucket")
        .agg(
            F.count_if(r == F.lit("SUCCESS")).alias("success"),
            F.count_if(r == F.lit("FAILURE")).alias("failure"),
            F.count_if(r == F.lit("ABORTED")).alias("aborted"),
        )
        .withColumn("total", F.col("success") + F.col("failure"))
    )


def duration_extremes(builds: DataFrame, by: Sequence[str] = ("job",), width: str = "day") -> DataFrame:
    """Shortest, longest and mean (unrounded) duration of any known outcome
    per group and bucket over all history."""
    b = known_builds(builds).select(
        *by, bucket_start("start_time", width).alias("bucket"), "duration_sec"
    )
    d = F.col("duration_sec")
    return b.groupBy(*by, "bucket").agg(
        F.min(d).alias("duration_sec_min"),
        F.max(d).alias("duration_sec_max"),
        F.avg(d).alias("duration_sec_avg"),
    )


def success_duration_quantiles(
    builds: DataFrame, by: Sequence[str] = ("job",), width: str = "day"
) -> DataFrame:
    """Mean, exact median and exact 90th percentile minutes of successful
    builds per group and bucket with at least one success, all history."""
    b = builds.where(
        (F.col("result") == F.lit("SUCCESS")) & F.col("start_time").isNotNull()
    ).select(*by, bucket_start("start_time", width).alias("bucket"), "duration_sec")
    d = F.col("duration_sec")
    return b.groupBy(*by, "bucket").agg(
        F.count(F.lit(1)).alias("successes"),
        tenths(F.sum(d), F.count(d) * F.lit(60)).alias("success_duration_min_avg"),
        quantile_minutes(F.percentile(d, F.lit(0.5))).alias("success_duration_min_50th"),
        quantile_minutes(F.percentile(d, F.lit(0.9))).alias("success_duration_min_90th"),
    )


def approx_success_duration_quantiles(
    builds: DataFrame, by: Sequence[str] = ("job",), accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile seconds of successful builds
    over all history.  A mergeable quantile sketch per group keeps memory
    bounded however large a group grows; with the default accuracy the rank
    error is at most ``n / accuracy``."""
    b = builds.where(F.col("result") == F.lit("SUCCESS")).select(*by, "duration_sec")
    q = F.percentile_approx("duration_sec", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        b.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("successes"), q.alias("_q"))
        .select(*by, "successes", F.col("_q")[0].alias("p50_sec"), F.col("_q")[1].alias("p90_sec"))
    )


def bucket_grid(builds: DataFrame, by: Sequence[str] = ("job",), width: str = "day") -> DataFrame:
    """Every bucket from each group's first to its last known-result build,
    with the number of builds in it (0 for an empty bucket)."""
    by = list(by)
    b = known_builds(builds).select(*by, bucket_start("start_time", width).alias("bucket"))
    counts = b.groupBy(*by, "bucket").agg(F.count(F.lit(1)).alias("builds"))
    span = b.groupBy(*by).agg(F.min("bucket").alias("_lo"), F.max("bucket").alias("_hi"))
    grid = span.select(
        *by, F.explode(F.sequence("_lo", "_hi", bucket_step(width))).alias("bucket")
    )
    renamed = {k: f"_by_{i}" for i, k in enumerate(by)}
    c = counts.withColumnsRenamed({**renamed, "bucket": "_bucket"})
    cond = [grid[k].eqNullSafe(c[renamed[k]]) for k in by] + [grid["bucket"] == c["_bucket"]]
    return grid.join(c, on=cond, how="left").select(
        *[grid[k] for k in by],
        grid["bucket"],
        F.coalesce(c["builds"], F.lit(0).cast("long")).alias("builds"),
    )


def distinct_nodes(builds: DataFrame) -> DataFrame:
    """Nodes each job has used, with how many builds ran on each; null and
    empty node names are separate groups."""
    return builds.groupBy("job", "node").agg(F.count(F.lit(1)).alias("builds"))


def range_totals(stats: DataFrame, by: Sequence[str] = ("job", "node")) -> DataFrame:
    """Sums bucket statistics over the report range per group, with the
    failure rate of the sums."""
    t = stats.groupBy(*by).agg(
        F.sum("success").alias("success"),
        F.sum("failure").alias("failure"),
        F.sum("aborted").alias("aborted"),
        F.sum("total").alias("total"),
    )
    return t.withColumn("failure_pct", F.coalesce(percent("failure", "total"), F.lit(0.0)))


def latest_bucket(stats: DataFrame, by: Sequence[str] = ("job",), columns: Sequence[str] = ()) -> DataFrame:
    """The row with the greatest bucket per group (the report's summary box)."""
    cols = ["bucket", *columns]
    picked = stats.groupBy(*by).agg(F.max_by(F.struct(*cols), "bucket").alias("_row"))
    return picked.select(*by, *[F.col("_row")[c].alias(c) for c in cols])
