"""Column expressions shared by the ingest, store and statistics operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.  Nothing reads the session time zone: build
times are zoneless wall-clock values (``timestamp_ntz``) and every zone
conversion names its zone explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three outcomes the statistics understand; anything else is "unknown".
KNOWN_RESULTS = ("SUCCESS", "FAILURE", "ABORTED")

# Text form of times in the JSON-lines store: zoneless, whole seconds.
STORE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
STORE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Parameter names the gating system puts on the builds it triggers.
PROJECT_PARAMETER = "ZUUL_PROJECT"
BRANCH_PARAMETER = "ZUUL_BRANCH"
CHANGE_PARAMETER = "ZUUL_CHANGE"
PIPELINE_PARAMETER = "ZUUL_PIPELINE"


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(n: Column | str, d: int) -> Column:
    """Integer division rounding towards minus infinity, exact on longs."""
    n = col(n)
    return ((n - F.pmod(n, F.lit(d))) / F.lit(d)).cast("long")


def wall_clock(epoch_ms: Column | str, tz: Column | str) -> Column:
    """Local wall-clock time in zone ``tz`` of an epoch in milliseconds,
    floored to the whole second, as ``timestamp_ntz``."""
    utc = F.timestamp_add("SECOND", floor_div(epoch_ms, 1000), _ntz_epoch())
    return F.convert_timezone(F.lit("UTC"), col(tz), utc)


def parse_store_time(text: Column | str) -> Column:
    """Store text ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; any other form
    (or an impossible date) gives null.  No zone conversion takes place, so a
    repeated daylight-saving hour stays as written."""
    text = col(text)
    return F.when(text.rlike(STORE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_store_time(ts: Column | str) -> Column:
    return F.date_format(col(ts), STORE_TIME_FORMAT)


def day_bucket(ts: Column | str) -> Column:
    """Midnight that starts the calendar date of a zoneless time."""
    return F.to_date(col(ts)).cast("timestamp_ntz")


def hour_bucket(ts: Column | str) -> Column:
    """The time with minutes and seconds set to zero, computed without any
    zone so daylight-saving days keep all their hours."""
    ts = col(ts)
    return F.timestamp_add("HOUR", F.hour(ts), day_bucket(ts))


BUCKET_WIDTHS = ("hour", "day")


def bucket_start(ts: Column | str, width: str | Column) -> Column:
    """Start of the hourly or daily bucket of ``ts``; ``width`` is ``"hour"``,
    ``"day"`` or a column holding one of them per row."""
    if isinstance(width, Column):
        return F.when(width == F.lit("hour"), hour_bucket(ts)).otherwise(day_bucket(ts))
    if width == "day":
        return day_bucket(ts)
    if width == "hour":
        return hour_bucket(ts)
    raise ValueError(f"bucket width must be one of {BUCKET_WIDTHS}, not {width!r}")


def bucket_step(width: str | Column) -> Column:
    if isinstance(width, Column):
        return F.when(width == F.lit("hour"), F.make_dt_interval(hours=F.lit(1))).otherwise(
            F.make_dt_interval(days=F.lit(1))
        )
    if width not in BUCKET_WIDTHS:
        raise ValueError(f"bucket width must be one of {BUCKET_WIDTHS}, not {width!r}")
    return F.expr(f"INTERVAL 1 {width.upper()}")


def next_bucket_after(ts: Column | str, width: str | Column) -> Column:
    """The first bucket whose start lies strictly after ``ts``."""
    return bucket_start(ts, width) + bucket_step(width)


def width_for_range(range_hours: Column | str) -> Column:
    """Hourly buckets for report ranges of up to a day, daily beyond."""
    return F.when(col(range_hours) <= 24, F.lit("hour")).otherwise(F.lit("day"))


def range_start(as_of: Column | str, range_hours: Column | str | int) -> Column:
    hours = F.lit(range_hours) if isinstance(range_hours, int) else col(range_hours)
    return F.timestamp_add("HOUR", -hours, col(as_of))


def ntz_literal(value: str) -> Column:
    """A zoneless timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(value).cast("timestamp_ntz")


def tenths(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to one decimal, ties to even,
    computed exactly in integer arithmetic and returned as a double.  Null
    when the denominator is zero or null."""
    n = numerator.cast("long") * F.lit(10)
    d = denominator.cast("long")
    rem = F.pmod(n, d)
    quot = ((n - rem) / d).cast("long")
    twice = rem * F.lit(2)
    up = (twice > d) | ((twice == d) & (F.pmod(quot, F.lit(2)) == 1))
    rounded = quot + up.cast("long")
    return F.when(d > 0, rounded / F.lit(10.0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Share of ``total`` in percent, rounded to one decimal; null when the
    total is zero."""
    return tenths(col(part) * F.lit(100), col(total))


def change_url(review_url: Column | str, change_id: Column | str) -> Column:
    """Review link for a change: the base URL followed by the id, null when
    there is no id."""
    return F.concat(col(review_url), col(change_id))


def parameter(params: Column | str, name: str) -> Column:
    """Value of a build parameter by exact name; the last occurrence wins,
    null when absent."""
    matches = F.filter(col(params), lambda p: p["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def report_title(job: Column | str, range_hours: Column | str) -> Column:
    """``<job> for last <n> hours`` up to a day, else whole days, floored."""
    hours = col(range_hours)
    return F.when(
        hours <= 24, F.concat(col(job), F.lit(" for last "), hours.cast("string"), F.lit(" hours"))
    ).otherwise(
        F.concat(col(job), F.lit(" for last "), floor_div(hours, 24).cast("string"), F.lit(" days"))
    )


def day_label(ts: Column | str) -> Column:
    """``04-Nov-2024`` style label (two-digit day, English month, year)."""
    return F.date_format(col(ts), "dd-MMM-yyyy")


def hour_label(ts: Column | str) -> Column:
    return F.date_format(col(ts), "HH:mm")


def total_label(total: Column | str) -> Column:
    return F.concat(col(total).cast("string"), F.lit(" total jobs"))
