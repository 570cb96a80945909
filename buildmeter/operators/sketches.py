"""Summaries of a fixed size that merge: durations per day and nodes per job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranks are off by about 0.3 % with this size.
QUANTILE_SIZE = 1000
# Exact up to 2**13 nodes, beyond that off by about 1 %.
NODE_SIZE_LOG2 = 13


def daily_duration_sketches(builds: DataFrame) -> DataFrame:
    """Per job and day, how many builds succeeded and a sketch of their durations."""
    done = builds.where((F.col("result") == "SUCCESS") & F.col("start_time").isNotNull() & F.col("duration_sec").isNotNull())
    return done.groupBy("job", F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("successes"), F.kll_sketch_agg_bigint("duration_sec", QUANTILE_SIZE).alias("durations")
    )


def rolling_duration_quantiles(daily: DataFrame, days: int = 28) -> DataFrame:
    """Per job and day, median and 90th percentile of the successful builds of the last
    ``days`` days, from :func:`daily_duration_sketches` alone.

    Every day from a job's first to its last has a row; quantiles are durations that
    occurred, or null where there was no build."""
    span = daily.groupBy("job").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = span.select("job", F.explode(F.sequence("first", "last")).alias("day"))
    covers = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    reached = daily.select("job", F.col("day").alias("_from"), "successes", "durations", covers.alias("_later"))
    merged = (
        reached.groupBy("job", F.date_add("_from", F.col("_later")).alias("day"))
        .agg(F.sum("successes").alias("successes"), F.kll_merge_agg_bigint("durations", QUANTILE_SIZE).alias("durations"))
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("durations", F.lit(q))
    return grid.join(merged, ["job", "day"], "left").select(
        "job", "day", F.coalesce("successes", F.lit(0)).alias("successes"), quantile(0.5).alias("p50_sec"), quantile(0.9).alias("p90_sec")
    )


def shared_nodes(builds: DataFrame) -> DataFrame:
    """Per pair of jobs, about how many nodes either and both have used; builds
    without a node name don't count.  One sketch a job is all that is compared."""
    used = builds.where("node != ''").groupBy("job").agg(F.theta_sketch_agg("node", NODE_SIZE_LOG2).alias("nodes"))
    a, b = (used.select(F.col("job").alias(f"job_{x}"), F.col("nodes").alias(f"_{x}")) for x in "ab")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return a.join(b, F.col("job_a") < F.col("job_b")).select(
        "job_a", "job_b", size("_a").alias("nodes_a"), size("_b").alias("nodes_b"), size(F.theta_intersection("_a", "_b")).alias("shared")
    )
