"""Compacting a build store that many small appends have scattered.

The store lives in generations: folders of which the newest complete one counts.
Compaction writes the next generation with one line per build and as many files as
the data needs, and then marks it complete, so a reader sees either the old store or
the new one and a run that dies changes nothing.  Earlier generations stay for the
readers that have begun with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildmeter.operators.store import KEY, latest_lines
from buildmeter.plans.publish import StoreLock, latest_version, mark_complete, new_version_name
from buildmeter.schemas import RECORD_COLUMNS
from buildmeter.sources.store_table import read_store

FILE_BUILDS = 1_000_000


def store_generation(spark: SparkSession, root: str) -> str | None:
    """The folder to read from and append to: a store for
    :mod:`buildmeter.sources.store_table`."""
    return latest_version(spark, root)


def first_generation(records: DataFrame, root: str) -> str:
    """Starts a store with record lines as they are."""
    spark = records.sparkSession
    path = f"{root.rstrip('/')}/{new_version_name(spark, root)}"
    records.select(*RECORD_COLUMNS).write.partitionBy("job").parquet(path)
    mark_complete(spark, path)
    return path


def compact_store(spark: SparkSession, root: str, file_builds: int = FILE_BUILDS) -> str | None:
    """Writes a compact generation of the store and returns its folder, or None if
    every job has one line per build and no more than a file per ``file_builds``
    builds already.  Appends must wait: the store is locked meanwhile."""
    with StoreLock(spark, root):
        current = store_generation(spark, root)
        lines = read_store(spark, current, with_file=True)
        builds = lines.groupBy(*KEY).agg(F.count("*").alias("lines")).groupBy("job").agg(F.count("*").alias("builds"), F.max("lines").alias("lines"))
        sizes = builds.select("job", "lines", F.ceil(F.col("builds") / file_builds).alias("files")).checkpoint(eager=True)
        files = lines.select("job", "file").distinct().groupBy("job").agg(F.count("*").alias("present"))
        if sizes.join(files, "job").where("lines > 1 or present > files").isEmpty():
            return None
        compact = latest_lines(lines.select(*RECORD_COLUMNS)).drop("lines").join(sizes.select("job", "files"), "job")
        target = f"{root.rstrip('/')}/{new_version_name(spark, root)}"
        (
            compact.repartition("job", F.pmod(F.xxhash64("number"), "files"))
            .sortWithinPartitions("job", "number")
            .select(*RECORD_COLUMNS)
            .write.partitionBy("job")
            .parquet(target)
        )
        mark_complete(spark, target)
        return target
