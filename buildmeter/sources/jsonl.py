"""The JSON-lines store of the older collector: one file per job, named after
the job, one compact JSON object per build.

Export writes each job's lines in one task, because the older collector reads
one file per job; the job's rows are range-partitioned so jobs spread over
tasks.  Import reads every file with the record schema, takes the job from the
file name and lets the last line of a repeated build win, using the line's
position in its file (block start, then row order within the split).
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildmeter.functions.columns import STORE_TIME_FORMAT
from buildmeter.schemas import JSONL_RECORD_DDL

LINE_FIELDS = (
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

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": STORE_TIME_FORMAT}


def jsonl_lines(builds: DataFrame) -> DataFrame:
    """``job, number, line``: each build as one compact JSON object with
    explicit nulls, ``node`` written as ``slave``."""
    b = builds.withColumnRenamed("node", "slave")
    return b.select(
        "job", "number", F.to_json(F.struct(*LINE_FIELDS), _JSON_OPTIONS).alias("line")
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def job_file_name(job: str) -> str:
    """``<job>.json``.  Characters that file systems or Spark's reader treat
    specially, such as ``/``, ``:`` and a leading ``_``, are percent-encoded."""
    name = quote(job, safe="")
    return f"{'%%%02X' % ord(name[0]) + name[1:] if name[:1] in ('_', '.') else name}.json"


def write_jsonl_store(lines: DataFrame, path: str) -> list[str]:
    """Writes ``<path>/<job>.json`` per job from :func:`jsonl_lines` output and
    returns the file paths.  ``path`` must not exist yet."""
    spark = lines.sparkSession
    fs, root, jvm = _hadoop_fs(spark, path)
    if fs.exists(root):
        raise FileExistsError(path)
    staging = f"{path}/_staging-{uuid.uuid4().hex}"
    (
        lines.repartition("job")
        .sortWithinPartitions("job", "number")
        .select("job", "line")
        .write.partitionBy("job")
        .option("compression", "none")
        .text(staging)
    )
    written = []
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("job="):
            continue
        job = unquote(name[len("job="):])
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        target = jvm.org.apache.hadoop.fs.Path(root, job_file_name(job))
        # All of a job's lines were written by one task, hence one part file.
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for job {job}, found {len(parts)}")
        if not fs.rename(parts[0], target):
            raise OSError(f"could not move the lines of job {job} to {target}; they are still in {staging}")
        written.append(target.toString())
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return written


def read_jsonl_store(spark: SparkSession, path: str) -> DataFrame:
    """Reads ``<job>.json`` files under ``path`` into the typed build table,
    failing on any line that is not valid JSON.  Where a number appears on
    several lines of one file, the last line wins."""
    raw = (
        spark.read.schema(JSONL_RECORD_DDL)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", STORE_TIME_FORMAT)
        .json(f"{path.rstrip('/')}/*.json")
    )
    positioned = raw.select(
        "*",
        # Encoded twice: by this module for the file system, and by Spark for the metadata column.
        F.url_decode(F.url_decode(F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1))).alias("job"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    rest = [c for c in LINE_FIELDS if c != "number"]
    latest = positioned.groupBy("job", "number").agg(
        F.max_by(F.struct(*rest), F.struct("_file", "_block", "_row")).alias("_l")
    )
    return latest.select(
        "job",
        "number",
        *[F.col("_l")[c].alias("node" if c == "slave" else c) for c in rest],
    )
