"""Following the JSON-lines store that the older collector still writes.

Each batch reads the lines appended since the last one and adds them to a Parquet
store of record lines, numbered by their position in the file.  The later line of a
build wins when the store is read, however much later it came, so a batch that is run
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buildmeter.operators.store import store_builds
from buildmeter.schemas import RECORD_COLUMNS, RECORD_DDL
from buildmeter.sources.growing_lines import GrowingLines
from buildmeter.sources.store_table import read_store


def record_lines(lines: DataFrame) -> DataFrame:
    """Store lines from ``lines(file, position, line)``; fails on a line that is not
    one JSON object."""
    # Wrapped, because the parser would stop after the first value of a line.
    wrapped = F.concat(F.lit('{"record":'), "line", F.lit(',"end":1}'))
    parsed = F.from_json(wrapped, f"record struct<{RECORD_DDL}>, end int", {"mode": "FAILFAST", "allowSingleQuotes": "false"})
    complete = F.when(parsed["record"].isNotNull(), parsed["record"]).otherwise(
        F.raise_error(F.concat(F.lit("not a build record: "), "file", F.lit(" at "), F.col("position").cast("string"))).cast(f"struct<{RECORD_DDL}>")
    )
    rows = lines.select("file", "position", F.explode(F.array(complete)).alias("record"))
    own = {"job": F.url_decode(F.regexp_extract("file", r"^(.*)\.json$", 1)), "line_no": F.col("position")}
    return rows.select(*(own.get(c, F.col("record")[c]).alias(c) for c in RECORD_COLUMNS))


def follow_legacy_store(
    spark: SparkSession, folder: str, store_path: str, checkpoint_path: str, available_now: bool = True, interval: str = "5 minutes"
) -> StreamingQuery:
    """Keeps the store at ``store_path`` up to date with the ``<job>.json`` files in
    ``folder``: until caught up (``available_now``) or every ``interval``.  Read the
    build table with :func:`followed_builds`."""
    spark.dataSource.register(GrowingLines)
    lines = spark.readStream.format("growing_lines").option("path", folder).option("suffix", ".json").load()
    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, _: record_lines(batch).write.mode("append").partitionBy("job").parquet(store_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def followed_builds(spark: SparkSession, store_path: str) -> DataFrame:
    """The build table as of the last batch."""
    return store_builds(read_store(spark, store_path))
