"""Landed build details as a table bucketed by build.

A collection run looks up the documents of a few builds among all that ever landed.
In this table the documents of a build lie in one bucket, so the lookup and the
choice of each build's document move build keys between machines, never payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

KEY = ("job", "number")


def land_details(docs: DataFrame, table: str, buckets: int) -> None:
    """Appends documents to ``table``, which the first call creates: one sorted file
    per bucket and call.  Read it with ``spark.table``.

    ``buckets`` is fixed once the table exists.  Spark uses the buckets of a join if
    there are at least as many as shuffle partitions (``spark.sql.shuffle.partitions``)."""
    (
        docs.repartition(buckets, *KEY)
        .write.mode("append")
        .bucketBy(buckets, *KEY)
        .sortBy(*KEY)
        .saveAsTable(table)
    )
