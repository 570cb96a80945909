"""Which builds a store holds, as one bit each.

A row has the bits of up to 32,768 build numbers of a job, so finding new builds
reads a few kilobytes where the stored keys would be hundreds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBERS_DDL = "job string, number_range bigint, numbers binary"
KEY = ("job", "number_range")


def number_bitmaps(builds: DataFrame) -> DataFrame:
    """The bits of ``builds(job, number)``; repeats don't matter."""
    return builds.groupBy("job", F.bitmap_bucket_number("number").alias("number_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("numbers")
    )


def merged_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*KEY).agg(F.bitmap_or_agg("numbers").alias("numbers"))


def has_number(numbers: Column) -> Column:
    """Whether ``numbers`` has the bit of the row's ``number``; false without bits."""
    position = F.bitmap_bit_position("number")
    byte = F.conv(F.hex(F.substring(numbers, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def with_stored(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The ``rows`` whose job and number have a bit in ``bitmaps``.

    The rows stay where they are: the bits, 125 MB for a billion builds, go to them."""
    return _matched(rows, bitmaps, "left_semi")


def without_stored(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The ``rows`` whose job and number have no bit in ``bitmaps``, found like those
    of :func:`with_stored`."""
    return _matched(rows, bitmaps, "left_anti")


def with_mark(rows: DataFrame, bitmaps: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name``, whether their job and number have a bit in
    ``bitmaps``, of which a job has one row per range."""
    marked = rows.join(_bits(bitmaps), _same_range(), "left")
    return marked.select(*rows.columns, has_number(F.col("_numbers")).alias(name))


def _matched(rows: DataFrame, bitmaps: DataFrame, how: str) -> DataFrame:
    return rows.join(_bits(bitmaps), _same_range() & has_number(F.col("_numbers")), how)


def _bits(bitmaps: DataFrame) -> DataFrame:
    return F.broadcast(bitmaps.select(F.col("job").alias("_job"), F.col("number_range").alias("_range"), F.col("numbers").alias("_numbers")))


def _same_range() -> Column:
    return (F.col("job") == F.col("_job")) & (F.bitmap_bucket_number("number") == F.col("_range"))
