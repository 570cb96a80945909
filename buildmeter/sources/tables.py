"""Reading the landed tables.

Every reader takes the folder that holds the tables as an argument; the
tables are Parquet, one per name.  Column pruning and filter pushdown are left
to Catalyst: callers select only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_DOCS = "listing_docs"
DETAIL_DOCS = "detail_docs"
BUILD_RECORDS = "build_records"
CI_JOBS = "ci_jobs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def listing_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_DOCS)


def detail_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DETAIL_DOCS)


def build_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BUILD_RECORDS)


def ci_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CI_JOBS)
