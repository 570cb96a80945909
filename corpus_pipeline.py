"""From raw documents to sampled piece encodings of a clean, mixed corpus.

Every stage takes the session, the documents its predecessor kept and the folder
of tables.  ``run`` writes each stage's result to the session's shared folder, so
a lost executor repeats part of one stage at most.

Documents may repeat a ``doc_id`` or have none, so the stages tell rows apart by a
key of their own, which the first one adds and the mix, where rows repeat, takes away.
Columns beyond those of ``documents`` pass through to the mix unchanged, whatever
their names; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildmeter.llm import exact_duplicates, jobs, mixing, near_duplicates, pieces, quality
from buildmeter.session import saved
from buildmeter.sources.tables import read_table

ROW_KEY = {"tells_rows_apart": True}


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = quality.fit_classifier(docs, read_table(spark, tables_dir, "labels"))
    return _kept(docs, lambda rows: quality.document_quality(rows, model, F.col("source"), F.col("lang")))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _kept(docs, exact_duplicates.exact_duplicate_groups)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _kept(docs, near_duplicates.near_duplicate_groups)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    docs, key = _keyed(docs)
    return mixing.mixed_documents(docs, key=key).drop(key)


def piece_encodings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pieces.encoded(docs, jobs.tokenizer_file(jobs.PIECE_MODEL, None))


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows apart, and its name; saved, so that
    every later read sees the same keys.

    The column is known by its metadata, whatever other columns a table has."""
    for field in docs.schema:
        if field.metadata == ROW_KEY:
            return docs, field.name
    key, taken = "row_key", {name.lower() for name in docs.columns}
    while key in taken:
        key += "_"
    return saved(docs.withColumn(key, F.monotonically_increasing_id().alias(key, metadata=ROW_KEY)), "keyed-documents"), key


def _kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``decide`` keeps when their key stands in for ``doc_id``."""
    docs, key = _keyed(docs)
    decisions = decide(docs.withColumn("doc_id", F.col(key)))
    rejected = decisions.where("not kept").select(F.col("doc_id").alias(key))
    return docs.join(rejected, key, "left_anti").select(docs.columns)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("mixing", mixed_sources),
    ("piece encoding", piece_encodings),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
