"""Ready-made corpus jobs: each takes the session and the folder of tables.

Tokenizer files are looked up in ``tokenizer_dir``, which defaults to the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildmeter.llm import (
    chat,
    divergence,
    exact_duplicates,
    line_runs,
    mixing,
    near_duplicates,
    nearest,
    pages,
    pieces,
    quality,
    resampling,
    token_files,
    vectors,
)
from buildmeter.sources.tables import read_table

PIECE_MODEL, BYTE_TOKENIZER = "piece_bpe_32k.model", "byte_bpe_50k.json"


def tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def chat_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations rendered as chats, without snapshots of longer ones."""
    return chat.formatted_chats(read_table(spark, tables_dir, "conversations"))


def piece_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document, and whether each
    decodes to its text."""
    return pieces.encoded(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL, tokenizer_dir))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of 0.93."""
    return vectors.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_duplicates.exact_duplicate_groups(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of sources takes from each document."""
    return mixing.mixed_words(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without later copies of lines of two words or more, and of whole
    runs of lines of 50 words or more."""
    return line_runs.without_repeated_runs(read_table(spark, tables_dir, "documents"), line_words=2)


def near_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from ``labels``; a source is a site and
    its languages are the site's sections."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality.fit_classifier(documents, read_table(spark, tables_dir, "labels"))
    return quality.document_quality(documents, model, F.col("source"), F.col("lang"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_texts(read_table(spark, tables_dir, "pages"))


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents written to seekable token files, as read back from these."""
    return token_files.token_file_digest(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, among all."""
    return nearest.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A weighted draw of the tenth of all documents that most resembles ``benchmark``."""
    return resampling.importance_ranks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
