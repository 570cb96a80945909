"""All stages of the corpus pipeline, on odd rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from buildmeter.sources.tables import read_table
from support import data_dir

CLASHES = ("row_key", "copies", "first_word", "turn", "blocks", "node", "size", "kept", "document")


def _tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    read_table(spark, data_dir("odd"), "labels").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("rows", ["all", "none"])
def test_every_stage_on_odd_tables(spark, scratch_dir, rows):
    docs = read_table(spark, data_dir("odd"), "documents").limit(10_000 if rows == "all" else 0)
    given = docs.withColumns({name: F.lit("mine") for name in CLASHES})
    _tables(spark, scratch_dir, given)
    stage = read_table(spark, scratch_dir, "documents")
    for name, function in corpus_pipeline.STAGES[:-1]:
        before = stage.count()
        stage = corpus_pipeline.saved(function(spark, stage, scratch_dir), "stage")
        assert set(given.columns) <= set(stage.columns)
        assert stage.where(" or ".join(f"{c} is distinct from 'mine'" for c in CLASHES)).isEmpty()
        assert name == "mixing" or stage.count() <= before
    assert stage.columns == given.columns and stage.isEmpty() == (rows == "none")
    texts = docs.where("text is not null").select("doc_id").distinct()
    assert stage.join(texts, "doc_id", "left_anti").where("doc_id is not null").isEmpty()
    assert corpus_pipeline.run(spark, scratch_dir).where("not restored and ids is null").isEmpty()
