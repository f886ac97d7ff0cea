"""The corpus pipeline on odd rows and on the generated documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_their_promises(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001)
        path = f"{corpus_pipeline.materialize(kept, 'test').inputFiles()[0]}"
        written = spark.read.parquet(os.path.dirname(path))
        assert written.count() > 0
        if name == "packing":
            assert "sequence_id" in written.columns
        else:
            assert written.columns == docs.columns
            ids = {r.doc_id for r in written.select("doc_id").collect()}
            assert ids <= {r.doc_id for r in docs.select("doc_id").collect()}
        docs = written


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_accept_odd_rows(spark, sf0001, name, stage):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (None, "the of and to", None, "s", 1)]
    rows += [(3, "the of and to in that", "en", None, 9)] * 2
    docs = spark.createDataFrame(rows, schema)
    assert stage(spark, docs, sf0001).count() >= 1
    assert stage(spark, docs.limit(0), sf0001).count() == 0
