from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from airstrata.llm.corpus import read_table
from airstrata.llm.vocabulary import encode_in_slices, load_vocabulary
from airstrata.sources.scratch import materialize
from tests.llm.samples import DOCUMENT_SCHEMA, make_df, generate_prose

# Synthetic documents: clean text, exact and near duplicates, all-caps text and an email address.
INJECTED_DOCUMENTS = {
    -5: generate_prose(10, 300),
    -4: generate_prose(10, 300),
    -3: generate_prose(10, 295),
    -2: generate_prose(11, 300).upper().replace(" ", "!! "),
    -1: f"{generate_prose(12, 200)} Write to kim@example.org today.",
}


def test_each_stage_transforms_injected_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    rows = [
        (doc_id, text, "en", "a planted source", len(text))
        for doc_id, text in INJECTED_DOCUMENTS.items()
    ]
    docs_df = read_table(spark, corpus_dir, "documents").union(
        make_df(spark, rows, DOCUMENT_SCHEMA)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(docs_df.filter("doc_id < 0").orderBy("doc_id").collect())

    ids_by_stage = [[row.doc_id for row in stage_rows] for stage_rows in stage_outputs]
    assert ids_by_stage == [
        [-5, -4, -3, -1],
        [-5, -1],
        [-5, -1],
        [-5, -5, -1, -1],
        [-5, -5, -1, -1],
    ]
    expected_texts = [
        INJECTED_DOCUMENTS[-5],
        INJECTED_DOCUMENTS[-1].replace("kim@example.org", "[EMAIL]"),
    ]
    assert [(row.text, row.n_chars) for row in stage_outputs[2]] == [
        (text, len(text)) for text in expected_texts
    ]
    assert [
        load_vocabulary().processor.decode(row.token_ids)
        for row in stage_outputs[4][::2]
    ] == expected_texts


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_and_empty_input(
    spark, corpus_folder, odd_documents, no_documents, stage
):
    result_df = stage(spark, odd_documents, corpus_folder)
    assert {1, 6} <= {row.doc_id for row in result_df.collect()}
    assert (
        stage is corpus_pipeline.encode_texts or result_df.dtypes == no_documents.dtypes
    )
    assert stage(spark, no_documents, corpus_folder).collect() == []


def test_pipeline_outputs_token_ids_that_round_trip(spark, data_dir):
    rows = corpus_pipeline.run(spark, str(data_dir / "sf0.001")).collect()
    assert all(row.round_trip and row.n_tokens > 0 for row in rows)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}


def test_encoding_releases_arrow_memory_after_each_slice(monkeypatch):
    mock_pool = Mock()
    monkeypatch.setattr("pyarrow.default_memory_pool", lambda: mock_pool)
    monkeypatch.setattr("airstrata.llm.vocabulary.SLICE_BYTES", 3)
    slices = list(encode_in_slices(load_vocabulary(), [b"first", b"second", b"third"]))
    assert mock_pool.release_unused.call_count == len(slices) == 3
