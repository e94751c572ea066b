from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airstrata.llm import language_id, queries
from airstrata.llm.corpus import read_table
from airstrata.llm.language_id import NgramHasher, fit_language_model, identify_language
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_df, generate_prose, make_text_df

LABELLED_SCHEMA = "text string, lang string"


def extract_ngrams(text):
    padded = (
        "  " + "".join(char.lower() if char.isalpha() else " " for char in text) + " "
    )
    ngrams = (
        padded[end - n : end] for end in range(3, len(padded) + 1) for n in (1, 2, 3)
    )
    return [ngram for ngram in ngrams if ngram.strip()]


def test_posteriors_match_unhashed_naive_bayes(spark):
    train_rows = [
        ("The cat, the hat", "en"),
        ("that", "en"),
        ("Le thé et le chat", "fr"),
    ]
    hasher = NgramHasher(bits=20)
    model = fit_language_model(
        make_df(spark, train_rows, LABELLED_SCHEMA), hasher, smoothing=0.5
    )

    def likelihood(text, language):
        texts = [text for text, label in train_rows if label == language]
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        total = counts.total() + 0.5 * 2**20
        return len(texts) * math.prod(
            (counts[ngram] + 0.5) / total for ngram in extract_ngrams(text)
        )

    for row in identify_language(
        make_text_df(spark, ["at", "THÉ 42", "le hat"]), model
    ).collect():
        joint = {language: likelihood(row.text, language) for language in ("en", "fr")}
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-5
        )


def test_ngram_counts_are_independent_of_batch_size(monkeypatch):
    def count_ngrams():
        texts = pa.array(["ab", None, generate_prose(0, 900), "é"])
        counts = Counter()
        for rows, starts, buckets in NgramHasher().sparse_batches(texts):
            row_indices = np.repeat(rows, np.diff(starts, append=len(buckets)))
            counts.update(cell for cell in zip(row_indices, buckets) if cell[1] < 2**16)
        return counts

    expected = count_ngrams()
    monkeypatch.setattr(language_id, "BATCH_CHARACTERS", 17)
    assert count_ngrams() == expected


def test_language_ties_break_alphabetically(spark):
    model = fit_language_model(
        make_df(spark, [("same", "nl"), ("same", "de")], LABELLED_SCHEMA)
    )
    row = identify_language(make_text_df(spark, ["same"]), model).first()
    assert (row.lang_pred, row.score) == ("de", 0.5)


def test_handles_edge_cases_and_conflicting_columns(odd_documents, no_documents):
    model = fit_language_model(odd_documents)
    rows = identify_language(odd_documents, model).collect()
    assert model.languages == ["en", "fr"] and len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_language(no_documents, model).collect() == []
    untrained_predictions = identify_language(
        odd_documents, fit_language_model(no_documents)
    )
    assert {row.lang_pred for row in untrained_predictions.collect()} == {"und"}


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many languages"):
        fit_language_model(
            make_df(spark, [("a", str(n)) for n in range(513)], LABELLED_SCHEMA)
        )


def test_held_out_accuracy(spark, corpus_folder):
    predictions = queries.predicted_languages(spark, corpus_folder).filter("held_out")
    rows = predictions.join(
        read_table(spark, corpus_folder, "documents"), "doc_id"
    ).collect()
    assert len(rows) > 150 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.98 * len(rows)
