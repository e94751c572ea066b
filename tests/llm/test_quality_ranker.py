from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from airstrata.llm import corpus, queries
from airstrata.llm.bradley_terry import fit_weights
from airstrata.llm.quality_ranker import (
    fit_ranker,
    preferences_from_labels,
    quantile_threshold,
    with_strength,
    with_quality_decision,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_prose,
    make_text_df,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def ranker(spark, corpus_folder):
    return corpus.train_ranker(spark, corpus_folder)


def collect_verdicts(documents, ranker, quantile=None):
    scored_df = with_strength(documents, ranker)
    return with_quality_decision(
        scored_df, quantile_threshold(scored_df, ranker, quantile)
    ).collect()


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 4))
    true_weights = np.array([1.5, -1, 0, 0.5])
    left, right = rng.integers(300, size=(2, 30_000))
    left_wins = (
        rng.logistic(size=30_000) < (features[left] - features[right]) @ true_weights
    )
    weights = fit_weights(
        features,
        np.where(left_wins, left, right),
        np.where(left_wins, right, left),
        1e-6,
    )
    assert weights == pytest.approx(true_weights, abs=0.05)


def test_pairs_are_capped_and_prefer_positive_label(spark):
    labels = make_df(
        spark, [*((n, n % 3) for n in range(300)), (None, 1), (7, None)], LABEL_SCHEMA
    )
    pairs = preferences_from_labels(labels, rows_per_label=20, partners=3).collect()
    assert len(set(pairs)) == len(pairs) == 60
    assert {(winner % 3, loser % 3) for winner, loser in pairs} == {(1, 0)}


def test_ranker_learns_word_preferences(spark):
    texts = [
        generate_prose(n, 80).replace(" the ", " win " if n % 2 else " the ")
        for n in range(400)
    ]
    documents = make_text_df(
        spark, [text for text in texts if " win " in text or " the " in text]
    )
    labels = documents.selectExpr(
        "doc_id", "int(NOT contains(text, ' win ')) AS quality"
    )
    ranker = fit_ranker(
        documents, preferences_from_labels(labels.filter("doc_id < 300"))
    )
    held_out = [row for row in collect_verdicts(documents, ranker) if row.doc_id >= 300]
    assert sum(row.kept == (" win " not in row.text) for row in held_out) >= 0.95 * len(
        held_out
    )


def test_quantile_sets_rejection_rate_and_keeps_ties(spark, ranker):
    documents = make_text_df(spark, [generate_prose(n, 60 + n) for n in range(100)])
    for quantile, min_kept in [(0, 100), (0.25, 75), (1, 0), (None, 100)]:
        assert (
            min_kept
            <= sum(row.kept for row in collect_verdicts(documents, ranker, quantile))
            <= min_kept + 1
        )
    assert all(
        row.kept
        for row in collect_verdicts(
            make_text_df(spark, [generate_prose(0, 60)] * 4), ranker, 0.5
        )
    )


def test_handles_edge_cases_and_conflicting_columns(
    spark, odd_documents, no_documents, ranker
):
    labels = make_df(
        spark, [(1, 1), (1, 1), (3, 1), (9, 1), (7, 0), (8, 0), (99, 0)], LABEL_SCHEMA
    )
    for train_labels in (labels, labels.filter("quality = 1"), labels.limit(0)):
        rows = collect_verdicts(
            odd_documents,
            fit_ranker(odd_documents, preferences_from_labels(train_labels)),
        )
        assert len(rows) == len(EDGE_CASE_DOCUMENTS)
        for row in rows:
            assert 0 <= row.score <= 1 and row.kept == (row.score >= 0.7)
            assert (row.score > 0) == bool(split_words(row.text))
            assert row.kept or row.doc_id not in (1, 2, 9)
    assert collect_verdicts(no_documents, ranker) == []
    assert not fit_ranker(no_documents, preferences_from_labels(labels)).weights.any()


def test_held_out_accuracy(spark, corpus_folder):
    scores = queries.quality_scores(spark, corpus_folder).filter("held_out")
    rows = scores.join(
        corpus.read_table(spark, corpus_folder, "labels"), "doc_id"
    ).collect()
    assert len(rows) > 80 and sum(
        row.predicted == row.quality for row in rows
    ) >= 0.98 * len(rows)


def test_held_out_labels_do_not_leak_into_training(
    spark, corpus_folder, ranker, tmp_path
):
    flipped_label = col("quality").bitwiseXOR(corpus.is_quality_holdout().cast("int"))
    labels = corpus.read_table(spark, corpus_folder, "labels").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents = corpus.read_table(spark, corpus_folder, "documents").select(
        "doc_id", "text"
    )
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert np.array_equal(
        corpus.train_ranker(spark, str(tmp_path)).weights, ranker.weights
    )
