"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the corpus directory (see
``airstrata.llm.corpus``). All stages except the last return only the five ``documents`` columns.
Nulls are preserved in columns a stage does not read, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from airstrata.llm import (
    corpus,
    mixing,
    near_duplicates,
    pii,
    quality_ranker,
    tokenization,
)
from airstrata.llm.corpus import DOCUMENT_COLUMNS
from airstrata.llm.vocabulary import load_vocabulary
from airstrata.sources.scratch import Scratch, materialize

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or rejected by a quality ranker trained on the corpus labels."""
    _use_small_batches(spark)
    ranker = corpus.train_ranker(spark, sf_dir)
    scored_df = quality_ranker.with_strength(docs.select(*DOCUMENT_COLUMNS), ranker)
    classified_df = quality_ranker.with_quality_decision(
        scored_df, quality_ranker.quantile_threshold(scored_df, ranker)
    )
    return classified_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at an 80% similarity threshold on five-word shingles.

    Keeps a single row per cluster, with the lowest ID. Rows with a null ID or no words are retained.
    """
    _use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for changed text. Keeps all rows."""
    with_original_df = docs.select(*DOCUMENT_COLUMNS, col("text").alias("original"))
    is_changed = col("text") != col("original")
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return (
        pii.redact_pii(with_original_df).withColumn("n_chars", n_chars).drop("original")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight into shuffled shards. Each appears at most twice.

    Duplicate rows count as one document, and documents with no words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    weights = mixing.round_robin_weights(corpus.SOURCE_WEIGHTS)
    return mixing.apply_mix(docs, mixing.plan_mix(docs, weights))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row with SentencePiece, including duplicates, and check round-trip decoding.

    Empty text produces no token IDs, and null text produces null.
    """
    _use_small_batches(spark)
    return tokenization.encode(docs, load_vocabulary())


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size if unset, since each task holds several off-heap batch copies."""
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, "2m")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result to shared storage."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
