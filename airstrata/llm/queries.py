"""Queries that apply each corpus operator to a full table in a corpus directory (see ``corpus``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from airstrata.llm import corpus, mixing, pii, quality_ranker, tokenization
from airstrata.llm.chat import format_conversations
from airstrata.llm.corpus import read_table
from airstrata.llm.embedding_duplicates import find_embedding_duplicates
from airstrata.llm.language_id import fit_language_model, identify_language
from airstrata.llm.minhash import MinHash
from airstrata.llm.near_duplicates import find_near_duplicates
from airstrata.llm.quality_rules import apply_rules
from airstrata.llm.url_filter import classify_urls, create_rule_table
from airstrata.llm.vocabulary import load_vocabulary
from airstrata.sources.scratch import materialize


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts, failed rules, and whether it is too short or repetitive."""
    evaluated_df = apply_rules(read_table(spark, corpus_dir, "documents"))
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    return evaluated_df.select("doc_id", "counts.*", "kept", "failed_rules").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-precision types."""
    spans = col("pii_spans")
    kinds = [recognizer.kind for recognizer in pii.HIGH_PRECISION_RECOGNIZERS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(selected_spans: Column) -> Column:
        entries = transform(
            selected_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return pii.detect_pii(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    documents = read_table(spark, corpus_dir, "documents")
    is_holdout = corpus.is_language_holdout()
    model = fit_language_model(documents.filter(~is_holdout))
    predictions = identify_language(documents, model)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix 1.5 times the corpus size."""
    weights = mixing.round_robin_weights(corpus.SOURCE_WEIGHTS)
    plan = mixing.plan_mix(read_table(spark, corpus_dir, "documents"), weights)
    return mixing.count_sampled_words(plan).withColumnRenamed("id", "doc_id")


def formatted_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with repaired roles and the span of each turn."""
    return format_conversations(read_table(spark, corpus_dir, "conversations"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    return classify_urls(
        read_table(spark, corpus_dir, "pages"),
        create_rule_table(spark, corpus.URL_RULES),
    )


def encoded_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return tokenization.encode(
        read_table(spark, corpus_dir, "documents"), load_vocabulary()
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the holdout labels."""
    ranker = corpus.train_ranker(spark, corpus_dir)
    scored_df = quality_ranker.with_strength(
        read_table(spark, corpus_dir, "documents"), ranker
    )
    scored_df = materialize(scored_df.select("doc_id", "strength"))
    return quality_ranker.with_quality_decision(
        scored_df, quality_ranker.quantile_threshold(scored_df, ranker)
    ).select(
        "doc_id",
        corpus.is_quality_holdout().alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using MinHash over two-word shingles."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), MinHash(shingle_words=2)
    )


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_embedding_duplicates(read_table(spark, corpus_dir, "embeddings"))
