"""Configuration, holdout splits and helpers for a corpus folder.

The folder holds the Parquet tables ``documents``, ``labels``, ``pages``, ``conversations`` and
``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from airstrata.llm.quality_ranker import Ranker, fit_ranker, preferences_from_labels
from airstrata.llm.url_filter import ALLOW, BLOCK, UrlRule

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def is_language_holdout() -> Column:
    """Return whether a document is in the 20% holdout set for language identification."""
    return _fold_id(5) == 0


def is_quality_holdout() -> Column:
    """Return whether a document is in the 25% holdout set for quality ranking."""
    return _fold_id(4) == 2


def _fold_id(n_folds: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))


def train_ranker(spark: SparkSession, folder: str) -> Ranker:
    """Train a quality ranker on the folder's labelled documents, excluding the holdout set."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~is_quality_holdout())
    labels = labels.join(documents, "doc_id", "left_semi")
    return fit_ranker(documents, preferences_from_labels(labels))
