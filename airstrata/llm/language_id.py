"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in every labeled text. Each task pre-aggregates its counts, so the
shuffle and the model hold one value per language and bucket, regardless of corpus size. Scoring
broadcasts the log-probabilities and requires no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from airstrata.llm.hashing import iter_texts

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25
BATCH_CHARACTERS = 1 << 15
SPACE_CODE_POINT = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets.

    Letters are lowercased and other characters become spaces. All-space n-grams are skipped.
    """

    longest: int = 3
    bits: int = 16

    def sparse_batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield slices of the sparse document-by-bucket matrix, bounded in size for any text length.

        Each slice is ``(rows, starts, buckets)``. The buckets between consecutive starts are the
        n-grams of one chunk of that row's text. Skipped n-grams use sentinel bucket ``2 ** bits``.
        """
        rows, pieces, batch_chars = [], [], 0
        overlap = self.longest - 1
        for row, text in enumerate(iter_texts(texts)):
            padded = " " * overlap + text.decode(errors="replace") + " "
            for start in range(overlap, len(padded), BATCH_CHARACTERS):
                rows.append(row)
                pieces.append(padded[start - overlap : start + BATCH_CHARACTERS])
                batch_chars += len(pieces[-1])
                if batch_chars >= BATCH_CHARACTERS:
                    yield from self._hashed(rows, pieces)
                    rows, pieces, batch_chars = [], [], 0
        if rows:
            yield from self._hashed(rows, pieces)

    def _hashed(
        self, rows: list[int], pieces: list[str]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield one slice per n-gram length. A chunk's leading overlap serves only as context."""
        code_points = _normalize_code_points(
            np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        )
        starts = np.cumsum([0, *map(len, pieces[:-1])])
        overlap_indices = (starts[:, None] + np.arange(self.longest - 1)).ravel()
        hashes = np.zeros(len(code_points), np.uint32)
        is_blank = np.ones(len(code_points), bool)
        for lag in range(self.longest):
            shifted = np.roll(code_points, lag)
            hashes = (hashes ^ (hashes >> np.uint32(15)) ^ shifted) * HASH_MULTIPLIER
            is_blank &= shifted == SPACE_CODE_POINT
            buckets = (hashes >> np.uint32(32 - self.bits)).astype(np.intp)
            buckets[is_blank] = buckets[overlap_indices] = 1 << self.bits
            yield np.array(rows), starts, buckets


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    lookup = np.full(len(counts), SPACE_CODE_POINT, np.uint32)
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(code_points)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and per-bucket log-probabilities for each language, in sorted language order."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    documents: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Fit a model on all labeled rows whose text contains a letter, without deduplicating them.

    Raises ``ValueError`` if languages times buckets exceeds ``MAX_MODEL_CELLS``, which bounds the
    data collected to the driver and broadcast.
    """
    n_buckets = 1 << hasher.bits
    labeled = documents.select(col(language).cast("string"), text).toDF(
        "language", "text"
    )
    labeled = labeled.filter(col("language").isNotNull())
    if labeled.select("language").distinct().count() * n_buckets > MAX_MODEL_CELLS:
        raise ValueError(f"too many languages for {n_buckets} buckets; use fewer bits")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra slot after the last bucket holds each language's document count.
        totals = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for batch in batches:
            has_letter = _has_letter(batch["text"])
            for label in pc.unique(batch["language"].filter(has_letter)).to_pylist():
                texts = batch["text"].filter(
                    pc.and_(has_letter, pc.equal(batch["language"], label))
                )
                totals[label][n_buckets] += len(texts)
                for _, _, buckets in hasher.sparse_batches(texts):
                    totals[label][:n_buckets] += np.bincount(
                        buckets, minlength=n_buckets
                    )[:n_buckets]
        for label, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            columns = {
                "language": pa.repeat(label, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
            yield pa.record_batch(columns)

    bucket_counts = (
        labeled.mapInArrow(count_ngrams, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(pc.unique(bucket_counts["language"]).to_pylist())
    rows = pc.index_in(
        bucket_counts["language"], pa.array(languages, bucket_counts["language"].type)
    )
    counts = np.zeros((len(languages), n_buckets + 1))
    counts[rows.to_numpy(), bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "n"
    ].to_numpy()
    ngram_counts = counts[:, :n_buckets] + smoothing
    doc_counts = counts[:, n_buckets]
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        hasher, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each full text's most likely language as ``lang_pred`` and its posterior as ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    is empty. Ties go to the first language in sorted order. Rows are scored independently, and
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    hasher = model.hasher
    languages = model.languages
    log_priors = model.log_priors
    padded_log_probs = np.pad(model.log_probabilities, ((0, 0), (0, 1)))
    log_probs_by_bucket = documents.sparkSession.sparkContext.broadcast(
        padded_log_probs.T.copy()
    )

    @arrow_udf("struct<language: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if languages:
            log_joint = np.tile(log_priors, (len(texts), 1))
            for rows, starts, buckets in hasher.sparse_batches(texts):
                log_probs = log_probs_by_bucket.value.take(buckets, axis=0)
                np.add.at(
                    log_joint,
                    rows,
                    np.add.reduceat(log_probs, starts, dtype=np.float64),
                )
            has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
            log_joint = log_joint[has_letter]
            labels[has_letter] = np.array(languages, object)[log_joint.argmax(axis=1)]
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        fields = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    prediction = predict_language(text)
    return documents.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)
