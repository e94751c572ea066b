"""MinHash using one-permutation hashing with optimal densification (Shrivastava, 2017).

Each shingle is hashed once. The hash selects a signature bin, and each bin keeps its minimum hash.
An empty bin probes the others in its own random order and copies the first non-empty one. The
probability that two sets agree in any given bin then equals their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from airstrata.llm.hashing import iter_texts, splitmix64, shingle_set, word_hashes

SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class MinHash:
    """Computes MinHash signatures and locality-sensitive hashing (LSH) buckets.

    Sets with similarity s share no bucket with probability ``(1 - s ** band_bins) ** bands``. With
    the defaults, this false negative rate is 3 in a million at s = 0.8 and drops steeply above it.
    Lower thresholds need fewer bins per band.
    """

    shingle_words: int = 5
    bands: int = 42
    band_bins: int = 6

    @property
    def bins(self) -> int:
        return self.bands * self.band_bins

    def probe_table(self) -> np.ndarray:
        """Build the densification probe table, indexed by (source bin, target bin).

        Sorting a column gives that target's probe order, and an entry modulo the number of bins is
        its source bin. Every bin probes itself first.
        """
        random_keys = splitmix64(np.arange(self.bins**2, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        np.fill_diagonal(random_keys, 0)
        probe_ranks = random_keys.argsort(axis=0).argsort(axis=0)
        return (probe_ranks * self.bins + np.arange(self.bins)[:, None]).astype(
            np.int32
        )

    def signature(self, shingles: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Return the densified signature of a non-empty shingle set."""
        bin_indices = (shingles % np.uint64(self.bins)).astype(np.intp)
        min_hashes = np.full(self.bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, bin_indices, shingles)
        nonempty_bins = np.flatnonzero(np.bincount(bin_indices))
        return min_hashes[probes[nonempty_bins].min(axis=0) % self.bins]

    def shingles(self, text: bytes) -> np.ndarray:
        return shingle_set(word_hashes(text), self.shingle_words)

    def shingle_column(self, text_col: Column | str) -> Column:
        """Return each text's full shingle set as an array of 64-bit hashes."""

        @arrow_udf("array<long>")
        def compute_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = (
                self.shingles(text).view(np.int64) for text in iter_texts(texts)
            )
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        return compute_shingles(text_col)

    def sketch_column(self, text_col: Column | str) -> Column:
        """Return each text's shingle set ``size``, 128-bit ``digest`` and per-band ``buckets``."""

        @arrow_udf(from_arrow_type(SKETCH_TYPE))
        def compute_sketches(texts: pa.Array) -> pa.Array:
            probes = self.probe_table()
            salts = splitmix64(np.arange(self.bins, dtype=np.uint64))

            def sketch_set(shingles: np.ndarray) -> tuple:
                if len(shingles) == 0:
                    return 0, None, None
                bands = splitmix64(self.signature(shingles, probes) ^ salts).reshape(
                    self.bands, -1
                )
                buckets = bands.sum(axis=1).view(np.int64)
                return len(shingles), xxhash.xxh3_128_digest(shingles), buckets

            return pa.array(
                (sketch_set(self.shingles(text)) for text in iter_texts(texts)),
                SKETCH_TYPE,
            )

        return compute_sketches(text_col)
