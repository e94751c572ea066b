"""Executor-side hashing of words and shingles.

Texts are processed as UTF-8 bytes. ``bytes.split`` splits on exactly the whitespace that delimits
words elsewhere in this package, and ``bytes.lower`` affects only ASCII letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield the texts in a batch as bytes, copying one at a time. Nulls become empty bytes."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on 64-bit integers with full avalanche."""
    values = values + GOLDEN_GAMMA
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word after lowercasing ASCII letters."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``shingle_size`` words.

    A non-empty input with fewer words produces a single shingle.
    """
    if len(hashes) == 0:
        return hashes
    shingle_size = min(shingle_size, len(hashes))
    n_shingles = len(hashes) - shingle_size + 1
    shingles = hashes[:n_shingles]
    for offset in range(1, shingle_size):
        shingles = splitmix64(shingles) + hashes[offset : offset + n_shingles]
    shingles = np.sort(splitmix64(shingles))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
