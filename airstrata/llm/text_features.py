"""Style and hashed bag-of-words features for the quality ranker, each in [0, 1]."""

from __future__ import annotations

import string

import numpy as np

from airstrata.llm.hashing import shingle_set, word_hashes

BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&^~@",
    b"|<>/\\_=+",
    b"()[]{}\"'`-",
)
STYLE_FEATURES = 2 * (len(BYTE_CLASSES) + 7)
WORD_BUCKETS = 512
N_FEATURES = STYLE_FEATURES + WORD_BUCKETS

_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES], float
)


def text_features(text: bytes) -> np.ndarray | None:
    """Return the feature vector for the full text, or None if it has no words.

    Style features are byte class frequencies, word repetition ratios, line ratios and text length.
    The square root of each is also included, so a linear model can be sensitive to small values.
    """
    hashes = word_hashes(text)
    if (n_words := len(hashes)) == 0:
        return None
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    bucket_counts = np.bincount(
        (hashes % WORD_BUCKETS).astype(np.intp), minlength=WORD_BUCKETS
    )
    style = [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        (n_words - len(shingle_set(hashes, 1))) / n_words,
        (max(n_words - 2, 1) - len(shingle_set(hashes, 3))) / n_words,
        (bucket_counts.max() - 1) / n_words,
        1 - len(set(lines)) / len(lines),
        sum(line[-1] not in b'.!?"' for line in lines) / len(lines),
        np.log2(n_words) / 32,
    ]
    return np.concatenate(
        [style, np.sqrt(style), np.sqrt(bucket_counts / n_words)], dtype=np.float32
    )
