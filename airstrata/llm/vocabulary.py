"""SentencePiece model loading and batch encoding with word-level deduplication."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

# Appending these protobuf fields to a model file disables its normalizer: no character map, no
# dummy prefix and no whitespace trimming.
WITHOUT_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")

SPACE = "▁"
SLICE_BYTES = 1 << 23
WORDS_PER_CALL = 32


class Vocabulary(NamedTuple):
    """SentencePiece processors for raw and already normalized text, plus piece lookup tables.

    ``lengths`` are in characters and ``sizes`` in bytes. No piece contains the ``separator``.
    """

    processor: SentencePieceProcessor
    plain: SentencePieceProcessor
    is_bpe: bool
    keeps_words_apart: bool
    separator: bytes
    pieces: frozenset[str]
    inner_pairs: frozenset[str]
    longest: int
    lengths: np.ndarray
    sizes: np.ndarray
    scores: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The model must have byte fallback so that encoded text can be decoded again.
    """
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    plain_processor = SentencePieceProcessor(model_proto=model + WITHOUT_NORMALIZER)
    ids = list(range(processor.vocab_size()))
    all_pieces = processor.id_to_piece(ids)
    byte_mask = processor.is_byte(ids)
    if sum(byte_mask) != 256:
        raise ValueError("the model has no byte fallback")
    pieces = frozenset(
        piece for piece, is_byte in zip(all_pieces, byte_mask) if not is_byte
    )
    # A UTF-8 leading byte counts as one character; continuation bytes count as zero.
    lengths = [
        int(piece[1:-1], 16) >> 6 != 0b10 if is_byte else len(piece)
        for piece, is_byte in zip(all_pieces, byte_mask)
    ]
    inner_pairs = frozenset(a + b for piece in pieces for a, b in pairwise(piece))
    characters = set("".join(pieces))
    return Vocabulary(
        processor,
        plain_processor,
        is_bpe=not _supports_nbest(processor),
        keeps_words_apart=all(a == SPACE for a, b in inner_pairs if b == SPACE),
        separator=next(
            char for char in map(chr, count()) if char not in characters
        ).encode(),
        pieces=pieces,
        inner_pairs=inner_pairs,
        longest=max(map(len, pieces)),
        lengths=np.array(lengths),
        sizes=np.where(byte_mask, 1, [len(piece.encode()) for piece in all_pieces]),
        scores=np.array(processor.get_score(ids)),
    )


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Check whether the model supports n-best segmentation, which only unigram models do."""
    try:
        return bool(processor.nbest_encode_as_ids("a", nbest_size=2))
    except RuntimeError:
        return False


def encode_normalized(vocabulary: Vocabulary, texts: Iterable[bytes]) -> pa.Array:
    """Return a list of token ids for each normalized text."""
    return pa.concat_arrays(list(encode_in_slices(vocabulary, texts)))


def encode_in_slices(
    vocabulary: Vocabulary, texts: Iterable[bytes]
) -> Iterator[pa.Array]:
    """Encode normalized texts in slices of about ``SLICE_BYTES`` to bound memory usage.

    Workers are reused across tasks, so unused Arrow pool memory is released after each slice.
    """
    batch, batch_bytes = [], 0
    for text in texts:
        if batch_bytes > SLICE_BYTES:
            yield _encode_slice(vocabulary, batch)
            batch, batch_bytes = [], 0
            pa.default_memory_pool().release_unused()
        batch.append(text)
        batch_bytes += len(text)
    yield _encode_slice(vocabulary, batch)
    pa.default_memory_pool().release_unused()


def _encode_slice(vocabulary: Vocabulary, texts: list[bytes]) -> pa.Array:
    """Encode a slice of texts, tokenizing each distinct word once.

    Texts are split into words only if no piece spans a word and the following space, which
    guarantees that a word's token ids do not depend on its context.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[text_offsets] = True
    if vocabulary.keeps_words_apart:
        first_byte, second_byte, third_byte = SPACE.encode()
        spaces = np.flatnonzero(data[:-2] == first_byte)
        spaces = spaces[
            (data[spaces + 1] == second_byte) & (data[spaces + 2] == third_byte)
        ]
        is_word_start[spaces[np.diff(spaces, prepend=-4) > 3]] = True
    word_offsets = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    words = words.dictionary_encode()
    ids = _encode_words(vocabulary, words.dictionary).take(words.indices)
    first_word_indices = word_offsets.searchsorted(text_offsets)
    return pa.ListArray.from_arrays(ids.offsets.take(first_word_indices), ids.values)


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Encode words in separator-delimited batches, then split the token ids by word."""
    separator = vocabulary.separator
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    batches = [
        separator.join(word_list[start : start + WORDS_PER_CALL]) + separator
        for start in range(0, len(word_list), WORDS_PER_CALL)
    ]
    ids = np.concatenate(
        [np.empty(0, np.int32), *map(vocabulary.plain.encode_as_numpy, batches)]
    )
    sizes = np.full(2 * len(words), len(separator))
    sizes[::2] = pc.binary_length(words)
    offsets = (
        vocabulary.sizes[ids]
        .cumsum()
        .searchsorted(np.append(0, sizes.cumsum()), side="right")
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))[::2]
