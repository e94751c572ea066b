"""The SentencePiece segmentation lattice of a text chunk, scored between its two boundaries.

A boundary state is the piece that covers the first character after a chunk boundary. Adjacent
chunks overlap by a few characters around the boundary, so they enumerate the same states.

For a unigram model every lattice path is valid and the highest-scoring one is chosen. For a BPE
model a path is valid if each pair of adjacent pieces, encoded in isolation, yields the same pair;
the only valid path is the model's encoding (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). In both cases the best max-plus path matches the encoding of the full text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airstrata.llm.max_plus import NEG_INF, product
from airstrata.llm.vocabulary import Vocabulary, encode_normalized

Span = tuple[int, int]


class Chunk(NamedTuple):
    """Normalized text from ``start`` to ``end``, plus an overlap with any adjacent chunks."""

    text: str
    start: int
    end: int


def split(vocabulary: Vocabulary, text: str, chunk_characters: int) -> Iterator[Chunk]:
    """Normalize text and split it into evenly sized chunks, ignoring word and piece boundaries."""
    text = vocabulary.processor.normalize(text)
    overlap = vocabulary.longest
    n_chunks = max(1, -(-len(text) // chunk_characters))
    for i in range(n_chunks):
        start = i * len(text) // n_chunks
        end = (i + 1) * len(text) // n_chunks
        offset = max(0, start - overlap)
        yield Chunk(text[offset : end + overlap], start - offset, end - offset)


def transfer_matrix(vocabulary: Vocabulary, chunk: Chunk) -> np.ndarray:
    """Return the score from each entry state to each exit state, up to an additive constant.

    Every path passes through each split point, a position between two characters that no piece
    spans. The score between the first and last split points is therefore constant and is skipped.
    """
    text = chunk.text
    entries = _states_at_boundary(vocabulary, text, chunk.start)
    exits = _states_at_boundary(vocabulary, text, chunk.end)

    def score_paths(sources: list[Span], targets: list[Span]) -> np.ndarray:
        return np.array(
            [
                [_best_path_score(vocabulary, text, a, b) for b in targets]
                for a in sources
            ]
        )

    def find_split_point(positions: range) -> list[Span]:
        split_points = (
            i for i in positions if text[i - 1 : i + 1] not in vocabulary.inner_pairs
        )
        return next(([(i, i)] for i in split_points), [])

    interior = range(chunk.start + 1, min(chunk.end + 1, len(text)))
    if split_point := find_split_point(interior):
        return product(
            score_paths(entries, split_point),
            score_paths(find_split_point(interior[::-1]), exits),
        )
    return score_paths(entries, exits)


def backtrace(
    vocabulary: Vocabulary,
    chunks: Iterable[Chunk],
    entries: Iterable[int],
    exits: Iterable[int],
) -> pa.Array:
    """Return each chunk's best-path token ids, including its entry piece but not its exit piece."""

    def slice_chunk(chunk: Chunk, entry_state: int, exit_state: int) -> bytes:
        start, _ = _states_at_boundary(vocabulary, chunk.text, chunk.start)[entry_state]
        end, _ = _states_at_boundary(vocabulary, chunk.text, chunk.end)[exit_state]
        return chunk.text[start:end].encode()

    return encode_normalized(vocabulary, map(slice_chunk, chunks, entries, exits))


def _states_at_boundary(vocabulary: Vocabulary, text: str, boundary: int) -> list[Span]:
    """Return the spans of the pieces that could cover the character after ``boundary``.

    At the start or end of a document, return a single empty span.
    """
    if boundary in (0, len(text)):
        return [(boundary, boundary)]
    return [
        (start, end)
        for start in range(boundary - vocabulary.longest + 1, boundary + 1)
        for end in range(boundary + 1, start + vocabulary.longest + 1)
        if end - start == 1 or text[start:end] in vocabulary.pieces
    ]


def _best_path_score(
    vocabulary: Vocabulary, text: str, source: Span, target: Span
) -> float:
    """Score the best valid path from the ``source`` piece to the ``target`` piece (exclusive)."""
    if not vocabulary.is_bpe:
        return vocabulary.scores[
            vocabulary.plain.encode_as_numpy(text[source[0] : target[0]])
        ].sum()
    ids = vocabulary.plain.encode_as_numpy(text[source[0] : target[1]])
    ids = ids[vocabulary.lengths[ids] > 0]
    for (start, end), index in ((source, 0), (target, -1)):
        if end > start and vocabulary.lengths[ids[index]] != end - start:
            return NEG_INF
    return vocabulary.scores[ids[:-1] if target[1] > target[0] else ids].sum()
