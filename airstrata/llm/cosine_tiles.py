"""Compute cosine similarity between two tiles of vectors within a task, pruning candidates early.

After rotation onto the principal axes, the leading coordinates capture most of the variance. Given
a partial dot product, the remainder is at most the product of the two residual norms. A vector is
pruned once this bound rules out every match, and the remaining candidates are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 512
STAGE_FRACTIONS = (0.25, 0.5)
# Bounds are computed in single precision, so relax them by far more than the rounding error.
BOUND_TOLERANCE = 1e-3


def l2_normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale finite, non-zero vectors of equal dimension to unit L2 norm in double precision."""
    rows = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows


def rotate_to_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Rotate vectors onto ``axes``, preserving dot products. Extra dimensions are unchanged."""
    n_dims = min(unit_vectors.shape[1], len(axes))
    return np.hstack(
        [unit_vectors[:, :n_dims] @ axes[:n_dims], unit_vectors[:, n_dims:]]
    )


class TilePair:
    """Two tiles of unit vectors, with the second starting at row ``split``.

    If ``split`` is None, a single tile is compared with itself.
    """

    def __init__(
        self, unit_vectors: np.ndarray, split: int | None, axes: np.ndarray
    ) -> None:
        self.unit, self.split = unit_vectors, split
        rotated = rotate_to_axes(unit_vectors, axes).astype(np.float32)
        stage_ends = [
            int(np.ceil(fraction * rotated.shape[1])) for fraction in STAGE_FRACTIONS
        ]
        self.stages = [
            (rotated[:, start:end].copy(), np.linalg.norm(rotated[:, end:], axis=1))
            for start, end in zip([0, *stage_ends], stage_ends)
        ]

    def summarize(
        self, threshold: float, copy_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's weighted degree and component root in the similarity graph.

        The degree sums ``copy_counts`` over the vector's neighbours. The root is the lowest row
        index in its connected component.
        """
        degrees = np.zeros_like(copy_counts)
        roots = np.arange(len(copy_counts))
        for left, right in self._blocks():
            left, right = self._survivors(left, right, threshold - BOUND_TOLERANCE)
            if len(left):
                similarities = self.unit[left] @ self.unit[right].T
                adjacency = (similarities >= threshold) & (left[:, None] < right)
                degrees[left] += adjacency @ copy_counts[right]
                degrees[right] += copy_counts[left] @ adjacency
                roots = _union_components(roots, left, right, adjacency)
        return degrees, roots

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.arange(len(self.unit))
        left_rows = rows[: self.split]
        for left_start in range(0, len(left_rows), BLOCK_ROWS):
            for right_start in range(
                left_start if self.split is None else self.split, len(rows), BLOCK_ROWS
            ):
                yield left_rows[left_start : left_start + BLOCK_ROWS], rows[
                    right_start : right_start + BLOCK_ROWS
                ]

    def _survivors(
        self, left: np.ndarray, right: np.ndarray, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        partial_dots = np.float32(0)
        for coordinates, residual_norms in self.stages:
            partial_dots = partial_dots + coordinates[left] @ coordinates[right].T
            is_candidate = (
                partial_dots + np.outer(residual_norms[left], residual_norms[right])
                >= min_similarity
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            left = left[row_mask]
            right = right[column_mask]
            partial_dots = partial_dots[np.ix_(row_mask, column_mask)]
            if len(left) == 0:
                break
        return left, right


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge the components of adjacent vectors using union-find.

    Each iteration processes one edge per vector to avoid materializing the full edge list.
    """
    while (cross_edges := adjacency & (roots[left][:, None] != roots[right])).any():
        rows = np.flatnonzero(cross_edges.any(axis=1))
        columns = np.flatnonzero(cross_edges.any(axis=0))
        left_roots = roots[
            left[np.concatenate([rows, cross_edges.argmax(axis=0)[columns]])]
        ]
        right_roots = roots[
            right[np.concatenate([cross_edges.argmax(axis=1)[rows], columns])]
        ]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
