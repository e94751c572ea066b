"""Parallel best-path (Viterbi) decoding of long chains using max-plus transfer matrices.

A chain is split into segments, called links. Entry (a, b) of a link's matrix is the best score of
any path through the link from boundary state a to boundary state b, or negative infinity if none
exists. The max-plus product is associative and combines the matrices of two adjacent links. Links
can therefore be summarized independently. The summaries determine the best path's state at every
boundary, after which each link can backtrack its own part of the path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    size,
    sort_array,
    struct,
)

NEG_INF = -np.inf
MATRIX_TYPE = "array<array<double>>"
ARROW_MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at every link boundary, including both ends.

    Adjacent matrices are multiplied pairwise in a tree reduction. Backtracking then derives each
    pair's middle state from its entry and exit states. Ties go to the lower state.
    """
    if len(matrices) == 1:
        (matrix,) = matrices
        if matrix.max() == NEG_INF:
            raise ValueError("no path leads through the chain")
        return [int(state) for state in np.unravel_index(matrix.argmax(), matrix.shape)]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    outer_states = best_states([reduce(product, pair) for pair in pairs])
    states = outer_states[:1]
    for pair, exit_state in zip(pairs, outer_states[1:]):
        if len(pair) == 2:
            states.append(int((pair[0][states[-1]] + pair[1][:, exit_state]).argmax()))
        states.append(exit_state)
    return states


def boundary_states(
    links: DataFrame, solver: Callable[[list[np.ndarray]], list[int]] = best_states
) -> DataFrame:
    """Find each chain's best path from rows of ``chain``, a sort key ``place`` and ``matrix``.

    Returns ``chain``, ``place``, the link index ``link_no``, ``n_links``, and the ``entry`` and
    ``exit`` states. Only a chain's small matrices are collected into one task, not its content.
    """

    @arrow_udf("array<int>")
    def solve_chains(chains: pa.Array) -> pa.Array:
        paths = (
            solver([np.array(matrix.as_py()) for matrix in chain]) for chain in chains
        )
        return pa.array(paths, pa.list_(pa.int32()))

    states = col("states")
    link_no = col("link_no")
    return (
        links.groupBy("chain")
        .agg(sort_array(collect_list(struct("place", "matrix"))).alias("links"))
        .select("chain", solve_chains("links.matrix").alias("states"), "links.place")
        .select("chain", "states", posexplode("place").alias("link_no", "place"))
        .select(
            "chain",
            "place",
            "link_no",
            (size(states) - 1).alias("n_links"),
            states[link_no].alias("entry"),
            states[link_no + 1].alias("exit"),
        )
    )
