from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from airstrata.llm import cosine_tiles, queries
from airstrata.llm.corpus import read_table
from airstrata.llm.cosine_tiles import TilePair
from airstrata.llm.embedding_duplicates import find_embedding_duplicates, principal_axes
from tests.llm.samples import (
    make_df,
    find_connected_components,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def reference_duplicate_groups(vectors, threshold=0.95):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]


@pytest.fixture(scope="module")
def vectors():
    """Generate noise, a cluster straddling the threshold, a chain along an arc and duplicates."""
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(400, 24)) * np.linspace(3, 0.2, 24)
    cluster = noise[0] / np.linalg.norm(noise[0]) + rng.normal(size=(300, 24)) * 0.06
    angles = np.arange(15)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[23]
    return rng.permutation(
        np.vstack([noise, cluster, chain, [noise[1]] * 200, 8 * noise[1:9]])
    )


@pytest.mark.parametrize("threshold, tile_numbers", [(0.95, 24 * 40), (0.6, 1 << 22)])
def test_duplicate_groups_match_brute_force(spark, vectors, threshold, tile_numbers):
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    actual = find_embedding_duplicates(embeddings_df, threshold, tile_numbers).collect()
    assert sorted(actual) == reference_duplicate_groups(vectors, threshold)


def test_small_blocks_preserve_edges_and_bound_prunes_most_vectors(
    spark, vectors, monkeypatch
):
    monkeypatch.setattr(cosine_tiles, "BLOCK_ROWS", 37)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    axes = principal_axes(make_df(spark, zip(vectors.tolist()), "vector array<double>"))
    assert (np.diff((unit_vectors @ axes).var(axis=0)) <= 0).all()
    tile_pair = TilePair(unit_vectors, None, axes)
    degrees, roots = tile_pair.summarize(0.95, np.ones(len(unit_vectors), np.int64))
    assert list(zip(degrees, roots)) == [
        row[1:3] for row in reference_duplicate_groups(vectors)
    ]
    isolated_indices = np.flatnonzero(degrees == 0)
    assert (
        len(
            tile_pair._survivors(
                isolated_indices[:100], isolated_indices[100:200], 0.95
            )[0]
        )
        < 30
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_embeddings),
        *[(20, [1.0, 0.0])] * 2,
        (21, [1e300, 1e298]),
        (22, [1e-300, -0.0]),
        (23, [-1.0, 0.0]),
        (24, [1.0]),
        (25, [1.0] + [0.0] * 5000),
        (26, [1.0] + [0.001] * 5000),
        (None, [1.0, 0.0]),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(make_df(spark, rows, EMBEDDING_SCHEMA))
    )
    expected_duplicates = [
        (20, 3, 20),
        (20, 3, 20),
        (21, 3, 20),
        (22, 3, 20),
        (25, 1, 25),
        (26, 1, 25),
    ]
    expected_singletons = [(vec_id, 0, vec_id) for vec_id in [*range(12), 23, 24, None]]
    assert Counter(result_df.collect()) == Counter(
        (*row, row[0] == row[2]) for row in expected_duplicates + expected_singletons
    )
    assert (
        find_embedding_duplicates(make_df(spark, [], EMBEDDING_SCHEMA)).collect() == []
    )


def test_embedding_groups_query_matches_brute_force(spark, corpus_folder):
    rows = read_table(spark, corpus_folder, "embeddings").orderBy("vec_id").collect()
    expected = reference_duplicate_groups(np.array([row.embedding for row in rows]))
    assert sorted(queries.embedding_groups(spark, corpus_folder).collect()) == expected
