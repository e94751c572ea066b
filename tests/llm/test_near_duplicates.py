from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from airstrata.llm import queries
from airstrata.llm.corpus import read_table
from airstrata.llm.hashing import splitmix64
from airstrata.llm.minhash import MinHash
from airstrata.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import (
    generate_prose,
    find_connected_components,
    make_text_df,
    split_words,
)


def reference_duplicate_groups(texts, width, threshold_pct=80):
    def extract_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    def meets_jaccard_threshold(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    )


def assert_matches_brute_force(spark, texts, minhash):
    actual = sorted(find_near_duplicates(make_text_df(spark, texts), minhash).collect())
    assert actual == reference_duplicate_groups(
        dict(enumerate(texts)), minhash.shingle_words
    )
    return actual


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    minhash = MinHash()
    probes, matches = minhash.probe_table(), []
    for union in splitmix64(np.arange(200 * size, dtype=np.uint64)).reshape(200, size):
        left = union[: size * 4 // 5]
        right = union[size // 5 :]
        matches.append(
            minhash.signature(left, probes) == minhash.signature(right, probes)
        )
    assert np.mean(matches) == pytest.approx(0.6, abs=0.015)


def test_handles_threshold_boundary_and_short_texts(spark):
    texts = [
        "a b c d e f",
        "A b\tc D\ne",
        "a b c d",
        "é",
        "É",
        "one",
        " ONE ",
        "",
        None,
        " ",
    ]
    rows = assert_matches_brute_force(spark, texts, MinHash(shingle_words=2))
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 5, 5, 7, 8, 9]


@pytest.mark.parametrize("width", [2, 5])
def test_chains_variants_and_boilerplate_match_brute_force(spark, width):
    rng = random.Random(width)
    chain_words = generate_prose(1, 700).split()
    base_words = generate_prose(2, 40 * width).split()
    footer = generate_prose(3, 30)

    def make_variant():
        edit_indices = rng.sample(range(len(base_words)), rng.randint(2, 6))
        return " ".join(
            f"edit{i % 3}" if i in edit_indices else word
            for i, word in enumerate(base_words)
        )

    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    texts += [make_variant() for _ in range(250)]
    texts += [f"{generate_prose(n, rng.randint(1, 9))} {footer}" for n in range(200)]
    texts += [texts[70]] * 250
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, MinHash(width))


def test_finds_edges_missing_from_initial_star_graphs(spark):
    """With one bin per band, all texts share LSH buckets and most edges exclude the star centres."""
    rng = random.Random(0)
    texts = [" ".join(map(str, rng.sample(range(40), 27))) for _ in range(250)]
    rows = assert_matches_brute_force(spark, texts, MinHash(1, bands=16, band_bins=1))
    assert 0 < sum(not row.kept for row in rows) < 100


def test_handles_edge_cases_and_conflicting_columns(odd_documents, no_documents):
    actual = (
        find_near_duplicates(odd_documents)
        .select("doc_id", "component_id", "kept")
        .collect()
    )
    retained_ids = [1, 1, 3, 4, 5, 6, 7, 8, 9, 9, None, None]
    assert Counter(actual) == Counter(
        [(2, 1, False), *((n, n, True) for n in retained_ids)]
    )
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(deduplicated_df.collect()) == {
        row: 1 for row in odd_documents.collect() if row.doc_id != 2
    }
    assert drop_near_duplicates(no_documents).collect() == []


def test_query_matches_brute_force_on_corpus(spark, corpus_folder):
    texts = dict(
        read_table(spark, corpus_folder, "documents").select("doc_id", "text").collect()
    )
    actual = sorted(queries.near_duplicate_groups(spark, corpus_folder).collect())
    assert actual == reference_duplicate_groups(texts, width=2)
