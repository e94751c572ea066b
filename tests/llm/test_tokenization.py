from __future__ import annotations

import random
import struct
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm import queries
from airstrata.llm.corpus import read_table
from airstrata.llm.max_plus import best_states
from airstrata.llm.piece_lattice import backtrace, split, transfer_matrix
from airstrata.llm.tokenization import decode, encode
from airstrata.llm.vocabulary import encode_normalized, load_vocabulary
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_df, generate_prose, make_text_df

FRAGMENTS = [
    "a",
    "ab",
    "the",
    "tion",
    " ",
    "   ",
    "\n",
    "=",
    "-",
    "é",
    "😀",
    "🦩",
    "\x00",
    "<s>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def tokenize_in_chunks(vocabulary, text, chunk_characters):
    chunks = list(split(vocabulary, text, chunk_characters))
    states = best_states([transfer_matrix(vocabulary, chunk) for chunk in chunks])
    return backtrace(vocabulary, chunks, states, states[1:]).flatten().tolist()


def test_best_states_match_brute_force():
    rng = np.random.default_rng(0)
    for num_matrices in range(1, 8):
        sizes = rng.integers(1, 4, num_matrices + 1)
        matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]
        scores = {
            path: sum(
                matrix[transition]
                for matrix, transition in zip(matrices, pairwise(path))
            )
            for path in product(*map(range, sizes))
        }
        assert tuple(best_states(matrices)) == max(scores, key=scores.get)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 7, 90])),
        max_size=25,
    ),
    st.integers(64, 100),
)
def test_chunked_tokenization_matches_full_text_encoding(
    vocabulary, runs, chunk_characters
):
    text = "".join(fragment * count for fragment, count in runs)
    assert tokenize_in_chunks(
        vocabulary, text, chunk_characters
    ) == vocabulary.processor.encode(text)


@pytest.mark.parametrize("by_word", [True, False])
def test_word_deduplication_across_texts_preserves_token_ids(
    vocabulary, monkeypatch, by_word
):
    monkeypatch.setattr("airstrata.llm.vocabulary.SLICE_BYTES", 2000)
    rng = random.Random(0)
    texts = ["".join(rng.choices([*FRAGMENTS, "▁", "▂"], k=n % 30)) for n in range(600)]
    normalized = (vocabulary.processor.normalize(text).encode() for text in texts)
    ids = encode_normalized(vocabulary._replace(keeps_words_apart=by_word), normalized)
    assert ids.tolist() == vocabulary.processor.encode(texts)


def test_chunked_tokenization_finds_best_unigram_path(tmp_path):
    # Serialize a synthetic SentencePiece model field by field: each piece's text, score and type.
    def serialize_piece(piece, score, piece_type):
        payload = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece),
            piece,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(payload), payload)

    rng = random.Random(0)
    tokens = [
        "▁",
        *("".join(chars) for n in range(1, 5) for chars in product("ab", repeat=n)),
    ]
    pieces = [
        serialize_piece(b"<unk>", 0, 2),
        *(serialize_piece(b"<0x%02X>" % byte, 0, 6) for byte in range(256)),
    ]
    pieces += [
        serialize_piece(token.encode(), -rng.randint(8, 200) / 8, 1) for token in tokens
    ]
    byte_fallback_spec = bytes.fromhex("1203 980201")
    (path := tmp_path / "unigram.model").write_bytes(
        b"".join(pieces) + byte_fallback_spec
    )
    unigram = load_vocabulary(str(path))
    assert not unigram.is_bpe
    for _ in range(50):
        text = "".join(rng.choices("ab é", [30, 30, 1, 1], k=300))
        ids = tokenize_in_chunks(unigram, text, 20)
        expected_ids = unigram.processor.encode(text)
        assert unigram.processor.decode(ids) == unigram.processor.decode(expected_ids)
        assert unigram.scores[ids].sum() == unigram.scores[expected_ids].sum()


def test_distributed_chunk_encoding_preserves_token_ids(spark, vocabulary):
    texts = [
        generate_prose(0, 3000),
        "a" * 1001,
        " " * 1000,
        "🦩" * 300,
        "x" * 64,
        "x" * 65,
        "a▁b",
    ]
    for row in encode(
        make_text_df(spark, texts), vocabulary, chunk_characters=64
    ).collect():
        assert row.token_ids == vocabulary.processor.encode(texts[row.doc_id])
        assert (row.n_chunks > 1) == (len(texts[row.doc_id]) > 64)
        assert row.round_trip == ("▁" not in texts[row.doc_id])


def test_edge_case_rows_round_trip(odd_documents, no_documents, vocabulary):
    decoded_df = decode(
        encode(odd_documents.union(odd_documents), vocabulary), vocabulary
    )
    expected = Counter((*row[:2], True) for row in EDGE_CASE_DOCUMENTS * 2)
    assert (
        Counter(decoded_df.select("doc_id", "text", "round_trip").collect()) == expected
    )
    assert decode(encode(no_documents, vocabulary), vocabulary).collect() == []


def test_invalid_ids_decode_to_null(spark, vocabulary):
    invalid_df = make_df(
        spark, [([-1],), ([32_000],), ([5, None],), (None,)], "token_ids array<long>"
    )
    assert [row.text for row in decode(invalid_df, vocabulary).collect()] == [None] * 4


def test_query_matches_sentencepiece_on_corpus(spark, corpus_folder, vocabulary):
    encoded_df = queries.encoded_documents(spark, corpus_folder)
    rows = encoded_df.join(
        read_table(spark, corpus_folder, "documents"), "doc_id"
    ).collect()
    assert len(rows) == 1000 and any(row.n_chunks > 1 for row in rows)
    for row in rows:
        assert row.round_trip and row.token_ids == vocabulary.processor.encode(row.text)
        assert row.n_tokens == len(row.token_ids)
