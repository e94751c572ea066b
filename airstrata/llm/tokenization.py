"""SentencePiece encoding as a max-plus parallel scan, and decoding.

Large documents are split into chunks and distributed across the cluster. Each chunk yields a
transfer matrix between the pieces that may span its boundaries (``piece_lattice``). A document's
matrices are combined (``max_plus``), and each chunk then backtraces its segment of the best path.
The token ids are identical to those from encoding the whole text at once. A single-chunk document
has only one state at each boundary, so it is encoded in its input partition without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    length,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from airstrata.llm.columns import record
from airstrata.llm.hashing import iter_texts
from airstrata.llm.max_plus import ARROW_MATRIX_TYPE, MATRIX_TYPE, boundary_states
from airstrata.llm.piece_lattice import Chunk, backtrace, split, transfer_matrix
from airstrata.llm.vocabulary import Vocabulary, encode_in_slices
from airstrata.sources.scratch import materialize

CHUNK_CHARACTERS = 16_384
CHUNKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_characters: int = CHUNK_CHARACTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``token_ids``, ``round_trip``, ``n_chunks``, ``n_tokens``.

    Every row is also decoded, and ``round_trip`` is true if the result matches the input exactly.

    No special tokens are added. Empty text yields an empty array and null text yields null.
    Document ids may be null or non-unique, and duplicate rows are preserved. Other columns are
    ignored. Single-chunk documents keep their partitioning and order; larger documents follow them.
    """
    if chunk_characters < 4 * vocabulary.longest:
        raise ValueError(
            f"chunks must have at least {4 * vocabulary.longest} characters"
        )
    vocab_bc = _broadcast_vocabulary(documents, vocabulary)
    df = documents.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    is_large = zeroifnull(length("text")) > chunk_characters

    chain_key = record(doc_id=col("doc_id"), digest=sha2("text", 256))
    scanned = _scan(
        df.where(is_large).withColumn("chain", chain_key), vocab_bc, chunk_characters
    )
    large_docs = decode(scanned, vocabulary).select(
        "doc_id", "token_ids", sha2("text", 256).eqNullSafe(col("digest")), "n_chunks"
    )
    encoded = _encode_and_decode_single_pass(df.where(~is_large), vocab_bc).union(
        large_docs
    )
    return encoded.withColumn(
        "n_tokens", zeroifnull(array_size("token_ids")).cast("long")
    )


def _encode_and_decode_single_pass(
    documents: DataFrame, vocab_bc: Broadcast
) -> DataFrame:
    """Encode and check the round trip in the same worker, yielding one slice at a time."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*vocab_bc.value)
        for batch in batches:
            normalized = map(vocabulary.processor.normalize, iter_texts(batch["text"]))
            for ids in encode_in_slices(vocabulary, normalized):
                (doc_ids, texts), batch = batch[: len(ids)].columns, batch[len(ids) :]
                ids = pa.ListArray.from_arrays(
                    ids.offsets, ids.values, mask=texts.is_null()
                )
                pairs = zip(ids, texts.cast(pa.large_binary()))
                matches = (
                    _decode_row(vocabulary, row) == text.as_py() for row, text in pairs
                )
                yield pa.record_batch(
                    [doc_ids, ids, pa.array(matches, pa.bool_())], schema.names
                )

    schema = documents.selectExpr(
        "doc_id", "CAST(NULL AS array<int>) AS token_ids", "true AS round_trip"
    ).schema
    return documents.mapInArrow(encode_batches, schema).withColumn("n_chunks", lit(1))


def _scan(
    documents: DataFrame, vocab_bc: Broadcast, chunk_characters: int
) -> DataFrame:
    @arrow_udf(from_arrow_type(CHUNKS_TYPE))
    def split_udf(texts: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(*vocab_bc.value)
        decoded = (text.decode(errors="replace") for text in iter_texts(texts))
        chunk_lists = (
            list(split(vocabulary, text, chunk_characters)) for text in decoded
        )
        return pa.array(chunk_lists, CHUNKS_TYPE, size=len(texts))

    @arrow_udf(MATRIX_TYPE)
    def transfer_matrix_udf(chunks: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(*vocab_bc.value)
        matrices = (
            transfer_matrix(vocabulary, Chunk(**chunk.as_py())) for chunk in chunks
        )
        return pa.array((matrix.tolist() for matrix in matrices), ARROW_MATRIX_TYPE)

    @arrow_udf("array<int>")
    def backtrace_udf(chunks: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        chunk_iter = (Chunk(**chunk.as_py()) for chunk in chunks)
        return backtrace(
            Vocabulary(*vocab_bc.value), chunk_iter, entries.tolist(), exits.tolist()
        )

    # The shuffle that counts duplicate rows also distributes a document's chunks across partitions.
    chunks = (
        documents.select(
            "chain", posexplode_outer(split_udf("text")).alias("place", "chunk")
        )
        .groupBy("chain", "place")
        .agg(first("chunk").alias("chunk"), count("*").alias("copies"))
    )
    chunks = materialize(chunks)
    states = boundary_states(chunks.withColumn("matrix", transfer_matrix_udf("chunk")))
    chunk_tokens = struct("place", backtrace_udf("chunk", "entry", "exit").alias("ids"))
    return (
        chunks.join(states, ["chain", "place"])
        .select(
            "chain",
            "copies",
            col("n_links").alias("n_chunks"),
            chunk_tokens.alias("traced"),
        )
        .groupBy("chain", "copies", "n_chunks")
        .agg(flatten(sort_array(collect_list("traced"))["ids"]).alias("token_ids"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("chain.*", "n_chunks", "token_ids")
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, tokens_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into ``text``, replacing any existing column of that name.

    The result is null if the array is null or contains a null or out-of-vocabulary id. Decoding
    inverts ``encode`` apart from the model's normalization; U+2581 always decodes to a space.
    """
    vocab_bc = _broadcast_vocabulary(encoded, vocabulary)

    @arrow_udf("string")
    def decode_udf(rows: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(*vocab_bc.value)
        return pa.array(
            (_decode_row(vocabulary, row) for row in rows), pa.string(), size=len(rows)
        )

    return encoded.withColumn("text", decode_udf(col(tokens_col).cast("array<int>")))


def _decode_row(vocabulary: Vocabulary, row: pa.ListScalar) -> bytes | None:
    if not row.is_valid or row.values.null_count:
        return None
    if len(ids := row.values.to_numpy()) == 0:
        return b""
    in_vocabulary = 0 <= ids.min() and ids.max() < len(vocabulary.processor)
    return vocabulary.processor.decode(ids).encode() if in_vocabulary else None


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the vocabulary as a plain tuple so it deserializes without this package.

    The broadcast size depends only on the model file.
    """
    return df.sparkSession.sparkContext.broadcast(tuple(vocabulary))
