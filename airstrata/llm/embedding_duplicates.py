"""Cluster near-duplicate embeddings with an exact, tiled similarity join ordered by PCA.

Distinct vectors are ordered along their first principal axis and split into equal-sized tiles,
regardless of skew. Each vector is replicated only to the tiles close enough along that axis to
contain a match. Each task compares two tiles (``cosine_tiles``) and returns link counts and a
spanning forest, so a cluster of n similar vectors never produces O(n^2) rows.

There are no false negatives. The tradeoff is a cost quadratic in the number of vectors within the
search radius of each other along the axis.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    mode,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from airstrata.llm.columns import record
from airstrata.llm.cosine_tiles import TilePair, rotate_to_axes, l2_normalize_rows
from airstrata.llm.frames import with_components
from airstrata.operators.graph import connected_components
from airstrata.operators.joins import lookup_join
from airstrata.sources.scratch import Scratch, materialize

MIN_COSINE = 0.95
ELEMENTS_PER_TILE = 1 << 22
MIN_TILES = 8
MAX_AXES = 1024
CELLS_PER_UNIT = 1024


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = MIN_COSINE,
    elements_per_tile: int = ELEMENTS_PER_TILE,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``.
    Each component is labeled with its smallest id, and that vector is kept. A tile holds about
    ``elements_per_tile`` vector elements.

    Only vectors of the same dimension are compared. A row is kept and never linked if its id is
    null, or if its vector is null, empty, all zeros or contains a null or non-finite value.
    Duplicate rows link to each other, and rows with the same id share a component. Other columns
    are ignored.
    """
    vector = col(embedding_col)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull(id_col) & is_finite & exists(vector, lambda x: x != 0)
    digest = record(high=xxhash64(vector), low=xxhash64(lit(1), vector))
    hashed = embeddings.select(id_col, vector, when(is_valid, digest))
    hashed = hashed.toDF("node", "vector", "digest")

    with Scratch(embeddings.sparkSession, "embedding-duplicates") as scratch:
        vectors = scratch.materialize(
            hashed.dropna()
            .groupBy("digest", "vector")
            .agg(F.min("node").alias("first"), count("*").alias("copies"))
        )
        axes = embeddings.sparkSession.sparkContext.broadcast(principal_axes(vectors))
        tiled = _assign_tile_pairs(
            scratch.materialize(_with_cells(vectors, axes)),
            threshold,
            elements_per_tile,
        )
        matches = scratch.materialize(_compare_tile_pairs(tiled, axes, threshold))

        degrees = matches.groupBy("digest").agg(F.sum("links").alias("links"))
        vector_stats = vectors.drop("vector").join(degrees, "digest", "left")
        n_links = zeroifnull(col("copies") - 1) + zeroifnull("links")
        nodes = lookup_join(hashed.drop("vector"), vector_stats, ["digest"])
        nodes = scratch.materialize(
            nodes.select("node", "first", n_links.alias("n_links"))
        )
        edges = matches.select("first", "root").union(
            nodes.select("node", "first").dropna()
        )
        components = connected_components(edges.toDF("source", "target"), scratch)
        nodes = with_components(nodes.drop("first"), components)
        return materialize(nodes.toDF("vec_id", "n_links", "component_id", "kept"))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, by descending variance.

    Only vectors of the most common dimension are used, truncated to ``MAX_AXES`` coordinates to
    bound the data collected to the driver. Any orthogonal axes yield the same links, so the choice
    affects only performance.
    """
    modal_dim = vectors.agg(mode(size("vector"), deterministic=True)).first()[0]
    if modal_dim is None:
        return np.eye(1)
    n_axes = min(modal_dim, MAX_AXES)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a column of ones so the Gram matrix also contains the sums and the row count.
        gram = np.zeros((n_axes + 1, n_axes + 1))
        for batch in filter(len, batches):
            augmented = np.column_stack(
                [l2_normalize_rows(batch["vector"])[:, :n_axes], np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        indices = np.flatnonzero(gram)
        yield pa.record_batch({"cell": indices, "part": gram.ravel()[indices]})

    modal_vectors = vectors.select("vector").filter(size("vector") == modal_dim)
    partial_sums = modal_vectors.mapInArrow(compute_moments, "cell long, part double")
    sums = partial_sums.groupBy("cell").sum("part").toArrow()
    gram = np.zeros((n_axes + 1, n_axes + 1))
    gram.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    scatter = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / gram[-1, -1]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def _with_cells(vectors: DataFrame, axes: Broadcast) -> DataFrame:
    """Add ``cell``, the quantized projection of each unit vector onto the first principal axis."""

    @arrow_udf("double")
    def project_onto_first_axis(batch: pa.Array) -> pa.Array:
        dims = pc.list_value_length(batch).to_numpy()
        projections = np.zeros(len(batch))
        for dim in np.unique(dims):
            mask = dims == dim
            projections[mask] = rotate_to_axes(
                l2_normalize_rows(batch.filter(mask)), axes.value[:, :1]
            )[:, 0]
        return pa.array(projections)

    return vectors.withColumn(
        "cell", floor(project_onto_first_axis("vector") * CELLS_PER_UNIT)
    )


def _assign_tile_pairs(
    vectors: DataFrame, threshold: float, elements_per_tile: int
) -> DataFrame:
    """Assign each vector a ``tile`` and replicate it to each tile pair (``low``, ``high``) in range.

    Positions come from cumulative cell counts; within a cell, they are assigned by hash.
    """
    radius = math.ceil(math.sqrt(max(0.0, 2 - 2 * threshold)) * CELLS_PER_UNIT) + 1
    dim_window = Window.partitionBy("length")

    def cumulative_count(cell_offset: int) -> Column:
        frame = dim_window.orderBy("cell").rangeBetween(
            Window.unboundedPreceding, cell_offset
        )
        return zeroifnull(F.sum("count").over(frame))

    tile_rows = least(
        F.sum("count").over(dim_window) / MIN_TILES, elements_per_tile / col("length")
    )
    vectors = vectors.withColumn("length", size("vector"))
    cells = vectors.groupBy("length", "cell").count()
    cells = cells.withColumns(
        {
            "tile_rows": ceil(tile_rows),
            "before": cumulative_count(-1),
            "nearest": cumulative_count(-radius - 1),
            "farthest": cumulative_count(radius) - 1,
        }
    )
    tile, first_tile, last_tile = (
        floor(position / col("tile_rows"))
        for position in (
            col("before") + pmod("digest.high", "count"),
            col("nearest"),
            col("farthest"),
        )
    )
    return (
        lookup_join(vectors, cells, ["length", "cell"], "inner")
        .select(
            *vectors.columns,
            tile.alias("tile"),
            explode(sequence(first_tile, last_tile)),
        )
        .withColumns({"low": least("tile", "col"), "high": greatest("tile", "col")})
        .drop("cell", "col")
    )


def _compare_tile_pairs(
    tiled: DataFrame, axes: Broadcast, threshold: float
) -> DataFrame:
    """Return each linked vector's degree (``links``) and spanning tree ``root`` per tile pair."""

    def compare_tiles(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = key
        table = table.sort_by([("tile", "ascending"), ("first", "ascending")])
        split = None if low == high else pc.sum(pc.equal(table["tile"], low)).as_py()
        pair = TilePair(l2_normalize_rows(table["vector"]), split, axes.value)
        degrees, roots = pair.summarize(threshold, table["copies"].to_numpy())
        result = table.select(["digest", "first"]).append_column(
            "root", table["first"].take(roots)
        )
        return result.append_column("links", pa.array(degrees)).filter(degrees > 0)

    schema_template = tiled.select("digest", "first", "first", "copies")
    schema = schema_template.toDF("digest", "first", "root", "links").schema
    return tiled.groupBy("length", "low", "high").applyInArrow(compare_tiles, schema)
