"""Cluster near-duplicate documents using MinHash LSH and star graphs of candidate pairs.

1. Documents with identical shingle sets are linked up front and collapsed into one node.
2. In each LSH bucket, members are compared only with a single centre, so a bucket of n members
   yields n - 1 candidate pairs. Each pair is verified against the full shingle sets.
3. A star misses pairs that are similar to each other but not to its centre. Members of buckets that
   still span multiple components are therefore rebucketed by their rarest shingles, one of which
   any two similar sets must share (prefix filtering). Stars are built in these buckets until no
   remaining comparison could merge two components. Texts that share only boilerplate are pruned
   here without being paired.

Bucket sizes are not capped: the components match those of an all-pairs comparison in each bucket.
Buckets are only aggregated or joined, never collected into a single task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    first,
    floor,
    lit,
    max_by,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from airstrata.llm.frames import broadcast_if_small, unique_column_name, with_components
from airstrata.llm.minhash import MinHash
from airstrata.operators.graph import connected_components
from airstrata.operators.joins import lookup_join
from airstrata.sources.scratch import Scratch, materialize

SIMILARITY_PERCENT = 80
INITIAL_STARS = 2
STAR_GROWTH_FACTOR = 16


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    threshold_pct: int = SIMILARITY_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold_pct`` percent. Each component is labeled with its smallest id, and that document is
    kept. A text shorter than a shingle counts as one shingle. Rows with a null id, null text or no
    words are kept and never linked. Rows with the same id are treated as one document, which can
    match on any of its texts. Other columns are ignored.
    """
    texts = documents.select(col(id_col).alias("node"), col(text_col).alias("text"))
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        sketch_structs = texts.select(
            "node", minhash.sketch_column("text").alias("sketch")
        )
        sketches = scratch.materialize(sketch_structs.select("node", "sketch.*"))
        distinct_sets, duplicate_links = _deduplicate_shingle_sets(
            sketches.dropna(), scratch
        )
        members = scratch.materialize(_find_bucket_collisions(distinct_sets, scratch))

        candidates = broadcast_if_small(
            scratch.materialize(members.select("node").distinct())
        )
        shingles = scratch.materialize(
            texts.join(candidates, "node", "left_semi")
            .select("node", minhash.shingle_column("text").alias("shingles"))
            .distinct()
        )
        star_edges = scratch.materialize(_build_band_stars(members))
        links = _verify_candidate_pairs(
            star_edges, shingles, threshold_pct
        ).unionByName(duplicate_links)
        components = connected_components(links.toDF("source", "target"), scratch)

        unresolved = scratch.materialize(
            _find_unresolved_sets(shingles, star_edges, components)
        )
        components = _resolve_components(unresolved, components, threshold_pct, scratch)
        labeled = with_components(sketches.select("node", "size"), components)
        return materialize(labeled.toDF("doc_id", "n_shingles", "component_id", "kept"))


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    threshold_pct: int = SIMILARITY_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all input columns.

    Rows with the same id and text are also deduplicated.
    """
    labeled = find_near_duplicates(documents, minhash, threshold_pct, id_col, text_col)
    key_col = unique_column_name(documents, "key")
    id_counts = (
        labeled.groupBy(struct("doc_id").alias(key_col), "kept")
        .count()
        .toDF(key_col, "kept", "rows")
    )
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("rows") > 1)))
    keyed = documents.withColumn(key_col, struct(col(id_col).alias("doc_id")))
    unique_id_rows = keyed.join(broadcast_if_small(duplicate_ids), key_col, "left_anti")
    repeated_id_rows = keyed.join(
        broadcast_if_small(duplicate_ids.filter("kept")), key_col, "left_semi"
    )
    return unique_id_rows.union(
        repeated_id_rows.dropDuplicates([key_col, text_col])
    ).drop(key_col)


def _deduplicate_shingle_sets(
    sketches: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return one ``node`` and its ``buckets`` per distinct set, and links to its duplicates."""
    agg_exprs = F.min("node").alias("centre"), first("buckets").alias("buckets")
    distinct_sets = scratch.materialize(sketches.groupBy("digest").agg(*agg_exprs))
    links = lookup_join(
        sketches.select("digest", "node"), distinct_sets, ["digest"], "inner"
    )
    links = links.filter(col("node") != col("centre")).select("centre", "node")
    return distinct_sets.select(col("centre").alias("node"), "buckets"), links


def _find_bucket_collisions(distinct_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of all buckets that have more than one member.

    ``company`` is the total size of all such buckets that a node belongs to.
    """
    members = distinct_sets.select("node", explode("buckets").alias("bucket"))
    shared_buckets = scratch.materialize(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    collision_score = F.sum("count").over(Window.partitionBy("node")).alias("company")
    return members.join(broadcast_if_small(shared_buckets), "bucket").select(
        "bucket", "node", collision_score
    )


def _build_band_stars(members: DataFrame) -> DataFrame:
    """Select a ``centre`` for each bucket and pair it with every other member.

    The centre is the member with the highest collision score (``company``), which is the most
    representative of its cluster. It yields the most verified links, and reusing it across many
    bands minimizes the number of distinct candidate pairs.
    """
    centres = members.groupBy("bucket").agg(
        max_by("node", struct("company", "node")).alias("centre")
    )
    star_edges = lookup_join(members, centres, ["bucket"], "inner")
    return star_edges.filter(col("node") != col("centre")).select(
        "bucket", "centre", "node"
    )


def _verify_candidate_pairs(
    candidates: DataFrame, shingles: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return distinct (``centre``, ``node``) pairs whose Jaccard similarity meets the threshold.

    The centres' shingle sets are joined first so that the comparisons are distributed by ``node``.
    """
    pairs = candidates.select("centre", "node").distinct()
    pairs = lookup_join(
        pairs, shingles.toDF("centre", "centre_shingles"), ["centre"], "inner"
    )
    intersection_size = size(array_intersect("centre_shingles", "shingles")).cast(
        "long"
    )
    total_size = size("centre_shingles").cast("long") + size("shingles")
    return (
        lookup_join(pairs, shingles, ["node"], "inner")
        .filter(intersection_size * (100 + threshold_pct) >= total_size * threshold_pct)
        .select("centre", "node")
    )


def _find_unresolved_sets(
    shingles: DataFrame, star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the shingle sets of nodes not yet compared with another component in their bucket.

    Adds each set's ``size`` and a ``variant`` hash that distinguishes sets of the same node.
    """
    labeled = with_components(star_edges, components)
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = labeled.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    nodes = (
        lookup_join(labeled, mixed_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )
    return shingles.join(nodes, "node", "left_semi").withColumns(
        {"size": size("shingles").cast("long"), "variant": F.hash("shingles")}
    )


def _build_prefix_filter_buckets(
    shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Assign each set to a ``bucket`` per shingle that could be the rarest it shares with a match.

    The overlap is then limited to that shingle and more frequent ones. This bound must be large
    enough for the set's own ``size``, and it determines ``reach``, the maximum size of a match.
    """
    postings = shingle_sets.select(
        "node", "variant", "size", explode("shingles").alias("bucket")
    )
    shared_buckets = postings.groupBy("bucket").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node", "variant").orderBy(
        desc("count"), "bucket"
    )
    overlap = col("overlap").cast("long")
    max_match_size = floor(overlap * (100 + threshold_pct) / threshold_pct) - col(
        "size"
    )
    return (
        lookup_join(postings, shared_buckets, ["bucket"], "inner")
        .withColumn("overlap", row_number().over(frequency_window))
        .filter(overlap * 100 >= col("size") * threshold_pct)
        .select("bucket", "node", "size", max_match_size.alias("reach"))
    )


def _resolve_components(
    shingle_sets: DataFrame, components: DataFrame, threshold_pct: int, scratch: Scratch
) -> DataFrame:
    """Repeatedly build stars and remove their centres until no bucket spans multiple components.

    Centres are selected both inside and outside a bucket's largest component, so a few outliers are
    quickly merged or eliminated. The number of centres grows geometrically, which keeps the number
    of iterations logarithmic.
    """
    entries = _build_prefix_filter_buckets(shingle_sets, threshold_pct)
    shingles = shingle_sets.select("node", "shingles")
    for iteration in count():
        entries = scratch.materialize(
            _filter_unresolved_buckets(with_components(entries, components))
        )
        if entries.isEmpty():
            return components
        salt = pmod(
            xxhash64("node"), lit(INITIAL_STARS * STAR_GROWTH_FACTOR**iteration)
        )
        best_entry = F.max(struct(col("reach") - col("size"), *entries.columns))
        centres = entries.groupBy("bucket", "is_main", salt).agg(
            best_entry.alias("centre")
        )
        centres = scratch.materialize(centres.select("bucket", "centre"))
        star_edges = lookup_join(entries, centres, ["bucket"], "inner").filter(
            (col("component") != col("centre.component"))
            & (col("size") <= col("centre.reach"))
            & (col("centre.size") <= col("reach"))
        )
        links = _verify_candidate_pairs(
            star_edges.withColumn("centre", col("centre.node")), shingles, threshold_pct
        )
        components = _merge_components(components, scratch.materialize(links), scratch)
        entry_cols = ["bucket", "node", "size", "reach"]
        entries = entries.join(
            centres.select("centre.*"), entry_cols, "left_anti"
        ).select(entry_cols)


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries that could still link two components.

    ``is_main`` flags the entries in their bucket's largest component.
    """
    size_bounds = [
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
    ]
    largest_component = F.max(struct("members", "component"))
    bucket_stats = (
        entries.withColumnsRenamed({"size": "smallest", "reach": "farthest"})
        .groupBy("bucket", "component")
        .agg(F.count("*").alias("members"), *size_bounds)
        .groupBy("bucket")
        .agg(
            largest_component.alias("main"),
            F.count("*").alias("components"),
            *size_bounds,
        )
        .filter(col("components") > 1)
    )
    is_main = (col("component") == col("main.component")).alias("is_main")
    return (
        lookup_join(entries, bucket_stats, ["bucket"], "inner")
        .filter((col("reach") >= col("smallest")) & (col("size") <= col("farthest")))
        .select("bucket", "node", "size", "reach", "component", is_main)
    )


def _merge_components(
    components: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Merge the components connected by new links, searching only the contracted graph."""
    if links.isEmpty():
        return components
    partial_edges = (
        with_components(links, components)
        .select("centre", "component")
        .toDF("node", "source")
    )
    edges = with_components(partial_edges, components).select(
        "source", col("component").alias("target")
    )
    merged = connected_components(edges, scratch)
    relabeled = with_components(components.toDF("member", "node"), merged).select(
        "member", "component"
    )
    return scratch.materialize(merged.union(relabeled))
