"""Graph algorithms as iterative joins, checkpointed to shared storage to truncate lineage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from airstrata.functions.values import any_of
from airstrata.operators.joins import lookup_join
from airstrata.operators.projection import union_all
from airstrata.sources.scratch import Scratch, materialize

CHECKPOINT_INTERVAL = 5


def find_min_costs(
    seeds: DataFrame, cost_cols: Sequence[str], expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum costs of reaching each state from the seeds, in any number of steps.

    A state is keyed by the columns not in ``cost_cols``. ``expand`` maps states to their
    successors. Each cost is minimized independently and must not decrease along a step. Each
    iteration expands only the states that just improved, stopping when there are none.
    """
    keys = [name for name in seeds.columns if name not in cost_cols]
    min_costs = [F.min(name).alias(name) for name in cost_cols]
    was_visited = col("improved").isNotNull()
    improved = any_of(
        ~F.min(name).eqNullSafe(F.min(when(was_visited, col(name))))
        for name in cost_cols
    )
    with Scratch(seeds.sparkSession, "costs") as scratch:
        best = scratch.materialize(
            seeds.groupBy(*keys).agg(*min_costs, lit(True).alias("improved"))
        )
        while not (frontier := best.filter("improved").drop("improved")).isEmpty():
            states = union_all([best, expand(frontier)]).groupBy(*keys)
            best = scratch.materialize(
                states.agg(*min_costs, improved.alias("improved"))
            )
        return materialize(best.drop("improved"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Edges have ``source``, ``target`` and a positive ``weight``. Scores are initialized uniformly.
    Dangling nodes (those without outgoing edges) distribute their score evenly across all nodes.
    """

    def sum_contributions(transitions: DataFrame, sender_score: Column) -> DataFrame:
        score = F.sum(col("share") * sender_score).alias("score")
        return transitions.groupBy(col("receiver").alias("sender")).agg(score)

    is_pool = col("sender.is_pool")
    damped_score = damping * col("score") + when(is_pool, 1 - damping).otherwise(0)
    with Scratch(edges.sparkSession, "ranks") as scratch:
        transitions = _build_transition_edges(edges, scratch)
        scores = sum_contributions(transitions.filter(is_pool), lit(1))
        for iteration in range(iterations):
            if iteration % CHECKPOINT_INTERVAL == 0:
                scores = scratch.materialize(scores)
            scores = sum_contributions(
                lookup_join(transitions, scores, ["sender"], "inner"), damped_score
            )
        return materialize(scores.filter(~is_pool).select("sender.node", "score"))


def _build_transition_edges(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the transition probability (``share``) from each ``sender`` to each ``receiver``.

    Every iteration needs the total score of the dangling nodes. To keep that inside the query plan,
    a virtual pool node receives a copy of every contribution to a dangling node, so it always holds
    that total. Its uniform edges to all nodes also distribute the teleport probability.
    """

    def as_node(name: str) -> Column:
        return struct(lit(False).alias("is_pool"), col(name).alias("node"))

    null_id = lit(None).cast(edges.schema["source"].dataType)
    pool = struct(lit(True).alias("is_pool"), null_id.alias("node"))
    endpoints = union_all(
        [edges.drop("target"), edges.select(col("target").alias("source"))]
    )
    nodes = scratch.materialize(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    targets = nodes.withColumnRenamed("source", "target")

    normalized_edges = lookup_join(edges, nodes, ["source"], "inner").select(
        as_node("source"), "target", col("weight") / col("outgoing")
    )
    edges_from_pool = targets.select(pool, "target", lit(1 / max(nodes.count(), 1)))
    transitions = normalized_edges.union(edges_from_pool).toDF(
        "sender", "target", "share"
    )

    # Keep the pool's self-loop even at zero weight, so that the pool always has a score.
    dangling_share = when(col("outgoing").isNull(), col("share")).otherwise(0)
    edges_to_pool = (
        lookup_join(transitions, targets, ["target"], "inner")
        .groupBy("sender")
        .agg(pool.alias("receiver"), F.sum(dangling_share).alias("share"))
        .filter(col("sender.is_pool") | (col("share") > 0))
    )
    direct_edges = transitions.select(
        "sender", as_node("target").alias("receiver"), "share"
    )
    return scratch.materialize(direct_edges.unionByName(edges_to_pool))


def connected_components(
    edges: DataFrame, output_scratch: Scratch | None = None
) -> DataFrame:
    """Map each ``node`` to its ``component``, given undirected ``source``/``target`` edges.

    A component's ID is its smallest node, which is omitted from the output. Alternating the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), flattens even a long chain in a logarithmic number of iterations. The result is
    materialized in ``output_scratch``, if given.
    """

    def orient_edges(
        pairs: DataFrame, left: Column | str, right: Column | str
    ) -> DataFrame:
        high = greatest(left, right).alias("node")
        low = least(left, right).alias("parent")
        return pairs.select(high, low).filter(col("node") != col("parent")).distinct()

    def get_min_parents(links: DataFrame) -> DataFrame:
        return links.groupBy("node").agg(F.min("parent").alias("lowest"))

    def large_star(links: DataFrame) -> DataFrame:
        grandparents = get_min_parents(links).withColumnRenamed("node", "parent")
        return orient_edges(
            lookup_join(links, grandparents, ["parent"]),
            "node",
            coalesce("lowest", "parent"),
        )

    def small_star(links: DataFrame) -> DataFrame:
        with_min_parent = lookup_join(links, get_min_parents(links), ["node"], "inner")
        members = with_min_parent.select(
            explode(array("node", "parent")).alias("member"), "lowest"
        )
        return orient_edges(members, "member", "lowest")

    def is_star_forest(links: DataFrame) -> bool:
        endpoints = links.select(
            posexplode(array("parent", "node")).alias("is_child", "member")
        )
        degrees = endpoints.groupBy("member").agg(
            F.max("is_child").alias("is_child"), count("*").alias("links")
        )
        return degrees.filter((col("is_child") == 1) & (col("links") > 1)).isEmpty()

    output_scratch = output_scratch or Scratch(edges.sparkSession)
    with Scratch(edges.sparkSession, "components") as scratch:
        links = scratch.materialize(orient_edges(edges, "source", "target"))
        while not is_star_forest(links):
            links = scratch.materialize(small_star(large_star(links)))
        return output_scratch.materialize(
            links.withColumnRenamed("parent", "component")
        )
