"""Assign blocks to shards as a global random shuffle would, without materializing that shuffle.

If all blocks were shuffled and split in two, the per-source counts in the first part would follow a
multivariate hypergeometric distribution. Sampling those counts and recursing into both parts splits
the exact quotas down to individual shards. All randomness is hash-based, so reruns and retries
produce the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airstrata.llm.columns import let, record, prefix_sums, uniform_hash

LEVELS_PER_STAGE = 6
PERMUTATION_STEPS = 24


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Expand the block ``quota`` of each ``source_no`` into one row per ``block`` with its ``shard``.

    Every block in [0, quota) is assigned exactly once, and shard sizes differ by at most one block.
    Each tree node stores four numbers per source.
    """
    allocation = record(
        source_no=col("source_no"),
        quota=col("quota"),
        first_slot=lit(0).cast("long"),
        slots=col("quota").cast("long"),
    )
    nodes = quotas.filter(col("quota") > 0).agg(
        lit(0).alias("shard"),
        lit(n_shards).alias("width"),
        sort_array(collect_list(allocation)).alias("shares"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(_split_node(seed))).filter(F.size("shares") > 0)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    slots = sequence("first_slot", col("first_slot") + col("slots") - 1)
    block = permute(col("slot"), col("quota"), xxhash64("source_no", lit(seed)))
    return (
        nodes.select("shard", inline("shares"))
        .withColumn("slot", explode(slots))
        .select("source_no", block.alias("block"), "shard")
    )


def _split_node(seed: int) -> Column:
    """Split a node covering ``width`` shards, starting at ``shard``, into its two children."""
    shard = col("shard")
    width = col("width")
    allocations = col("shares")
    left_width = shiftright(width, 1)
    n_blocks = aggregate(
        allocations["slots"], lit(0).cast("long"), lambda total, n: total + n
    )

    def allocate_left(allocation: Column, left_count: Column) -> Column:
        return allocation.withField("slots", left_count)

    def allocate_right(allocation: Column, left_count: Column) -> Column:
        shifted = allocation.withField(
            "first_slot", allocation["first_slot"] + left_count
        )
        return shifted.withField("slots", allocation["slots"] - left_count)

    def build_child(
        first_shard: Column, n_shards: Column, child_allocations: Column
    ) -> Column:
        return record(
            shard=first_shard,
            width=n_shards,
            shares=F.filter(child_allocations, lambda a: a["slots"] > 0),
        )

    def build_children(left_counts: Column) -> Column:
        left, right = (
            zip_with(allocations, left_counts, allocate)
            for allocate in (allocate_left, allocate_right)
        )
        return array(
            build_child(shard, left_width, left),
            build_child(shard + left_width, width - left_width, right),
        )

    draws = call_function("div", n_blocks * left_width, width)
    key = xxhash64(shard, width, lit(seed))
    return let(
        multivariate_hypergeometric(allocations["slots"], draws, key), build_children
    )


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample the number of items drawn from each category, given the category sizes in ``counts``.

    The category range is bisected repeatedly, and a univariate hypergeometric sample splits each
    range's draws between its halves.
    """

    def allocate_draws(offsets: Column) -> Column:
        def bisect_range(category_range: Column) -> Column:
            start = category_range["first"]
            end = category_range["end"]
            range_draws = category_range["draws"]
            middle = shiftright(start + end, 1)
            population = offsets[end] - offsets[start]
            left_population = offsets[middle] - offsets[start]
            halves = let(
                hypergeometric(
                    population, left_population, range_draws, xxhash64(key, start, end)
                ),
                lambda left_draws: array(
                    record(first=start, end=middle, draws=left_draws),
                    record(first=middle, end=end, draws=range_draws - left_draws),
                ),
            )
            return when(middle > start, halves).otherwise(array(category_range))

        def expand_level(ranges: Column, _: Column) -> Column:
            return flatten(transform(ranges, bisect_range))

        full_range = record(
            first=lit(0), end=F.size(offsets) - 1, draws=draws.cast("long")
        )
        levels = sequence(lit(0), floor(log2(F.size(offsets))))
        return aggregate(levels, array(full_range), expand_level)["draws"]

    return let(
        prefix_sums(array_prepend(counts, 0).cast("array<long>")), allocate_draws
    )


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes when drawing without replacement, seeded by ``key``.

    Outcomes are scanned in order, each weight is derived from the previous one, and one outcome is
    selected by weighted reservoir sampling. Outcomes beyond nine standard deviations are too rare
    to sample at double precision and are skipped, so cost grows with the square root of the counts.
    """
    mean = successes.cast("double") * draws / greatest(population, lit(1))
    max_deviation = 9 * sqrt(mean) + 12
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        total = state["total"] + state["weight"]
        should_replace = uniform_hash(key, outcome) * total < state["weight"]
        factor = (successes - outcome) / (outcome + 1) * (draws - outcome)
        return record(
            weight=state["weight"]
            * factor
            / (population - successes - draws + outcome + 1),
            total=total,
            chosen=when(should_replace, outcome).otherwise(state["chosen"]),
        )

    initial_state = record(weight=lit(1.0), total=lit(0.0), chosen=lower_bound)
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["chosen"]


def permute(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed permutation of [0, size) using the swap-or-not shuffle (Hoang et al., 2012)."""

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        should_swap = xxhash64(key, step, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    steps = sequence(lit(1), lit(PERMUTATION_STEPS))
    return aggregate(steps, index.cast("long"), swap_or_not)
