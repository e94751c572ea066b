"""Mixing sources to target weights, with built-in expressions only.

1. The word budget is shared out by weight, and no source is read more than ``max_epochs`` times.
2. Each source's documents are lined up in hash order, epoch after epoch, until its target is met.
   Documents stay whole. The line is cut into blocks, whose number is the source's exact quota.
3. ``shard_tree`` deals the blocks out to the shards, and each shard shuffles its own documents.

All of this is planned on a few numbers per document; texts move only in ``apply_mix``. No step
groups documents by source alone, so one source may hold most of the corpus. Only the table of
sources, one small row each and checked against ``MAX_SOURCES``, passes through a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from airstrata.llm.columns import WORD_PATTERN, count_matches, null_to_empty, record
from airstrata.llm.frames import unique_column_name
from airstrata.llm.shard_tree import assign_blocks_to_shards
from airstrata.operators.joins import lookup_join
from airstrata.sources.scratch import Scratch, materialize

MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is the size of the mix as a multiple of the corpus. All sizes are in words.

    There is a shard per ``shard_words`` of the mix, and ``min_shards`` at least. Each source is
    lined up in ``stretches`` parts, which are sorted independently of each other.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 4096
    shard_words: int = 25_000_000
    min_shards: int = 64
    stretches: int = 1024
    seed: int = 0
    doc_id: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def document_key(self) -> Column:
        content = xxhash64(self.source, isnull(self.source), self.text)
        return record(id=col(self.doc_id), content=content)


@dataclass(frozen=True)
class MixPlan:
    """What goes where. ``key.id`` is a document's id and ``origin.source`` a source's name.

    - ``sources``: ``origin``, ``source_size``, ``weight``, ``target`` and the ``quota`` of blocks.
    - ``documents``: ``key``, ``origin`` and ``size``.
    - ``draws``: a row each time a document is taken, with ``key``, ``size``, ``epoch``, ``shard``
      and the ``order`` within the shard.
    """

    settings: MixSettings
    shards: int
    sources: DataFrame
    documents: DataFrame
    draws: DataFrame


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Weights handed to the sources by code point order, null last, starting over when they end."""
    return array(*map(lit, weights))[col("source_no") % len(weights)]


def weights_by_name(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """The weights of named sources. All others, and the null source, weigh ``others``."""
    table = create_map(*(lit(part) for entry in weights.items() for part in entry))
    return coalesce(try_element_at(table, col("origin.source")), lit(others))


def plan_mix(
    documents: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix. ``weight`` may use ``source_size``, as in ``F.pow("source_size", 0.7)``.

    A source misses its target by at most half of one document. Null is a source like any other, and
    one without a positive weight is left out. Documents without words, null texts among them, are
    never drawn. Rows equal in id, source and text are one document; ids may be null or shared. Ties
    are broken by hash, so the plan does not depend on the order or partitioning of the rows.
    """
    sized = documents.select(
        settings.document_key().alias("key"),
        record(source=col(settings.source)).alias("origin"),
        count_matches(null_to_empty(settings.text), WORD_PATTERN).alias("size"),
    )
    with Scratch(documents.sparkSession, "mix") as scratch:
        sized = scratch.materialize(sized.distinct())
        totals = sized.groupBy("origin").agg(F.sum("size").alias("source_size"))
        if totals.count() > MAX_SOURCES:
            raise ValueError(
                f"there are more than {MAX_SOURCES} sources; group them first"
            )
        sources = materialize(_with_targets(totals, weight, settings))
        lined_up = materialize(_with_word_offsets(sized, settings))
    words = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(settings.min_shards, math.ceil(words / settings.shard_words))
    draws = _sample_epochs(lined_up, sources, settings).join(
        assign_blocks_to_shards(sources, shards, settings.seed), ["source_no", "block"]
    )
    order = xxhash64("epoch", "key", lit(settings.seed)).alias("order")
    draws = draws.select("key", "size", "epoch", "shard", order)
    return MixPlan(settings, shards, sources, lined_up.drop("offset"), draws)


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """The planned documents, once per draw, with one partition per shard in its shuffled order.

    The columns are those of the input. Writing the result gives a file per shard.
    """
    key, shard, order = (
        unique_column_name(documents, name) for name in ("key", "shard", "order")
    )
    keyed = documents.withColumn(key, plan.settings.document_key()).dropDuplicates(
        [key]
    )
    return (
        keyed.join(
            plan.draws.select("key", "shard", "order").toDF(key, shard, order), key
        )
        .repartitionById(plan.shards, shard)
        .sortWithinPartitions(order, key)
        .drop(key, shard, order)
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Per document: ``id``, ``size``, ``source_size``, ``target`` and the words ``taken``."""
    taken = plan.draws.groupBy("key").agg(F.sum("size").alias("taken"))
    return (
        lookup_join(plan.documents, plan.sources, ["origin"], "inner")
        .join(taken, "key", "left")
        .select(
            "key.id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )
    )


def _with_targets(
    totals: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Share the budget by weight, and share anew what exceeds a source's ceiling.

    Sources reach their ceilings in the order of ceiling over weight. Supposing that the first k are
    full gives the words per unit of weight for the rest, and the true level is the highest such.
    """
    everything = Window.partitionBy()
    ceiling = col("source_size") * float(settings.max_epochs)
    by_fullness = everything.orderBy(
        try_divide(ceiling, "weight").asc_nulls_last(), "source_no"
    )
    left_over = F.sum("source_size").over(everything) * settings.budget - zeroifnull(
        F.sum(ceiling).over(by_fullness.rowsBetween(Window.unboundedPreceding, -1))
    )
    from_emptiest = everything.orderBy(
        try_divide(ceiling, "weight").desc_nulls_first(), desc("source_no")
    )
    target = least(ceiling, col("weight") * zeroifnull(F.max("level").over(everything)))
    by_name = everything.orderBy(col("origin.source").asc_nulls_last())
    return (
        totals.withColumn("source_no", row_number().over(by_name) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("level", try_divide(left_over, F.sum("weight").over(from_emptiest)))
        .withColumn("target", target)
        .withColumn("quota", ceil(col("target") / settings.block_words))
        .drop("level")
    )


def _with_word_offsets(sized: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each document's ``offset``: the words before it in its source's line."""
    rank = xxhash64("key", lit(settings.seed))
    rows = sized.withColumn("stretch", pmod(rank, lit(settings.stretches)))
    stretches = rows.groupBy("origin", "stretch").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(
        Window.partitionBy("origin").orderBy("stretch")
    ) - col("words")
    within = F.sum("size").over(
        Window.partitionBy("origin", "stretch").orderBy(rank, "key")
    )
    return (
        rows.withColumn("within", within - col("size"))
        .join(stretches.withColumn("earlier", earlier), ["origin", "stretch"])
        .select(
            "key", "origin", "size", (col("earlier") + col("within")).alias("offset")
        )
    )


def _sample_epochs(
    lined_up: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """A row per document and ``epoch`` in which it is taken, with the ``block`` where it starts.

    The last, partial epoch takes the documents that fit into what remains of the target, and then
    the one document of all the others that comes nearest to closing the gap.
    """
    size, offset = col("size"), col("offset")
    rows = lookup_join(lined_up.filter(size > 0), sources, ["origin"], "inner")
    full_epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - full_epochs * col("source_size")
    fits = offset + size <= remainder

    left_out = rows.filter(~fits)
    first_left_out = left_out.filter(offset <= remainder)
    gaps = first_left_out.select("source_no", (remainder - offset).alias("gap"))
    closers = (
        lookup_join(left_out, gaps, ["source_no"], "inner")
        .filter(size < 2 * col("gap"))
        .groupBy("source_no")
        .agg(min_by(offset, struct(F.abs(size - col("gap")), offset)).alias("closer"))
    )
    epochs = full_epochs + (fits | offset.eqNullSafe(col("closer"))).cast("int")
    block = floor((col("epoch") * col("source_size") + offset) / settings.block_words)
    return (
        lookup_join(rows, materialize(closers), ["source_no"])
        .withColumn("epoch", explode(when(epochs > 0, sequence(lit(0), epochs - 1))))
        .withColumn("block", least(block, col("quota") - 1))
    )
