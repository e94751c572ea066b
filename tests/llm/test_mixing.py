from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id

from airstrata.llm import queries
from airstrata.llm.corpus import read_table
from airstrata.llm.mixing import (
    MixSettings,
    apply_mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
    count_sampled_words,
)
from airstrata.llm.shard_tree import (
    assign_blocks_to_shards,
    hypergeometric,
    multivariate_hypergeometric,
)
from tests.llm.samples import make_df, split_words

SMALL_MIX_SETTINGS = MixSettings(block_words=64, min_shards=5, stretches=7)
SOURCES = {"hot": 400, "b": 60, "B": 5, "é": 90, "😀": 30, "\uff5e": 150, None: 120}


def reference_targets(sizes):
    sorted_names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted_names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (capped := [name for name in shares if shares[name] > 2 * sizes[name]]):
            return targets | shares
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        assert row.size == len(split_words(row.text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in group) for name, group in by_source.items()}
    for name, target in reference_targets(sizes).items():
        group = by_source[name]
        assert {(row.source_size, round(row.target, 4)) for row in group} == {
            (sizes[name], round(target, 4))
        }
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sources = [name for name, count in SOURCES.items() for _ in range(count)]
    rows = [(n, "word " * rng.randrange(40), name) for n, name in enumerate(sources)]
    return make_df(
        spark, [*rows, (-1, None, "void")], "doc_id long, text string, source string"
    )


@pytest.fixture(scope="module")
def plan(documents):
    return plan_mix(documents, round_robin_weights([3, 1, 2]), SMALL_MIX_SETTINGS)


def test_sources_meet_capped_targets(documents, plan):
    sampled_counts = count_sampled_words(plan).withColumnRenamed("id", "doc_id")
    assert_meets_targets(sampled_counts.join(documents, "doc_id").collect())


def test_shards_match_plan_and_contain_multiple_sources(documents, plan):
    rows = (
        apply_mix(documents, plan).withColumn("shard", spark_partition_id()).collect()
    )
    expected = plan.draws.orderBy("shard", "order").select("key.id", "shard").collect()
    assert [(row.doc_id, row.shard) for row in rows] == expected
    assert all(
        len({row.source for row in rows if row.shard == n}) >= 5 for n in range(5)
    )


def test_plan_depends_on_seed_but_not_partitioning(documents, plan):
    def collect_draws(df, settings):
        return set(
            plan_mix(df, round_robin_weights([3, 1, 2]), settings).draws.collect()
        )

    assert collect_draws(documents.repartition(5, "text"), SMALL_MIX_SETTINGS) == set(
        plan.draws.collect()
    )
    assert collect_draws(
        documents, MixSettings(**vars(SMALL_MIX_SETTINGS) | {"seed": 1})
    ) != set(plan.draws.collect())


def test_excludes_sources_without_weights(documents):
    weights = weights_by_name({"hot": 1, "b": 1})
    sources = plan_mix(documents, weights, MixSettings(budget=0.1)).sources.collect()
    half_budget = pytest.approx(0.05 * sum(row.source_size for row in sources))
    targets = {row.origin.source: row.target for row in sources if row.quota}
    assert targets == {"hot": half_budget, "b": half_budget}


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = [(0, 500), (1, 1), (2, 0), (3, 83)]
    assignments = assign_blocks_to_shards(
        make_df(spark, quotas, "source_no int, quota long"), shards, seed=3
    ).collect()
    expected = [(source, block) for source, quota in quotas for block in range(quota)]
    assert sorted(row[:2] for row in assignments) == expected
    sizes = Counter(row.shard for row in assignments)
    assert (
        sizes.keys() == set(range(shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_samples_follow_hypergeometric_distribution(spark):
    def sample(count, *params):
        successes = hypergeometric(*(lit(n).cast("long") for n in params), col("id"))
        return spark.range(count).select(successes.alias("drawn"))

    for successes, count in (
        sample(40_000, 30, 12, 21).groupBy("drawn").count().collect()
    ):
        probability = (
            math.comb(12, successes) * math.comb(18, 21 - successes) / math.comb(30, 21)
        )
        assert probability > 0 and count / 40_000 == pytest.approx(
            probability, abs=0.01
        )
    large_population_samples = sample(1000, 4_000_000, 1_000_000, 2_000_000)
    mean, stddev = large_population_samples.agg(avg("drawn"), F.stddev("drawn")).first()
    assert mean == pytest.approx(500_000, abs=60) and stddev == pytest.approx(
        433, rel=0.1
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = [3, 1, 4, 0, 2]
    sample_col = multivariate_hypergeometric(lit(counts), lit(4), col("id"))
    for outcome, count in spark.range(20_000).groupBy(sample_col).count().collect():
        probability = math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4)
        assert sum(outcome) == 4 and count / 20_000 == pytest.approx(
            probability, abs=0.01
        )


def test_handles_unique_source_per_document(spark):
    documents = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "hex(id) AS source"
    )
    plan = plan_mix(documents, lit(1), MixSettings(budget=1, min_shards=3))
    assert dict(plan.draws.groupBy("shard").count().collect()) == dict.fromkeys(
        range(3), 10_000
    )


def test_handles_edge_cases_and_conflicting_columns(odd_documents, no_documents):
    settings = MixSettings(budget=2, min_shards=2)
    mixed_df = apply_mix(odd_documents, plan_mix(odd_documents, lit(1), settings))
    nonblank_rows = {row for row in odd_documents.collect() if split_words(row.text)}
    assert mixed_df.columns == odd_documents.columns
    assert Counter(mixed_df.collect()) == dict.fromkeys(nonblank_rows, 2)
    assert (
        apply_mix(no_documents, plan_mix(no_documents, lit(1), settings)).collect()
        == []
    )


def test_query_meets_targets_without_python_udfs(spark, corpus_folder):
    mix_df = queries.source_mix(spark, corpus_folder)
    assert "Python" not in mix_df._jdf.queryExecution().executedPlan().toString()
    documents = read_table(spark, corpus_folder, "documents")
    assert_meets_targets(mix_df.join(documents, "doc_id").collect())
