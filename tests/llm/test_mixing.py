"""Tests for source mixing against reference targets, and for the shard tree's distribution."""

import math
import random
from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from tallywatch.llm.mixing import MixConfig, mix_sources, assign_cyclic_weights
from tallywatch.llm.shard_tree import allocate_blocks, hypergeometric
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, rows

SMALL_RECIPE = MixConfig(block_words=50, min_shards=5)
DOCS_PER_SOURCE = {"B": 4, "a": 30, "b": 300, "é": 200, None: 100}


def reference_targets(sizes, weights):
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        shares = {
            source: remaining * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(10)
    sources = enumerate(Counter(DOCS_PER_SOURCE).elements())
    return documents(
        spark, ((n, generate_text(n, rng.randint(1, 40)), None, s) for n, s in sources)
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), SMALL_RECIPE)


def test_each_source_is_within_half_a_document_of_capped_target(mix):
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    repeat_counts = defaultdict(set)
    for source, size, target, num_words in rows(
        mix.usage(), "source", "size", "target", "taken"
    ):
        sizes[source] += size
        sampled_words[source] += num_words
        targets[source] = target
        repeat_counts[source].add(num_words / size)
    weights = dict(zip(DOCS_PER_SOURCE, (5, 2, 1, 5, 2)))
    assert targets == pytest.approx(reference_targets(sizes, weights))
    assert sampled_words == pytest.approx(targets, abs=20)
    assert repeat_counts == {"B": {3}, "a": {3}, "b": {0, 1}, "é": {1, 2}, None: {1, 2}}
    assert "Python" not in executed_plan(mix.usage())


def test_short_documents_fill_target_without_bias_against_long_documents(spark):
    sizes = [(f"s{source}", size) for source in range(40) for size in (200, *[1] * 300)]
    docs = documents(
        spark, ((n, "w " * size, None, s) for n, (s, size) in enumerate(sizes))
    )
    config = MixConfig(budget=0.5, block_words=50, min_shards=2)
    usage = rows(
        mix_sources(docs, assign_cyclic_weights(docs, [1]), config).usage(),
        "source",
        "taken",
    )
    sampled_words = Counter()
    for source, num_words in usage:
        sampled_words[source] += num_words
    assert set(sampled_words.values()) == {250}
    assert 10 <= sum(num_words == 200 for _, num_words in usage) <= 30


def test_mix_contains_planned_copies_in_deterministic_order(docs, mix):
    def collect_layout(mix):
        return sorted(
            rows(mix.documents(with_layout=True), "shard", "position", "doc_id")
        )

    layout = collect_layout(mix)
    planned = rows(mix.usage(), F.explode("shards"), "doc_id")
    assert sorted((shard, doc_id) for shard, _, doc_id in layout) == sorted(planned)
    repartitioned_mix = mix_sources(
        docs.repartition(7), assign_cyclic_weights(docs, (5, 2, 1)), SMALL_RECIPE
    )
    assert collect_layout(repartitioned_mix) == layout


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    values = [(1, None), (2, " \n"), (None, "a\tb"), (3, "c"), (3, "c"), (4, LONG_TEXT)]
    docs = with_conflicting_columns(
        documents(spark, [*values, (5, "x", None, "unweighted")])
    )
    weights = spark.createDataFrame(
        [(None, 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mix = mix_sources(docs, weights, MixConfig(budget=9, max_epochs=2, min_shards=2))
    expected = [(1, 0), (2, 0), (None, 4), (3, 2), (3, 2), (4, 1_400_000), (5, 0)]
    assert_same_rows(rows(mix.usage(), "doc_id", "taken"), expected)
    assert mix.documents().columns == docs.columns
    assert Counter(rows(mix.documents(), "doc_id")) == {(None,): 2, (3,): 4, (4,): 2}


def test_empty_input_returns_no_rows(spark):
    docs = documents_from_texts(spark, [])
    mix = mix_sources(docs, assign_cyclic_weights(docs, (1,)), SMALL_RECIPE)
    assert rows(mix.usage()) == rows(mix.documents()) == []


@pytest.mark.parametrize(
    "pool, marked, drawn", [(20, 7, 12), (9, 8, 5), (5, 5, 2), (6, 3, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, pool, marked, drawn):
    params = (F.lit(value).cast("long") for value in (pool, marked, drawn))
    counts = dict(
        rows(spark.range(20_000).groupBy(hypergeometric(*params, F.col("id"))).count())
    )
    for k in range(drawn + 1):
        combinations = math.comb(marked, k) * math.comb(pool - marked, drawn - k)
        assert counts.get(k, 0) / 20_000 == pytest.approx(
            combinations / math.comb(pool, drawn), abs=0.012
        )


def test_allocates_exact_quotas_to_balanced_shards_like_a_random_shuffle(spark):
    quotas = {"a": 3_000_000, "b": 7_000_000, "c": 17}
    quotas_df = spark.createDataFrame(
        [*quotas.items(), ("d", 0)], "source string, quota long"
    )
    allocations = rows(
        allocate_blocks(quotas_df, 300, seed=1),
        "source",
        "first_draw",
        "blocks",
        "shard",
    )
    next_draw, shard_sizes = Counter(), Counter()
    for source, first_draw, blocks, shard in sorted(allocations):
        assert first_draw == next_draw[source]
        next_draw[source] += blocks
        shard_sizes[shard] += blocks
    assert next_draw == quotas
    assert sorted(shard_sizes) == list(range(300)) and set(shard_sizes.values()) == {
        33_333,
        33_334,
    }
    variance = pvariance(
        blocks for source, _, blocks, _ in allocations if source == "a"
    )
    assert variance == pytest.approx(33_333 * 0.3 * 0.7, rel=0.25)
