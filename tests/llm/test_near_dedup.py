"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywatch.llm import linking, queries
from tallywatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallywatch.llm.odd_sketch import (
    SimilarityRule,
    estimate_similarity,
    read_bitmaps,
    sketch,
)
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows


def reference_near_dedup(texts, shingle_size):
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    shingles = [build_shingles(text) for text in texts]
    labels = list(range(len(shingles)))
    for i, j in combinations(range(len(shingles)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


@pytest.mark.parametrize("block_docs", [8, 1024])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_docs):
    rng = random.Random(9)
    variants = [words(seed, 90) for seed in range(4)]
    for _ in range(240):
        variant = list(rng.choice(variants))
        for _ in range(rng.randrange(5)):
            variant[rng.randrange(90)] = f"x{rng.randrange(99)}"
        variants.append(variant)
    texts = [" ".join(variant) for variant in rng.sample(variants, len(variants))]
    result_df = find_near_duplicates(
        documents_from_texts(spark, texts), block_docs=block_docs
    )
    assert_same_rows(rows(result_df), reference_near_dedup(texts, 5))


def test_handles_threshold_boundary_and_short_empty_and_long_texts(spark):
    texts = [
        generate_text(1, 103),
        generate_text(1, 83),
        generate_text(2, 103),
        generate_text(2, 82),
    ]
    texts += [
        "A b",
        "a\tB ",
        "b a",
        "a b a",
        "É",
        "é",
        None,
        "",
        " ",
        LONG_TEXT,
        LONG_TEXT + " x",
    ]
    actual = rows(
        find_near_duplicates(
            documents_from_texts(spark, texts), SimilarityRule(shingle_words=4)
        )
    )
    assert_same_rows(actual, reference_near_dedup(texts, 4))
    assert sorted(doc_id for doc_id, *_, is_kept in actual if not is_kept) == [1, 5, 14]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    input_rows = [(None, generate_text(1, 99)), *[(5, generate_text(1, 100))] * 2]
    input_rows += [(None, generate_text(2, 9)), (5, generate_text(3, 9))]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(rows(deduplicated_df, "doc_id", "text"), input_rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(documents_from_texts(spark, []))) == []


@pytest.mark.parametrize(("shared", "error"), [(800, 0.045), (950, 0.025)])
def test_odd_sketches_estimate_high_similarity_within_tolerance(shared, error):
    rule = SimilarityRule(shingle_words=1)
    texts = [
        generate_text(seed, length) for seed in range(200) for length in (1000, shared)
    ]
    bitmaps = read_bitmaps(sketch(pa.array(texts), rule).field("bitmap"))
    estimates = estimate_similarity(bitmaps[::2], bitmaps[1::2], rule)
    assert np.sqrt(np.mean((estimates - shared / 1000) ** 2)) < error
    assert estimates.min() > rule.min_estimate


def test_comparison_count_is_linear_for_large_cluster(spark):
    num_nodes = 30_000
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(row, candidates):
        comparisons.add(len(candidates))
        return candidates

    nodes_df = spark.range(num_nodes).toDF("node")
    members_df = nodes_df.withColumns({"group": F.lit(1), "load": F.lit(1 / 500)})
    components_df = linking.cluster_candidates(
        members_df, nodes_df, lambda table: match_all
    )
    assert rows(components_df.groupBy("component").count()) == [(0, num_nodes)]
    assert comparisons.value < 2 * num_nodes


def test_small_graph_is_merged_per_partition_before_global_merge(spark):
    edges_df = spark.range(40, numPartitions=4).selectExpr(
        "id + 1 AS node", "id AS component"
    )
    components_spy = mock.Mock(wraps=linking.connected_components)
    with mock.patch.object(linking, "connected_components", components_spy):
        assert_same_rows(
            rows(linking._find_components(edges_df)), [(node, 0) for node in range(41)]
        )
    components_spy.assert_called_once()
    assert set(rows(components_spy.call_args.args[0], "component")) == {
        (0,),
        (10,),
        (20,),
        (30,),
    }


def test_skips_cross_block_comparison_for_docs_sharing_only_a_passage(spark):
    texts = [
        f"{generate_text('common', 150)} {generate_text(doc_id, 50)}"
        for doc_id in range(300)
    ]
    texts.append(texts[0] + " more")
    with mock.patch.object(linking, "_links", wraps=linking._links) as links_spy:
        result_df = find_near_duplicates(
            documents_from_texts(spark, texts), block_docs=16
        )
    assert rows(result_df.filter("NOT kept"), "doc_id", "component_id") == [(300, 0)]
    for call in links_spy.call_args_list:
        num_near_duplicates = 2
        assert (
            len(set(rows(call.args[0].filter("block != partner"), "node")))
            <= num_near_duplicates
        )


def test_skips_cross_block_comparison_for_large_clusters_just_below_threshold(spark):
    texts = [
        f"{generate_text('common', 168)} {generate_text(doc_id % 2, 32)} own{doc_id}"
        for doc_id in range(300)
    ]
    with mock.patch.object(linking, "_links", wraps=linking._links) as links_spy:
        result_df = find_near_duplicates(
            documents_from_texts(spark, texts), block_docs=64
        )
    assert_same_rows(rows(result_df), reference_near_dedup(texts, 5))
    for call in links_spy.call_args_list:
        assert call.args[0].filter("block != partner").isEmpty()


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = sorted(rows(queries.read_corpus(spark, data_dir), "doc_id", "text"))
    expected = reference_near_dedup([text for _, text in docs], 4)
    assert_same_rows(rows(queries.near_dedup(spark, data_dir)), expected)
