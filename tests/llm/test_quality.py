"""Test the attention network's gradients and its accuracy on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.llm import queries
from tallywatch.llm.passages import NUM_FEATURES, PassageBags
from tallywatch.llm.quality import QualityModel, fit_quality_model, score_quality
from tallywatch.llm.sampling import stratified_sample
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def corrupted_passage_index(number):
    return None if number % 2 else random.Random(number).randrange(8)


def made_up_text(number):
    """Generate eight 64-word passages, corrupting one of them when ``number`` is even."""
    passages = [generate_text((number, index), 64) for index in range(8)]
    if (index := corrupted_passage_index(number)) is not None:
        passages[index] = passages[index].upper().replace(" ", "$$$ ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, n % 2) for n in range(300)] + [(1, 1), (2, None), (None, 0), (3, 7)]
    docs_df = with_conflicting_columns(
        documents_from_texts(spark, map(made_up_text, range(300)))
    )
    return fit_quality_model(
        docs_df, with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = QualityModel.untrained(64)
    network.weights["score"] += rng.normal(size=network.weights["score"].shape)
    bags = PassageBags(rng.random((7, NUM_FEATURES)) / 3, np.array([0, 1, 4, 7]))
    labels = np.array([1, 0, 1])
    sample_weights = np.array([0.2, 0.5, 0.3])

    def compute_loss(name, delta):
        weights = network.weights | {name: network.weights[name] + delta}
        scores = QualityModel(weights, 64).forward(bags).scores
        return -sample_weights @ np.log(np.where(labels, scores, 1 - scores))

    for name, gradient in network.gradients(bags, labels, sample_weights).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_identifies_corrupted_passage_in_held_out_documents(spark, model):
    held_out_df = documents(
        spark, ((doc_id, made_up_text(doc_id)) for doc_id in range(300, 400))
    )
    scored_df = score_quality(held_out_df, model)
    for doc_id, score, attention in rows(scored_df, "doc_id", "score", "attention"):
        assert round(score) == doc_id % 2
        assert corrupted_passage_index(doc_id) in (None, np.argmax(attention))


def test_scores_all_edge_case_rows(spark, model):
    input_rows = [(1, None), (2, ""), (None, " \n"), (3, "é"), (3, "é"), (4, LONG_TEXT)]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, input_rows)), model
    )
    scores, passage_counts = zip(*rows(scored_df, "score", F.size("attention")))
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:5] == pytest.approx([scores[0]] * 3 + [scores[3]] * 2)
    assert passage_counts == (1, 1, 1, 1, 1, -(-700_000 // 64))
    assert rows(score_quality(documents_from_texts(spark, []), model)) == []


def test_scores_default_to_half_without_matching_labels(spark):
    docs_df = documents_from_texts(spark, ["a b", None])
    untrained_model = fit_quality_model(
        docs_df, spark.createDataFrame([(9, 1)], LABEL_SCHEMA)
    )
    assert rows(score_quality(docs_df, untrained_model), "score") == [(0.5,), (0.5,)]


def test_sample_respects_limits_and_retains_minority_class(spark):
    docs_df = documents_from_texts(spark, ["ten bytes."] * 1000)
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") < 5).cast("int").alias("label")
    )
    row_limited, byte_limited = (
        stratified_sample(docs_df, labels_df, 50, max_bytes)
        for max_bytes in (10_000, 200)
    )
    assert np.bincount(row_limited.labels).tolist() == [50, 5]
    assert np.bincount(byte_limited.labels).tolist() == [15, 5]
    assert row_limited.class_sizes.tolist() == [995, 5]


def test_query_is_accurate_on_held_out_documents_of_both_classes(spark, sample_export):
    labels_df = queries.read_corpus(spark, sample_export, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_export)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(rows(held_out_df.groupBy("quality").avg("predicted")))
    assert positive_rates[0] < 0.2 and positive_rates[1] > 0.95
