"""Tests for language identification on synthetic languages and held-out sample documents."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.llm import queries
from tallywatch.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified,
    make_codewords,
)
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import rows

LANGUAGES = [f"l{index}" for index in range(9)]


def generate_synthetic_text(language, seed, num_words=40):
    language_rng = random.Random(language)
    syllables = [
        "".join(language_rng.choices(string.ascii_lowercase, k=2)) for _ in range(25)
    ]
    text_rng = random.Random(seed)
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


def make_corpus(spark, doc_ids):
    labels = ((doc_id, LANGUAGES[doc_id % 9]) for doc_id in doc_ids)
    return documents(
        spark, ((n, generate_synthetic_text(lang, n), lang) for n, lang in labels)
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = documents(
        spark, [(None, "x", "no id"), (-1, "x", None), *[(-2, None, "l0")] * 2]
    )
    return fit_language_model(
        with_conflicting_columns(make_corpus(spark, range(270)).union(edge_case_docs))
    )


def test_classifies_unseen_texts_in_nine_languages(spark, model):
    predictions = identify_languages(make_corpus(spark, range(1000, 1180)), model)
    assert model.languages == LANGUAGES
    assert (
        predictions.filter("lang != lang_pred OR ambiguous OR score < 0.7").count() == 0
    )


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = make_codewords(languages)
    min_distance = min(
        (a != b).sum() for n, a in enumerate(codewords) for b in codewords[:n]
    )
    assert min_distance >= codewords.shape[1] / 4
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    decoder = LanguageModel(
        [], codewords, np.zeros(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_weights_bits_by_reliability():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[2.0, -2.0, -2.0]])
    for weights, expected in (([1 / 3] * 3, 1), ([0.8, 0.1, 0.1], 0)):
        decoder = LanguageModel([], codewords, np.zeros(0), np.array([weights] * 2))
        assert decoder.decode(margins).argmax() == expected


def test_rejects_mixed_language_text_as_ambiguous(spark, model):
    mixed_text = " ".join(
        generate_synthetic_text(language, 1) for language in LANGUAGES
    )
    docs = with_conflicting_columns(
        documents_from_texts(
            spark, [mixed_text, generate_synthetic_text("l3", 1), "123", None]
        )
    )
    identified_df = filter_identified(docs, model)
    assert identified_df.columns == docs.columns and rows(identified_df, "doc_id") == [
        (1,)
    ]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    values = [
        (1, None),
        (2, ""),
        (None, "12 ?! €"),
        (3, "語"),
        (3, "語"),
        (4, LONG_TEXT),
    ]
    docs = with_conflicting_columns(documents(spark, values))
    predictions = rows(
        identify_languages(docs, model), "lang_pred", "score", "ambiguous"
    )
    assert (
        predictions[:3] == [("und", 0.0, True)] * 3
        and predictions[3][0] == predictions[4][0]
    )
    assert all(
        lang in LANGUAGES and 0 < score <= 1 for lang, score, _ in predictions[3:]
    )


def test_single_language_and_empty_models(spark):
    docs = documents(spark, [(1, "abc", "xx"), (2, "1", None)])
    monolingual_model = fit_language_model(docs)
    empty_model = fit_language_model(documents_from_texts(spark, []))
    assert rows(identify_languages(docs, monolingual_model), "lang_pred", "score") == [
        ("xx", 1.0),
        ("und", 0.0),
    ]
    assert rows(identify_languages(docs, empty_model), "lang_pred") == [("und",)] * 2
    assert rows(filter_identified(docs, empty_model), "doc_id") == [(1,)]
    assert (
        rows(identify_languages(documents_from_texts(spark, []), monolingual_model))
        == []
    )


def test_query_accuracy_on_held_out_documents(spark, sample_export):
    labels = queries.read_corpus(spark, sample_export).select("doc_id", "lang")
    held_out = (
        queries.language_id(spark, sample_export)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        held_out.agg(F.avg((held_out.lang == held_out.lang_pred).cast("int"))).first()[
            0
        ]
        > 0.98
    )
