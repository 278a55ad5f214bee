"""Tests for I-Match fingerprints against independently computed term sets."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallywatch.llm.fingerprints import (
    Lexicon,
    fingerprint,
    fit_lexicon,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    documents_from_texts,
    with_conflicting_columns,
    words,
)
from tests.support import executed_plan, rows


def test_fingerprints_match_iff_terms_in_idf_range_match(spark):
    rng = random.Random(3)
    term_sets = [
        {f"t{int(400 * rng.random() ** 6)}" for _ in range(3)} for _ in range(600)
    ]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    terms_in_range = {
        term for term, count in doc_freqs.items() if 1.5 <= math.log(600 / count) <= 4
    }
    texts = [
        ", ".join(rng.sample(sorted(terms) * 2, 2 * len(terms))).title()
        for terms in term_sets
    ]
    docs = documents_from_texts(spark, texts)

    lexicon = fit_lexicon(docs, 1.5, 4)
    actual = dict(rows(fingerprint(docs, lexicon), "doc_id", "fingerprint"))

    assert lexicon.size == len(terms_in_range) < len(doc_freqs)
    match_keys = [
        frozenset(terms & terms_in_range) or text
        for terms, text in zip(term_sets, texts)
    ]
    pairs = {(actual[doc_id], key) for doc_id, key in enumerate(match_keys)}
    assert len(pairs) == len(set(match_keys)) == len(set(actual.values())) < 600
    non_broadcast_lexicon = Lexicon(lexicon.terms, 10**9)
    assert (
        dict(rows(fingerprint(docs, non_broadcast_lexicon), "doc_id", "fingerprint"))
        == actual
    )


@pytest.mark.parametrize("length", [60, 1200])
def test_similarity_estimates_jaccard_index(spark, length):
    def make_edited_words(doc_id):
        num_shared = length * (doc_id % 4) // 3
        return words(doc_id, length)[:num_shared] + words(
            -1 - doc_id, length - num_shared
        )

    originals = documents_from_texts(
        spark, (" ".join(words(doc_id, length)) for doc_id in range(120))
    )
    edits = documents_from_texts(
        spark, (" ".join(make_edited_words(doc_id)) for doc_id in range(120))
    )
    lexicon = fit_lexicon(originals.union(edits))
    edited_fingerprints = fingerprint(edits, lexicon).select(
        "doc_id", F.col("fingerprint").alias("other")
    )
    pairs = fingerprint(originals, lexicon).join(edited_fingerprints, "doc_id")
    means = pairs.groupBy(F.col("doc_id") % 4).agg(
        F.avg(fingerprint_similarity(pairs.fingerprint, pairs.other))
    )
    assert dict(rows(means)) == pytest.approx({0: 0, 1: 0.2, 2: 0.5, 3: 1}, abs=0.1)


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    values = [
        (1, None),
        (2, ""),
        (None, "!?"),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, LONG_TEXT),
    ]
    docs = with_conflicting_columns(documents(spark, [*values, (5, LONG_TEXT + " b")]))
    result = fingerprint(docs, fit_lexicon(docs, min_idf=0))
    assert sorted([*result.columns, "text"]) == sorted(docs.columns)
    assert sorted(Counter(rows(result, "fingerprint")).values()) == [1, 1, 1, 1, 2, 2]
    assert "Python" not in executed_plan(result)


def test_empty_input_returns_no_rows(spark):
    docs = documents_from_texts(spark, [])
    assert rows(fingerprint(docs, fit_lexicon(docs))) == []
