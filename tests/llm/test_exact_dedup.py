"""Tests for exact deduplication against a dict-based reference, including under memory pressure."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from unittest import mock

import pytest

from tallywatch.llm import exact_dedup, queries
from tallywatch.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tallywatch.llm.rows import select_rows_by_key, row_key
from tallywatch.session import materialize, setting
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, executed_plan, rows


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            sha256(content.encode()).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    ]


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a\t\r\n\x0b\x0c b",
        " a b",
        "\na\nb",
        "a b",
        "A b",
        None,
        "",
        " ",
        "\n\n",
    ]
    texts += [LONG_TEXT, LONG_TEXT + "x", LONG_TEXT.replace(" ", "  ")]
    assert_same_rows(
        rows(find_exact_duplicates(documents_from_texts(spark, texts))),
        reference_exact_dedup(texts),
    )


@pytest.mark.parametrize(("table_bytes", "spills"), [(8_000, True), (1 << 20, False)])
def test_repartitions_oversized_buckets(spark, table_bytes, spills):
    rng = random.Random(1)
    texts = [generate_text(rng.choice([0, rng.randrange(300)]), 20) for _ in range(900)]
    with mock.patch.object(
        exact_dedup, "materialize", wraps=exact_dedup.materialize
    ) as materialize_spy:
        result = find_exact_duplicates(
            documents_from_texts(spark, texts).repartition(5), table_bytes
        )
    assert (materialize_spy.call_count > 1) == spills
    assert_same_rows(rows(result), reference_exact_dedup(texts))


def test_hash_table_separates_collisions_and_accepts_duplicates_when_full():
    table = ContentHashTable(1_500)
    accepted = [
        table.add({"content_hash": -7, "content": text})
        for text in b"a b c d a d".split()
    ]
    assert accepted == [True, True, True, False, True, False]
    assert [len(group.records) for group in table.groups] == [2, 1, 1]


def test_keeps_one_row_per_duplicate_group_and_orders_null_ids_last(spark):
    values = [(2, "a"), (2, "a"), (None, "a"), (None, "b"), (2, "c")]
    docs = with_conflicting_columns(documents(spark, values)).repartition(3)
    assert Counter(rows(find_exact_duplicates(docs).drop("text_sha256"))) == Counter(
        [(2, 2, 3, True), (2, 2, 3, False), (None, 2, 3, False)]
        + [(None, None, 1, True), (2, 2, 1, True)]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text"), [(2, "a"), (None, "b"), (2, "c")]
    )


def test_selecting_rows_by_materialized_keys_shuffles_each_side_once(spark):
    docs = documents_from_texts(spark, "abc")
    keys = materialize(docs.select(row_key().alias("key")))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert executed_plan(select_rows_by_key(docs, keys)).count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert rows(find_exact_duplicates(documents_from_texts(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_export):
    result = queries.exact_dedup(spark, sample_export)
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, sample_export)
