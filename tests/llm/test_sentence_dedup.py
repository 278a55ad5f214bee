"""Test span deduplication against a brute-force index of all spans."""

import random
import textwrap
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def reference_sentence_dedup(docs, rule):
    def is_eligible(span):
        num_words = len(" ".join(span).split())
        return (
            num_words >= rule.long_words
            or len(span) >= rule.sentences
            and num_words >= rule.min_words
        )

    seen = set()
    for doc_id, sentences in enumerate(docs):
        removed = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:stop])
                if is_eligible(span) and not (
                    is_eligible(span[1:]) and is_eligible(span[:-1])
                ):
                    removed.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        yield doc_id, " ".join(
            s for n, s in enumerate(sentences) if n not in removed
        ), len(removed)


def reference_window_dedup(docs, window_size):
    """Yield each row with duplicate word windows removed, keeping isolated words at sentence boundaries."""
    first_doc_ids = {}
    for doc_id, text in sorted(docs):
        words, seen_in_doc, removed = text.split(), set(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if (
                first_doc_ids.setdefault(window, doc_id) < doc_id
                or window in seen_in_doc
            ):
                removed.update(range(start, start + window_size))
            seen_in_doc.add(window)
        sentence_ends = [n + 1 for n, word in enumerate(words) if word.endswith(".")]
        for start, stop in pairwise([0, *sentence_ends, len(words)]):
            boundaries = (
                [(start, start + 1), (stop - 1, stop - 2)] if stop - start > 1 else []
            )
            removed -= {
                boundary for boundary, neighbor in boundaries if neighbor not in removed
            }
        yield doc_id, " ".join(word for n, word in enumerate(words) if n not in removed)


def deduplicate_texts(spark, texts):
    result_df = remove_repeated_spans(documents_from_texts(spark, texts))
    return [text for _, text in sorted(rows(result_df, "doc_id", "text"))]


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 1000)])
def test_span_removal_matches_brute_force(spark, rule):
    rng = random.Random(6)
    sentences = [
        generate_text(length, length) + "." for length in (1, 2, 3, 5, 8, 9, 12, 25, 45)
    ]
    docs = [rng.choices(sentences, k=rng.randrange(14)) for _ in range(150)]
    result_df = remove_repeated_spans(
        documents_from_texts(spark, map(" ".join, docs)).repartition(4), rule
    )
    actual = rows(result_df, "doc_id", "text", "removed_sentences")
    assert_same_rows(actual, reference_sentence_dedup(docs, rule))


@pytest.mark.parametrize("lengths", [[51], [45, 6], [3, 48], [8] * 7])
def test_removes_entire_long_duplicate_regardless_of_punctuation(spark, lengths):
    passage = " ".join(
        generate_text(seed, length) + "." for seed, length in enumerate(lengths)
    )
    texts = [f"One.\n{passage}\nTwo.", f" Three. {passage.replace(' ', '  ')}\nFour."]
    assert deduplicate_texts(spark, texts) == [texts[0], " Three.\nFour."]


def test_removes_duplicate_regardless_of_line_wrapping(spark):
    passage = " ".join(generate_text(seed, 14) + "." for seed in range(5))
    widths = (30, 47, 80)
    copies = [f"Head {n}.\n{textwrap.fill(passage, n)}\nFoot {n}." for n in widths]
    expected = [f"Head {n}.\nFoot {n}." for n in widths]
    assert deduplicate_texts(spark, [passage, *copies]) == [passage, *expected]


def test_trims_unpunctuated_duplicate_and_preserves_surrounding_words(spark):
    passages = [generate_text(("shared", n), 51 + n % 3 * 100) for n in range(60)]
    doc_parts = [
        (
            generate_text(("before", n), n % 23),
            passages[n % 60],
            generate_text(("after", n), n % 17),
        )
        for n in range(120)
    ]
    texts = [" ".join(parts).strip() for parts in doc_parts]
    actual = deduplicate_texts(spark, texts)
    assert actual[:60] == texts[:60]
    for (prefix, passage, suffix), text in zip(doc_parts[60:], actual[60:]):
        assert text.startswith(prefix) and text.endswith(suffix)
        remaining_words = text.removeprefix(prefix).removesuffix(suffix).split()
        assert len(remaining_words) <= 30 and set(remaining_words) <= set(
            passage.split()
        )


def test_removes_mid_sentence_duplicate_at_exact_word_boundaries(spark):
    layouts = [(28, 8, 40), (49, 39, 49), (14, 16, 17, 14), (25, 26), (2, 49), (25, 25)]
    passages = [
        ". ".join(generate_text((lengths, n), k) for n, k in enumerate(lengths))
        for lengths in layouts
    ]
    texts = [f"before{n} {passage} after{n}." for n, passage in enumerate(passages * 2)]
    expected = [text for _, text in reference_window_dedup(enumerate(texts), 51)]
    assert expected[6:] == [*(f"before{n} after{n}." for n in range(6, 11)), texts[11]]
    assert deduplicate_texts(spark, texts) == expected


@pytest.mark.parametrize("length", [51, 7])
def test_overlapping_excerpts_match_brute_force_window_dedup(spark, length):
    rng = random.Random(length)
    sources = [
        ". ".join(generate_text((n, k), 5 + 3 * k) for k in range(10)).split()
        for n in range(8)
    ]
    sources += [["again"] * 200, generate_text("loop", 19).split() * 10]
    docs = []
    for doc_index in range(200):
        words = []
        for excerpt_index in range(rng.randrange(4)):
            source = rng.choice(sources)
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.randrange(40, 140)]
            words += generate_text(
                (doc_index, excerpt_index, "own"), rng.randrange(3)
            ).split()
        sources.append(words)
        docs.append((rng.randrange(120), " ".join(words)))
    docs += docs[:20]
    window_only_rule = SpanRule(1000, 1000, 1000, 1000, length)
    result_df = remove_repeated_spans(
        documents(spark, docs).repartition(4), window_only_rule
    )
    assert_same_rows(
        rows(result_df, "doc_id", "text"), reference_window_dedup(docs, length)
    )


def test_repeats_in_adjacent_documents_are_deduplicated_independently(spark):
    lines = [generate_text(("line", n), 45) + "." for n in range(3)]
    docs_df = documents_from_texts(
        spark, [" ".join([line] * 50) for line in lines]
    ).coalesce(1)
    actual = rows(remove_repeated_spans(docs_df), "text", "removed_sentences")
    assert_same_rows(actual, [(line, 49) for line in lines])


def test_preserves_short_shared_spans(spark):
    texts = [
        f"{generate_text(n, 30)}. Yes. No. Maybe so. {generate_text(-n, 30)}.\n"
        for n in (1, 2)
    ]
    assert deduplicate_texts(spark, texts) == texts


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    sentences = ['He said "No!" ', "Pi is 3.14...  ", "A line\n\n", "句。", "End"]
    assert split_sentences("".join(sentences)) == sentences


@settings(database=None, deadline=None)
@given(st.text('a .!"\n\r \x1c。'))
def test_splitting_is_lossless_except_for_leading_whitespace(text):
    assert "".join(split_sentences(text)) == text.lstrip()


def test_returns_all_edge_case_rows(spark):
    short_text = generate_text("short", 50)
    unchanged = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, short_text),
        (4, short_text),
        (5, LONG_TEXT),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*unchanged, (None, short_text), (6, LONG_TEXT)])
    )
    result_df = remove_repeated_spans(docs_df)
    expected = [(*row, 0) for row in unchanged] + [
        (None, "", len(short_text)),
        (6, "", len(LONG_TEXT)),
    ]
    assert result_df.columns == [*docs_df.columns, "removed_sentences"]
    assert_same_rows(rows(result_df, "doc_id", "text", "removed_chars"), expected)
    assert deduplicate_texts(spark, []) == []
