"""Passage-level deduplication using sliding spans of sentences.

Every span of several consecutive sentences is hashed. The hashes are grouped across the corpus to
find each span's first occurrence, and the sentences covered by every other occurrence are removed.
The search uses only hashes and offsets.

A line break may end a heading or just wrap a sentence, so each text is split both ways. Where
punctuation is missing, content-defined clauses are used instead of sentences (winnowing: Schleimer,
Wilkerson and Aiken, 2003). Ordinary prose splits the same either way and yields no extra spans.

A long passage may start and end mid-sentence, so all word windows of that length are matched too.
Consecutive windows are grouped into segments, which are treated as spans. Only segments that may be
partial duplicates are expanded into individual windows in a second pass.
"""

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallywatch.llm.arrays import (
    byte_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    slice_bounds,
    sorted_distinct,
    hash_texts,
    iter_text_slices,
)
from tallywatch.llm.rows import to_keyed_rows, row_key, sanitize_text
from tallywatch.llm.word_windows import hash_segments, hash_windows
from tallywatch.operators.joins import lookup_join
from tallywatch.session import materialize, setting

# A sentence ends at a line break, at a full-width terminator, or at . ! ? followed by whitespace.
# The match includes any closing quotes, closing brackets and trailing whitespace.
_SENTENCE = re.compile(
    r"""(?=\S) (?: [^.!?。！？\n]++ | [.!?]++ (?! ["'”’»)\]]*+ \s ) )*+
        (?: [.!?。！？]++ ["'”’»)\]」]*+ )? \s*+""",
    re.VERBOSE,
)
_SENTENCE_END_PATTERN = r"""[.!?。！？]["'”’»)\]」]*$"""
_WORD = re.compile(r"\S+\s*")
_MAX_CLAUSE_LENGTH = 8
_SLICE_BYTES = 1 << 20
_SPAN_TYPE = pa.struct(
    [
        ("digest", pa.int64()),
        ("words", pa.int32()),
        ("start", pa.int32()),
        ("is_echo", pa.bool_()),
        ("anchor", pa.int64()),
    ]
)
# Makes Spark delete a step's shuffle files when it ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating a repeated span as a duplicate rather than a chance match.

    A span has at least ``sentences`` sentences and ``min_words`` words, or ``long_words`` words
    regardless of sentence count. The shortest such spans starting and ending at each sentence are
    both hashed, so a duplicate passage is fully covered.
    Run-on sentences of more than ``run_on_words`` words are also split into short clauses.
    Any ``passage_words`` consecutive words also form a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    run_on_words: int = 50
    passage_words: int = 51

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("a span needs at least one sentence and one word")


def split_sentences(text: str) -> list[str]:
    """Split into sentences with trailing whitespace. They concatenate to the left-trimmed text."""
    return _SENTENCE.findall(text)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed_sentences`` and ``removed_chars``.

    Spans are compared by their words, ignoring whitespace and line wrapping. The earliest
    occurrence in the document with the smallest id (nulls last) is kept; duplicates within a
    document are removed too. A partially removed sentence counts as removed.
    Every row is returned. Text without duplicates is unchanged, null text stays null, and a full
    duplicate becomes empty. Rows that share an id are not deduplicated against each other.
    """
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        spans = materialize(_extract_spans(docs, rule))
        segments = materialize(
            _filter_shared_anchors(spans.where("anchor IS NOT NULL"))
        )
        windows = materialize(
            _explode_windows(
                docs, _find_unresolved_segments(segments), rule.passage_words
            )
        )
        candidates = (
            spans.where("anchor IS NULL")
            .unionByName(segments.drop("varies"))
            .drop("anchor")
            .unionByName(windows)
        )
        duplicates = materialize(
            _collect_spans_by_doc(_find_duplicate_spans(candidates), "cuts")
        )
    result = _make_remove_spans_udf()(
        F.when(F.col("cuts").isNotNull(), sanitize_text("row.text")), "cuts"
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce("outcome.text", "row.text"))
        .withField("removed_sentences", F.col("outcome.removed_sentences"))
        .withField("removed_chars", F.col("outcome.removed_chars"))
    )
    joined = (
        to_keyed_rows(docs)
        .join(duplicates, "key", "left")
        .withColumn("outcome", result)
    )
    return joined.select(row.alias("row")).select("row.*")


def _extract_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one row per span with its document ``key``, ``digest``, ``start`` and ``words``.

    ``is_echo`` flags within-document duplicates. Window segments have an ``anchor`` unless flagged.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def hash_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            yield _hash_spans(texts.to_pylist(), rule)

    hashed = docs.select(
        row_key().alias("key"), hash_spans(sanitize_text()).alias("spans")
    )
    return hashed.select("key", F.inline("spans"))


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments that share an anchor. ``varies`` flags anchors with more than one digest."""
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("stretches"),
        (F.min("digest") < F.max("digest")).alias("varies"),
    )
    return lookup_join(
        segments, anchors.where("stretches > 1").drop("stretches"), ["anchor"]
    )


def _find_unresolved_segments(segments: DataFrame) -> DataFrame:
    """Return the first occurrences of segments that may share some windows with other segments."""
    candidates = segments.where("varies")
    position_cols = "key", "start", "words"
    return candidates.select(*position_cols).subtract(
        _find_duplicate_spans(candidates).select(*position_cols)
    )


def _explode_windows(
    docs: DataFrame, segments: DataFrame, window_size: int
) -> DataFrame:
    """Explode segments into one span per word window."""

    @F.arrow_udf("array<struct<digest: long, start: int>>")
    def list_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, word_ranges in batches:
            for start, stop in slice_bounds(byte_lengths(texts), _SLICE_BYTES):
                yield _windows_by_text(
                    texts[start:stop], word_ranges[start:stop], window_size
                )
            release_memory()

    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    matched = texts.join(materialize(_collect_spans_by_doc(segments, "places")), "key")
    hashed = matched.select("key", list_windows("text", "places").alias("windows"))
    constants = {"words": F.lit(window_size), "is_echo": F.lit(False)}
    return hashed.select("key", F.inline("windows")).withColumns(constants)


def _collect_spans_by_doc(spans: DataFrame, output_col: str) -> DataFrame:
    return spans.groupBy("key").agg(
        F.collect_list(F.array("start", "words")).alias(output_col)
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans that also occur earlier in the same document or in one with a smaller id."""
    doc_id = F.coalesce("key.doc_id", F.lit(2**63 - 1))
    first_in_doc = spans.where("NOT is_echo")
    first_ids = (
        first_in_doc.groupBy("digest", "words")
        .agg(F.min(doc_id).alias("first_id"), F.count("*").alias("documents"))
        .where("documents > 1")
    )
    duplicates = lookup_join(first_in_doc, first_ids, ["digest", "words"]).where(
        doc_id > F.col("first_id")
    )
    return duplicates.select(*spans.columns).union(spans.where("is_echo"))


def _hash_spans(texts: list[str], rule: SpanRule) -> pa.Array:
    """Hash the spans of each text. Intermediate word offsets are relative to the whole batch."""
    sentences = [split_sentences(text) for text in texts]
    tokenized = pa.array(
        map(str.split, chain.from_iterable(sentences)), pa.large_list(pa.string())
    )
    words = tokenized.flatten().dictionary_encode()
    hashes = hash_texts(words.dictionary)[words.indices.to_numpy()]

    line_bounds = tokenized.offsets.to_numpy()
    text_bounds = line_bounds[lengths_to_offsets([len(s) for s in sentences])]
    ends_sentence = pc.match_substring_regex(
        words.dictionary, _SENTENCE_END_PATTERN
    ).to_numpy(zero_copy_only=False)
    sentence_ends = line_bounds[1:][
        ends_sentence[words.indices.to_numpy()[line_bounds[1:] - 1]]
    ]
    sentence_bounds = sorted_distinct(np.append(text_bounds, sentence_ends))
    clause_bounds = sorted_distinct(
        np.append(sentence_bounds, _clause_starts(hashes, sentence_bounds, rule))
    )
    ranges = [
        r
        for bounds in (line_bounds, clause_bounds)
        for r in _iter_span_ranges(bounds, text_bounds, rule)
    ]
    starts, stops = np.divmod(sorted_distinct(np.concatenate(ranges)), 1 << 32)
    spans = _hash_sentence_spans(hashes, starts, stops, text_bounds)
    segments = hash_segments(hashes, text_bounds, rule.passage_words)
    return _group_spans_by_text(
        pa.concat_tables([spans, segments], promote_options="default"), text_bounds
    )


def _group_spans_by_text(spans: pa.Table, text_bounds: np.ndarray) -> pa.Array:
    """Group spans into one list per text, with word offsets relative to that text."""
    spans = spans.sort_by("start")
    columns = {
        field.name: spans[field.name].combine_chunks().cast(field.type)
        for field in _SPAN_TYPE
    }
    starts = columns["start"].to_numpy()
    offsets = np.searchsorted(starts, text_bounds)
    columns["start"] = (starts - np.repeat(text_bounds[:-1], np.diff(offsets))).astype(
        np.int32
    )
    return to_list_array(
        pa.StructArray.from_arrays(columns.values(), list(columns)), offsets
    )


def _windows_by_text(
    texts: pa.Array, word_ranges: pa.Array, window_size: int
) -> pa.Array:
    """Hash the windows within each text's ``[start, count]`` word ranges."""
    segments, segment_starts = [], []
    for text, ranges in zip(texts.to_pylist(), word_ranges.to_pylist()):
        all_words = " ".join(split_sentences(text)).split()
        segments += (all_words[start : start + count] for start, count in ranges)
        segment_starts += (start for start, _ in ranges)
    tokenized = pa.array(segments, pa.large_list(pa.string()))
    words = tokenized.flatten().dictionary_encode()
    bounds = tokenized.offsets.to_numpy()
    hashes = hash_texts(words.dictionary)[words.indices.to_numpy()]
    starts, digests, counts = hash_windows(hashes, bounds, window_size)
    starts = (starts + np.repeat(segment_starts - bounds[:-1], counts)).astype(np.int32)
    windows = pa.StructArray.from_arrays(
        [digests.view(np.int64), starts], ["digest", "start"]
    )
    return to_list_array(
        windows,
        lengths_to_offsets(counts)[
            lengths_to_offsets(word_ranges.value_lengths().to_numpy())
        ],
    )


def _clause_starts(
    hashes: np.ndarray, bounds: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Find clause boundaries in run-on sentences at the minimum-hash word of each sliding window.

    Each boundary depends only on its window, so a passage splits the same way wherever it occurs.
    """
    lengths = np.diff(bounds)
    is_run_on = lengths > max(rule.run_on_words, _MAX_CLAUSE_LENGTH)
    argmin = starts = concat_ranges(
        bounds[:-1][is_run_on], lengths[is_run_on] - _MAX_CLAUSE_LENGTH + 1
    )
    for offset in range(1, _MAX_CLAUSE_LENGTH):
        argmin = np.where(
            hashes[starts + offset] < hashes[argmin], starts + offset, argmin
        )
    return argmin


def _iter_span_ranges(
    bounds: np.ndarray, text_bounds: np.ndarray, rule: SpanRule
) -> Iterator[np.ndarray]:
    """Yield the shortest spans that start or end at each sentence without crossing a text boundary.

    Each span is packed as ``start << 32 | stop``.
    """
    first_sentence = np.searchsorted(bounds, text_bounds)
    counts = np.diff(first_sentence)
    span_ends = _shortest_span_ends(bounds, rule)
    within_text = span_ends <= np.repeat(first_sentence[1:], counts)
    yield bounds[:-1][within_text] << 32 | bounds[span_ends[within_text]]
    span_starts = (
        len(bounds) - 1 - _shortest_span_ends(bounds[-1] - bounds[::-1], rule)[::-1]
    )
    within_text = span_starts >= np.repeat(first_sentence[:-1], counts)
    yield bounds[span_starts[within_text]] << 32 | bounds[1:][within_text]


def _hash_sentence_spans(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, text_bounds: np.ndarray
) -> pa.Table:
    """Hash sorted spans, merging overlapping within-document duplicates to limit the row count."""
    data = hashes.tobytes()
    chunks = (
        data[8 * start : 8 * stop]
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64).view(
        np.int64
    )
    text_starts = np.repeat(
        text_bounds[:-1], np.diff(np.searchsorted(starts, text_bounds))
    )
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[np.unique(digests ^ text_starts, return_index=True)[1]] = False

    duplicates = np.flatnonzero(is_duplicate)
    prev_max_stop = np.maximum.accumulate(np.append(0, stops[duplicates]))[:-1]
    group_starts = np.flatnonzero(starts[duplicates] >= prev_max_stop)
    keep_mask, ends = ~is_duplicate, stops.copy()
    keep_mask[duplicates[group_starts]] = True
    ends[duplicates[group_starts]] = np.maximum.reduceat(
        stops[duplicates], group_starts
    )

    columns = {
        "digest": digests,
        "words": ends - starts,
        "start": starts,
        "is_echo": is_duplicate,
    }
    return pa.table(columns).filter(keep_mask)


def _shortest_span_ends(bounds: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the end index of the shortest span from each sentence; out of range if none exists."""

    def find_ends(min_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[:-1] + min_words)

    min_ends = np.arange(len(bounds) - 1) + rule.sentences
    return np.minimum(
        np.maximum(min_ends, find_ends(rule.min_words)), find_ends(rule.long_words)
    )


def _make_remove_spans_udf():
    result_type = pa.struct(
        [
            ("text", pa.string()),
            ("removed_sentences", pa.int64()),
            ("removed_chars", pa.int64()),
        ]
    )

    @F.arrow_udf("text string, removed_sentences long, removed_chars long")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans)
        unchanged = (None, 0, 0)
        return pa.array(
            [_remove_spans(t, s.as_py()) if t else unchanged for t, s in pairs],
            result_type,
        )

    return remove_spans


def _remove_spans(text: str, spans: list[list[int]]) -> tuple[str, int, int]:
    """Remove word spans and return the text, affected sentence count and removed character count.

    A line break after a removed sentence is kept if the line still has text, so lines never merge.
    Sentences often share a first or last word by chance, so that word is never removed on its own.
    """
    removal_mask = bytearray(len(text))
    for start, count in spans:
        removal_mask[start : start + count] = b"\1" * count
    output: list[str] = []
    offset = removed_sentences = 0
    for sentence in split_sentences(text):
        mask = removal_mask[offset : offset + len(sentence.split())]
        offset += len(mask)
        if len(mask) > 1:
            mask[0], mask[-1] = mask[0] & mask[1], mask[-1] & mask[-2]
        removed_sentences += any(mask)
        parts = _WORD.findall(sentence) if any(mask) and not all(mask) else [sentence]
        for part, is_removed in zip(parts, mask):
            if not is_removed:
                output.append(part)
            elif output and "\n" in part and "\n" not in output[-1]:
                output[-1] = output[-1].rstrip() + part[len(part.rstrip()) :]
    indent = text[: len(text) - len(text.lstrip())]
    deduplicated = (indent + "".join(output)).rstrip()
    return deduplicated, removed_sentences, len(text) - len(deduplicated)
