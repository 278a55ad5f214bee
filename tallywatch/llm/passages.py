"""Split texts into passages and extract a fixed-length feature vector for each."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywatch.llm.arrays import (
    TokenizedTexts,
    to_byte_buffer,
    combine_hashes,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    sorted_distinct,
    split_words,
    hash_texts,
)

# Categories for a word's last character. Letters and all other symbols form two more categories.
_ENDINGS = (string.digits, ".", ",;:", "!?", "\"')]")
_NUM_ENDING_CATEGORIES = len(_ENDINGS) + 2
_NUM_CASE_CATEGORIES = 4
_NUM_LENGTH_CATEGORIES = 12
_NUM_SYMBOL_CATEGORIES = 4
_NUM_WORD_BUCKETS = 64

NUM_FEATURES = (
    _NUM_ENDING_CATEGORIES * _NUM_CASE_CATEGORIES
    + _NUM_LENGTH_CATEGORIES
    + _NUM_SYMBOL_CATEGORIES
    + _NUM_WORD_BUCKETS
    + 4
)


class PassageBags(NamedTuple):
    """One row of ``features`` per passage, and the ``offsets`` of each text's passages."""

    features: np.ndarray
    offsets: np.ndarray


def extract_passage_features(texts: pa.Array, passage_words: int) -> PassageBags:
    """Split each text evenly into passages of at most ``passage_words`` words and featurize them.

    The features are normalized word histograms by shape, length, symbol count and hash bucket, the
    ratios of distinct words and of trigrams not seen earlier in the text, and the log lengths of
    the passage and the text. A text without words has one empty passage.
    """
    words = split_words(texts)
    text_lengths = np.diff(words.offsets)
    passage_counts = np.maximum(1, -(-text_lengths // passage_words))
    offsets = lengths_to_offsets(passage_counts)
    text_idx = parent_indices(words.offsets)
    word_positions = np.arange(len(text_idx)) - words.offsets[text_idx]
    passage_idx = (
        offsets[text_idx]
        + word_positions * passage_counts[text_idx] // text_lengths[text_idx]
    )

    def count_by_passage(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=offsets[-1])

    histograms = [
        np.bincount(
            passage_idx * n + categories[words.codes], minlength=offsets[-1] * n
        ).reshape(-1, n)
        for categories, n in _categorize_words(words.vocabulary)
    ]
    distinct_word_counts = count_by_passage(
        sorted_distinct(passage_idx << 32 | words.codes) >> 32
    )
    new_trigram_counts = count_by_passage(
        passage_idx[_first_trigram_positions(words, text_idx)]
    )
    passage_lengths = count_by_passage(passage_idx)
    ratios = (
        np.column_stack([*histograms, distinct_word_counts, new_trigram_counts])
        / np.maximum(passage_lengths, 1)[:, None]
    )
    log_lengths = (
        np.log1p(
            np.column_stack([passage_lengths, np.repeat(text_lengths, passage_counts)])
        )
        / 4
    )
    return PassageBags(np.hstack([ratios, log_lengths]).astype(np.float32), offsets)


def _categorize_words(vocabulary: pa.Array) -> list[tuple[np.ndarray, int]]:
    """Return the per-word categories and the number of categories for each categorical feature."""
    ending_by_byte = np.full(256, _NUM_ENDING_CATEGORIES - 1)
    ending_by_byte[list(string.ascii_letters.encode())] = ending_by_byte[0x80:] = 0
    for category, characters in enumerate(_ENDINGS, start=1):
        ending_by_byte[list(characters.encode())] = category

    data, offsets = to_byte_buffer(vocabulary)
    endings = ending_by_byte[data[offsets[1:] - 1]]
    symbol_counts = list_sums((ending_by_byte > 0)[data], offsets, np.int64)
    case_predicates = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    case_masks = [
        predicate(vocabulary).to_numpy(zero_copy_only=False)
        for predicate in case_predicates
    ]
    length_buckets = np.floor(
        2.5 * np.log2(pc.utf8_length(vocabulary).to_numpy())
    ).astype(int)
    return [
        (
            endings * _NUM_CASE_CATEGORIES + np.select(case_masks, [1, 2, 3]),
            _NUM_ENDING_CATEGORIES * _NUM_CASE_CATEGORIES,
        ),
        (
            np.minimum(length_buckets, _NUM_LENGTH_CATEGORIES - 1),
            _NUM_LENGTH_CATEGORIES,
        ),
        (np.minimum(symbol_counts, _NUM_SYMBOL_CATEGORIES - 1), _NUM_SYMBOL_CATEGORIES),
        ((hash_texts(vocabulary) % _NUM_WORD_BUCKETS).astype(int), _NUM_WORD_BUCKETS),
    ]


def _first_trigram_positions(words: TokenizedTexts, text_idx: np.ndarray) -> np.ndarray:
    """Return the end position of each word trigram's first occurrence within its text."""
    positions = np.arange(len(text_idx))
    text_starts = words.offsets[text_idx]
    lagged_codes = (
        words.codes[np.maximum(positions - lag, text_starts)] for lag in range(3)
    )
    hashes = combine_hashes(
        part.astype(np.uint64) for part in (text_idx, *lagged_codes)
    )
    order = np.argsort(hashes)
    return np.minimum.reduceat(order, np.flatnonzero(run_start_mask(hashes[order])))
