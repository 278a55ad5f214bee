"""Word shingling, MinHash signatures and odd sketches.

An odd sketch flips one bit of a small bitmap per MinHash sample. Samples that two documents share
cancel in the XOR of their bitmaps, so its population count measures only the symmetric difference,
which makes it most precise for the most similar pairs. See Mitzenmacher, Pagh and Pham, "Efficient
Estimation for High Similarities using Odd Sketches" (2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallywatch.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    to_byte_buffer,
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    split_words,
    hash_texts,
)

SKETCH_TYPE = "n_shingles long, set_digest binary, bands array<long>, bitmap binary"

_SHINGLE_BATCH_SIZE = 1024
_MARGIN_STDDEVS = 5


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 5 in a million for a pair exactly at the
    threshold, and below 1 in a hundred million at 85 percent similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_samples: int = 5
    bitmap_words: int = 8
    """The size of the odd sketch, in 64-bit words."""

    @property
    def samples(self) -> int:
        """The number of MinHash samples."""
        return self.bands * self.band_samples

    @property
    def min_estimate(self) -> float:
        """The estimated similarity below which a pair can safely be pruned."""
        threshold = self.min_percent / 100
        stddev = math.sqrt(threshold * (1 - threshold) / self.samples)
        return threshold - _MARGIN_STDDEVS * stddev


def hashed_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.append(hash_texts(words.vocabulary), np.uint64(0))
    columns, offsets = _shingle_words(words, shingle_size)
    hashes = combine_hashes(word_hashes[codes] for codes in columns)
    return (sorted_distinct(hashes[start:stop]) for start, stop in pairwise(offsets))


def sketch(texts: pa.Array, rule: SimilarityRule) -> pa.StructArray:
    """Compute each text's shingle set size, 128-bit set digest, LSH band keys and odd sketch."""
    seeds = np.arange(rule.samples, dtype=np.uint64)
    multipliers = (combine_hashes([seeds, seeds]) | 1).astype(np.uint32)
    signatures = np.full((len(texts), rule.samples), 2**32 - 1, np.uint32)
    sizes, digests = [], []
    for signature, shingles in zip(
        signatures, hashed_shingle_sets(texts, rule.shingle_words)
    ):
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles))
        odd_hashes = shingles.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)

    sample_hashes = combine_hashes([seeds, signatures.astype(np.uint64)])
    bands = combine_hashes(
        sample_hashes[:, k :: rule.band_samples] for k in range(rule.band_samples)
    )
    row_offsets = np.arange(len(texts) + 1)
    fields = {
        "n_shingles": pa.array(sizes, pa.int64()),
        "set_digest": pa.array(digests, pa.binary()),
        "bands": to_list_array(bands.ravel().view(np.int64), row_offsets * rule.bands),
        "bitmap": to_binary_array(
            _build_odd_sketch(sample_hashes, rule), row_offsets * rule.bitmap_words
        ).cast(pa.binary()),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def read_bitmaps(bitmaps: pa.Array) -> np.ndarray:
    """Read binary odd sketches as rows of 64-bit words."""
    return to_byte_buffer(bitmaps)[0].view(np.uint64).reshape(len(bitmaps), -1)


def estimate_similarity(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, rule: SimilarityRule
) -> np.ndarray:
    """Estimate the Jaccard similarity of one document to several others from their odd sketches."""
    num_bits = 64 * rule.bitmap_words
    hamming_distances = np.bitwise_count(bitmap ^ other_bitmaps).sum(axis=1)
    return 1 + num_bits / (4 * rule.samples) * np.log(
        np.maximum(1 - 2 * hamming_distances / num_bits, 1 / num_bits)
    )


def exact_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-free ids for each text's distinct shingles, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    columns, offsets = _shingle_words(words, shingle_size)
    shingle_ids = np.zeros(offsets[-1], np.int64)
    for codes in columns:
        _, shingle_ids = np.unique(shingle_ids << 32 | codes, return_inverse=True)
    text_prefixes = np.arange(len(offsets)) << 32
    packed_keys = sorted_distinct(
        np.repeat(text_prefixes[:-1], np.diff(offsets)) | shingle_ids
    )
    return packed_keys & 0xFFFFFFFF, np.searchsorted(packed_keys, text_prefixes)


def _shingle_words(
    words: TokenizedTexts, shingle_size: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one array of word codes per position in a shingle, and the per-text shingle offsets.

    A text shorter than ``shingle_size`` gives one shingle, padded with an out-of-vocabulary code.
    """
    counts = np.diff(words.offsets)
    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    pad_code = len(words.vocabulary)
    columns = (
        np.where(starts + k < ends, words.codes.take(starts + k, mode="clip"), pad_code)
        for k in range(shingle_size)
    )
    return columns, lengths_to_offsets(counts)


def _build_odd_sketch(samples: np.ndarray, rule: SimilarityRule) -> np.ndarray:
    num_bits = 64 * rule.bitmap_words
    bit_indices = np.arange(len(samples))[:, None] * num_bits + (
        samples % num_bits
    ).astype(np.int64)
    flip_counts = np.bincount(bit_indices.ravel(), minlength=len(samples) * num_bits)
    return np.packbits(flip_counts & 1).view(np.uint64)
