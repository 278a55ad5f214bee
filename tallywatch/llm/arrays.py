"""Array helpers for the work that tasks do on a slice of texts.

Lists of varying length are held as one flat array and ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """The words of several texts, as ``codes`` into the ``vocabulary`` of distinct ones."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space. Work per word can then be done once per distinct word."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    filled = byte_lengths(flat) > 0
    encoded = flat.filter(filled).dictionary_encode()
    offsets = lengths_to_offsets(filled)[pieces.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The texts in order, in slices that exceed ``max_bytes`` by one text at most."""
    for texts in batches:
        for start, stop in slice_bounds(byte_lengths(texts), max_bytes):
            yield texts[start:stop]
        release_memory()


def release_memory() -> None:
    """Give freed memory back. Arrow and numpy each hoard their own, and workers outlive tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes exceed ``limit`` by one item at most."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The length in bytes of each text."""
    return pc.binary_length(texts).to_numpy()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all the texts, and their offsets."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    if not len(wide) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(wide) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each list of ``data`` as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The lists as an Arrow array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the list it is in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    places = np.repeat(starts - offsets[:-1], lengths)
    places += np.arange(offsets[-1])
    return places


def list_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each list, 0 for an empty one. The values may be rows of a matrix."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text that is the same in every task."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash of several arrays, element by element. Their order matters."""
    state = np.uint64(0x9E3779B97F4A7C15)
    for part in parts:
        state = (state ^ part) * np.uint64(0xD6E8FEB86659FD93)
        state ^= state >> np.uint64(32)
    return state
