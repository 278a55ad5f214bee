"""Hash sliding word windows and group them into segments to reduce the row count.

A window's anchor is its minimizer, the smallest hash of its word n-grams, so identical windows have
the same anchor at any position. Adjacent windows usually share an anchor and so form a segment.
Identical segments contain the same windows, and segments with different anchors share none.
Only differing segments with the same anchor, such as at the edges of a duplicate passage, need to
be compared window by window.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallywatch.llm.arrays import (
    combine_hashes,
    list_sums,
    concat_ranges,
    run_start_mask,
)

_ANCHOR_WORDS = 16


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return window starts, digests and per-text counts. Windows never cross a text boundary."""
    counts = np.maximum(np.diff(bounds) - window_size + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    return starts, _sliding_reduce(hashes, window_size, _hash_pair)[starts], counts


def hash_segments(hashes: np.ndarray, bounds: np.ndarray, window_size: int) -> pa.Table:
    """Hash each text's segments. Within-document duplicates form separate ``is_echo`` segments."""
    starts, digests, counts = hash_windows(hashes, bounds, window_size)
    text_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[np.unique(digests ^ text_ids, return_index=True)[1]] = False

    ngram_size = min(_ANCHOR_WORDS, window_size)
    anchors = _sliding_reduce(
        _sliding_reduce(hashes, ngram_size, _hash_pair),
        window_size - ngram_size + 1,
        np.minimum,
    )[starts]
    anchors[is_duplicate] = 0
    run_starts = np.flatnonzero(
        run_start_mask(text_ids)
        | run_start_mask(is_duplicate)
        | run_start_mask(anchors)
    )
    offsets = np.append(run_starts, len(starts))
    return pa.table(
        {
            "digest": list_sums(digests, offsets).view(np.int64),
            "words": np.diff(offsets) + window_size - 1,
            "start": starts[run_starts],
            "is_echo": is_duplicate[run_starts],
            "anchor": pa.array(
                anchors[run_starts].view(np.int64), mask=is_duplicate[run_starts]
            ),
        }
    )


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return combine_hashes((left, right))


def _sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The final two halves may overlap."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values
