"""Suffix array construction and repeated-sequence detection for token streams."""

import numpy as np

from tallywatch.llm.arrays import run_start_mask


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling, re-sorting only suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(tokens)
    suffixes = np.argsort(tokens)
    keys = tokens[suffixes]
    positions = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    prefix_length = 1
    while len(positions):
        is_run_start = run_start_mask(keys)
        ranks[suffixes[positions]] = (
            np.maximum.accumulate(np.where(is_run_start, positions, 0)) + 1
        )
        positions = positions[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = suffixes[positions]
        keys = ranks[tied] * (size + 1) + ranks[np.minimum(tied + prefix_length, size)]
        sort_order = np.argsort(keys)
        suffixes[positions], keys = tied[sort_order], keys[sort_order]
        prefix_length *= 2
    return suffixes


def common_prefix_runs(
    tokens: np.ndarray, suffixes: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return offsets of runs of sorted ``suffixes`` sharing a ``prefix_length``-token prefix."""
    is_run_start = np.zeros(len(suffixes), bool)
    for offset in range(prefix_length):
        is_run_start |= run_start_mask(tokens[suffixes + offset])
    return np.append(np.flatnonzero(is_run_start), len(suffixes))
