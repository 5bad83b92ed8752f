"""Minimizer anchors for grouping identical text windows without emitting a record per byte.

A window's anchor is its half-length substring with the smallest hash (a minimizer). Identical
windows have identical anchors, and adjacent windows usually share one.
"""

from collections.abc import Callable, Iterator

import numpy as np

from cohortlake.llm.support.arrays import mark_run_starts, mix64, find_runs
from cohortlake.llm.support.corpus import TextBatch

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MULTIPLIERS = mix64(np.arange(32)) | np.uint64(1)


def max_run_length(window_size: int) -> int:
    """Return the maximum number of consecutive windows that can share an anchor."""
    return window_size // 2 + 1


def iter_anchored_runs(
    texts: TextBatch, window_size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Group all windows of ``window_size`` bytes into runs that share an anchor.

    Yields the columns ``key`` (the anchor's hash), ``doc_id``, ``start`` and ``windows``.
    """
    num_candidates = max_run_length(window_size)
    boundaries = np.concatenate([texts.offsets, texts.offsets - window_size + 1])
    for batch_start in range(0, len(texts.data) - window_size + 1, _WINDOW_BATCH_SIZE):
        data = texts.data[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1
        ]
        hashes = _reduce_sliding_windows(
            data.astype(np.uint64), window_size - num_candidates + 1, _append_hash
        )
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _reduce_sliding_windows(
            indexed_hashes,
            num_candidates,
            lambda left, right, _: np.minimum(left, right),
        )
        is_run_start = mark_run_starts(minimizers)
        is_run_start[
            boundaries[
                (boundaries >= batch_start)
                & (boundaries < batch_start + len(minimizers))
            ]
            - batch_start
        ] = True
        run_starts, run_lengths = find_runs(is_run_start)
        doc_indices = texts.offsets.searchsorted(batch_start + run_starts, "right") - 1
        is_within_doc = (
            batch_start + run_starts + window_size <= texts.offsets[doc_indices + 1]
        )
        run_starts = run_starts[is_within_doc]
        doc_indices = doc_indices[is_within_doc]
        yield {
            "key": hashes[minimizers[run_starts] & _POSITION_MASK],
            "doc_id": texts.ids[doc_indices],
            "start": batch_start + run_starts - texts.offsets[doc_indices],
            "windows": run_lengths[is_within_doc],
        }


def _reduce_sliding_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the span at each level."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:], span.bit_length())
        span += step
    return values


def _append_hash(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    combined = left * _MULTIPLIERS[level]
    combined += right
    return combined
