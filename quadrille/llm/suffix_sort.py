"""Per-bucket steps of the suffix sort: multikey quicksort and comparison of adjacent entries.

A *piece* is a text span with a *pivot*, the offset at which its suffix starts. It represents all of
its windows of a given length. The pivot splits each window into a suffix part and the context that
precedes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quadrille.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


class WindowRange(NamedTuple):
    """Start offsets of the first and last selected window in each piece; ``last`` is -1 if none."""

    first: np.ndarray
    last: np.ndarray

    def include(self, piece_ids: np.ndarray, starts: np.ndarray) -> None:
        self.first[piece_ids] = np.minimum(self.first[piece_ids], starts)
        self.last[piece_ids] = np.maximum(self.last[piece_ids], starts)


def multikey_argsort(strings: np.ndarray) -> np.ndarray:
    """Argsort the rows of a byte matrix by three-way radix quicksort (Bentley and Sedgewick, 1997).

    Each segment is partitioned on eight bytes at a time into less, equal and greater, and only the
    equal partition advances to the next eight. Each step is vectorized over all unsorted segments.
    """
    words = strings.view(">u8").astype(np.uint64)
    order = np.arange(len(words))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(words)], [0]])
    while (unsorted := (sizes > 1) & (depths < words.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        segment_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))
        row_indices = order[positions]
        values = words[row_indices, depths[segment_ids]]
        pivots = words[order[starts + rng.integers(0, sizes)], depths][segment_ids]
        partition_ids = 3 * segment_ids + (values >= pivots) + (values > pivots)
        order[positions] = row_indices[np.argsort(partition_ids, kind="stable")]

        counts = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def compare_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    pivots: np.ndarray,
    length: int,
    boundaries: Sequence[bytes],
) -> tuple[WindowRange, WindowRange]:
    """Find the duplicate windows among the pieces, and the windows to compare with other buckets.

    Two windows are equal if they fall in the same run both when pieces are sorted by suffix and when
    they are sorted by reversed preceding context. A window can have a duplicate in another bucket
    only if its suffix part is a prefix of one of the ``boundaries``. Only one copy of each such window
    needs to be forwarded.
    """
    suffix_starts = offsets[:-1] + pivots
    suffix_sizes = np.diff(offsets) - pivots
    suffixes = _to_padded_matrix(data, suffix_starts, suffix_sizes, length)
    by_suffix = _SortedStrings(suffixes)
    by_context = _SortedStrings(
        _to_padded_matrix(data[::-1], len(data) - suffix_starts, pivots, length)
    )
    boundary_lcp = np.full(len(pivots), -1)
    for boundary in boundaries:
        lcp = _common_prefix_lengths(
            suffixes[:, :length], np.frombuffer(boundary, np.uint8, length)
        )
        boundary_lcp = np.maximum(boundary_lcp, lcp)

    repeated, unresolved = (
        WindowRange(pivots.astype(np.int64), np.full(len(pivots), -1)) for _ in range(2)
    )
    for suffix_len in range(length - pivots.max(), suffix_sizes.max() + 1):
        piece_ids = np.flatnonzero(
            (suffix_sizes >= suffix_len) & (pivots >= length - suffix_len)
        )
        group_ids = by_suffix.runs(suffix_len, piece_ids) * len(
            pivots
        ) + by_context.runs(length - suffix_len, piece_ids)
        order = np.argsort(group_ids, kind="stable")
        piece_ids = piece_ids[order]
        differs = np.diff(group_ids[order], prepend=-1, append=-2) != 0
        is_duplicate = ~(differs[:-1] & differs[1:])
        is_forwarded = differs[:-1] & (boundary_lcp[piece_ids] >= suffix_len)
        for window_range, selected in (
            (repeated, piece_ids[is_duplicate]),
            (unresolved, piece_ids[is_forwarded]),
        ):
            window_range.include(selected, pivots[selected] - (length - suffix_len))
    return repeated, unresolved


class _SortedStrings:
    def __init__(self, strings: np.ndarray) -> None:
        order = multikey_argsort(strings)
        sorted_strings = strings[order]
        self._ranks = np.argsort(order)
        self._shared = np.append(
            strings.shape[1],
            _common_prefix_lengths(sorted_strings[1:], sorted_strings[:-1]),
        )

    def runs(self, n_bytes: int, rows: np.ndarray) -> np.ndarray:
        """Return a run id for each of ``rows``; ids match if and only if the first ``n_bytes`` match."""
        return np.cumsum(self._shared < n_bytes)[self._ranks[rows]]


def _to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    width = -(-length // 8) * 8
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return rows * (np.arange(width) < sizes[:, None])


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = left != right
    return np.where(differs.any(axis=1), differs.argmax(axis=1), differs.shape[1])
