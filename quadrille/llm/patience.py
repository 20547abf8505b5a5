"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

Match = tuple[int, int]
# Marks the start and end of a sequence.
_BOUNDARY_SENTINEL = object()


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching items, in ascending order on both sides.

    The common prefix and suffix of a region are matched first. The longest increasing subsequence of
    its unique common items provides the anchors, and the regions between them are aligned the same way.
    """
    matches = []
    regions = [(range(len(left)), range(len(right)))]
    while regions:
        left_range, right_range = regions.pop()
        for end, remainder in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range, right_range = left_range[remainder], right_range[remainder]
        if not left_range or not right_range:
            continue
        right_positions = _index_unique_items(right, right_range)
        unique_matches = [
            (i, right_positions[item])
            for item, i in _index_unique_items(left, left_range).items()
            if item in right_positions
        ]
        if anchors := _longest_increasing_subsequence(unique_matches):
            matches += anchors
            boundaries = [
                (left_range[0] - 1, right_range[0] - 1),
                *anchors,
                (left_range[-1] + 1, right_range[-1] + 1),
            ]
            regions += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in pairwise(boundaries)
            ]
    return sorted(matches)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the index range in ``right`` of each run of matches that is contiguous on both sides."""
    blocks, previous = [], None
    for i, j in align(left, right):
        start = blocks.pop().start if previous == (i - 1, j - 1) else j
        blocks.append(range(start, j + 1))
        previous = i, j
    return blocks


class AlignmentIndex:
    """Inverted index of left sequences for :func:`align`, used to prune those that cannot match an item.

    Sets of sequences are represented as integer bitmasks, with one bit per entry in ``sequences``.
    """

    def __init__(self) -> None:
        self.sequences: list[Sequence[Hashable]] = []
        self._holding: dict[Hashable, int] = {}
        self._repeating: dict[Hashable, int] = {}
        self._adjoining: dict[tuple[Hashable, Hashable], int] = {}

    def add(self, left: Sequence[Hashable]) -> None:
        bit = 1 << len(self.sequences)
        self.sequences.append(left)
        counts = Counter(left)
        for masks, keys in (
            (self._holding, counts),
            (self._repeating, [item for item, count in counts.items() if count > 1]),
            (
                self._adjoining,
                pairwise([_BOUNDARY_SENTINEL, *left, _BOUNDARY_SENTINEL]),
            ),
        ):
            for key in keys:
                masks[key] = masks[key] | bit if key in masks else bit

    def candidates(self, right: Sequence[Hashable]) -> list[int]:
        """Return a bitmask per position that includes every sequence whose alignment matches it.

        An item matches either next to a boundary or another match in both sequences, or as an anchor.
        An anchor must be unique in both sequences or separated from its duplicates by other matches.
        """
        bigram_masks = [
            self._adjoining.get(pair, 0)
            for pair in pairwise([_BOUNDARY_SENTINEL, *right, _BOUNDARY_SENTINEL])
        ]
        shared_positions = [j for j, item in enumerate(right) if item in self._holding]
        last_seen: dict[Hashable, int] = {}
        duplicate_gaps: dict[int, list[slice]] = {j: [] for j in shared_positions}
        for j in shared_positions:
            if (prev_position := last_seen.get(right[j])) is not None:
                duplicate_gaps[j].append(slice(prev_position, j))
                duplicate_gaps[prev_position].append(slice(prev_position + 1, j + 1))
            last_seen[right[j]] = j
        # The last entry is the boundary, which matches in all sequences. Index -1 also wraps to it.
        masks = [0] * len(right) + [-1]
        any_match_mask = 0
        changed = True
        while changed:
            changed = False
            for j in shared_positions:
                anchor_mask = self._holding[right[j]] & (
                    ~self._repeating.get(right[j], 0) | any_match_mask
                )
                for gap in duplicate_gaps[j]:
                    anchor_mask &= reduce(or_, masks[gap])
                new_mask = (
                    anchor_mask
                    | masks[j - 1] & bigram_masks[j]
                    | masks[j + 1] & bigram_masks[j + 1]
                )
                if new_mask != masks[j]:
                    masks[j], any_match_mask, changed = (
                        new_mask,
                        any_match_mask | new_mask,
                        True,
                    )
            shared_positions.reverse()
        return masks[:-1]


def _index_unique_items(
    items: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(items[i] for i in positions)
    return {items[i]: i for i in positions if counts[items[i]] == 1}


def _longest_increasing_subsequence(pairs: Sequence[Match]) -> list[Match]:
    """Use patience sorting: put each pair on the leftmost valid pile and link it to the prior pile's top."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and (predecessor := predecessors[subsequence[-1]]) is not None:
        subsequence.append(predecessor)
    return subsequence[::-1]
