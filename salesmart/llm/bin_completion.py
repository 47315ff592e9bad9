"""Bin packing using bin completion, a branch-and-bound search over whole bins.

Based on "An Improved Algorithm for Optimal Bin Packing" (Korf, 2003). Items of equal size are
interchangeable, so the search operates on sizes and stores sets of sizes as integer bitmasks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = list[int]

# Completions are enumerated lazily in batches of this size and tried in order of increasing waste.
_LOOK_AHEAD = 256


def pack_bins(sizes: Sequence[int], capacity: int, steps: float) -> list[Bin]:
    """Pack ``sizes``, each between 1 and ``capacity``, into bins.

    The result is optimal if the search finishes within ``steps``, and never uses more bins than
    best-fit decreasing. The search opens a bin with the largest remaining item and branches on its
    undominated completions. A branch is pruned once it wastes too much space to beat the incumbent.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    unpacked = _UnpackedItems(sizes, steps)
    closed_bins: list[Bin] = []
    branches = [
        _iter_completions(unpacked, capacity, (len(best) - 1) * capacity - total_size)
    ]
    waste = max_depth = 0

    while branches and len(best) > min_bins and unpacked.steps_left > 0:
        if len(closed_bins) == len(branches):
            waste -= capacity - sum(closed_bins[-1])
            unpacked.put(closed_bins.pop())
        slack = (len(best) - 1) * capacity - total_size - waste
        next_bin = next(
            (items for items in branches[-1] if capacity - sum(items) <= slack), None
        )
        if next_bin:
            unpacked.take(next_bin)
            closed_bins.append(next_bin)
            waste += capacity - sum(next_bin)
            branches.append(
                _iter_completions(unpacked, capacity, slack - capacity + sum(next_bin))
            )
            continue
        branches.pop()
        # At a new maximum depth, pack the rest with best fit to try to improve the incumbent.
        if len(closed_bins) > max_depth or not unpacked.sizes:
            max_depth = max(max_depth, len(closed_bins))
            best = min(
                best,
                closed_bins + best_fit_decreasing(unpacked.items(), capacity),
                key=len,
            )
    return min(
        best, closed_bins + best_fit_decreasing(unpacked.items(), capacity), key=len
    )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin with enough free space."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(size)
        bins_by_free_space[free_space - size].append(items)
        free_space_mask |= 1 << free_space - size
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The bound covers the total item size plus the space next to large items that nothing can fill.
    """
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    small = np.arange((capacity + 1) // 2)
    min_waste = np.cumsum(small * (counts[capacity - small] - counts[small])).max()
    return -(-(sum(sizes) + int(min_waste)) // capacity)


class _UnpackedItems:
    """The items not yet assigned to a bin. Taking or listing an item costs one search step."""

    def __init__(self, sizes: Iterable[int], steps: float):
        self._counts = Counter(sizes)
        self.sizes = sum(1 << size for size in self._counts)
        self.steps_left = steps

    def items(self) -> list[int]:
        self.steps_left -= self._counts.total()
        return list(self._counts.elements())

    def largest(self, limit: int) -> int:
        """Return the largest remaining size up to ``limit``, or 0 if there is none."""
        return (self.sizes & (2 << limit) - 1 | 1).bit_length() - 1

    def take(self, items: Iterable[int]) -> None:
        for size in items:
            self.steps_left -= 1
            self._counts[size] -= 1
            if not self._counts[size]:
                self.sizes ^= 1 << size

    def put(self, items: Iterable[int]) -> None:
        for size in items:
            if not self._counts[size]:
                self.sizes ^= 1 << size
            self._counts[size] += 1


def _iter_completions(
    unpacked: _UnpackedItems, capacity: int, slack: int
) -> Iterator[Bin]:
    """Yield undominated bins that contain the largest item and waste at most ``slack``."""
    limit = unpacked.largest(capacity)
    current_bin = [limit] if limit else []
    free_space = capacity - limit
    while current_bin and unpacked.steps_left > 0:
        completions = []
        unpacked.take(current_bin)
        for _ in range(_LOOK_AHEAD):
            while size := unpacked.largest(min(limit, free_space)):
                unpacked.take([size])
                current_bin.append(size)
                free_space -= size
            is_exact_fit = free_space == 0
            if free_space <= slack and not _is_dominated(
                current_bin[1:], free_space, unpacked.sizes
            ):
                completions.append(current_bin.copy())
            size = current_bin.pop()
            unpacked.put([size])
            free_space, limit = free_space + size, size - 1
            if not current_bin or (is_exact_fit and completions):
                break
        unpacked.put(current_bin)
        yield from sorted(completions, key=sum, reverse=True)


def _is_dominated(completion: Bin, free_space: int, unpacked_mask: int) -> bool:
    """Check whether an unpacked item also fits, or can replace a subset no larger than itself."""
    single_sums, multi_sums = 1, 0
    for size in completion:
        multi_sums |= (single_sums - 1 | multi_sums) << size
        single_sums |= 1 << size
    larger_sizes = (single_sums | multi_sums) << 1 if free_space else 0
    span = 1
    while span < free_space:
        larger_sizes |= larger_sizes << min(span, free_space - span)
        span *= 2
    return bool(unpacked_mask & (multi_sums | larger_sizes))
