"""Pack one shard's items into the fewest bins using bin completion (Korf, 2002 and 2003).

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time:
it takes the largest remaining item and branches on the undominated completions of its bin, fullest
first. A branch is pruned once its wasted space, plus a lower bound on the waste of the remaining items,
is too large to improve on the incumbent by one bin.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        free_space, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all items and return each bin as a list of item sizes. Sizes must be between 1 and ``capacity``.

    The packing is optimal if the search finishes within ``max_steps`` candidate bins. Otherwise it is the best
    one found, and never worse than best-fit decreasing. The result is deterministic and independent of item order.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def assign_bins(sizes: Sequence[int], bins: list[Bin]) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within that bin. Items of equal size are assigned in input order."""
    items_by_size = defaultdict(list)
    for item in reversed(range(len(sizes))):
        items_by_size[sizes[item]].append(item)
    bin_indices, offsets = np.empty((2, len(sizes)), np.int64)
    for bin_index, bin_items in enumerate(bins):
        offset = 0
        for size in bin_items:
            item = items_by_size[size].pop()
            bin_indices[item], offsets[item] = bin_index, offset
            offset += size
    return bin_indices, offsets


class _BinCompletionSearch:
    """Depth-first search over the counts of unpacked items by size. Sets of sizes or sums are integer bitsets."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._steps_left = max_steps
        self._total = sum(sizes)
        self._counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
        self._sizes = np.arange(capacity + 1)
        self._best = best_fit_decreasing(sizes, capacity)
        self._filled: list[Bin] = []
        self._waste = 0

    def run(self) -> list[Bin]:
        waste_lower_bound = self._unavoidable_waste()
        stack = [self._fillings()] if self._total else []
        while stack and waste_lower_bound <= self._affordable_waste():
            bin_items = next(stack[-1], None)
            if self._steps_left <= 0:
                self._complete_by_best_fit()
                break
            if bin_items is None:
                stack.pop()
                if self._filled:
                    self._move(self._filled.pop(), -1)
                continue
            self._filled.append(bin_items)
            self._move(bin_items, 1)
            if not self._counts.any():
                self._best = list(self._filled)
            can_improve = (
                self._waste + self._unavoidable_waste() <= self._affordable_waste()
            )
            stack.append(self._fillings() if can_improve else iter(()))
        return self._best

    def _complete_by_best_fit(self) -> None:
        remaining_bins = best_fit_decreasing(
            np.repeat(self._sizes, self._counts).tolist(), self._capacity
        )
        self._best = min(self._best, self._filled + remaining_bins, key=len)

    def _move(self, bin_items: Bin, direction: int) -> None:
        """Mark a bin's items as packed (``direction=1``), or restore them when backtracking (``direction=-1``)."""
        for size in bin_items:
            self._counts[size] -= direction
        self._waste += direction * (self._capacity - sum(bin_items))

    def _affordable_waste(self) -> int:
        """Return the maximum wasted space in a packing that uses fewer bins than the incumbent."""
        return (len(self._best) - 1) * self._capacity - self._total

    def _unavoidable_waste(self) -> int:
        """Return a lower bound on waste: unfillable space beside items over half capacity, which each need a bin."""
        half_capacity = (self._capacity + 1) // 2
        surplus = (
            self._counts[::-1][:half_capacity] - self._counts[:half_capacity]
        ) * self._sizes[:half_capacity]
        return int(np.cumsum(surplus).max())

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest remaining item and meet the waste bound, fullest first."""
        largest = self._present().bit_length() - 1
        free_space = self._capacity - largest
        reachable_sums = self._subset_sums([largest], free_space, largest)
        while reachable_sums:
            total = reachable_sums.bit_length() - 1
            reachable_sums ^= 1 << total
            for bin_items in self._completions(largest, total):
                self._steps_left -= 1
                if (
                    self._steps_left <= 0
                    or self._waste + free_space - total > self._affordable_waste()
                ):
                    return
                if not self._is_dominated(bin_items):
                    yield bin_items

    def _completions(self, largest: int, total: int) -> Iterator[Bin]:
        """Yield every bin made of the largest item plus items summing to ``total``, trying larger items first."""
        bin_items, max_size = [largest], largest
        while True:
            if not total:
                yield list(bin_items)
            if total and (size := self._next_size(bin_items, total, max_size)):
                bin_items.append(size)
                total, max_size = total - size, size
            elif len(bin_items) > 1:
                total = total + bin_items[-1]
                max_size = bin_items.pop() - 1
            else:
                return

    def _next_size(self, bin_items: Bin, total: int, max_size: int) -> int:
        """Return the largest size in any subset of available items up to ``max_size`` that sums to ``total``, or 0."""
        available_sizes = self._present(bin_items) & (2 << min(max_size, total)) - 1
        if available_sizes >> total:
            return total
        reachable_sums = self._subset_sums(bin_items, total, max_size)
        while available_sizes and reachable_sums >> total:
            size = available_sizes.bit_length() - 1
            available_sizes ^= 1 << size
            remainder = total - size
            if (
                reachable_sums >> remainder & 1
                and self._subset_sums([*bin_items, size], remainder, size) >> remainder
            ):
                return size
        return 0

    def _present(self, excluded: Sequence[int] = ()) -> int:
        """Return a bitset of the sizes still available after removing the ``excluded`` items."""
        sizes = int.from_bytes(
            np.packbits(self._counts > 0, bitorder="little"), "little"
        )
        return sizes - sum(
            1 << size
            for size, count in Counter(excluded).items()
            if self._counts[size] == count
        )

    def _subset_sums(self, excluded: Bin, max_sum: int, max_size: int) -> int:
        """Return a bitset of subset sums up to ``max_sum``, using unpacked, non-excluded items up to ``max_size``."""
        counts = self._counts[: min(max_size, max_sum) + 1].copy()
        for size in excluded:
            if size < len(counts):
                counts[size] -= 1
        sums, full_mask = 1, (2 << max_sum) - 1
        for size in map(int, np.flatnonzero(counts)):
            if not (full_mask ^ sums) >> size:
                break
            for _ in range(min(counts[size], max_sum // size)):
                sums |= sums << size & full_mask
        return sums

    def _is_dominated(self, bin_items: Bin) -> bool:
        """Return whether an unpacked item can be added, or can replace smaller items totaling at most its size."""
        slack = self._capacity - sum(bin_items)
        available_sizes = self._present(bin_items)
        single_item_sums = multi_item_sums = 0
        for size in bin_items[1:]:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        dominating_sizes = (multi_item_sums | single_item_sums | 1) << 1 if slack else 0
        covered_slack = 1
        while covered_slack < slack:
            dominating_sizes |= dominating_sizes << min(
                covered_slack, slack - covered_slack
            )
            covered_slack *= 2
        return bool((multi_item_sums | dominating_sizes) & available_sizes)
