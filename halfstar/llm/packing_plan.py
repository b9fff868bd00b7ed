"""Bin packing on a size histogram: dominance reduction, then best-fit decreasing for the rest.

Items of the same size are interchangeable, so bins are planned as patterns with a copy count.
Running time and plan size depend on the capacity rather than on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """``copies`` identical bins, each with ``items`` (counts by size) and free capacity ``room``."""

    items: Mapping[int, int]
    room: int
    copies: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items into bins, given the item count for each size from 1 to ``capacity``."""
    if not all(size is not None and 0 < size <= capacity for size in histogram):
        raise ValueError(f"sizes must be from 1 to {capacity}")
    fixed_bins, remainder = fix_dominant_bins(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remainder, capacity)


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello-Toth reduction (1990) and return the fixed bins and remaining items.

    One set of items dominates another if the latter can be partitioned into subsets that each fit
    in place of one item of the former. If a bin containing an item dominates all other bins
    containing that item, it belongs to some optimal packing and can be fixed. Removing items only
    eliminates alternatives, so the bin is fixed as many times as it can be filled. Passes over the
    sizes repeat until no more bins are fixed.
    """
    inventory = _ItemInventory(histogram)
    fixed_bins = []
    while True:
        n_before = len(fixed_bins)
        for size in inventory.sizes[::-1]:
            while inventory.counts[size] and (
                dominant_bin := _find_dominant_bin(inventory, size, capacity)
            ):
                items = Counter(dominant_bin)
                fixed_bins.append(
                    BinPattern(
                        items, capacity - sum(dominant_bin), inventory.take_all(items)
                    )
                )
        if len(fixed_bins) == n_before:
            return fixed_bins, {
                size: inventory.counts[size] for size in inventory.sizes
            }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place items in decreasing size order, each into the fullest bin that can hold it."""

    def get_free_space(pattern: BinPattern) -> int:
        return pattern.room

    sorted_patterns = [BinPattern({}, capacity, sum(histogram.values()))]
    for size, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            pattern = sorted_patterns.pop(
                bisect_left(sorted_patterns, size, key=get_free_space)
            )
            # A bin remains the best fit until it can hold no more items of this size.
            items_per_bin = min(pattern.room // size, n_remaining)
            n_bins = min(pattern.copies, n_remaining // items_per_bin)
            n_remaining -= items_per_bin * n_bins
            filled = BinPattern(
                {**pattern.items, size: items_per_bin},
                pattern.room - items_per_bin * size,
                n_bins,
            )
            insort(sorted_patterns, filled, key=get_free_space)
            if n_bins < pattern.copies:
                insort(
                    sorted_patterns,
                    pattern._replace(copies=pattern.copies - n_bins),
                    key=get_free_space,
                )
    return [pattern for pattern in sorted_patterns if pattern.items]


class _ItemInventory:
    """Tracks unpacked items as ``counts`` by size and the available ``sizes``, ascending."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def take_all(self, items: Mapping[int, int]) -> int:
        """Remove as many complete copies of ``items`` as possible and return the copy count."""
        copies = min(self.counts[size] // n for size, n in items.items())
        for size, n in items.items():
            self.counts[size] -= n * copies
            if not self.counts[size]:
                self.sizes.remove(size)
        return copies

    def others(self, excluded_size: int, sizes: Iterable[int]) -> Iterator[int]:
        """Yield up to three available items per size, excluding one item of ``excluded_size``."""
        for size in sizes:
            yield from repeat(size, min(self.counts[size] - (size == excluded_size), 3))


def _find_dominant_bin(
    inventory: _ItemInventory, size: int, capacity: int
) -> tuple[int, ...] | None:
    """Return a bin of up to three items that dominates all bins containing ``size``, or None."""
    free_space = capacity - size
    feasible_sizes = inventory.sizes[: bisect_right(inventory.sizes, free_space)]
    largest = next(inventory.others(size, reversed(feasible_sizes)), None)
    if largest is None:
        return (size,)
    if largest == free_space:
        return size, largest
    smallest = list(islice(inventory.others(size, feasible_sizes), 3))
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None

    pairs = list(
        _iter_best_fit_pairs(list(inventory.others(size, feasible_sizes)), free_space)
    )
    if all(large + small <= largest for large, small in pairs):
        return size, largest
    first, second = pairs[0]
    is_dominant = all(
        small <= second or large + small <= first for large, small in pairs
    )
    return (size, first, second) if first == largest and is_dominant else None


def _iter_best_fit_pairs(
    items: list[int], free_space: int
) -> Iterator[tuple[int, int]]:
    """Pair each item, largest first, with the largest preceding item that fits alongside it.

    ``items`` must be sorted in ascending order.
    """
    for index in range(len(items) - 1, 0, -1):
        if n_feasible := bisect_right(items, free_space - items[index], hi=index):
            yield items[index], items[n_feasible - 1]
