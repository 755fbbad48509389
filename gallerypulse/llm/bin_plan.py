"""Plan a bin packing from the histogram of item lengths.

Items of equal length are interchangeable, as are bins with the same contents. The plan stores
counts rather than individual items, so its cost depends on bin capacity, not corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinGroup(NamedTuple):
    """`count` identical bins with free capacity `room` and `contents` of (length, copies) pairs."""

    room: int
    contents: tuple[tuple[int, int], ...]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack all items using dominance reduction, then best-fit decreasing for the remainder."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Fix bins of up to three items that belong to an optimal packing (Martello and Toth, 1990).

    Returns those bins and the histogram of remaining items. Removing items only removes
    alternatives, so a dominating set can be reused until one of its lengths is exhausted.
    """
    unpacked = _UnpackedItems(histogram)
    fixed_bins = []
    previous_count = -1
    while len(fixed_bins) > previous_count:
        previous_count = len(fixed_bins)
        for length in unpacked.lengths[::-1]:
            while unpacked.counts[length] and (
                selected := _find_dominating_set(unpacked, length, capacity)
            ):
                contents = Counter(selected)
                count = unpacked.take(contents)
                fixed_bins.append(
                    BinGroup(capacity - sum(selected), tuple(contents.items()), count)
                )
    return fixed_bins, dict(+unpacked.counts)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    sorted_groups: list[BinGroup] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(sorted_groups, (length,))
            group = (
                sorted_groups.pop(index)
                if index < len(sorted_groups)
                else BinGroup(capacity, (), remaining)
            )
            # The bin remains the best fit after adding an item, so add as many as fit.
            copies = min(group.room // length, remaining)
            bins_used = min(group.count, remaining // copies)
            contents = (*group.contents, (length, copies))
            insort(
                sorted_groups,
                BinGroup(group.room - copies * length, contents, bins_used),
            )
            if group.contents and bins_used < group.count:
                insort(sorted_groups, group._replace(count=group.count - bins_used))
            remaining -= bins_used * copies
    return sorted_groups


def _find_dominating_set(
    unpacked: _UnpackedItems, length: int, capacity: int
) -> list[int] | None:
    """Return a feasible set that dominates all others containing this item, if one is found."""
    free_space, selected = capacity - length, [length]
    second = unpacked.longest(free_space, selected)
    if second is None:
        return selected
    shortest = unpacked.shortest(3, 0, selected)
    if second == free_space or len(shortest) < 2 or sum(shortest[:2]) > free_space:
        return [length, second]
    if len(shortest) == 3 and sum(shortest) <= free_space:
        return None
    # At most two more items fit, so only a pair can fill the bin better than `second`.
    if not unpacked.has_pair_between(second, free_space, selected):
        return [length, second]
    third = unpacked.longest(free_space - second, [length, second])
    if third is None:
        return None
    alternatives = unpacked.shortest(2, third, selected)
    return (
        [length, second, third]
        if len(alternatives) < 2 or sum(alternatives) > free_space
        else None
    )


class _UnpackedItems:
    """Multiset of item lengths not yet assigned to a bin. Searches skip the `excluded` items."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest(self, upper_bound: int, excluded: list[int]) -> int | None:
        indices = reversed(range(bisect_right(self.lengths, upper_bound)))
        return next(self._items(indices, excluded), None)

    def shortest(self, count: int, lower_bound: int, excluded: list[int]) -> list[int]:
        indices = range(bisect_right(self.lengths, lower_bound), len(self.lengths))
        return list(islice(self._items(indices, excluded), count))

    def has_pair_between(
        self, lower_bound: int, upper_bound: int, excluded: list[int]
    ) -> bool:
        """Check whether any two item lengths sum to a value in (lower_bound, upper_bound]."""
        for shorter in self.lengths[: bisect_right(self.lengths, upper_bound // 2)]:
            if self.counts[shorter] > excluded.count(shorter):
                other = self.longest(upper_bound - shorter, [*excluded, shorter])
                if other is not None and shorter + other > lower_bound:
                    return True
        return False

    def take(self, contents: Mapping[int, int]) -> int:
        """Remove items for as many bins with these contents as possible; return the bin count."""
        num_bins = min(
            self.counts[length] // copies for length, copies in contents.items()
        )
        for length, copies in contents.items():
            self.counts[length] -= num_bins * copies
            if not self.counts[length]:
                self.lengths.remove(length)
        return num_bins

    def _items(self, indices: Iterable[int], excluded: list[int]) -> Iterator[int]:
        for length in (self.lengths[index] for index in indices):
            for _ in range(self.counts[length] - excluded.count(length)):
                yield length
