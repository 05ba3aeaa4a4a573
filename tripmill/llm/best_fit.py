"""Best-fit-decreasing bin packing over a histogram of item sizes."""

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The capacity search stops at a relative precision of 1 / _CAPACITY_PRECISION.
_CAPACITY_PRECISION = 10_000


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


def _split_treap(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with the keys less than ``key`` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge_treaps(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right


class BinTreap:
    """A treap (randomized binary search tree) of bins, keyed by free space and bin ID."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split_treap(self._root, (free_space, bin_id))
        self._root = _merge_treaps(
            _merge_treaps(left, _Node((free_space, bin_id), self._priorities.random())),
            right,
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(free_space, bin_id)``, if any. Ties go to the lowest bin ID."""
        node, best_key = self._root, None
        while node:
            node, best_key = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_key)
            )
        if best_key:
            left, right = _split_treap(self._root, best_key)
            self._root = _merge_treaps(
                left, _split_treap(right, (best_key[0], best_key[1] + 1))[1]
            )
        return best_key


def best_fit_decreasing(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> Iterator[tuple[int, int]]:
    """Pack ``counts[i]`` items of size ``sizes[i]``, yielding ``(bin_id, num_items)`` assignments in item order.

    ``sizes`` must be in descending order. The best-fit bin does not change while items of the same size still fit, so
    placing them in bulk is equivalent to placing them individually. An item larger than ``capacity`` gets its own bin.
    """
    open_bins, num_bins = BinTreap(), 0
    for size, count in zip(map(int, sizes), map(int, counts)):
        while count:
            free_space, bin_id = open_bins.take_tightest(size) or (
                max(capacity, size),
                num_bins,
            )
            num_bins = max(num_bins, bin_id + 1)
            num_items = min(count, free_space // size)
            if free_space - num_items * size >= sizes[-1]:
                open_bins.add(free_space - num_items * size, bin_id)
            count -= num_items
            yield bin_id, num_items


def find_balanced_capacity(sizes: np.ndarray, counts: np.ndarray, num_bins: int) -> int:
    """Find a near-minimal capacity that fits the items into ``num_bins`` bins, so the bins are filled about evenly."""
    remaining_size = int(sizes @ counts)
    remaining_bins = num_bins
    for size, count in zip(map(int, sizes), map(int, counts)):
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_bins = remaining_bins - count

    def fits(capacity: int) -> bool:
        return all(
            bin_id < num_bins
            for bin_id, _ in best_fit_decreasing(sizes, counts, capacity)
        )

    lower_bound = max(-(-remaining_size // remaining_bins), 1) - 1
    step = tolerance = lower_bound // _CAPACITY_PRECISION + 1
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + step
