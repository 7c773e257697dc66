"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best fit decreasing.

Items of equal length are interchangeable, as are bins with the same contents. Both steps therefore
process them in bulk, so run time and output size depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """An assignment of consecutive items of equal `length` to consecutive bins.

    Places `n_items` items starting at `first_item` into the bins starting at `first_bin`. Each bin
    receives `per_bin` items, beginning at `offset`.
    """

    length: int
    first_item: int
    n_items: int
    first_bin: int
    per_bin: int
    offset: int


class BinPlan:
    """An assignment of items to bins, stored as `runs`, built from item counts by length (1 to `capacity`).

    The first `n_fixed` of the `n_bins` bins are fixed by dominance, so some optimal packing contains them all.
    Each length introduces at most a few bin patterns, and a bin holds fewer than `sqrt(2 * capacity)`
    distinct lengths, which bounds the number of runs.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.runs = []
        self.n_bins = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(counts)] = list(counts.values())
        self._left = self._counts.copy()
        self._fix_dominant_sets()
        self.n_fixed = self.n_bins
        self._best_fit()

    def _fix_dominant_sets(self) -> None:
        for length in self._lengths_left():
            while self._left[length] and (
                dominant_set := find_dominant_set(length, self._left)
            ):
                # Removing items only removes alternatives, so the set dominates for as long as it can be formed.
                bin_contents = Counter(dominant_set)
                n_bins = min(
                    int(self._left[size]) // per_bin
                    for size, per_bin in bin_contents.items()
                )
                offset = 0
                for size, per_bin in bin_contents.items():
                    self._place(size, per_bin, self.n_bins, n_bins, offset)
                    offset += size * per_bin
                self.n_bins += n_bins

    def _best_fit(self) -> None:
        open_bins: list[tuple[int, int, int]] = []
        for length in self._lengths_left():
            while remaining := int(self._left[length]):
                best_fit_index = bisect_left(open_bins, (length,))
                if best_fit_index < len(open_bins):
                    residual, first_bin, n_bins = open_bins.pop(best_fit_index)
                else:
                    residual = self.capacity
                    first_bin = self.n_bins
                    n_bins = -(-remaining // (self.capacity // length))
                    self.n_bins += n_bins
                per_bin = min(residual // length, remaining)
                n_used = min(n_bins, remaining // per_bin)
                self._place(
                    length, per_bin, first_bin, n_used, self.capacity - residual
                )
                insort(open_bins, (residual - per_bin * length, first_bin, n_used))
                if n_used < n_bins:
                    insort(open_bins, (residual, first_bin + n_used, n_bins - n_used))

    def _place(
        self, length: int, per_bin: int, first_bin: int, n_bins: int, offset: int
    ) -> None:
        first_item = int(self._counts[length] - self._left[length])
        self.runs.append(
            Run(length, first_item, per_bin * n_bins, first_bin, per_bin, offset)
        )
        self._left[length] -= per_bin * n_bins

    def _lengths_left(self) -> list[int]:
        return np.flatnonzero(self._left)[::-1].tolist()


def find_dominant_set(length: int, counts: np.ndarray) -> list[int] | None:
    """Return up to three lengths, starting with `length`, that dominate every other packing of its bin, or None.

    `counts` holds the number of unplaced items by length, up to the capacity. Set A dominates set B if B
    can be partitioned into subsets that each fit within a distinct item of A (Martello and Toth, 1990).
    """
    residual = len(counts) - 1 - length
    sizes = np.flatnonzero(counts[: residual + 1])
    candidates = np.repeat(sizes, np.minimum(counts[sizes] - (sizes == length), 3))
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if largest == residual:
        return [length, largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= residual:
        return None

    # At most two more items fit. Pair each candidate with the largest preceding one that fits alongside it.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, residual - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_indices])[pair_indices >= 0].max(
        initial=0
    ) <= largest:
        return [length, largest]
    pair_index = pair_indices[-1]
    if pair_index >= 0 and candidates[pair_indices.max()] == candidates[pair_index]:
        return [length, largest, int(candidates[pair_index])]
    return None
