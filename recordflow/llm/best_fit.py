"""Best-fit-decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling", 2024.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from recordflow.execution import register_pickle_by_value

register_pickle_by_value(__name__)


class _CapacitySegmentTree:
    """A max segment tree that indexes bins by remaining capacity.

    The tree has one leaf per capacity value rather than per bin, so a search takes
    ``O(log(capacity))`` time regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(bin_id, remaining)``, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, leaf: int, value: int) -> None:
        node = self._leaves + leaf
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin as a list of indices into ``sizes``.

    Sizes must be between 1 and ``capacity``. Items are processed in descending size, with ties in
    input order, and each is placed in the fullest bin that can hold it.
    """
    bins = []
    open_bins = _CapacitySegmentTree(capacity)
    for item in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        bin_id, remaining = open_bins.take_tightest(sizes[item]) or (
            len(bins),
            capacity,
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        if remaining > sizes[item]:
            open_bins.add(bin_id, remaining - sizes[item])
    return bins
