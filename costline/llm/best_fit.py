"""Best-fit-decreasing bin packing, using a segment tree over the bins' free space."""

import numpy as np


class FreeSpaceTree:
    """Segment tree of open bins indexed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, free_space: int) -> None:
        """Insert a bin that still has free space."""
        self._bins[free_space].append(bin_id)
        node = self._leaves + free_space
        while node and self._largest[node] < free_space:
            self._largest[node] = free_space
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and free space, or None if none fits."""
        max_free = self._largest
        if max_free[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (max_free[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            max_free[node] = 0
            while (node := node >> 1) and max_free[node] == free_space:
                max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
        return bin_id, free_space


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and offset in that bin. Sizes must be 1 to ``capacity``."""
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    tree, num_bins = FreeSpaceTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, free_space = tree.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            tree.put(bin_id, free_space - size)
    return bins, offsets
