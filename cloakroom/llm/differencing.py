"""The Karmarkar-Karp differencing method for partitioning items into windows of near-equal load."""

import heapq
import math
from collections.abc import Sequence

# A window's total load and the indices of its items.
_Window = tuple[int, list[int]]


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack the items into a small number of windows, none exceeding `capacity`.

    The window count starts at its lower bound and grows in doubling steps until every window
    fits. A binary search over the last step then reduces any overshoot.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("an item is larger than a window")

    def try_pack(n_windows: int) -> list[_Window] | None:
        windows = balance_windows(sizes, n_windows)
        return windows if all(load <= capacity for load, _ in windows) else None

    infeasible_count = math.ceil(sum(sizes) / capacity) - 1
    step = 1
    while (best := try_pack(infeasible_count + step)) is None:
        infeasible_count = infeasible_count + step
        step = 2 * step
    while step := step // 2:
        if (windows := try_pack(infeasible_count + step)) is None:
            infeasible_count += step
        else:
            best = windows
    return [items for _, items in best]


def balance_windows(sizes: Sequence[int], n_windows: int) -> list[_Window]:
    """Partition items by multiway differencing and return the non-empty windows with their loads.

    Every item starts as its own partial partition. The two partitions with the largest difference
    between their maximum and minimum load are merged repeatedly until one is left.
    """
    heap = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(heap)
        _, _, other_max_load, other_windows = heapq.heappop(heap)
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows
        max_load = max(
            max_load,
            other_max_load,
            _merge_heaviest_with_lightest(windows, other_windows, n_windows),
        )
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(heap, (min_load - max_load, tiebreaker, max_load, windows))
    return heap[0][-1] if heap else []


def _merge_heaviest_with_lightest(
    windows: list[_Window], other_windows: list[_Window], n_windows: int
) -> int:
    """Merge `other_windows` into the heap `windows` in place, pairing largest loads with smallest.

    Both lists omit empty windows. Returns the maximum load among the merged windows.
    """
    merged = sorted(other_windows, reverse=True)
    for index in range(n_windows - len(windows), len(merged)):
        load, items = heapq.heappop(windows)
        items.extend(merged[index][1])
        merged[index] = (load + merged[index][0], items)
    for window in merged:
        heapq.heappush(windows, window)
    return max(merged)[0]
