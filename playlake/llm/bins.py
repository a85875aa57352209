"""Bin packing for a bounded group of items: best-fit decreasing, refined by local search over underfull bins."""

from collections import defaultdict
from collections.abc import Iterator, Sequence


class _BucketQueue:
    """Bucket queue of bin IDs keyed by small non-negative integers, with a bitmask of the non-empty buckets."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 0

    def add(self, key: int, bin_id: int) -> None:
        self._bins[key][bin_id] = None
        self._in_use |= 1 << key

    def remove(self, key: int, bin_id: int) -> None:
        del self._bins[key][bin_id]
        if not self._bins[key]:
            self._in_use ^= 1 << key

    def latest(self, key: int) -> int:
        return next(reversed(self._bins[key]))

    def smallest_from(self, min_key: int) -> int | None:
        bits = self._in_use >> min_key
        return min_key + (bits & -bits).bit_length() - 1 if bits else None

    def largest_up_to(self, max_key: int) -> int:
        """Return the largest key in use that is at most `max_key`, or -1 if there is none."""
        return (self._in_use & ((2 << max_key) - 1)).bit_length() - 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, in the fullest bin that fits it, and return the item indices in each bin."""
    bins: list[list[int]] = []
    bins_by_free_space = _BucketQueue()
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        free_space = bins_by_free_space.smallest_from(sizes[item])
        if free_space is None:
            free_space = capacity
            bins_by_free_space.add(free_space, len(bins))
            bins.append([])
        bin_id = bins_by_free_space.latest(free_space)
        bins_by_free_space.remove(free_space, bin_id)
        bins_by_free_space.add(free_space - sizes[item], bin_id)
        bins[bin_id].append(item)
    return bins


def consolidate_bins(
    bins: list[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Move load from emptier bins to fuller ones until no feasible exchange remains, dropping emptied bins.

    An exchange moves one or two items, or swaps them for one or two others. Each exchange increases the sum of
    squared bin loads, which guarantees termination.
    """
    bins = [list(items) for items in bins]
    while _sweep(bins, sizes, capacity):
        bins = [items for items in bins if items]
    return bins


def _sweep(bins: list[list[int]], sizes: Sequence[int], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from the unprocessed bins. Return whether any item moved."""
    loads = [sum(sizes[item] for item in items) for items in bins]
    underfull = sorted(
        (bin_id for bin_id, load in enumerate(loads) if load < capacity),
        key=lambda bin_id: -loads[bin_id],
    )
    subsets = {
        bin_id: _subsets_by_total_size(bins[bin_id], sizes) for bin_id in underfull
    }
    bins_by_load = _BucketQueue()
    bins_by_subset_size = _BucketQueue()
    for bin_id in underfull:
        bins_by_load.add(loads[bin_id], bin_id)
        for total_size in subsets[bin_id]:
            bins_by_subset_size.add(total_size, bin_id)

    def dequeue_bin(bin_id: int) -> None:
        bins_by_load.remove(loads[bin_id], bin_id)
        for total_size in subsets[bin_id]:
            bins_by_subset_size.remove(total_size, bin_id)

    def exchange_items(
        bin_id: int, outgoing: tuple[int, ...], incoming: tuple[int, ...]
    ) -> None:
        bins[bin_id] = [item for item in bins[bin_id] if item not in outgoing] + list(
            incoming
        )
        loads[bin_id] = sum(sizes[item] for item in bins[bin_id])
        subsets[bin_id] = _subsets_by_total_size(bins[bin_id], sizes)

    moved = False
    for _ in underfull:
        target_bin = bins_by_load.latest(bins_by_load.largest_up_to(capacity))
        dequeue_bin(target_bin)
        while True:
            free_space = capacity - loads[target_bin]
            gains = {
                size: bins_by_subset_size.largest_up_to(size + free_space) - size
                for size in subsets[target_bin]
            }
            outgoing_size = max(gains, key=gains.get)
            if gains[outgoing_size] <= 0:
                break
            source_bin = bins_by_subset_size.latest(
                outgoing_size + gains[outgoing_size]
            )
            dequeue_bin(source_bin)
            outgoing, incoming = (
                subsets[target_bin][outgoing_size],
                subsets[source_bin][outgoing_size + gains[outgoing_size]],
            )
            exchange_items(target_bin, outgoing, incoming)
            exchange_items(source_bin, incoming, outgoing)
            bins_by_load.add(loads[source_bin], source_bin)
            for total_size in subsets[source_bin]:
                bins_by_subset_size.add(total_size, source_bin)
            moved = True
    return moved


def _subsets_by_total_size(
    items: list[int], sizes: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Map each total size achievable with at most two items to the subset that achieves it with the fewest items."""
    subsets: dict[int, tuple[int, ...]] = {}
    for subset in _small_subsets(items, sizes):
        subsets.setdefault(sum(sizes[item] for item in subset), subset)
    return subsets


def _small_subsets(items: list[int], sizes: Sequence[int]) -> Iterator[tuple[int, ...]]:
    # Items of equal size are interchangeable, so only the first and last of each size need to be considered.
    first_per_size = {sizes[item]: item for item in reversed(items)}.values()
    last_per_size = {sizes[item]: item for item in items}.values()
    yield ()
    yield from ((item,) for item in first_per_size)
    yield from (
        (i, j)
        for i in first_per_size
        for j in last_per_size
        if i != j and sizes[i] <= sizes[j]
    )
