"""Bin completion: a branch-and-bound algorithm for bin packing.

Best-fit decreasing provides the initial solution. The search then fills one bin at a time, starting
from the largest remaining item and trying only undominated completions, fullest first. A branch is
pruned when its wasted capacity rules out improving on the best solution. See Korf, "An improved
algorithm for optimal bin packing" (IJCAI 2003). Sets of lengths and sums are integer bitsets.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def pack_bins(lengths: Sequence[int], capacity: int, search_steps: int) -> list[Bin]:
    """Pack items of length 1 to ``capacity`` and return the lengths in each bin.

    The result always includes every item and is never worse than best-fit decreasing. It is optimal
    unless the search exhausts its budget of one completion per bin plus ``search_steps``.
    """
    best = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    total = sum(lengths)
    remaining = _RemainingItems(lengths, capacity, len(best) + search_steps)
    path: list[tuple[Bin, int]] = []
    waste = num_tried = 0
    while len(best) > min_bins and remaining.steps_left > 0:
        if not remaining.lengths:
            best = [completion for completion, _ in path]
        max_waste = (len(best) - 1) * capacity - total - waste
        # Regenerate completions on each visit so a deep path does not retain subset-sum tables.
        if completion := next(
            islice(remaining.fillings(max_waste), num_tried, None), None
        ):
            remaining.add(completion, -1)
            path.append((completion, num_tried + 1))
            waste = waste + capacity - sum(completion)
            num_tried = 0
        elif path:
            completion, num_tried = path.pop()
            remaining.add(completion, 1)
            waste -= capacity - sum(completion)
        else:
            break
    return best


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_bitset = 0
    for length in sorted(lengths, reverse=True):
        if feasible := residual_bitset >> length:
            residual = length + _lowest_set_bit(feasible)
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bitset ^= 1 << residual
        else:
            residual, target_bin = capacity, []
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_bitset |= 1 << (residual - length)
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unfillable space next to large items."""
    counts = Counter(lengths)
    waste = carry = 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(lengths) + waste) // capacity)


class _RemainingItems:
    """Multiset of the items not yet packed."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._counts = [0] * (capacity + 1)
        self.lengths = 0
        self.steps_left = max_steps
        self.add(lengths, 1)

    def add(self, lengths: Sequence[int], delta: int) -> None:
        for length in lengths:
            self._counts[length] += delta
            if self._counts[length] == max(delta, 0):
                self.lengths ^= 1 << length

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield the largest item's undominated completions within ``max_waste``, fullest first."""
        if max_waste < 0 or not self.lengths:
            return
        largest = self.lengths.bit_length() - 1
        residual = self._capacity - largest
        if not residual or self._counts[residual] > (residual == largest):
            self.steps_left -= 1
            yield (
                (largest, residual) if residual else (largest,)
            )  # Dominates all other completions.
            return

        candidates, sums = self._choices(largest, residual)
        while sums and (waste := residual - (sums.bit_length() - 1)) <= max_waste:
            sums ^= 1 << (residual - waste)
            for subset in _iter_subsets_with_sum(
                candidates, len(candidates), residual - waste
            ):
                if self.steps_left <= 0:
                    return
                self.steps_left -= 1
                if not self._is_dominated(largest, subset, waste):
                    yield largest, *subset

    def _choices(
        self, largest: int, residual: int
    ) -> tuple[list[tuple[int, int, int]], int]:
        """Return the candidates that fit in ``residual`` and a bitset of their subset sums.

        Each candidate is a tuple of (length, usable copies, subset sums of shorter items).
        """
        candidates = []
        sums = 1
        mask = (2 << residual) - 1
        for length in range(_lowest_set_bit(self.lengths), min(largest, residual) + 1):
            if copies := min(
                self._counts[length] - (length == largest), residual // length
            ):
                candidates.append((length, copies, sums))
                for _ in range(copies):
                    sums |= sums << length & mask
        return candidates, sums

    def _is_dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Check if an excluded item could be added, or replace a shorter item or several items."""
        excluded = self.lengths
        for length, used in Counter((largest, *subset)).items():
            if used == self._counts[length]:
                excluded ^= 1 << length
        single_sums = multi_sums = 0
        for length in subset:
            multi_sums |= (multi_sums | single_sums) << length
            single_sums |= 1 << length
        # Expand each subset sum s to the range [s + 1, s + waste].
        larger_sums = (1 | single_sums | multi_sums) << 1 if waste else 0
        width = 1
        while width < waste:
            larger_sums |= larger_sums << min(width, waste - width)
            width *= 2
        return bool(excluded & (multi_sums | larger_sums))


def _iter_subsets_with_sum(
    candidates: list[tuple[int, int, int]], stop: int, target: int
) -> Iterator[Bin]:
    """Yield subsets of ``candidates[:stop]`` that sum to ``target``, longer items first."""
    if not target:
        yield ()
        return
    for i in reversed(range(stop)):
        length, copies, shorter_sums = candidates[i]
        for used in range(min(copies, target // length), 0, -1):
            if shorter_sums >> (target - used * length) & 1:
                for rest in _iter_subsets_with_sum(
                    candidates, i, target - used * length
                ):
                    yield (length,) * used + rest
        if not shorter_sums >> target & 1:
            return


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
