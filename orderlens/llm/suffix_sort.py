"""Hash-based suffix sorting within a single task.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over them finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order, so a comparison takes
logarithmic time. Suffixes are merge-sorted with this comparison. Hashes can collide, so the result is verified
against the raw bytes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderlens.llm.text_arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    find_runs,
    expand_counts,
    powers,
)

# Modulo 2**64, some longer strings (Thue-Morse words) collide regardless of the base.
MAX_DEPTH = 255


class SuffixArray(NamedTuple):
    """The sort ``order`` of the suffixes, and a ``repeats`` mask of sorted suffixes that equal their predecessor."""

    order: np.ndarray
    repeats: np.ndarray


class SuffixComparer:
    """Vectorized comparison of suffixes of ``data`` on their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int, base: int) -> None:
        self.data, self.depth = data, depth
        self.powers = powers(base, len(data))
        self.prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers, out=self.prefixes[1:])

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the hash-based LCP length of the suffixes at ``a`` and ``b``, capped at ``depth``."""
        prefix_a = self.prefixes[a]
        prefix_b = self.prefixes[b]
        power_a = self.powers[a]
        power_b = self.powers[b]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            length = np.minimum(lcp + (1 << bit), self.depth)
            equal = (self.prefixes[a + length] - prefix_a) * power_b == (
                self.prefixes[b + length] - prefix_b
            ) * power_a
            np.copyto(lcp, length, where=equal)
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether the suffix at ``a`` is less than or equal to the suffix at ``b``."""
        mismatch_idx = np.minimum(self.common_extension(a, b), self.depth - 1)
        return self.data[a + mismatch_idx] <= self.data[b + mismatch_idx]


def sort_suffixes(
    data: np.ndarray,
    positions: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Sequence[int] = (GOLDEN_GAMMA, *MIX_MULTIPLIERS),
) -> SuffixArray:
    """Sort the suffixes at ``positions`` by their bucket and then by their first ``depth`` bytes.

    Each suffix must have at least ``depth`` bytes. If a hash collision breaks the order, retry with the next base.
    """
    bucket_order = np.argsort(buckets)
    _, sizes = find_runs(buckets[bucket_order])
    bucket_idx, rank = expand_counts(sizes)
    for base in bases:
        order = _mergesort(
            SuffixComparer(data, depth, base),
            positions,
            bucket_order.copy(),
            rank,
            sizes[bucket_idx],
        )
        repeats = _verify_repeats(data, positions[order], np.flatnonzero(rank), depth)
        if repeats is not None:
            return SuffixArray(order, repeats)
    raise ArithmeticError("suffix hashes collided for every base")


def _mergesort(
    comparer: SuffixComparer,
    positions: np.ndarray,
    order: np.ndarray,
    rank: np.ndarray,
    bucket_size: np.ndarray,
) -> np.ndarray:
    """Run a bottom-up mergesort on all buckets at once. ``rank`` is each slot's index within its bucket."""
    width = 1
    slots = np.flatnonzero(bucket_size > width)
    while len(slots):
        in_right_run = (rank[slots] & width) != 0
        right = slots[in_right_run]
        left_start = right - (rank[right] & (2 * width - 1))
        # Binary search for the insertion point of each right-run suffix in its left run.
        low = np.zeros(len(right), np.int64)
        high = np.full(len(right), width)
        active = np.arange(len(right))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            left_precedes = comparer.in_order(
                positions[order[left_start[active] + middle]],
                positions[order[right[active]]],
            )
            low[active[left_precedes]] = middle[left_precedes] + 1
            high[active[~left_precedes]] = middle[~left_precedes]
            active = active[low[active] < high[active]]

        # Keep insertion points monotonic despite hash collisions, so the result is a permutation that can be verified.
        low = np.maximum.accumulate(left_start + low) - left_start
        from_left = order[slots[~in_right_run]]
        from_right = order[right]
        targets = right - width + low
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[targets], order[slots[is_free[slots]]] = from_right, from_left
        width *= 2
        slots = slots[bucket_size[slots] > width]
    return order


def _verify_repeats(
    data: np.ndarray, positions: np.ndarray, indices: np.ndarray, depth: int
) -> np.ndarray | None:
    """Flag suffixes at ``indices`` that equal their predecessor bytewise, or return None if any is out of order."""
    windows = sliding_window_view(data, depth)
    previous = positions[indices - 1]
    current = positions[indices]
    mismatch_idx = (windows[previous] != windows[current]).argmax(axis=1)
    previous = data[previous + mismatch_idx]
    current = data[current + mismatch_idx]
    if (previous > current).any():
        return None
    repeats = np.zeros(len(positions), bool)
    repeats[indices] = previous == current
    return repeats
