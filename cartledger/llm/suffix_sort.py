"""Sparse suffix arrays, sorted by comparing hashes and then verified byte by byte.

Precomputed polynomial prefix hashes let any two substrings be compared in constant time. A binary
search over the length then finds the longest common prefix (LCP) of two suffixes, and the next
byte determines their order. Each mergesort comparison therefore takes logarithmic time, even for
long repeats. The comparisons in each step are vectorized.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from cartledger.llm.arrays import run_start_mask

# Any odd number works. This is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

type Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class HashedText:
    """A byte array with the polynomial hash of each prefix, modulo 2^64."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self.data = data
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(base, len(data)) * data, out=self._prefixes[1:])
        self._unshift = _powers(pow(base, -1, 1 << 64), len(data) + 1)

    def window_hashes(self, width: int) -> np.ndarray:
        """Return the rolling hash of every full window of ``width`` bytes."""
        return (self._prefixes[width:] - self._prefixes[:-width]) * self._unshift[
            :-width
        ]

    def hashed_extension(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each offset pair's LCP, up to ``max_lengths``. Hash collisions can overstate it."""
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lengths.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lengths)
            lcp = np.where(
                self._hash(left, candidate) == self._hash(right, candidate),
                candidate,
                lcp,
            )
        return lcp

    def exact_extension(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each offset pair's LCP, up to ``max_lengths``, by linear-time byte comparison."""
        lcp = np.zeros(len(left), np.int64)
        pairs = np.flatnonzero(max_lengths)
        depth = 0
        while len(pairs):
            pairs = pairs[
                self.data[left[pairs] + depth] == self.data[right[pairs] + depth]
            ]
            depth += 1
            lcp[pairs] = depth
            pairs = pairs[max_lengths[pairs] > depth]
        return lcp

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            self._prefixes[starts + lengths] - self._prefixes[starts]
        ) * self._unshift[starts]


@dataclass(frozen=True)
class SuffixArray:
    """The rank of each suffix and, per rank, the LCP with the preceding suffix (``common``)."""

    ranks: np.ndarray
    common: np.ndarray

    def longest_matches(self) -> np.ndarray:
        """Return each suffix's maximum LCP with any other suffix in its group."""
        return np.maximum(self.common, np.append(self.common[1:], 0))[self.ranks]

    def classes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Assign the same class ID to suffixes in a group that share a ``length``-byte prefix."""
        return np.cumsum(self.common < length)[self.ranks[suffixes]]


def sort_suffixes(
    text: HashedText, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> SuffixArray:
    """Sort suffixes at ``starts``, truncated to ``lengths``, within each run of equal ``groups``.

    Adjacent suffixes in the result are verified byte by byte. If a hash collision has put any out
    of order, the sort is repeated without hashes, so the result is always exact.
    """

    def compare(lcp_func: Extension, left: np.ndarray, right: np.ndarray) -> tuple:
        max_lcp = np.minimum(lengths[left], lengths[right])
        lcp = lcp_func(starts[left], starts[right], max_lcp)
        left_bytes, right_bytes = (
            text.data.take(starts[side] + lcp, mode="clip") for side in (left, right)
        )
        return (
            np.where(
                lcp < max_lcp, left_bytes < right_bytes, lengths[left] < lengths[right]
            ),
            lcp,
        )

    is_group_start = run_start_mask(groups)
    successor_idx = np.flatnonzero(~is_group_start)
    for lcp_func in (text.hashed_extension, text.exact_extension):
        order = _mergesort(
            is_group_start, lambda left, right: compare(lcp_func, left, right)[0]
        )
        out_of_order, adjacent_lcp = compare(
            text.exact_extension, order[successor_idx], order[successor_idx - 1]
        )
        if not out_of_order.any():
            break
    lcp = np.full(len(starts), -1)
    lcp[successor_idx] = adjacent_lcp
    return SuffixArray(np.argsort(order), lcp)


def find_repeated_windows(
    text: HashedText,
    anchors: np.ndarray,
    bytes_before: np.ndarray,
    bytes_after: np.ndarray,
    groups: np.ndarray,
    width: int,
) -> np.ndarray:
    """Flag the start of each window that matches a window at the same offset from another anchor.

    ``bytes_before`` and ``bytes_after`` limit a window's extent around its anchor. Windows are
    compared within the anchor's group. Two that start ``shift`` bytes before their anchors match
    if the anchors' suffixes share ``width - shift`` bytes and their reversed prefixes ``shift``.
    """
    forward = sort_suffixes(text, anchors, bytes_after, groups)
    reversed_text = HashedText(text.data[::-1].copy())
    backward = sort_suffixes(
        reversed_text, len(text.data) - anchors, bytes_before, groups
    )
    min_shift = width - forward.longest_matches()
    max_shift = backward.longest_matches()

    is_repeated = np.zeros(len(text.data), bool)
    for shift in range(min_shift.min(), max_shift.max() + 1):
        candidates = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        window_keys = forward.classes(
            candidates, width - shift
        ) << 32 | backward.classes(candidates, shift)
        _, key_ids, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        is_repeated[anchors[candidates[counts[key_ids] > 1]] - shift] = True
    return is_repeated


def _mergesort(
    is_group_start: np.ndarray,
    less_than: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Mergesort each group bottom-up, placing right-run items by binary search of the left run."""
    indices = order = np.arange(len(is_group_start))
    index_in_group = indices - np.maximum.accumulate(indices * is_group_start)
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        right = np.flatnonzero(index_in_group >> level & 1)
        low = right - index_in_group[right] % (2 << level)
        high = low + (1 << level)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = less_than(order[right[active]], order[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        positions = 2 * indices + 1
        positions[right] = 2 * low
        order = order[np.argsort(positions, kind="stable")]
    return order


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
