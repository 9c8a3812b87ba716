"""T-occurrence search over posting lists using DivideSkip (Li, Lu and Lu, ICDE 2008).

A set matches a query if it appears in at least T of the query's posting lists. The lists are split
by length: the short ones are merged with a heap that skips sets unable to reach T, and the few
remaining candidates are looked up in the long ones by binary search.

Two lossless optimizations keep the lists few and short for near-duplicates. Elements that occur in
the same sets share one list, weighted by the element count. A long list that contains most sets is
replaced by its complement, which preserves the symmetric difference between any two sets.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from skyledger.llm import arrays

# The paper's cost ratio of binary search to merging; controls how many lists are treated as long.
_MU = 0.0085
_MIN_INDEXED_LENGTH = 32


def excess_distance(
    sizes: np.ndarray, distances: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return each set's scaled distance from a common centre minus its half of the allowed distance.

    Two sets whose differences from the centre share `overlap` elements reach a Jaccard similarity
    of `threshold_pct` if and only if their excesses sum to at most
    2 * (100 + threshold_pct) * overlap.
    """
    return (100 + threshold_pct) * distances - (100 - threshold_pct) * sizes


class InvertedIndex:
    """An index for Jaccard threshold search over sets given as flattened elements and offsets."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, threshold_pct: int):
        sizes = np.diff(offsets)
        self._count = len(sizes)
        self._percent = threshold_pct
        self._lists, self._weights = _weighted_posting_lists(elements, offsets)

        distances = sizes.copy()
        for list_id, (set_ids, weight) in enumerate(zip(self._lists, self._weights)):
            if len(set_ids) >= _MIN_INDEXED_LENGTH and 2 * len(set_ids) > self._count:
                self._lists[list_id] = np.delete(np.arange(self._count), set_ids)
                distances += weight
                distances[set_ids] -= 2 * weight
        self._excess = excess_distance(sizes, distances, threshold_pct)

        self._lengths = np.array([len(set_ids) for set_ids in self._lists], np.int64)
        list_ids = np.repeat(np.arange(len(self._lists)), self._lengths)
        set_ids = np.concatenate([list_ids[:0], *self._lists])
        self._postings = list_ids * self._count + set_ids
        self._own_lists = list_ids[np.lexsort((-self._lengths[list_ids], set_ids))]
        self._own_offsets = arrays.sizes_to_offsets(
            np.bincount(set_ids, minlength=self._count)
        )
        self._own_weights = np.bincount(set_ids, self._weights[list_ids], self._count)

    def similar(self, query: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the ids of eligible sets that meet the similarity threshold with set `query`."""
        min_overlaps = -(
            (-self._excess[query] - self._excess) // (2 * (100 + self._percent))
        )
        is_feasible = min_overlaps <= np.minimum(
            self._own_weights, self._own_weights[query]
        )
        is_candidate = is_eligible & is_feasible & (min_overlaps > 0)
        overlaps = np.zeros(self._count, np.int64)
        if is_candidate.any():
            set_ids, counts = self._divide_skip(
                query, is_candidate, int(min_overlaps[is_candidate].min())
            )
            overlaps[set_ids] = counts
        return np.flatnonzero(is_eligible & (overlaps >= min_overlaps))

    def _divide_skip(
        self, query: int, is_candidate: np.ndarray, threshold: int
    ) -> tuple:
        """Return the ids and query overlaps of the candidates that may reach `threshold`."""
        longest_first = self._own_lists[
            self._own_offsets[query] : self._own_offsets[query + 1]
        ]
        max_long_weight = threshold / (
            _MU * log2(self._lengths[longest_first[0]] + 1) + 1
        )
        split_idx = np.searchsorted(
            np.cumsum(self._weights[longest_first]), max_long_weight
        )
        long_ids = longest_first[:split_idx]
        short_ids = longest_first[split_idx:]

        lists = [
            self._lists[i][is_candidate[self._lists[i]]].tolist() for i in short_ids
        ]
        short_threshold = threshold - int(self._weights[long_ids].sum())
        merged = list(
            merge_skip(lists, self._weights[short_ids].tolist(), short_threshold)
        )
        set_ids, counts = np.array(merged, np.int64).reshape(-1, 2).T
        in_long_list = (
            arrays.find(self._postings, long_ids[:, None] * self._count + set_ids) >= 0
        )
        return set_ids, counts + self._weights[long_ids] @ in_long_list


def merge_skip(
    lists: Sequence[list[int]], weights: Sequence[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, weight) where the total weight across sorted `lists` reaches `threshold`."""
    heap = [(values[0], list_id, 0) for list_id, values in enumerate(lists) if values]
    heapify(heap)
    while heap:
        popped, weight, pivot = [], 0, None
        while heap and (weight < threshold or heap[0][0] == pivot):
            pivot, list_id, _ = entry = heappop(heap)
            popped.append(entry)
            weight += weights[list_id]
        if weight < threshold:
            return
        if popped[0][0] == pivot:
            yield pivot, weight
            pivot += 1
        # Skip values below the pivot: they appear in too few lists to reach the threshold.
        for _, list_id, position in popped:
            position = bisect_left(lists[list_id], pivot, position)
            if position < len(lists[list_id]):
                heappush(heap, (lists[list_id][position], list_id, position))


def _weighted_posting_lists(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return the distinct posting lists of two or more sets, and how many elements share each."""
    order = np.argsort(elements, kind="stable")
    set_ids = arrays.offsets_to_segment_ids(offsets)[order]
    runs = arrays.run_offsets(elements[order])
    shared_runs = np.flatnonzero(np.diff(runs) > 1)
    hashes = np.add.reduceat(
        arrays.mix(set_ids.astype(np.uint64) + arrays.HASH_MULTIPLIER), runs[:-1]
    )
    _, first_idx, weights = np.unique(
        hashes[shared_runs], return_index=True, return_counts=True
    )
    return [
        set_ids[runs[run] : runs[run + 1]] for run in shared_runs[first_idx]
    ], weights
