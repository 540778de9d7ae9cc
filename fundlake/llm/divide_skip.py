"""T-occurrence search over the sets within a single task.

DivideSkip and MergeSkip follow Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (2008). Near-duplicates produce many identical posting lists, so lists are deduplicated and
weighted by their count. A set's occurrence count is the total weight of the lists that contain it.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from fundlake.llm.words import lengths_to_bounds, expand_ranges

# The paper's coefficient for the cost of a binary search probe relative to merging.
_PROBE_COST = 0.01

# Returns the smallest candidate set id at or above the given id, or None. The candidates may change between results.
NextCandidateFn = Callable[[int], int | None]


def merge_skip(
    postings: Sequence[int],
    list_ranges: list[tuple[int, int, int]],
    min_occurrences: int,
    next_candidate: NextCandidateFn,
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, occurrences)`` for candidates occurring at least ``min_occurrences`` times, in ascending id order.

    Each entry in ``list_ranges`` is a ``(start, end, weight)`` tuple describing a sorted slice of ``postings``.
    """
    heap = [(postings[start], start, end, weight) for start, end, weight in list_ranges]
    heapify(heap)
    while True:
        popped, occurrences = [], 0
        while heap and (occurrences < min_occurrences or heap[0][0] == popped[-1][0]):
            popped.append(heappop(heap))
            occurrences += popped[-1][3]
        if occurrences < min_occurrences:
            return
        # No set id below the last one popped can meet the threshold, so advance all popped lists at least that far.
        target = next_candidate(popped[-1][0])
        if target == popped[0][0]:
            yield target, occurrences
            target = next_candidate(target + 1)
        if target is None:
            return
        for _, position, end, weight in popped:
            if (position := bisect_left(postings, target, position, end)) < end:
                heappush(heap, (postings[position], position, end, weight))


class InvertedIndex:
    """Sorted posting lists of set ids for the shingles shared by multiple sets, stored longest first."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        """Index sets 0, 1, ... from their concatenated ``shingles`` and their ``sizes``."""
        self._n_sets = len(sizes)
        order = np.argsort(shingles, kind="stable")
        set_ids = np.repeat(np.arange(self._n_sets), sizes)[order]
        sorted_shingles = shingles[order]
        starts = np.flatnonzero(
            np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
        )
        lengths = np.diff(starts, append=len(set_ids))

        set_hashes = np.random.PCG64(0).random_raw(self._n_sets)
        _, unique_lists, weights = np.unique(
            np.add.reduceat(set_hashes[set_ids], starts),
            return_index=True,
            return_counts=True,
        )
        shared_lists = np.argsort(-lengths[unique_lists], kind="stable")[
            : np.count_nonzero(lengths[unique_lists] > 1)
        ]
        starts = starts[unique_lists[shared_lists]]
        lengths = lengths[unique_lists[shared_lists]]

        self._weights = weights[shared_lists]
        self._bounds = lengths_to_bounds(lengths)
        self._postings = set_ids[expand_ranges(starts, lengths)]
        list_ids = np.repeat(np.arange(len(lengths)), lengths)
        self._keys = list_ids * self._n_sets + self._postings
        self._lists_by_set = list_ids[np.argsort(self._postings, kind="stable")]
        self._set_bounds = lengths_to_bounds(
            np.bincount(self._postings, minlength=self._n_sets)
        )

    def search(
        self, query_id: int, min_overlap: int, next_candidate: NextCandidateFn
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for candidates sharing at least ``min_overlap`` shingles with set ``query_id``.

        The query's posting lists are split into long and short lists. The short lists are merged with a heap,
        and only sets that occur often enough in them are looked up in the long lists by binary search.
        """
        list_ids = self._lists_by_set[
            self._set_bounds[query_id] : self._set_bounds[query_id + 1]
        ]
        weights = self._weights[list_ids]
        cumulative_weights = lengths_to_bounds(weights)
        if cumulative_weights[-1] < min_overlap:
            return
        max_length = self._bounds[list_ids[0] + 1] - self._bounds[list_ids[0]]
        max_long_weight = min(
            min_overlap - 1, min_overlap / (_PROBE_COST * math.log2(max_length) + 1)
        )
        n_long = np.searchsorted(cumulative_weights, max_long_weight, side="right") - 1

        long_keys = list_ids[:n_long] * self._n_sets
        long_weights = weights[:n_long]
        short_ids = list_ids[n_long:]
        short_ranges = list(
            zip(
                self._bounds[short_ids].tolist(),
                self._bounds[short_ids + 1].tolist(),
                weights[n_long:].tolist(),
            )
        )
        candidates = merge_skip(
            self._postings.data,
            short_ranges,
            min_overlap - int(cumulative_weights[n_long]),
            next_candidate,
        )
        for candidate_id, overlap in candidates:
            probes = long_keys + candidate_id
            overlap += int(
                long_weights
                @ (self._keys[self._keys[:-1].searchsorted(probes)] == probes)
            )
            if overlap >= min_overlap:
                yield candidate_id, overlap
