"""Task-local T-occurrence search: find the sets that share at least T tokens with a query set.

DivideSkip is from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (2008).
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from bedspan.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    segment_sums,
)

# The coefficient mu from the paper. Higher values classify fewer posting lists as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of the IDs of the sets that contain it.

    `sizes` is the token count of each set. `n_shared` is the number of those tokens that also
    appear in another set.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64)
        self._set_offsets = lengths_to_offsets(self.sizes)
        tokens = np.concatenate(sets)
        token_order = np.argsort(tokens, kind="stable")
        is_list_start = run_start_mask(tokens[token_order])
        list_ids = np.cumsum(is_list_start) - 1
        set_ids = offsets_to_parent_indices(self._set_offsets)[token_order]
        self._members = memoryview(set_ids)
        self._list_starts = np.flatnonzero(is_list_start)
        # Pack all posting lists into one sorted array so that lookups can be vectorized.
        self._postings = list_ids * len(sets) + set_ids
        self._lists_of_sets = np.empty(len(tokens), np.int64)
        self._lists_of_sets[token_order] = list_ids
        is_shared = np.bincount(list_ids) > 1
        self.n_shared = segment_sums(is_shared[self._lists_of_sets], self._set_offsets)

    def search(
        self, query: int, threshold: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for candidates sharing at least `threshold` tokens with `query`.

        The query's posting lists are split into short and long lists. The short lists are merged
        with a heap, and each set that occurs in enough of them is looked up in the long lists by
        binary search. `candidates` must be sorted and contain only set IDs less than `query`. The
        caller may remove candidates during iteration, and the merge will skip them.
        """
        list_ids = self._lists_of_sets[
            self._set_offsets[query] : self._set_offsets[query + 1]
        ]
        starts = self._list_starts[list_ids]
        base_keys = list_ids * len(self.sizes)
        ends = np.searchsorted(self._postings, base_keys + query)
        lengths = ends - starts
        length_order = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        if len(length_order) < threshold:
            return
        n_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short_lists, long_lists = np.split(length_order, [len(length_order) - n_long])
        bounds = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        for candidate, count in _merge_skip(
            self._members, bounds, threshold - n_long, candidates
        ):
            probe_keys = base_keys[long_lists] + candidate
            found = (
                self._postings[np.searchsorted(self._postings, probe_keys)]
                == probe_keys
            )
            overlap = count + np.count_nonzero(found)
            if overlap >= threshold:
                yield candidate, overlap


def _merge_skip(
    set_ids: Sequence[int],
    bounds: Iterable[tuple[int, int]],
    threshold: int,
    candidates: list[int],
) -> Iterator[tuple[int, int]]:
    """Yield (set ID, count) for candidates in at least `threshold` sorted slices of `set_ids`."""
    heap = [(set_ids[start], start, end) for start, end in bounds]
    heapq.heapify(heap)
    while len(heap) >= threshold and candidates and heap[0][0] <= candidates[-1]:
        min_id = heap[0][0]
        popped = []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        target = candidates[bisect_left(candidates, min_id)]
        if len(popped) < threshold:
            # An ID less than the head of the next list can only occur in the lists already popped.
            while len(popped) < threshold - 1:
                popped.append(heapq.heappop(heap))
            target = max(target, heap[0][0])
        elif target == min_id:
            yield min_id, len(popped)
            target += 1
        for _, position, end in popped:
            position = bisect_left(set_ids, target, position, end)
            if position < end:
                heapq.heappush(heap, (set_ids[position], position, end))
