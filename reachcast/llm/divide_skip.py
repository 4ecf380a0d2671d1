"""T-occurrence search: find the items that appear in at least T of a query's posting lists.

Implements DivideSkip (Li, Lu and Lu 2008, "Efficient Merging and Filtering Algorithms for
Approximate String Searches"). Posting lists are split into long and short lists. The short lists
are merged with a heap, skipping items that cannot reach the threshold, and each remaining candidate
is looked up in the long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from reachcast.llm.words import equal_run_bounds, bounds_to_run_ids

# The paper's coefficient for choosing the number of long lists.
_MU = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of the items that contain it.

    Item ``i`` contains the distinct tokens ``tokens[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        order = np.argsort(tokens, kind="stable")
        self.bounds = bounds
        self.n_items = len(bounds) - 1
        self.list_bounds = equal_run_bounds(tokens[order])
        self.lengths = np.diff(self.list_bounds)
        item_ids = bounds_to_run_ids(bounds)[order]
        list_ids = bounds_to_run_ids(self.list_bounds)
        self.holders = memoryview(item_ids)
        # Flatten all posting lists into one sorted array to allow vectorized binary search.
        self.postings = list_ids * self.n_items + item_ids
        self.lists = np.empty_like(list_ids)
        self.lists[order] = list_ids

    def search(
        self, query: int, min_overlap: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(item, overlap)`` for candidates sharing at least ``min_overlap[item]`` tokens.

        Items are yielded in ascending order. The caller may clear ``is_candidate`` flags while
        iterating.
        """
        list_ids = self.lists[self.bounds[query] : self.bounds[query + 1]]
        list_ids = list_ids[self.lengths[list_ids] > 1]
        is_candidate &= min_overlap <= len(list_ids)
        if not is_candidate.any():
            return
        threshold = int(min_overlap[is_candidate].min())
        list_ids = list_ids[np.argsort(-self.lengths[list_ids], kind="stable")]
        n_long = min(
            int(threshold / (_MU * math.log2(self.lengths[list_ids[0]]) + 1)),
            threshold - 1,
        )
        long_offsets = list_ids[:n_long] * self.n_items
        for item, count in self._merge_skip(
            list_ids[n_long:], threshold - n_long, is_candidate
        ):
            probes = long_offsets + item
            found = (
                self.postings.take(self.postings.searchsorted(probes), mode="clip")
                == probes
            )
            if (overlap := count + int(np.count_nonzero(found))) >= min_overlap[item]:
                yield item, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(item, count)`` for candidates in at least ``threshold`` of the given lists."""
        item_ids = self.holders
        spans = zip(
            self.list_bounds[list_ids].tolist(), self.list_bounds[list_ids + 1].tolist()
        )
        heap = [(item_ids[pos], pos, end) for pos, end in spans]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            item, popped = heap[0][0], []
            while heap and heap[0][0] == item:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                if is_candidate[item]:
                    yield item, len(popped)
                target = item + 1
            else:
                # Items smaller than the head of the threshold-th list cannot reach the threshold.
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                target = heap[0][0]
            if not is_candidate[target:].any():
                return
            target += int(is_candidate[target:].argmax())
            for _, pos, end in popped:
                if (pos := bisect_left(item_ids, target, pos, end)) < end:
                    heapq.heappush(heap, (item_ids[pos], pos, end))
