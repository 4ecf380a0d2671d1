"""Exact similarity metrics for word hash sequences, with cheap upper bounds to prune most pairs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from reachcast.llm.words import (
    counts_to_bounds,
    deduplicate_within_runs,
    concat_ranges,
    run_counts,
    hash_shingles,
)


class Jaccard:
    """Jaccard similarity between the shingle sets of two sequences."""

    def __init__(
        self, words: np.ndarray, bounds: np.ndarray, shingle_words: int
    ) -> None:
        shingles = hash_shingles(
            words.view(np.uint64), bounds[:-1], np.diff(bounds), shingle_words
        )
        self.sets, self.bounds = deduplicate_within_runs(*shingles)
        self.sizes = np.diff(self.bounds)
        _, shingle_ids, doc_freq = np.unique(
            self.sets, return_inverse=True, return_counts=True
        )
        self.n_shared = run_counts(doc_freq[shingle_ids] > 1, self.bounds)

    def upper_bounds(self, query: int) -> np.ndarray:
        """Return an upper bound on the similarity of ``query`` to each sequence.

        A pair's overlap cannot exceed either sequence's count of shingles that occur elsewhere.
        """
        max_overlap = np.minimum(self.n_shared, self.n_shared[query])
        return max_overlap / (self.sizes + self.sizes[query] - max_overlap)

    def exact(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact similarity of ``query`` to each candidate."""
        query_set = self.sets[self.bounds[query] : self.bounds[query + 1]]
        sizes = self.sizes[candidates]
        candidate_sets = self.sets[concat_ranges(self.bounds[candidates], sizes)]
        is_shared = (
            query_set.take(query_set.searchsorted(candidate_sets), mode="clip")
            == candidate_sets
        )
        overlaps = run_counts(is_shared, counts_to_bounds(sizes))
        return overlaps / (sizes + len(query_set) - overlaps)


class EditSimilarity:
    """One minus the word-level edit distance normalized by the longer sequence's length."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray) -> None:
        self.runs = [words[start:end].tolist() for start, end in pairwise(bounds)]
        self.sizes = np.diff(bounds)

    def upper_bounds(self, query: int) -> np.ndarray:
        """Return an upper bound on the similarity of ``query`` to each sequence.

        The edit distance is at least the difference in length.
        """
        return np.minimum(self.sizes, self.sizes[query]) / np.maximum(
            self.sizes, self.sizes[query]
        )

    def exact(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact similarity of ``query`` to each candidate."""
        distances = np.array(
            [edit_distance(self.runs[query], self.runs[i]) for i in candidates]
        )
        return 1 - distances / np.maximum(self.sizes[candidates], self.sizes[query])


def edit_distance(first: list[int], second: list[int]) -> int:
    """Compute the Levenshtein distance using the bit-parallel algorithm of Myers (1999).

    ``vp``/``vn`` and ``hp``/``hn`` are bit vectors of the positive/negative vertical and horizontal
    deltas in the distance matrix; ``d0`` marks zero diagonal deltas.
    """
    if not first:
        return len(second)
    match_masks: dict[int, int] = {}
    for position, symbol in enumerate(first):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(first)) - 1
    high_bit = 1 << len(first) - 1
    vp, vn, distance = full_mask, 0, len(first)
    for symbol in second:
        x = match_masks.get(symbol, 0) | vn
        d0 = ((x & vp) + vp ^ vp | x) & full_mask
        hp, hn = vn | full_mask & ~(d0 | vp), d0 & vp
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        hp, hn = hp << 1 | 1, hn << 1
        vp, vn = full_mask & (hn | ~(d0 | hp)), d0 & hp
    return distance
