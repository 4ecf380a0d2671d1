"""A BM25 inverted index with batched block-max WAND search (Ding and Suel 2011).

Every query has a cursor in the posting list of each of its terms. WAND is vectorized across
queries, so one iteration for thousands of them takes only a few array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reachcast.llm.words import (
    equal_run_bounds,
    bounds_to_run_ids,
    concat_ranges,
    run_counts,
    run_sums,
)

# Scores are fixed-point, in units of 1 / FULL_SCORE, so that sums and bounds compare exactly.
FULL_SCORE = 1 << 24

_PREFILTER_SHIFT = np.uint64(42)


class Bm25Index(NamedTuple):
    """An inverted index of sorted postings, encoded as ``term * n_entries + entry``, in blocks.

    An entry's impacts are its BM25 weights normalized by their total. A score is thus the fraction
    of an entry's weight that a query matches, so one threshold works for entries of any length.
    Each entry's threshold is divided by its boost; term and block maxima use the boosted impacts.
    """

    n_entries: int
    terms: np.ndarray
    sieve: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    boosts: np.ndarray
    term_max: np.ndarray
    block_ends: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls,
        hashes: np.ndarray,
        bounds: np.ndarray,
        k1: float,
        b: float,
        block_size: int,
        sufficient_terms: np.ndarray | int = 1,
        min_score: float = 0.0,
    ) -> Bm25Index:
        """Build an index from one or more entries, each a non-empty run of term hashes.

        Each entry is boosted so that any ``sufficient_terms`` of its term occurrences are enough
        to retrieve it at ``min_score``.
        """
        lengths = np.diff(bounds)
        n_entries = len(bounds) - 1
        terms, term_ids = np.unique(hashes, return_inverse=True)
        keys = term_ids * n_entries + bounds_to_run_ids(bounds)
        postings, posting_idx, term_freq = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        term, entry = np.divmod(postings, n_entries)
        term_bounds = equal_run_bounds(term)
        doc_freq = np.diff(term_bounds)
        idf = np.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        saturation = k1 * (1 - b + b * lengths[entry] / lengths.mean())
        weights = idf[term] * term_freq * (k1 + 1) / (term_freq + saturation)
        norm_weights = weights / np.bincount(entry, weights)[entry]
        impacts = np.ceil(FULL_SCORE * norm_weights).astype(np.int64)

        # A repeated term is scored once, so split its weight evenly across its occurrences.
        occurrence_weights = (norm_weights / term_freq)[posting_idx]
        occurrence_weights = occurrence_weights[
            np.lexsort((occurrence_weights, bounds_to_run_ids(bounds)))
        ]
        is_bottom_k = (
            concat_ranges(0, lengths)
            < np.broadcast_to(sufficient_terms, n_entries)[bounds_to_run_ids(bounds)]
        )
        worst_case_scores = run_sums(
            occurrence_weights * is_bottom_k, bounds, np.float64
        )
        boosts = np.maximum(min_score * (1 + 1e-9) / worst_case_scores, 1)
        boosted = np.ceil(impacts * boosts[entry]).astype(np.int64)

        block_starts = np.flatnonzero(concat_ranges(0, doc_freq) % block_size == 0)
        prefilter = np.zeros(1 << 64 - int(_PREFILTER_SHIFT), bool)
        prefilter[terms >> _PREFILTER_SHIFT] = True
        # A sentinel posting and block after the last posting list keep all cursors in bounds.
        sentinel = len(terms) * n_entries
        return cls(
            n_entries,
            terms,
            prefilter,
            np.append(postings, sentinel),
            np.append(impacts, 0),
            boosts,
            np.maximum.reduceat(boosted, term_bounds[:-1]),
            np.append(np.maximum.reduceat(postings, block_starts), sentinel),
            np.append(np.maximum.reduceat(boosted, block_starts), 0),
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the hashes that are in the index."""
        positions = np.flatnonzero(
            self.sieve[(hashes >> _PREFILTER_SHIFT).view(np.int64)]
        )
        term_ids = self.terms.searchsorted(hashes[positions])
        is_indexed = self.terms.take(term_ids, mode="clip") == hashes[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return all ``(query, entry, score)`` rows whose boosted score reaches ``min_score``.

        Query ``query_ids[i]`` contains the term ``term_ids[i]``; duplicate terms count once.
        """
        n = self.n_entries
        threshold = max(int(min_score * FULL_SCORE), 1)
        pairs = np.sort(query_ids * len(self.terms) + term_ids)
        query, term = np.divmod(pairs[equal_run_bounds(pairs)[:-1]], len(self.terms))
        entry = self._seek(term, 0)[1]
        hits = [np.empty((0, 3), np.int64)]
        while True:
            query, term, entry, pivot = self._with_pivots(query, term, entry, threshold)
            if not len(query):
                return np.concatenate(hits)
            bounds = equal_run_bounds(query)
            starts, n_cursors = bounds[:-1], np.diff(bounds)
            up_to_pivot = entry <= pivot

            # The blocks covering the pivot give an upper bound on scores until the first one ends.
            block = self.block_ends.searchsorted(term * n + pivot)
            block_end = self.block_ends[block] - term * n
            upper_bound = run_sums(
                self.block_max[block] * (up_to_pivot & (block_end < n)), bounds
            )
            is_candidate = np.repeat(upper_bound >= threshold, n_cursors)
            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, block_end + 1, entry), starts
            )

            scored = np.flatnonzero(up_to_pivot & is_candidate)
            posting_idx, found_entry = self._seek(term[scored], pivot[scored])
            term_scores = self.impacts[posting_idx] * (found_entry == pivot[scored])
            scores = run_sums(term_scores, scored.searchsorted(bounds))
            is_hit = scores * self.boosts[pivot[starts]] >= threshold
            hits.append(np.stack([query[starts], pivot[starts], scores], 1)[is_hit])

            target = np.where(is_candidate, pivot + 1, np.repeat(skip_to, n_cursors))
            entry[up_to_pivot] = self._seek(term[up_to_pivot], target[up_to_pivot])[1]

    def _seek(
        self, term: np.ndarray, entry: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and entry of each term's first posting at or after ``entry``.

        The returned entry is at least ``n_entries`` if the posting list is exhausted.
        """
        posting_idx = self.postings.searchsorted(term * self.n_entries + entry)
        return posting_idx, self.postings[posting_idx] - term * self.n_entries

    def _with_pivots(
        self, query: np.ndarray, term: np.ndarray, entry: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Sort each query's active cursors by entry and select its pivot.

        The pivot is the first entry whose score upper bound reaches ``threshold``. Queries without
        a pivot are finished and are dropped.
        """
        active = np.flatnonzero(entry < self.n_entries)
        active = active[np.argsort(query[active] * self.n_entries + entry[active])]
        bounds = equal_run_bounds(query[active])
        n_cursors = np.diff(bounds)
        max_impacts = self.term_max[term[active]]
        upper_bound = np.cumsum(max_impacts)
        upper_bound -= np.repeat((upper_bound - max_impacts)[bounds[:-1]], n_cursors)
        n_below = run_counts(upper_bound < threshold, bounds)
        has_pivot = n_below < n_cursors
        pivots = entry[active[(bounds[:-1] + n_below)[has_pivot]]]
        active = active[np.repeat(has_pivot, n_cursors)]
        return (
            query[active],
            term[active],
            entry[active],
            np.repeat(pivots, n_cursors[has_pivot]),
        )
