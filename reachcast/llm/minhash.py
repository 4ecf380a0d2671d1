"""Banded MinHash signatures for locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from reachcast.llm.words import combine_hashes, mix64


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with ``bands`` bands of ``rows`` MinHash values each.

    Two sets collide if all their values match in at least one band.
    """

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that reaches ``recall`` at the given ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row of band keys for each run of hashes. Runs must be non-empty."""
        permuted = (hashes >> 32).astype(np.uint32)
        multipliers = mix64(np.arange(1, self.bands * self.rows + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        keys = np.empty((len(bounds) - 1, self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            key = np.full(len(keys), band, np.uint64)
            for multiplier in band_multipliers:
                # Each step applies a new permutation of the 32-bit hash space.
                permuted *= multiplier
                permuted += multiplier
                key = combine_hashes(key, np.minimum.reduceat(permuted, bounds[:-1]))
            keys[:, band] = key
        return keys.view(np.int64)
