"""Deterministic random values derived by hashing a seed, a salt and a row key.

``rand`` depends on partitioning, so its output varies across clusters and can change on task
retry. These values are stable in both cases. Different salts produce independent values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import cos, get, lit, log, pmod, shiftright, sqrt, xxhash64

MIN_HASH_VALUE = -(2**63)
MAX_HASH_VALUE = 2**63 - 1


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the key to a uniform 64-bit integer. Collision-free for a single bigint key column."""
    return xxhash64(xxhash64(lit(f"{seed}:{salt}")), *key_cols)


def uniform(hash_value: Column) -> Column:
    """Map a draw to a double strictly between 0 and 1, keeping the order of draws."""
    return (shiftright(hash_value, 12) + (2.0**51 + 0.5)) / 2.0**52


def uniform_int(hash_value: Column, low: int, high: int) -> Column:
    """Sample a uniform integer from ``low`` to ``high``, inclusive."""
    return pmod(hash_value, high - low + 1) + low


def uniform_choice(hash_value: Column, options: Sequence[str]) -> Column:
    """Sample one of the options with equal probability."""
    return get(lit(list(options)), pmod(hash_value, len(options)).cast("int"))


def bernoulli(hash_value: Column, probability: Column | float) -> Column:
    """Return 1 with the given probability, otherwise 0."""
    return (uniform(hash_value) < probability).cast("int")


def normal(hash_value: Column, mean: float, deviation: float) -> Column:
    """Sample a normal variate with the Box-Muller transform, rehashing to derive the angle."""
    radius = sqrt(-2 * log(uniform(hash_value)))
    angle = 2 * math.pi * uniform(xxhash64(hash_value))
    return mean + deviation * radius * cos(angle)
