"""Deterministic samples, splits and folds of exact size.

A sample of size k is the k rows with the lowest seeded key hashes. Once the k-th hash is known,
membership is a comparison with a literal, so flagging rows needs no shuffle. The ``key`` column
should be unique; rows with the same key end up in the same split.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error, sqrt, when

from reachcast.functions.draws import (
    MAX_HASH_VALUE,
    MIN_HASH_VALUE,
    seeded_hash,
    uniform,
)
from reachcast.operators.ranking import GROUP_SIZE, ROW_RANK, rank_at_cutoffs, rank_rows
from reachcast.settings import CUSTOMER_COL, LABEL_COL, ClassWeight, check_fraction

MAX_CLASSES = 100

# The k-th smallest of n uniform values lies within _MARGIN / sqrt(n) of k/n, except with
# probability 2 * exp(-2 * 5^2), below 1e-21 (Hoeffding's inequality).
_MARGIN = 5.0


def aggregate_sample(
    rows: DataFrame,
    row_hash: Column,
    population_size: Column,
    sample_size: Column,
    by: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Sum values over a sample of exactly ``sample_size`` of each group's ``population_size`` rows.

    Returns, per group, ``sample_size``, ``last_draw`` (the highest sampled hash), and
    ``sampled_<name>`` and ``total_<name>`` for each value.

    Rows whose hash is well below or above the threshold are aggregated before the shuffle. Only
    the roughly 10 * sqrt(n) rows in between are sorted (Meng, 2013, "Scalable simple random
    sampling and stratified sampling"). The job fails if the sample cutoff is outside that range.
    """
    distance = (uniform(col("_draw")) - sample_size / population_size) * sqrt(
        population_size
    )
    bucket = when(distance < -_MARGIN, MIN_HASH_VALUE).when(
        distance > _MARGIN, MAX_HASH_VALUE
    )
    buckets = (
        rows.withColumn("_draw", row_hash)
        .groupBy(
            *by,
            sample_size.alias("_quota"),
            bucket.otherwise(col("_draw")).alias("_step"),
        )
        .agg(
            count("*").alias("_rows"),
            *(F.sum(v).alias(name) for name, v in values.items()),
        )
    )
    running_window = (
        Window.partitionBy(*by)
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    buckets = buckets.withColumn("_reached", F.sum("_rows").over(running_window))

    is_sampled = col("_reached") - col("_rows") < col("_quota")
    is_preaggregated = col("_step").isin(MIN_HASH_VALUE, MAX_HASH_VALUE)
    exceeds_sample_size = (
        is_sampled & is_preaggregated & (col("_reached") > col("_quota"))
    )
    size_error = raise_error(
        "Cannot draw a sample of exact size: many rows share their key"
    )
    n_sampled = (
        when(exceeds_sample_size, size_error)
        .when(is_sampled, col("_rows"))
        .otherwise(0)
    )
    return buckets.groupBy(*by).agg(
        F.sum(n_sampled).alias("sample_size"),
        F.max(when(is_sampled, col("_step"))).alias("last_draw"),
        *(
            F.sum(when(n_sampled > 0, col(n)).otherwise(0)).alias(f"sampled_{n}")
            for n in values
        ),
        *(F.sum(name).alias(f"total_{name}") for name in values),
    )


def holdout_split(
    rows: DataFrame, fraction: float = 0.2, seed: int = 42, key: str = CUSTOMER_COL
) -> DataFrame:
    """Add ``is_holdout``, true for a random ceil(fraction * n) rows."""
    return rows.withColumn("is_holdout", holdout_flag(rows, fraction, seed, key))


def holdout_flag(
    rows: DataFrame, fraction: float, seed: int, key: str = CUSTOMER_COL
) -> Column:
    """Return the ``is_holdout`` expression used by :func:`holdout_split`."""
    check_fraction("fraction", fraction)
    n_rows = rows.count()
    return lowest_draws_flag(
        rows, seeded_hash(seed, "holdout", key), n_rows, math.ceil(fraction * n_rows)
    )


def sample_fraction(
    rows: DataFrame, fraction: float = 0.3, seed: int = 42, key: str = CUSTOMER_COL
) -> DataFrame:
    """Add ``in_sample``, true for a random fraction * n rows, rounded half to even."""
    check_fraction("fraction", fraction)
    n_rows = rows.count()
    in_sample = lowest_draws_flag(
        rows, seeded_hash(seed, "sample", key), n_rows, round(fraction * n_rows)
    )
    return rows.withColumn("in_sample", in_sample)


def stratified_split(
    rows: DataFrame,
    fraction: float = 0.2,
    seed: int = 42,
    key: str = CUSTOMER_COL,
    label: str = LABEL_COL,
) -> DataFrame:
    """Add ``is_test``, true for a random ceil(fraction * n) rows, preserving class proportions."""
    return rows.withColumn("is_test", stratified_flag(rows, fraction, seed, key, label))


def stratified_flag(
    rows: DataFrame,
    fraction: float,
    seed: int,
    key: str = CUSTOMER_COL,
    label: str = LABEL_COL,
) -> Column:
    """Return the ``is_test`` expression used by :func:`stratified_split`."""
    check_fraction("fraction", fraction)
    class_sizes = count_by_class(rows, label)
    for value, size in class_sizes.items():
        if size == 1:
            raise ValueError(
                f"Cannot stratify: the class {label} = {value} has just one row"
            )
    sample_size = math.ceil(fraction * sum(class_sizes.values()))
    return _stratified_sample_flag(
        rows, seeded_hash(seed, "test", key), label, class_sizes, sample_size
    )


def stratified_sample(
    rows: DataFrame,
    max_rows: int,
    seed: int = 42,
    key: str = CUSTOMER_COL,
    label: str = LABEL_COL,
) -> DataFrame:
    """Sample ``max_rows`` rows, preserving class proportions, or all rows if there are fewer."""
    class_sizes = count_by_class(rows, label)
    sample_size = min(max_rows, sum(class_sizes.values()))
    return rows.where(
        _stratified_sample_flag(
            rows, seeded_hash(seed, "fit", key), label, class_sizes, sample_size
        )
    )


def lowest_draws_flag(
    rows: DataFrame, row_hash: Column, n_rows: int, sample_size: int
) -> Column:
    """Return a flag for the ``sample_size`` lowest hashes among the table's ``n_rows`` rows."""
    if sample_size == 0:
        return lit(False)
    return (
        row_hash
        <= aggregate_sample(rows, row_hash, lit(n_rows), lit(sample_size))
        .first()
        .last_draw
    )


def split_by_flag(flagged: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows where ``flag`` is false and those where it is true, dropping that column."""
    return flagged.where(~col(flag)).drop(flag), flagged.where(col(flag)).drop(flag)


def shuffle_rows(rows: DataFrame, seed: int = 42, key: str = CUSTOMER_COL) -> DataFrame:
    """Add ``shuffle_pos``, a random permutation of 0 to n - 1."""
    ranked = rank_rows(rows, [seeded_hash(seed, "shuffle", key), key])
    return ranked.select(*rows.columns, (col(ROW_RANK) - 1).alias("shuffle_pos"))


def stratified_folds(
    rows: DataFrame, n_folds: int = 5, key: str = CUSTOMER_COL, label: str = LABEL_COL
) -> DataFrame:
    """Add ``fold`` by splitting each class, in key order, into contiguous blocks.

    Block sizes match a round-robin assignment of rows to folds, one class after another in order
    of minimum key. Fold sizes therefore differ by at most one, overall and within each class.
    """
    class_stats = _collect_class_stats(rows, label, F.min(key).alias("first_key"))
    fold_ends, offset = {}, 0
    for stats in sorted(class_stats, key=lambda stats: stats.first_key):
        fold_sizes = (
            len(range((fold - offset) % n_folds, stats.n_rows, n_folds))
            for fold in range(n_folds)
        )
        fold_ends[stats[label]] = list(accumulate(fold_sizes))
        offset += stats.n_rows
    cutoffs = [
        _lookup_by_class(
            label, {value: ends[fold] for value, ends in fold_ends.items()}
        )
        for fold in range(n_folds - 1)
    ]
    ranked = rank_at_cutoffs(rows, [key], lambda _: cutoffs, [label])
    fold = sum(((col(ROW_RANK) > cutoff).cast("int") for cutoff in cutoffs), lit(0))
    return ranked.withColumn("fold", fold).drop(ROW_RANK, GROUP_SIZE)


def class_weight(
    rows: DataFrame, weighting: ClassWeight, label: str = LABEL_COL
) -> Column:
    """Return an expression for each row's training weight.

    ``"balanced"`` gives every class of ``rows`` the same total weight, and a mapping gives each
    listed class its own weight. The default weight is 1.
    """
    if weighting == "balanced":
        class_sizes = count_by_class(rows, label)
        n_rows = sum(class_sizes.values())
        weighting = {
            value: n_rows / (len(class_sizes) * size)
            for value, size in class_sizes.items()
        }
    elif isinstance(weighting, str):
        raise ValueError(f"Unknown class weighting: {weighting!r}")
    weight = _lookup_by_class(label, weighting or {}).cast("double")
    return coalesce(weight, lit(1.0))


def count_by_class(rows: DataFrame, label: str = LABEL_COL) -> dict[Any, int]:
    """Count the rows in each class."""
    return {stats[label]: stats.n_rows for stats in _collect_class_stats(rows, label)}


def _collect_class_stats(rows: DataFrame, label: str, *aggregates: Column) -> list[Row]:
    aggregated = rows.groupBy(label).agg(count("*").alias("n_rows"), *aggregates)
    class_stats = aggregated.take(MAX_CLASSES + 1)
    if len(class_stats) > MAX_CLASSES or any(
        stats[label] is None for stats in class_stats
    ):
        raise ValueError(
            f"{label} must have no nulls and at most {MAX_CLASSES} classes"
        )
    return class_stats


def _lookup_by_class(label: str, mapping: Mapping[Any, float | None]) -> Column:
    cases = (when(col(label) == value, number) for value, number in mapping.items())
    return coalesce(*cases, lit(None).cast("long"))


def _stratified_sample_flag(
    rows: DataFrame,
    row_hash: Column,
    label: str,
    class_sizes: Mapping[Any, int],
    sample_size: int,
) -> Column:
    class_size = _lookup_by_class(label, class_sizes)
    quota = _lookup_by_class(label, _allocate_quotas(class_sizes, sample_size))
    sample_stats = aggregate_sample(
        rows, row_hash, class_size, quota, [label]
    ).collect()
    hash_cutoff = _lookup_by_class(
        label, {stats[label]: stats.last_draw for stats in sample_stats}
    )
    return coalesce(row_hash <= hash_cutoff, lit(False))


def _allocate_quotas(
    class_sizes: Mapping[Any, int], sample_size: int
) -> dict[Any, int]:
    """Return the sample size for each class.

    The unsampled rows are allocated by the largest remainder method, with ties going to the lower
    class label. The rest of each class is sampled.
    """
    n_rows = sum(class_sizes.values())
    n_unsampled = n_rows - sample_size
    unsampled_counts = {
        value: n_unsampled * size // n_rows for value, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda value: (-(n_unsampled * class_sizes[value] % n_rows), value),
    )
    for value in by_remainder[: n_unsampled - sum(unsampled_counts.values())]:
        unsampled_counts[value] += 1
    return {
        value: size - unsampled_counts[value] for value, size in class_sizes.items()
    }
