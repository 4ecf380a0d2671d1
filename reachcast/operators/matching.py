"""A semi-join that handles skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, lit, xxhash64

from reachcast.operators.sliced_window import MAX_BROADCAST_ROWS, SlicedWindow


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, primary_key: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all ID columns of ``keys``. Null keys never match.

    A min/max filter on the keys is pushed down to the scan. Small key sets are then broadcast to
    avoid shuffling ``rows``. Otherwise both tables are shuffled, and the rows of a hot key are
    spread across tasks by ``primary_key``, the columns that uniquely identify a row.
    """
    distinct_keys = keys.dropna().distinct()
    ranges = (array(F.min(name), F.max(name)) for name in keys.columns)
    n_keys, *bounds = distinct_keys.agg(count("*"), *ranges).first()
    for name, (low, high) in zip(keys.columns, bounds, strict=True):
        rows = rows.where(col(name).between(low, high))
    if n_keys <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(distinct_keys), keys.columns, "left_semi").select(
            *rows.columns
        )
    if set(primary_key) <= set(keys.columns):
        return rows.join(distinct_keys, keys.columns, "left_semi").select(*rows.columns)
    combined = rows.unionByName(
        distinct_keys.withColumn("_is_key", lit(True)), allowMissingColumns=True
    )
    window = SlicedWindow.over(
        combined, [xxhash64(*primary_key)], keys.columns, like=rows
    )
    flagged = window.with_group_aggregates(_is_wanted=F.max("_is_key")).result()
    return flagged.where(col("_is_wanted") & col("_is_key").isNull()).select(
        *rows.columns
    )
