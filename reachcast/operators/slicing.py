"""Detect skewed groups that are too large for one task and split them into ordered slices.

This is range partitioning with explicit boundaries. The boundaries are literals in the query plan,
so slice assignment depends only on the row and is deterministic across plan branches and task
retries. Sampling affects only how balanced the slices are, never the results.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from reachcast.functions.once import pushdown_barrier

SLICE = "_slice"

ROWS_PER_SLICE = 2_000_000
SLICES_PER_CORE = 4
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 20

Order = Sequence[Column | str]
Key = dict[str, Any]

_GROUP = "_group"


@dataclass(frozen=True)
class Slicing:
    """A range partitioning spec: group keys ``by``, ascending ``order`` and boundaries ``cuts``.

    The sort key must be unique within a group. Without boundaries, each group is a single slice.
    ``n_rows`` is the row count of the DataFrame that the boundaries were fitted to.
    """

    order: Order
    by: Sequence[str] = ()
    cuts: Sequence[Key] = ()
    n_rows: int = 0

    @property
    def order_names(self) -> list[str]:
        """The names of the sort columns in the output of :meth:`apply`."""
        return [
            key if isinstance(key, str) else f"_order_{i}"
            for i, key in enumerate(self.order)
        ]

    @property
    def added_columns(self) -> list[str]:
        """The columns that :meth:`apply` adds."""
        return [*self._computed_order, SLICE]

    @property
    def is_split(self) -> Column:
        """Whether the row's group contains a slice boundary."""
        hashes = ", ".join(sorted({f"{bound[_GROUP]}L" for bound in self.cuts}))
        return expr(f"{self._group_hash} IN ({hashes})" if self.cuts else "false")

    def fitted_to(self, rows: DataFrame, rows_per_slice: int | None = None) -> Slicing:
        """Pick evenly spaced boundaries from a sorted sample, keeping those well inside a group."""
        n_rows = rows.count()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slices_by_size = n_rows // (rows_per_slice or ROWS_PER_SLICE)
        n_slices = min(
            max(SLICES_PER_CORE * n_cores, n_partitions, slices_by_size), MAX_SLICES
        )
        sample_df = rows.sample(
            min(1.0, n_slices * SAMPLES_PER_SLICE / max(n_rows, 1)), seed=0
        )
        sorted_keys = sort_array(collect_list(self._key)).alias("keys")
        keys_df = sample_df.withColumns(self._computed_order).agg(sorted_keys)

        stride = ceil(size("keys") / n_slices)

        def is_boundary(pair: Column, i: Column) -> Column:
            lookback_key = get("keys", i - ceil(stride / 2).cast("int"))
            return (i % stride == 0) & (lookback_key[_GROUP] == pair[1][_GROUP])

        adjacent_keys = transform("keys", lambda key, i: array(get("keys", i - 1), key))
        pairs = to_json(
            F.filter(adjacent_keys, is_boundary), {"ignoreNullFields": "false"}
        )
        bounds = (
            _shortest_separator(*pair)
            for pair in json.loads(keys_df.select(pairs).first()[0])
        )
        return replace(
            self, cuts=[bound for bound, _ in groupby(bounds)], n_rows=n_rows
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice ID by binary search, computing one bit per projection."""
        rows = rows.withColumns(self._computed_order)
        key_type = rows.select(self._key).schema[0].dataType.toNullable()
        key = when(self.is_split, self._key).cast(key_type)
        rows = rows.withColumns({"_key": key, "_bits": lit(0)})
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = json.dumps(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = get(from_json(lit(pivots), ArrayType(key_type)), "_bits")
            next_bit = when(col("_key") >= pivot, 1).otherwise(0)
            rows = rows.withColumn("_bits", col("_bits") * 2 + next_bit)
        return rows.withColumn(SLICE, pushdown_barrier(col("_bits"))).drop(
            "_key", "_bits"
        )

    @property
    def _computed_order(self) -> dict[str, Column]:
        named_keys = zip(self.order_names, self.order, strict=True)
        return {name: key for name, key in named_keys if isinstance(key, Column)}

    @property
    def _group_hash(self) -> str:
        return f"xxhash64({', '.join(['0', *(f'`{name}`' for name in self.by)])})"

    @property
    def _key(self) -> Column:
        return struct(expr(self._group_hash).alias(_GROUP), *self.order_names)


def _shortest_separator(low: Key, high: Key) -> Key:
    """Return the shortest key prefix that separates two keys. Omitted fields parse as null."""
    separator = {}
    for name, value in high.items():
        separator[name] = value
        if low[name] != value:
            if type(value) is type(low[name]) is int:
                separator[name] = (low[name] + value + 1) // 2
            elif type(value) is type(low[name]) is float:
                separator[name] = low[name] / 2 + value / 2
            break
    return separator
