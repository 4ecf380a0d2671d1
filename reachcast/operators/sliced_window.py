"""Exact window calculations over groups of any size.

``Window.partitionBy(group)`` sends a whole group to one task, which fails when the data is skewed
towards one user, campaign or class, or when there is no partition key. This module range-partitions
large groups into ordered slices. A regular window runs over each part (a group's rows within one
slice), and the contribution of the other parts is joined in from a corrections table.

Only groups that span a slice boundary need corrections, and each boundary splits one group. The
size of that table is therefore bounded by the number of slices rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reachcast.functions.validity import all_of
from reachcast.operators.slicing import SLICE, Order, Slicing

MAX_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant window over ordered groups. Chained calculations share one shuffle.

    ``rows`` holds the results so far. ``source`` holds the same rows without the window results;
    corrections are aggregated from it, so they cost a scan rather than another sort. Input
    expressions must therefore not depend on running or trailing totals, unless
    :meth:`restarted` is called in between.
    """

    rows: DataFrame
    source: DataFrame
    slicing: Slicing

    @classmethod
    def over(
        cls,
        rows: DataFrame,
        order: Order,
        by: Sequence[str] = (),
        *,
        like: DataFrame | None = None,
    ) -> SlicedWindow:
        """Partition ``rows`` into slices. ``order`` is ascending and must be unique within a group.

        Computing the boundaries scans the keys twice. If ``rows`` is the output of a shuffle, set
        ``like`` to a cheaper DataFrame with the same keys, such as the input of a deduplication or
        a count.
        """
        return cls.using(
            rows, Slicing(order, by).fitted_to(rows if like is None else like)
        )

    @classmethod
    def using(cls, rows: DataFrame, slicing: Slicing) -> SlicedWindow:
        """Partition ``rows`` into slices using precomputed boundaries."""
        sliced = slicing.apply(rows)
        return cls(sliced, sliced, slicing)

    @property
    def by(self) -> Sequence[str]:
        """The grouping columns."""
        return self.slicing.by

    @property
    def part(self) -> WindowSpec:
        """The window spec partitioned by group and slice."""
        return Window.partitionBy(*self.by, SLICE)

    @property
    def ordered_part(self) -> WindowSpec:
        """The window spec partitioned by group and slice, ordered by the sort keys."""
        return self.part.orderBy(*self.slicing.order_names)

    def result(self) -> DataFrame:
        """Return the rows with all computed columns, dropping the internal slicing columns."""
        return self.rows.drop(*self.slicing.added_columns)

    def where(self, condition: Column) -> SlicedWindow:
        """Filter the rows used in the result and in all later calculations."""
        return replace(
            self, rows=self.rows.where(condition), source=self.source.where(condition)
        )

    def restarted(self) -> SlicedWindow:
        """Make the current results available to later calculations and filters, keeping slices."""
        return replace(self, source=self.rows)

    def with_part_totals(self, **values: Column) -> SlicedWindow:
        """Add offsets and totals for each part of a split group, without shuffling the rows.

        Adds each value's sum over the preceding parts (``<name>_before``), the current part
        (``<name>_inside``) and all parts (``<name>_total``). Unsplit groups get nulls.
        """
        part_sums = self._split_rows().groupBy(*self.by, SLICE)
        part_sums = part_sums.agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        group_window = Window.partitionBy(*self.by).orderBy(SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {}
        for name in values:
            totals[f"{name}_before"] = coalesce(
                F.sum(name).over(preceding_window), lit(0)
            )
            totals[f"{name}_inside"] = col(name)
            totals[f"{name}_total"] = F.sum(name).over(full_window)
        corrections = part_sums.withColumns(totals).drop(*values)
        return replace(
            self, rows=self._attach(self.rows, corrections, [*self.by, SLICE])
        )

    def with_running_totals(self, **values: Column) -> SlicedWindow:
        """Add each non-null value's running sum, including the current row, and ``<name>_total``."""
        running_window = self.ordered_part.rowsBetween(Window.unboundedPreceding, 0)
        full_window = self.ordered_part.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_cols, corrected_cols, temp_cols = {}, {}, []
        for name, value in values.items():
            local_cols[name] = F.sum(value).over(running_window)
            local_cols[f"{name}_local"] = F.sum(value).over(full_window)
            corrected_cols[name] = col(name) + coalesce(f"{name}_before", lit(0))
            corrected_cols[f"{name}_total"] = coalesce(f"{name}_total", f"{name}_local")
            temp_cols += [f"{name}_local", f"{name}_before", f"{name}_inside"]
        with_offsets = replace(
            self, rows=self.rows.withColumns(local_cols)
        ).with_part_totals(**values)
        return replace(
            self, rows=with_offsets.rows.withColumns(corrected_cols).drop(*temp_cols)
        )

    def with_trailing_totals(self, **spans: tuple[Column, int]) -> SlicedWindow:
        """For each ``name=(value, n)``, add an integer value's rolling sum over n preceding rows.

        The current row is excluded. Nulls count as 0, and a group's first row gets 0.
        """
        local_cols = {"_nth": row_number().over(self.ordered_part)}
        for name, (value, n) in spans.items():
            trailing_window = self.ordered_part.rowsBetween(-n, -1)
            local_cols[name] = F.sum(value).over(trailing_window) if n else lit(0)
        max_lookback = max(1, *(n for _, n in spans.values()))
        corrections = self._trailing_corrections(spans, max_lookback)
        keys = [*self.by, SLICE, "_nth"]
        rows = self._attach(
            self.rows.withColumns(local_cols),
            corrections,
            keys,
            rows_per_part=max_lookback,
        )
        corrected_cols = {
            name: zeroifnull(name) + zeroifnull(f"{name}_unseen") for name in spans
        }
        temp_cols = ["_nth", *(f"{name}_unseen" for name in spans)]
        return replace(self, rows=rows.withColumns(corrected_cols).drop(*temp_cols))

    def with_group_aggregates(self, **aggregates: Column) -> SlicedWindow:
        """Add group-level aggregates to each row. Later calculations may use them."""
        group_aggs = [
            aggregate.alias(f"{name}_across") for name, aggregate in aggregates.items()
        ]
        corrections = self._split_rows().groupBy(*self.by).agg(*group_aggs)
        local_cols = {
            name: aggregate.over(self.part) for name, aggregate in aggregates.items()
        }
        corrected_cols = {
            name: when(self.slicing.is_split, col(f"{name}_across")).otherwise(
                col(name)
            )
            for name in aggregates
        }
        rename_map = {f"{name}_across": name for name in aggregates}
        rows = self._attach(self.rows.withColumns(local_cols), corrections, self.by)
        source = self._attach(self.source, corrections, self.by).withColumnsRenamed(
            rename_map
        )
        return replace(
            self, rows=rows.withColumns(corrected_cols).drop(*rename_map), source=source
        )

    def _split_rows(self) -> DataFrame:
        return self.source.where(self.slicing.is_split)

    def _trailing_corrections(
        self, spans: dict[str, tuple[Column, int]], max_lookback: int
    ) -> DataFrame:
        """For each part's first rows, sum the portion of their window frame in preceding parts."""
        reverse_row_number = row_number().over(
            self.part.orderBy(*map(desc, self.slicing.order_names))
        )
        values = [zeroifnull(value).alias(name) for name, (value, _) in spans.items()]
        tails = (
            self._split_rows()
            .withColumn("_from_end", reverse_row_number)
            .where(col("_from_end") <= max_lookback)
            .groupBy(*self.by, SLICE)
            .agg(sort_array(collect_list(struct("_from_end", *values))).alias("_tail"))
        )
        # A part may be shorter than the frame but is never empty, so `max_lookback` parts suffice.
        lookback_window = (
            Window.partitionBy(*self.by)
            .orderBy(desc(SLICE))
            .rowsBetween(1, max_lookback)
        )
        heads = tails.withColumn(
            "_earlier", flatten(collect_list("_tail").over(lookback_window))
        )
        heads = heads.withColumn("_nth", explode(sequence(lit(1), lit(max_lookback))))

        def sum_preceding(name: str, n: int) -> Column:
            n_preceding = greatest(n + 1 - col("_nth"), lit(0))
            preceding_values = F.slice(col("_earlier")[name], 1, n_preceding)
            return F.aggregate(
                preceding_values, lit(0).cast("long"), lambda acc, x: acc + x
            )

        sums = [
            sum_preceding(name, n).alias(f"{name}_unseen")
            for name, (_, n) in spans.items()
        ]
        return heads.select(*self.by, SLICE, "_nth", *sums)

    def _attach(
        self,
        rows: DataFrame,
        corrections: DataFrame,
        keys: Sequence[str],
        rows_per_part: int = 1,
    ) -> DataFrame:
        """Left-join corrections using null-safe equality. A broadcast join preserves row order."""
        key_aliases = {key: f"_their_{key}" for key in keys}
        join_condition = all_of(
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        )
        corrections = corrections.withColumnsRenamed(key_aliases)
        if 2 * len(self.slicing.cuts) * rows_per_part <= MAX_BROADCAST_ROWS:
            corrections = broadcast(corrections)
        return rows.join(corrections, join_condition, "left").drop(
            *key_aliases.values()
        )
