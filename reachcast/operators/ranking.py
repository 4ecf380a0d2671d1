"""Exact global or per-group ranking that spreads large groups across tasks.

Every function adds ``place``, the 1-based rank in ascending ``order``, and ``group_size``. They
differ in how much of the table they have to sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, row_number, zeroifnull

from reachcast.functions.validity import any_of
from reachcast.operators.sliced_window import Order, SlicedWindow

ROW_RANK = "place"
GROUP_SIZE = "group_size"

_BEFORE = "_rows_before"
_INSIDE = "_rows_inside"
_TOTAL = "_rows_total"


def rank_rows(
    rows: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Rank every row. For ``like``, see :meth:`SlicedWindow.over`."""
    window = SlicedWindow.over(rows, order, by, like=like).with_part_totals(
        _rows=lit(1)
    )
    return window.rows.select(*rows.columns, *_exact_rank(window))


def top_n_per_group(
    rows: DataFrame,
    order: Order,
    limit_fn: Callable[[Column], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit_fn(group_size)`` ranked rows. Later slices are never shuffled."""
    window = SlicedWindow.over(rows, order, by).with_part_totals(_rows=lit(1))
    is_candidate = col(_BEFORE).isNull() | (col(_BEFORE) < limit_fn(col(_TOTAL)))
    ranked = window.rows.where(is_candidate).select(*rows.columns, *_exact_rank(window))
    return ranked.where(col(ROW_RANK) <= limit_fn(col(GROUP_SIZE)))


def rank_at_cutoffs(
    rows: DataFrame,
    order: Order,
    cutoffs_fn: Callable[[Column], Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Partially rank rows so ``place <= cutoff`` is exact for each of ``cutoffs_fn(group_size)``.

    In a large group, only slices containing a cutoff are shuffled and sorted. All other rows get
    their slice's first rank, which is on the same side of every cutoff as their exact rank.
    """
    window = SlicedWindow.over(rows, order, by).with_part_totals(_rows=lit(1))
    offset, total = col(_BEFORE), col(_TOTAL)
    contains_cutoff = [
        (offset < cutoff) & (cutoff < offset + col(_INSIDE))
        for cutoff in cutoffs_fn(total)
    ]
    needs_sorting = offset.isNull() | any_of(contains_cutoff)
    exact_ranks = window.rows.where(needs_sorting).select(
        *rows.columns, *_exact_rank(window)
    )
    return exact_ranks.union(
        window.rows.where(~needs_sorting).select(*rows.columns, offset + 1, total)
    )


def _exact_rank(window: SlicedWindow) -> tuple[Column, Column]:
    rank = zeroifnull(_BEFORE) + row_number().over(window.ordered_part)
    group_size = coalesce(_TOTAL, count("*").over(window.part))
    return rank.alias(ROW_RANK), group_size.alias(GROUP_SIZE)
