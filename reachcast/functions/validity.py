"""Data validation expressions. The predicates return true or false, never null."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Return true if all conditions hold, or if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if at least one condition holds."""
    return reduce(operator.or_, conditions, lit(False))


def is_probability(name: str) -> Column:
    """Check that the value is in [0, 1]. Spark orders NaN above every number, so NaN fails too."""
    return col(name).isNotNull() & col(name).between(0, 1)


def is_binary_flag(name: str) -> Column:
    """Check that the value is exactly 0 or 1."""
    return col(name).isNotNull() & col(name).isin(0, 1)


def is_flag_set(name: str) -> Column:
    """Check that the value is exactly 1."""
    return col(name).eqNullSafe(1)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in col_names)


def finite_or_null(name: str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = col(name).cast("double")
    return when(F.abs(value) < float("inf"), value)


def flag_or_null(name: str) -> Column:
    """Return the value if it is 0 or 1, otherwise null."""
    return when(is_binary_flag(name), col(name))


def first_missing_reason(col_names: Iterable[str]) -> Column:
    """Return a reason such as ``missing_age`` for the first null column; null if there is none."""
    reasons = (when(col(name).isNull(), f"missing_{name}") for name in col_names)
    return coalesce(*reasons, lit(None).cast("string"))
