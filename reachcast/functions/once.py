"""Prevent predicate pushdown from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a single-row generator, leaving its value unchanged.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push a filter on a generator's output below the generator.
    """
    return explode(array(expr))
