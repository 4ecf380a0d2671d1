"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, expr, lit, pmod

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MAX_EPOCH_MICROS = 2**63 - 1


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, avoiding the local time zone conversion in ``lit``."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp, date or ISO string to epoch microseconds, or null if unparseable.

    Subtracting ``timestamp_ntz`` values is exact across DST transitions, whereas
    ``unix_micros`` and ``timestampdiff`` depend on the session time zone.
    """
    elapsed = timestamp.try_cast("timestamp_ntz") - timestamp_ntz_lit(
        datetime(1970, 1, 1)
    )
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def micros_nulls_last(timestamp: Column) -> Column:
    """Return a timestamp sort key that orders nulls last."""
    return coalesce(epoch_micros(timestamp), lit(MAX_EPOCH_MICROS))


def whole_periods(duration_micros: Column, period_micros: int) -> Column:
    """Floor-divide a duration by a period using exact integer arithmetic."""
    return call_function(
        "div",
        duration_micros - pmod(duration_micros, period_micros),
        lit(period_micros),
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Count elapsed 24-hour periods, rounded down; negative if ``start`` is after ``end``."""
    return whole_periods(epoch_micros(end) - epoch_micros(start), MICROS_PER_DAY)
