"""Lift and the chi-square test for A/B tests with a binary outcome."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expm1,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

SIGNIFICANCE_LEVEL = 0.05

# Step size and term count for the trapezoidal erfc sum. Error, exp(-(pi / step)^2), is below 1e-17.
_INTEGRATION_STEP = 0.5
_INTEGRATION_TERMS = 13


class Arm(NamedTuple):
    """Sample size and open count for one arm of an A/B test."""

    size: Column
    opens: Column

    @classmethod
    def named(cls, name: str) -> Arm:
        """Read ``<name>_size`` and ``<name>_opens`` as doubles to avoid overflow in products."""
        return cls(
            col(f"{name}_size").cast("double"), col(f"{name}_opens").cast("double")
        )


def rate_lift(control: Arm, model: Arm) -> Column:
    """Compute the model arm's relative open-rate lift over control; null if undefined."""
    model_rate = try_divide(model.opens, model.size)
    return try_divide(model_rate, try_divide(control.opens, control.size)) - 1


def yates_chi_square(control: Arm, model: Arm) -> Column:
    """Compute the Yates-corrected statistic for the 2x2 table; null if a marginal total is zero."""
    total = control.size + model.size
    opens = control.opens + model.opens
    abs_determinant = F.abs(control.opens * model.size - model.opens * control.size)
    corrected = greatest(abs_determinant - total / 2, lit(0.0))
    return try_divide(
        total * corrected**2, control.size * model.size * opens * (total - opens)
    )


def chi_square_tail(statistic: Column) -> Column:
    """Compute the upper-tail p-value of a chi-square statistic with one degree of freedom.

    This equals erfc(sqrt(statistic / 2)). Spark has no erfc, so it is computed using the
    trapezoidal rule with a pole correction (Matta and Reichel, 1971). Near zero, where those two
    terms suffer from numerical cancellation, a Taylor series is used instead.
    """
    x_squared = statistic / 2
    x = sqrt(x_squared)
    nodes = lit(
        [(k * _INTEGRATION_STEP) ** 2 for k in range(1, _INTEGRATION_TERMS + 1)]
    )
    series = aggregate(
        nodes, 0.5 / x_squared, lambda acc, node: acc + exp(-node) / (node + x_squared)
    )
    pole_correction = when(
        x < math.pi / _INTEGRATION_STEP, 2 / expm1(2 * math.pi / _INTEGRATION_STEP * x)
    ).otherwise(0.0)
    trapezoid = (
        2 * _INTEGRATION_STEP / math.pi * x * exp(-x_squared) * series - pole_correction
    )
    taylor = 1 - 2 / math.sqrt(math.pi) * x * (1 - x_squared / 3 + x_squared**2 / 10)
    return when(x < 0.01, taylor).otherwise(trapezoid)
