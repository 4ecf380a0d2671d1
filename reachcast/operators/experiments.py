"""A/B test analysis: a randomly selected control arm versus a model arm selected by score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from reachcast.functions.significance import (
    SIGNIFICANCE_LEVEL,
    Arm,
    chi_square_tail,
    rate_lift,
    yates_chi_square,
)
from reachcast.functions.validity import is_binary_flag, is_flag_set
from reachcast.settings import LABEL_COL

ARMS = ("control", "model")
ARM_COUNTS = ("control_size", "control_opens", "model_size", "model_opens")


def filter_valid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return outcomes with a known arm and a 0/1 label, without deduplicating."""
    return outcomes.where(col("arm").isin(*ARMS) & is_binary_flag(LABEL_COL))


def count_by_arm(valid_outcomes: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Count the rows and opens in each arm per group."""
    counts = []
    for arm in ARMS:
        in_arm = col("arm") == arm
        counts.append(count_if(in_arm).alias(f"{arm}_size"))
        counts.append(count_if(in_arm & is_flag_set(LABEL_COL)).alias(f"{arm}_opens"))
    return valid_outcomes.groupBy(*by).agg(*counts)


def with_rate_lift(counts: DataFrame) -> DataFrame:
    """Add ``rate_lift`` to a table of arm counts."""
    return counts.withColumn("rate_lift", rate_lift(*map(Arm.named, ARMS)))


def with_significance(counts: DataFrame) -> DataFrame:
    """Add ``chi_square``, ``p_value`` and ``significant`` to a table of arm counts.

    The test is two-sided: a significant result may also mean that the model arm did worse.
    """
    return (
        counts.withColumn("chi_square", yates_chi_square(*map(Arm.named, ARMS)))
        .withColumn("p_value", chi_square_tail(col("chi_square")))
        .withColumn("significant", col("p_value") < SIGNIFICANCE_LEVEL)
    )


def compare_arms(
    outcomes: DataFrame, by: Sequence[str] = ("campaign_id",)
) -> DataFrame:
    """Compute the open rate lift and its statistical significance for each A/B test."""
    return with_significance(with_rate_lift(_count_distinct_outcomes(outcomes, by)))


def build_contingency_table(
    outcomes: DataFrame, by: Sequence[str] = ("campaign_id",)
) -> DataFrame:
    """Build each test's 2x2 arm-by-label table of observed and expected (null hypothesis) counts.

    The chi-square test is unreliable when expected counts are below about five.
    """
    arms = {name: Arm.named(name) for name in ARMS}
    total = sum(arm.size for arm in arms.values())
    opens = sum(arm.opens for arm in arms.values())

    def build_cell(
        arm_name: str, opened: int, observed: Column, marginal_total: Column
    ) -> Column:
        return struct(
            lit(arm_name).alias("arm"),
            lit(opened).alias(LABEL_COL),
            observed.cast("long").alias("observed"),
            (arms[arm_name].size * marginal_total / total).alias("expected"),
        )

    cells = [build_cell(name, 1, arm.opens, opens) for name, arm in arms.items()]
    cells += [
        build_cell(name, 0, arm.size - arm.opens, total - opens)
        for name, arm in arms.items()
    ]
    return _count_distinct_outcomes(outcomes, by).select(*by, inline(array(*cells)))


def _count_distinct_outcomes(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    return count_by_arm(
        filter_valid_outcomes(outcomes).dropDuplicates(["outcome_id"]), by
    )
