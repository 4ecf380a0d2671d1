"""Set up an A/B test comparing score-based targeting with random targeting."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reachcast.functions.draws import seeded_hash
from reachcast.functions.validity import first_missing_reason
from reachcast.models.attribution import COMPARISON_DECIMALS
from reachcast.operators.experiments import ARMS
from reachcast.operators.sampling import lowest_draws_flag
from reachcast.operators.targeting import SELECTED, Selection
from reachcast.settings import CUSTOMER_COL, SCORE_COL, FeatureConfig
from reachcast.sources.csv_files import csv_error_reason
from reachcast.sources.folders import scratch_folder, stage
from reachcast.sources.tables import write_table


def assign_arms(
    customers_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    output_dir: str,
    fraction: float = 0.3,
    seed: int = 42,
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Write and return ``assignment``, with each scored customer's ``arm`` and ``selected`` flag.

    A random half of the customers (rounded down) forms the model arm, whose top ``fraction`` by
    score is selected. The same number is randomly sampled from the control arm, so
    ``model_send_list`` and ``control_send_list`` are disjoint and equal in size. Rows with a null
    score or customer id are written to ``rejected``.
    """
    selection = Selection("_rounded", CUSTOMER_COL, fraction)
    with scratch_folder(customers_df.sparkSession) as scratch_dir:
        scored_df = stage(score_fn(customers_df), scratch_dir)
        reason = coalesce(
            csv_error_reason(scored_df),
            first_missing_reason([CUSTOMER_COL, *features.numeric]),
        )
        is_valid = col(SCORE_COL).isNotNull() & col(CUSTOMER_COL).isNotNull()
        write_table(
            scored_df.where(~is_valid).withColumn("reason", reason),
            f"{output_dir}/rejected",
        )

        valid_df = scored_df.where(is_valid).select(CUSTOMER_COL, SCORE_COL)
        n_rows = valid_df.count()
        model_arm_size = n_rows // 2
        sends_per_arm = math.floor(fraction * (n_rows // 2))
        is_model_arm = lowest_draws_flag(
            valid_df, seeded_hash(seed, "arm", CUSTOMER_COL), n_rows, model_arm_size
        )
        control_df = valid_df.where(~is_model_arm)
        is_sampled = lowest_draws_flag(
            control_df,
            seeded_hash(seed, "send", CUSTOMER_COL),
            n_rows - model_arm_size,
            sends_per_arm,
        )
        model_df = valid_df.where(is_model_arm).withColumn(
            "_rounded", F.round(SCORE_COL, COMPARISON_DECIMALS)
        )
        arms_df = selection.mark(model_df).select(
            CUSTOMER_COL, SCORE_COL, lit("model").alias("arm"), SELECTED
        )
        arms_df = arms_df.union(
            control_df.select(CUSTOMER_COL, SCORE_COL, lit("control"), is_sampled)
        )
        assignment_df = write_table(arms_df, f"{output_dir}/assignment")
    for arm in ARMS:
        send_list_df = (
            assignment_df.where(SELECTED)
            .where(col("arm") == arm)
            .select(CUSTOMER_COL, SCORE_COL)
        )
        write_table(send_list_df, f"{output_dir}/{arm}_send_list")
    return assignment_df
