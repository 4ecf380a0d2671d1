"""Training row selection and response statistics for campaign history."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    first,
    floor,
    lit,
    percentile_approx,
    when,
)

from reachcast.frames import require_columns
from reachcast.functions.validity import (
    flag_or_null,
    all_not_null,
    is_binary_flag,
    is_flag_set,
)
from reachcast.operators.sliced_window import SlicedWindow
from reachcast.settings import CUSTOMER_COL, LABEL_COL, SENT_COL, FeatureConfig
from reachcast.sources.folders import stage

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
BOX_PLOT_FEATURES = ("last_purchase_days", "income")

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def require_training_columns(customers_df: DataFrame, features: FeatureConfig) -> None:
    """Raise on the first missing column, checking the features, then the label, then ``sent``."""
    require_columns(
        customers_df, [*features.names, LABEL_COL, SENT_COL], first_only=True
    )


def select_features(
    customers_df: DataFrame, features: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Select the customer id and features in model order, or raise listing all missing columns."""
    require_columns(customers_df, [CUSTOMER_COL, *features.names])
    return customers_df.select(CUSTOMER_COL, *features.names)


def get_sent_customers(
    customers_df: DataFrame, features: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return the features, label and a ``usable`` flag for customers who were sent the message."""
    require_training_columns(customers_df, features)
    id_cols = [CUSTOMER_COL] if CUSTOMER_COL in customers_df.columns else []
    is_usable = (all_not_null(features.numeric) & is_binary_flag(LABEL_COL)).alias(
        "usable"
    )
    return customers_df.where(is_flag_set(SENT_COL)).select(
        *id_cols, *features.names, LABEL_COL, is_usable
    )


def get_labelled_sends(customers_df: DataFrame) -> DataFrame:
    """Return the customers who were sent the message and have a valid label."""
    return customers_df.where(is_flag_set(SENT_COL) & is_binary_flag(LABEL_COL))


def get_training_rows(
    customers_df: DataFrame, features: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return the sent rows that have a valid label and no null numeric features."""
    return get_sent_customers(customers_df, features).where("usable").drop("usable")


def summarize_responses(customers_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate customers, sends, opens and open rates per segment. Null segments are ``unknown``."""
    segments = [coalesce(name, lit("unknown")).alias(name) for name in by]
    label = flag_or_null(LABEL_COL)
    return customers_df.groupBy(*segments).agg(
        count("*").alias("n_customers"),
        count_if(is_flag_set(SENT_COL)).alias("sent_rows"),
        count(label).alias("labelled_rows"),
        count_if(is_flag_set(LABEL_COL)).alias("opens"),
        avg(label).alias("open_rate"),
        avg(when(is_flag_set(SENT_COL), label)).alias("sent_open_rate"),
    )


def compute_box_plot_stats(
    customers_df: DataFrame, features: Sequence[str] = BOX_PLOT_FEATURES
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per feature and label.

    ``percentile`` would hold all of a label's distinct values in one task. Instead, values are
    counted in one pass and the quartiles are derived from the cumulative counts.
    """
    group_cols = ["feature", LABEL_COL]
    values_df = _values_by_label(customers_df, features)
    counts_df = stage(
        values_df.groupBy(*group_cols, "value").agg(count("*").alias("copies"))
    )
    window = SlicedWindow.over(counts_df, ["value"], group_cols)
    cumulative_df = window.with_running_totals(seen=col("copies")).result()
    quartiles_df = cumulative_df.groupBy(*group_cols).agg(
        *(_quantile(p).alias(q) for q, p in QUARTILES.items())
    )

    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("value").between(
        col("q1") - max_whisker_length, col("q3") + max_whisker_length
    )
    # Safe to broadcast: the quartiles have two rows per feature, regardless of input size.
    joined_df = counts_df.join(broadcast(quartiles_df), group_cols)
    return joined_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("n_values"),
        *(first(name).alias(name) for name in QUARTILES),
        F.min(when(is_inlier, col("value"))).alias("whisker_low"),
        F.max(when(is_inlier, col("value"))).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(col("copies"))).alias("n_outliers"),
    )


def approximate_quartiles(
    customers_df: DataFrame,
    features: Sequence[str] = FeatureConfig().numeric,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact count and range and approximate quartiles per feature and label in one pass."""
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    grouped = _values_by_label(customers_df, features).groupBy("feature", LABEL_COL)
    return grouped.agg(
        count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        *(
            quartiles[index].cast("double").alias(name)
            for index, name in enumerate(QUARTILES)
        ),
        F.max("value").alias("max_value"),
    )


def _values_by_label(customers_df: DataFrame, features: Sequence[str]) -> DataFrame:
    values_df = customers_df.where(is_binary_flag(LABEL_COL)).unpivot(
        [LABEL_COL], list(features), "feature", "value"
    )
    return values_df.where(col("value").isNotNull())


def _quantile(probability: float) -> Column:
    """Aggregate cumulative counts into the interpolated value at position probability * (n - 1)."""
    position = (col("seen_total") - 1) * probability
    lower = F.min(when(col("seen") > floor(position), col("value"))).cast("double")
    upper = F.min(when(col("seen") > ceil(position), col("value"))).cast("double")
    return lower + (upper - lower) * first(position - floor(position))
