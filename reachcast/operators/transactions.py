"""Card transaction features derived from each user's history.

A user's transactions are ordered by timestamp (nulls last), then by key. All history features
share one sort, and skewed users are split across tasks. History features are null for transactions
with a null user.

``tx_rolling``
    Count of this transaction and preceding ones at most ``window_hours`` older; null if no time.
``amount_z_score``
    Z-score using the mean and sample standard deviation of all the user's finite amounts, including
    later ones. Null with fewer than two amounts, and 0 on every row if they are all equal.
``rolling_fraud_rate``, ``prior_fraud_rate``
    Mean label over the last ``window_transactions`` rows, including and excluding the current row.
    A label other than 0 or 1 counts towards the window size but is excluded from the mean.
``card_age_days``
    Whole 24-hour periods from the card's issue to ``as_of``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from reachcast.frames import require_columns
from reachcast.functions import clock
from reachcast.functions.validity import finite_or_null, is_binary_flag, is_flag_set
from reachcast.operators.sliced_window import SlicedWindow
from reachcast.operators.slicing import SLICE, Slicing
from reachcast.settings import CUSTOMER_COL, FeatureEngineeringConfig

VELOCITY = "tx_rolling"
Z_SCORE = "amount_z_score"
FRAUD_RATE = "rolling_fraud_rate"
PRIOR_FRAUD_RATE = "prior_fraud_rate"
CARD_AGE = "card_age_days"

# Target number of events for each task to deduplicate and sort, regardless of table size.
EVENTS_PER_TASK = 400_000


def get_enabled_features(config: FeatureEngineeringConfig) -> list[str]:
    """Return the names of the features enabled in the config."""
    flags = {
        VELOCITY: config.velocity,
        Z_SCORE: config.z_score,
        FRAUD_RATE: config.rolling_fraud,
        PRIOR_FRAUD_RATE: config.prior_fraud,
        CARD_AGE: config.card_age,
    }
    return [name for name, is_enabled in flags.items() if is_enabled]


def get_derivable_features(
    transactions_df: DataFrame, config: FeatureEngineeringConfig
) -> list[str]:
    """Return the enabled features, skipping those whose time or issue date column is missing."""
    missing_cols = {config.columns.time, config.columns.issued} - set(
        transactions_df.columns
    )
    return [
        n
        for n in get_enabled_features(config)
        if missing_cols.isdisjoint(get_input_columns([n], config))
    ]


def get_input_columns(
    features: Sequence[str], config: FeatureEngineeringConfig
) -> list[str]:
    """Return the input columns required by the given features."""
    columns = config.columns
    key_cols = (columns.key, columns.user)
    inputs = {
        VELOCITY: (*key_cols, columns.time),
        Z_SCORE: (*key_cols, columns.amount),
        FRAUD_RATE: (*key_cols, columns.time, columns.fraud),
        PRIOR_FRAUD_RATE: (*key_cols, columns.time, columns.fraud),
        CARD_AGE: (columns.issued,),
    }
    return list(dict.fromkeys(column for name in features for column in inputs[name]))


def engineer_features(
    transactions_df: DataFrame,
    config: FeatureEngineeringConfig = FeatureEngineeringConfig(),
    *,
    has_repeats: bool = True,
    needed_users: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate transactions and append the configured feature columns.

    Pass ``has_repeats=False`` to skip deduplication when the input has no duplicate rows.
    If the result will be joined to a subset of users, pass their IDs as the only column of
    ``needed_users``. Their full histories are kept; other users may be dropped before the sort.
    """
    columns = config.columns
    features = get_derivable_features(transactions_df, config)
    history_features = [name for name in features if name != CARD_AGE]
    require_columns(
        transactions_df,
        [columns.key] * has_repeats + get_input_columns(features, config),
    )

    input_df = transactions_df.drop(*features)
    if history_features:
        df = _with_history_features(
            input_df, history_features, config, has_repeats, needed_users
        )
    else:
        df = input_df.distinct() if has_repeats else input_df
    if CARD_AGE in features:
        as_of = clock.timestamp_ntz_lit(config.as_of or datetime.now(UTC))
        df = df.withColumn(
            CARD_AGE, clock.whole_days_between(col(columns.issued), as_of)
        )
    return df.select(*input_df.columns, *features)


def with_latest_features(
    customers_df: DataFrame,
    transactions_df: DataFrame,
    config: FeatureEngineeringConfig = FeatureEngineeringConfig(),
) -> DataFrame:
    """Add ``tx_count``, ``last_tx_id`` and the features of the customer's latest transaction.

    ``last_tx_id`` and the features are null for customers with no timestamped transaction.
    """
    columns = config.columns
    features = get_derivable_features(transactions_df, config)
    require_columns(transactions_df, [columns.key, columns.user, columns.time])
    input_cols = [
        name for name in vars(columns).values() if name in transactions_df.columns
    ]
    event_time = clock.epoch_micros(col(columns.time))
    record = struct(
        event_time.alias("moment"), col(columns.key).alias("last_tx_id"), *features
    )
    latest = F.max(when(event_time.isNotNull(), record))
    valid_df = transactions_df.select(*input_cols).dropna(subset=[columns.user])
    user_ids_df = (
        None if customers_df.isStreaming else customers_df.select(CUSTOMER_COL)
    )
    per_user_df = (
        engineer_features(valid_df, config, needed_users=user_ids_df)
        .groupBy(col(columns.user).alias(CUSTOMER_COL))
        .agg(
            count("*").alias("tx_count"),
            *(latest[n].alias(n) for n in ["last_tx_id", *features]),
        )
    )
    enriched_df = customers_df.drop(*per_user_df.columns[1:]).join(
        per_user_df, CUSTOMER_COL, "left"
    )
    return enriched_df.fillna(0, ["tx_count"])


def _with_history_features(
    input_df: DataFrame,
    features: list[str],
    config: FeatureEngineeringConfig,
    has_repeats: bool,
    needed_users: DataFrame | None,
) -> DataFrame:
    """Add history features, reusing one shuffle by user for deduplication and all windows.

    Users too large for one task, even if only due to duplicates, are deduplicated and then sliced.
    """
    columns = config.columns
    time_cols = [] if features == [Z_SCORE] else ["_moment"]
    base_slicing = Slicing([*time_cols, columns.key], [columns.user])
    sort_cols = (
        [*time_cols, "_is_leaving", columns.key]
        if VELOCITY in features
        else base_slicing.order
    )
    events_df = _to_window_events(input_df, features, config)
    skew_slicing = Slicing(sort_cols, [columns.user]).fitted_to(
        events_df, EVENTS_PER_TASK
    )
    n_cores = input_df.sparkSession.sparkContext.defaultParallelism
    n_needed_users = 0 if needed_users is None else needed_users.count()
    n_partitions = math.ceil(max(skew_slicing.n_rows, n_needed_users) / EVENTS_PER_TASK)

    def repartition_by(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.repartition(max(n_partitions, n_cores), *keys)
            if n_partitions > 1
            else df.repartition(*keys)
        )

    def compute_features(df: DataFrame, slicing: Slicing) -> DataFrame:
        df = df.distinct() if has_repeats else df
        if slicing.cuts:
            history = SlicedWindow.using(
                _to_window_events(df, features, config), slicing
            )
            history = replace(
                history, rows=repartition_by(history.rows, columns.user, SLICE)
            )
        else:
            history = SlicedWindow.using(
                _with_event_time(df, features, config), slicing
            )
        return _derive_window_features(history, features, config).select(
            *input_df.columns, *features
        )

    unskewed_df = repartition_by(input_df.where(~skew_slicing.is_split), columns.user)
    if needed_users is not None:
        # Skewed users skip this join, which would shuffle each of them into a single partition.
        user_ids_df = repartition_by(
            needed_users.toDF(columns.user).distinct(), columns.user
        )
        unskewed_df = unskewed_df.join(
            user_ids_df.hint("shuffle_hash"), columns.user
        ).select(*input_df.columns)
    features_df = compute_features(unskewed_df, base_slicing)
    return (
        features_df.union(
            compute_features(input_df.where(skew_slicing.is_split), skew_slicing)
        )
        if skew_slicing.cuts
        else features_df
    )


def _derive_window_features(
    history: SlicedWindow, features: list[str], config: FeatureEngineeringConfig
) -> DataFrame:
    columns = config.columns
    exprs = {}
    if VELOCITY in features:
        history = _with_active_counts(history, config)
        exprs[VELOCITY] = when(col("_moment") != clock.MAX_EPOCH_MICROS, col("_live"))
    if FRAUD_RATE in features or PRIOR_FRAUD_RATE in features:
        history, rates = _fraud_rates(
            history, columns.fraud, config.window_transactions
        )
        exprs.update(rates)
    if Z_SCORE in features:
        history, exprs[Z_SCORE] = _z_score(history, columns.amount)
    has_user = col(columns.user).isNotNull()
    return history.result().withColumns(
        {name: when(has_user, exprs[name]) for name in features}
    )


def _with_active_counts(
    history: SlicedWindow, config: FeatureEngineeringConfig
) -> SlicedWindow:
    """Add the rolling count ``_live``; when unsliced, it is the row number minus expired rows."""
    if history.slicing.cuts:
        delta = when(col("_is_leaving"), -1).otherwise(1)
        return history.with_running_totals(_live=delta).where(~col("_is_leaving"))
    time_window = history.part.orderBy("_moment")
    expired_window = time_window.rangeBetween(
        Window.unboundedPreceding, -_window_micros(config) - 1
    )
    # Apply the window with more sort keys first so that both windows share its sort.
    numbered_df = history.rows.withColumn(
        "_live", row_number().over(history.ordered_part)
    )
    active_count = col("_live") - count("*").over(expired_window)
    return replace(history, rows=numbered_df.withColumn("_live", active_count))


def _window_micros(config: FeatureEngineeringConfig) -> int:
    return round(config.window_hours * clock.MICROS_PER_HOUR)


def _with_event_time(
    df: DataFrame, features: list[str], config: FeatureEngineeringConfig
) -> DataFrame:
    """Add the event time column ``_moment`` if any feature depends on row order."""
    if features == [Z_SCORE]:
        return df
    return df.withColumn("_moment", clock.micros_nulls_last(col(config.columns.time)))


def _to_window_events(
    df: DataFrame, features: list[str], config: FeatureEngineeringConfig
) -> DataFrame:
    """Convert transactions to timestamped events that can be sliced at any boundary.

    For velocity, each transaction is exploded into a window entry event and a window exit event.
    The count is then a running sum, whose cost is independent of the number of rows in the window.
    Exit events keep only their partition and sort keys; all other columns are null.
    """
    timestamped_df = _with_event_time(df, features, config)
    if VELOCITY not in features:
        return timestamped_df
    window_micros = _window_micros(config)
    exit_time = (
        least("_moment", lit(clock.MAX_EPOCH_MICROS - window_micros)) + window_micros
    )
    event_time = when(col("_is_leaving"), exit_time).otherwise(col("_moment"))
    events_df = timestamped_df.withColumn("_is_leaving", explode(lit([False, True])))
    payload_cols = set(df.columns) - {config.columns.user, config.columns.key}
    payload_exprs = {
        name: when(~col("_is_leaving"), col(name)) for name in payload_cols
    }
    return events_df.withColumns({"_moment": event_time, **payload_exprs})


def _fraud_rates(
    history: SlicedWindow, label_col: str, window_size: int
) -> tuple[SlicedWindow, dict[str, Column]]:
    is_fraud = is_flag_set(label_col).cast("int")
    is_labelled = is_binary_flag(label_col).cast("int")
    history = history.with_trailing_totals(
        _recent_frauds=(is_fraud, window_size - 1),
        _recent_labels=(is_labelled, window_size - 1),
        _prior_frauds=(is_fraud, window_size),
        _prior_labels=(is_labelled, window_size),
    )
    n_frauds = col("_recent_frauds") + is_fraud
    n_labels = col("_recent_labels") + is_labelled
    return history, {
        FRAUD_RATE: try_divide(n_frauds, n_labels),
        PRIOR_FRAUD_RATE: try_divide("_prior_frauds", "_prior_labels"),
    }


def _z_score(history: SlicedWindow, amount_col: str) -> tuple[SlicedWindow, Column]:
    """Compute z-scores, min-max scaling first to avoid precision loss from magnitude or offset."""
    amount = finite_or_null(amount_col)
    min_amount = col("_low")
    max_amount = col("_high")
    scaled = try_divide(amount / 2 - min_amount / 2, max_amount / 2 - min_amount / 2)
    history = history.with_group_aggregates(_low=F.min(amount), _high=F.max(amount))
    history = history.with_group_aggregates(
        _amounts=count(amount), _mean=avg(scaled), _deviation=stddev_samp(scaled)
    )
    z_score = when(min_amount == max_amount, 0.0).otherwise(
        try_divide(scaled - col("_mean"), "_deviation")
    )
    return history, when(col("_amounts") >= 2, z_score)
