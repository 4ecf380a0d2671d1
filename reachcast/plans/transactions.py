"""Batch, incremental and streaming feature engineering for card transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachcast.functions.clock import timestamp_ntz_lit
from reachcast.jobs import features as jobs
from reachcast.operators import transactions as features
from reachcast.operators.transactions import CARD_AGE, FRAUD_RATE, VELOCITY, Z_SCORE
from reachcast.settings import CUSTOMER_COL, FeatureEngineeringConfig
from reachcast.sources.folders import new_shared_path
from reachcast.sources.tables import read_table
from reachcast.streaming import user_profiles
from reachcast.streaming import velocity as streamed_velocity
from reachcast.streaming.feeds import FileSource

AS_OF = datetime(2024, 7, 1)
ALL_FEATURES = FeatureEngineeringConfig(
    velocity=True, rolling_fraud=True, card_age=True, as_of=AS_OF
)
FEATURE_NAMES = (VELOCITY, Z_SCORE, FRAUD_RATE, CARD_AGE)

_FEATURES_SQL = """
WITH transactions AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount,
                               CASE WHEN is_fraud IN (0, 1) THEN is_fraud END AS is_fraud)
    FROM card_transactions
), scaled AS (
    SELECT *, amount / greatest(max(abs(amount)) OVER (PARTITION BY user_id), 1) AS share
    FROM transactions
), features AS (
    SELECT *,
        CASE WHEN user_id IS NOT NULL AND tx_time IS NOT NULL THEN
            count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(tx_time)
                           RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
            + row_number() OVER (PARTITION BY user_id, tx_time ORDER BY tx_id)
        END AS tx_rolling,
        CASE WHEN user_id IS NULL OR count(amount) OVER history < 2 THEN NULL
             WHEN min(amount) OVER history = max(amount) OVER history THEN 0
             ELSE (share - avg(share) OVER history) / stddev_samp(share) OVER history
        END AS amount_z_score,
        CASE WHEN user_id IS NOT NULL THEN
            avg(is_fraud) OVER (in_order ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
        END AS rolling_fraud_rate,
        CASE WHEN user_id IS NOT NULL THEN
            avg(is_fraud) OVER (in_order ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        END AS prior_fraud_rate,
        floor((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(card_issue_date)) / 86400000000)::BIGINT
            AS card_age_days
    FROM scaled
    WINDOW history AS (PARTITION BY user_id),
           in_order AS (PARTITION BY user_id ORDER BY tx_time NULLS LAST, tx_id)
)
"""


def _derive_features(
    spark: SparkSession,
    data_dir: str,
    config: FeatureEngineeringConfig,
    *input_cols: str,
) -> DataFrame:
    transactions = read_table(spark, data_dir, "card_transactions").select(
        "tx_id", *input_cols
    )
    return features.engineer_features(transactions, config)


def velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's transactions in the one-hour window ending at each transaction."""
    return _derive_features(
        spark,
        data_dir,
        FeatureEngineeringConfig(velocity=True, z_score=False),
        "user_id",
        "tx_time",
    )


VELOCITY_SQL = (
    _FEATURES_SQL + "SELECT tx_id, user_id, tx_time, tx_rolling FROM features"
)


def amount_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user z-score of each transaction amount."""
    return _derive_features(
        spark, data_dir, FeatureEngineeringConfig(), "user_id", "amount"
    ).drop("amount")


AMOUNT_Z_SCORE_SQL = (
    _FEATURES_SQL + "SELECT tx_id, user_id, amount_z_score FROM features"
)


def rolling_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's fraud rate over seven transactions, with and without the current row."""
    config = FeatureEngineeringConfig(
        z_score=False, rolling_fraud=True, prior_fraud=True
    )
    rates = _derive_features(spark, data_dir, config, "user_id", "tx_time", "is_fraud")
    return rates.drop("tx_time", "is_fraud")


ROLLING_FRAUD_RATE_SQL = (
    _FEATURES_SQL
    + "SELECT tx_id, user_id, rolling_fraud_rate, prior_fraud_rate FROM features"
)


def card_age(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Compute each transaction's card age in whole days; ``as_of=None`` uses the current time."""
    config = FeatureEngineeringConfig(z_score=False, card_age=True, as_of=as_of)
    return _derive_features(spark, data_dir, config, "card_issue_date").drop(
        "card_issue_date"
    )


CARD_AGE_SQL = _FEATURES_SQL + "SELECT tx_id, card_age_days FROM features"


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return all four features for each transaction."""
    transactions = read_table(spark, data_dir, "card_transactions")
    output_dir = new_shared_path(spark, "features")
    features_df = jobs.write_transaction_features(
        transactions, output_dir, ALL_FEATURES
    )
    return features_df.select("tx_id", "user_id", *FEATURE_NAMES)


ENGINEER_FEATURES_SQL = f"""{_FEATURES_SQL}
SELECT tx_id, user_id, tx_rolling, amount_z_score, rolling_fraud_rate, card_age_days FROM features
"""


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign customer with the four features of their latest transaction."""
    features_df = jobs.write_customer_features(
        read_table(spark, data_dir, "campaign_customers"),
        read_table(spark, data_dir, "card_transactions"),
        new_shared_path(spark, "customer-features"),
        ALL_FEATURES,
    )
    return features_df.select(CUSTOMER_COL, "tx_count", "last_tx_id", *FEATURE_NAMES)


CUSTOMER_FEATURE_TABLE_SQL = f"""{_FEATURES_SQL}, latest AS (
    SELECT * FROM features WHERE tx_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY tx_time DESC, tx_id DESC) = 1
)
SELECT customer_id,
       (SELECT count(*) FROM transactions t WHERE t.user_id = customer_id) AS tx_count,
       tx_id AS last_tx_id, tx_rolling, amount_z_score, rolling_fraud_rate, card_age_days
FROM campaign_customers LEFT JOIN latest ON user_id = customer_id
"""


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    initial_load_cutoff: datetime = datetime(2024, 6, 24),
) -> DataFrame:
    """Build a feature table from transactions received before the cutoff, then upsert the rest."""
    transactions = read_table(spark, data_dir, "card_transactions")
    is_initial_load = col("received_at") < timestamp_ntz_lit(initial_load_cutoff)
    table = jobs.FeatureTable(
        spark, new_shared_path(spark, "feature-table"), ALL_FEATURES
    )
    table.build(transactions.where(is_initial_load))
    table.merge(transactions.where(~is_initial_load))
    return table.read().select(
        "tx_id", "user_id", *FEATURE_NAMES, jobs.MERGE_ACTION_COLUMN
    )


FEATURE_REFRESH_SQL = f"""{_FEATURES_SQL}
SELECT tx_id, user_id, tx_rolling, amount_z_score, rolling_fraud_rate, card_age_days,
       CASE WHEN received_at >= '2024-06-24' THEN 'inserted'
            WHEN user_id IS NULL THEN 'kept'
            WHEN max(received_at) OVER (PARTITION BY user_id) >= '2024-06-24' THEN 'refreshed'
            ELSE 'kept'
       END AS merge_action
FROM features
"""


def velocity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all transactions as a stream and return the velocity table."""
    output_dir = new_shared_path(spark, "velocity")
    with FileSource.replaying(spark, data_dir, "card_transactions") as source:
        streamed_velocity.start(spark, source, output_dir).awaitTermination()
    return streamed_velocity.read(spark, output_dir).drop("tx_time")


VELOCITY_STREAM_SQL = _FEATURES_SQL + "SELECT tx_id, user_id, tx_rolling FROM features"


def user_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all transactions as a stream and return the user profiles."""
    output_dir = new_shared_path(spark, "profiles")
    with FileSource.replaying(spark, data_dir, "card_transactions") as source:
        user_profiles.start(spark, source, output_dir).awaitTermination()
    return user_profiles.read(spark, output_dir)


USER_PROFILE_STREAM_SQL = f"""{_FEATURES_SQL}, aged AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY tx_time DESC NULLS FIRST, tx_id DESC) AS age,
           greatest(max(abs(amount)) OVER (PARTITION BY user_id), 1) AS unit
    FROM transactions WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS tx_count, max(tx_time) AS last_tx_time,
       avg(amount / unit) * max(unit) AS amount_mean,
       stddev_samp(amount / unit) * max(unit) AS amount_stddev,
       avg(is_fraud) FILTER (age <= 7) AS rolling_fraud_rate
FROM aged GROUP BY user_id
"""
