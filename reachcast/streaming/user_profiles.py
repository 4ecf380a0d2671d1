"""Maintain each user's amount statistics and recent fraud rate from incoming transactions.

A profile is a fixed-size, mergeable aggregate, so the cost of a batch does not depend on the length
of its users' transaction histories.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    hypot,
    row_number,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from reachcast.functions.clock import micros_nulls_last
from reachcast.functions.validity import finite_or_null, flag_or_null
from reachcast.operators.transactions import FRAUD_RATE
from reachcast.sources.keyed_table import KeyedTable
from reachcast.streaming.feeds import MicroBatch, FileSource, start_upserts

# ``deviation`` is the population standard deviation; ``recent`` is sorted newest first.
_SCHEMA = (
    "user_id bigint, tx_count bigint, last_tx_time timestamp_ntz, amounts bigint, mean double, "
    "deviation double, recent array<struct<moment: bigint, tx_id: bigint, label: int>>"
)

# Amounts above this threshold are first divided by its square to avoid overflow when squared.
_LARGE_AMOUNT_THRESHOLD = 2.0**300


def start(
    spark: SparkSession,
    source: FileSource,
    output_dir: str,
    window_transactions: int = 7,
) -> StreamingQuery:
    """Upsert the profile of every user who has a new transaction."""
    table = _table(spark, output_dir)
    transactions_df = source.read(spark, "card_transactions").dropna(subset=["user_id"])
    transactions_df = transactions_df.select(
        "tx_id", "user_id", "tx_time", "amount", "is_fraud"
    )
    build_upserts = partial(_build_upserts, table, window_transactions)
    return start_upserts(
        source, transactions_df, output_dir, table, build_upserts, once_per="tx_id"
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return per-user count, latest time, amount mean and sample stddev, and recent fraud rate."""
    labels = array_compact("recent.label")
    n = col("amounts")
    sample_stddev = when(n > 1, col("deviation") * sqrt(n / (n - 1)))
    profiles_df = _table(spark, output_dir).read()
    return profiles_df.select(
        "user_id",
        "tx_count",
        "last_tx_time",
        col("mean").alias("amount_mean"),
        sample_stddev.alias("amount_stddev"),
        try_divide(size(array_remove(labels, 0)), size(labels)).alias(FRAUD_RATE),
    )


def _table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/profiles", ["user_id"], _SCHEMA)


def _aggregate_profiles(transactions_df: DataFrame, window: int) -> DataFrame:
    """Aggregate one batch into user profiles.

    Totals and recent transactions are both reduced before the shuffle, even for a skewed user.
    """
    amount = finite_or_null("amount")

    def aggregate_amount(
        agg_fn: Callable[[Column], Column], if_constant: Column | float
    ) -> Column:
        # Special-case identical amounts so floating-point error is not mistaken for variance.
        return (
            when(F.min(amount) == F.max(amount), if_constant)
            .when(
                F.max(F.abs(amount)) > _LARGE_AMOUNT_THRESHOLD,
                agg_fn(amount / _LARGE_AMOUNT_THRESHOLD**2)
                * _LARGE_AMOUNT_THRESHOLD**2,
            )
            .otherwise(agg_fn(amount))
        )

    totals_df = transactions_df.groupBy("user_id").agg(
        count("*").alias("tx_count"),
        F.max("tx_time").alias("last_tx_time"),
        count(amount).alias("amounts"),
        aggregate_amount(avg, F.min(amount)).alias("mean"),
        aggregate_amount(stddev_pop, 0.0).alias("deviation"),
    )
    recency_window = Window.partitionBy("user_id").orderBy(
        desc("moment"), desc("tx_id")
    )
    entry = struct("moment", "tx_id", flag_or_null("is_fraud").alias("label"))
    recent_df = (
        transactions_df.withColumn("moment", micros_nulls_last(col("tx_time")))
        .withColumn("age", row_number().over(recency_window))
        .where(col("age") <= window)
        .groupBy("user_id")
        .agg(sort_array(collect_list(entry), asc=False).alias("recent"))
    )
    return totals_df.join(recent_df, "user_id")


def _build_upserts(table: KeyedTable, window: int, batch: MicroBatch) -> DataFrame:
    """Merge the batch's profiles with the stored profiles (Chan, Golub and LeVeque, 1979).

    Standard deviations are combined with ``hypot`` to avoid overflow from squaring amounts.
    """
    existing_df = table.lookup(batch.rows.select("user_id"))
    joined_df = (
        _aggregate_profiles(batch.rows, window)
        .alias("new")
        .join(existing_df.alias("old"), "user_id", "left")
    )

    def sum_counts(col_name: str) -> Column:
        return zeroifnull(f"old.{col_name}") + zeroifnull(f"new.{col_name}")

    def weight(side: str) -> Column:
        return try_divide(f"{side}.amounts", sum_counts("amounts"))

    half_delta = col("new.mean") / 2 - col("old.mean") / 2
    mean = col("old.mean") + half_delta * weight("new") + half_delta * weight("new")
    within_group_terms = (
        zeroifnull(sqrt(weight(s)) * col(f"{s}.deviation")) for s in ("old", "new")
    )
    between_group_term = zeroifnull(
        2 * sqrt(weight("old") * weight("new")) * half_delta
    )
    recent = concat("new.recent", coalesce("old.recent", array()))
    return joined_df.select(
        "user_id",
        sum_counts("tx_count").alias("tx_count"),
        greatest("old.last_tx_time", "new.last_tx_time").alias("last_tx_time"),
        sum_counts("amounts").alias("amounts"),
        coalesce(mean, "old.mean", "new.mean").alias("mean"),
        hypot(hypot(*within_group_terms), between_group_term).alias("deviation"),
        F.slice(sort_array(recent, asc=False), 1, window).alias("recent"),
    )
