"""Maintain each transaction's velocity, handling late and duplicate transactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from reachcast.functions import clock
from reachcast.operators.transactions import VELOCITY, engineer_features
from reachcast.settings import FeatureEngineeringConfig
from reachcast.sources.folders import stage
from reachcast.sources.keyed_table import KeyedTable
from reachcast.streaming.feeds import MicroBatch, FileSource, start_upserts

_SCHEMA = f"tx_id bigint, user_id bigint, tx_time timestamp_ntz, slot bigint, {VELOCITY} bigint"


def start(
    spark: SparkSession, source: FileSource, output_dir: str, window_hours: float = 1
) -> StreamingQuery:
    """Upsert the velocity of new transactions and of existing ones whose count has increased.

    ``window_hours`` must not change between runs that share an output directory.
    """
    table = _table(spark, output_dir)
    config = FeatureEngineeringConfig(
        velocity=True, window_hours=window_hours, z_score=False
    )
    transactions_df = source.read(spark, "card_transactions").select(
        "tx_id", "user_id", "tx_time"
    )
    return start_upserts(
        source,
        transactions_df,
        output_dir,
        table,
        partial(_build_upserts, table, config),
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all processed transactions with their current velocity."""
    return _table(spark, output_dir).read().drop("slot")


def _table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/velocity", ["tx_id"], _SCHEMA, locality="slot"
    )


def _build_upserts(
    table: KeyedTable, config: FeatureEngineeringConfig, batch: MicroBatch
) -> DataFrame:
    """Recompute velocity only in the time slots around new transactions.

    Time is bucketed into slots of one window length. The windows of a new transaction and of every
    row it affects fall within its own slot and the two adjacent ones. Other rows in those slots
    may be undercounted but never overcounted, so only increased counts are written.

    Duplicates are grouped with their stored copies in those slots, so no separate ID lookup is needed.
    """
    slot_micros = max(1, round(config.window_hours * clock.MICROS_PER_HOUR))
    slot = clock.whole_periods(clock.epoch_micros(col("tx_time")), slot_micros)
    incoming_df = batch.rows.withColumn("slot", slot)
    lookup_slots = explode(array(col("slot") - 1, col("slot"), col("slot") + 1))
    existing_df = table.lookup(
        incoming_df.select("user_id", lookup_slots.alias("slot"))
    )

    combined_df = existing_df.unionByName(incoming_df.withColumn(VELOCITY, lit(0)))
    combined_df = combined_df.groupBy(*incoming_df.columns).agg(
        F.max(VELOCITY).alias("written")
    )
    recomputed_df = engineer_features(
        stage(combined_df, batch.scratch), config, has_repeats=False
    )
    needs_upsert = col(VELOCITY).isNull() | (col(VELOCITY) > col("written"))
    return recomputed_df.where(needs_upsert).drop("written")
