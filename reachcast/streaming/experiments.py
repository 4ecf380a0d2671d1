"""Track cumulative opens and lift by day for live A/B tests as outcomes arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from reachcast.operators.experiments import (
    ARM_COUNTS,
    count_by_arm,
    filter_valid_outcomes,
    with_rate_lift,
)
from reachcast.sources.keyed_table import KeyedTable
from reachcast.streaming.feeds import MicroBatch, FileSource, start_upserts

_KEY_COLS = ("campaign_id", "outcome_date")
_SCHEMA = "campaign_id bigint, outcome_date date, " + ", ".join(
    f"{n} bigint" for n in ARM_COUNTS
)


def start(spark: SparkSession, source: FileSource, output_dir: str) -> StreamingQuery:
    """Upsert each campaign's running totals. A late outcome updates its date and all later dates."""
    table = _table(spark, output_dir)
    outcomes_df = filter_valid_outcomes(source.read(spark, "ab_outcomes"))
    build_upserts = partial(_build_upserts, table)
    return start_upserts(
        source, outcomes_df, output_dir, table, build_upserts, once_per="outcome_id"
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each arm's cumulative size and opens, and the lift, per campaign and day."""
    return with_rate_lift(_table(spark, output_dir).read())


def _table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/running_totals", _KEY_COLS, _SCHEMA)


def _build_upserts(table: KeyedTable, batch: MicroBatch) -> DataFrame:
    """Add the batch's running totals to the stored totals, with at most one row per campaign and day."""
    outcome_date = col("recorded_at").cast("date").alias("outcome_date")
    batch_counts_df = count_by_arm(batch.rows, ["campaign_id", outcome_date])
    existing_df = table.lookup(batch.rows.select("campaign_id"))
    joined_df = batch_counts_df.alias("added").join(
        existing_df.alias("stored"), list(_KEY_COLS), "full"
    )

    cumulative_window = Window.partitionBy("campaign_id").orderBy("outcome_date")
    totals = []
    for name in ARM_COUNTS:
        existing_total = zeroifnull(F.max(f"stored.{name}").over(cumulative_window))
        totals.append(
            (existing_total + F.sum(f"added.{name}").over(cumulative_window)).alias(
                name
            )
        )
    # Dates before a campaign's first new outcome have null totals and need no update.
    return joined_df.select(*_KEY_COLS, *totals).dropna()
