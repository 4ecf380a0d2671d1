"""Maintain the latest record for each customer as CSV uploads arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reachcast.frames import run_concurrently
from reachcast.settings import CUSTOMER_COL
from reachcast.sources.folders import stage
from reachcast.sources.keyed_table import KeyedTable
from reachcast.sources.tables import SCHEMAS, write_table
from reachcast.sources.uploads import Uploads
from reachcast.streaming.feeds import MicroBatch, FileSource, start_upserts

_SCHEMA = f"{SCHEMAS['new_customers']}, upload_id bigint, row_no bigint, uploaded_at timestamp_ntz"
_RECENCY_COLS = ("uploaded_at", "upload_id", "row_no")


def start(spark: SparkSession, source: FileSource, output_dir: str) -> StreamingQuery:
    """Upsert each customer's latest uploaded record; a late file never overwrites newer data.

    Files that lack required columns are quarantined in ``refused_files``, and invalid lines in
    ``rejected_lines``, both partitioned by batch.
    """
    table = _table(spark, output_dir)
    uploads_df = source.read(spark, "customer_uploads")
    return start_upserts(
        source,
        uploads_df,
        output_dir,
        table,
        partial(_build_upserts, table, output_dir),
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each customer's current features with their source upload and row number."""
    return _table(spark, output_dir).read()


def _table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/customers", [CUSTOMER_COL], _SCHEMA)


def _build_upserts(table: KeyedTable, output_dir: str, batch: MicroBatch) -> DataFrame:
    uploads = Uploads.from_table(batch.rows)
    records_df = stage(uploads.accepted_records(), batch.scratch)
    is_valid = col("reason").isNull()
    valid_df = records_df.where(is_valid)

    def quarantine(df: DataFrame, table_name: str) -> None:
        write_table(df, f"{output_dir}/{table_name}/batch={batch.number}")

    existing_df, *_ = run_concurrently(
        table.spark,
        lambda: table.lookup(valid_df.select(CUSTOMER_COL)),
        lambda: quarantine(uploads.refused_files(), "refused_files"),
        lambda: quarantine(records_df.where(~is_valid), "rejected_lines"),
    )
    combined_df = valid_df.select(
        *existing_df.columns, lit(True).alias("is_new")
    ).union(existing_df.withColumn("is_new", lit(False)))
    latest = F.max(struct(*_RECENCY_COLS, "is_new", *uploads.features.names))
    latest_df = (
        combined_df.groupBy(CUSTOMER_COL)
        .agg(latest.alias("latest"))
        .select(CUSTOMER_COL, "latest.*")
    )
    return latest_df.where("is_new").select(*existing_df.columns)
