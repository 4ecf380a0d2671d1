"""Score single-customer requests as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when
from pyspark.sql.streaming import StreamingQuery

from reachcast.models.open_model import OpenModel
from reachcast.models.store import FOREST, ModelStore
from reachcast.sources.keyed_table import KeyedTable, id_range_bucket
from reachcast.sources.requests import (
    SINGLE_ENDPOINT,
    rejection_reason,
    stage_validated,
)
from reachcast.streaming.feeds import MicroBatch, FileSource, start_upserts

_SCHEMA = "request_id bigint, accepted boolean, open_probability double, payload string, reason string"


def start(
    spark: SparkSession,
    source: FileSource,
    models_dir: str,
    output_dir: str,
    model_name: str = FOREST,
) -> StreamingQuery:
    """Append one response per distinct request, scored by a model that is loaded once.

    Rejected requests are quarantined in the same write, so a restart cannot lose or duplicate
    responses or rejections.
    """
    model = ModelStore(spark, models_dir).load(model_name)
    table = _table(spark, output_dir)
    requests_df = source.read(spark, "score_requests").where(
        col("endpoint") == SINGLE_ENDPOINT
    )
    return start_upserts(
        source, requests_df, output_dir, table, partial(_score_requests, table, model)
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the response to each processed request; rejected requests have a null probability."""
    return (
        _table(spark, output_dir)
        .read()
        .select("request_id", "accepted", "open_probability")
    )


def read_rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the quarantined requests with their payload and rejection reason."""
    rejected_df = _table(spark, output_dir).read().where(~col("accepted"))
    return rejected_df.select("request_id", "payload", "reason")


def _table(spark: SparkSession, output_dir: str) -> KeyedTable:
    root = f"{output_dir}/replies"
    key_col = "request_id"
    return KeyedTable(
        spark,
        root,
        [key_col],
        _SCHEMA,
        locality=id_range_bucket(key_col),
        append_only=True,
    )


def _score_requests(
    table: KeyedTable, model: OpenModel, batch: MicroBatch
) -> DataFrame:
    new_requests_df = table.unknown(batch.rows)
    validated_df = stage_validated(
        new_requests_df, batch.scratch, features=model.encoding.features
    )
    records_df = validated_df.withColumn("record", get("records", 0)).select(
        "*", "record.*"
    )
    return model.score(records_df, "open_probability").select(
        "request_id",
        "accepted",
        "open_probability",
        when(~col("accepted"), col("payload")).alias("payload"),
        rejection_reason().alias("reason"),
    )
