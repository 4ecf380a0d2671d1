"""Schemas and Parquet I/O for the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachcast.sources.folders import safe_overwrite_writer

_FEATURES_DDL = (
    "age bigint, income bigint, tenure bigint, last_purchase_days bigint, avg_order_value bigint, "
    "campaign_channel string, campaign_type string"
)

SCHEMAS = {
    "campaign_customers": f"customer_id bigint, {_FEATURES_DDL}, sent int, opened int",
    "new_customers": f"customer_id bigint, {_FEATURES_DDL}",
    "customer_uploads": (
        "upload_id bigint, uploaded_at timestamp_ntz, file_name string, csv_text string"
    ),
    "score_requests": (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, payload string"
    ),
    "card_transactions": (
        "tx_id bigint, user_id bigint, tx_time timestamp_ntz, amount double, is_fraud int, "
        "card_issue_date timestamp_ntz, received_at timestamp_ntz"
    ),
    "scored_contacts": (
        "contact_id bigint, campaign_id bigint, customer_id bigint, scored_at timestamp_ntz, "
        "forest_score double, tuned_score double, boosted_score double, sent int, opened int"
    ),
    "ab_outcomes": (
        "outcome_id bigint, campaign_id bigint, customer_id bigint, arm string, opened int, "
        "recorded_at timestamp_ntz"
    ),
    "training_runs": (
        "run_id bigint, experiment string, start_time timestamp_ntz, run_name string, "
        "roc_auc double, params array<struct<param_name: string, param_value: string>>, "
        "model_path string"
    ),
    "saved_forest": (
        "tree_id bigint, nodes array<struct<feature: string, threshold: double, left_child: int, "
        "right_child: int, n_rows: bigint, n_opened: bigint>>"
    ),
}

# The columns of ``scored_contacts`` that hold the probabilities logged by earlier models.
LOGGED_SCORE_COLS = ("forest_score", "tuned_score", "boosted_score")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a job's output as Parquet, overwriting any previous output, and read it back."""
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
