"""Customer data ingestion and export: synthetic data, CSV files and JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachcast.jobs.requests import validate_requests
from reachcast.settings import CUSTOMER_COL
from reachcast.sources import synthetic
from reachcast.sources.csv_files import read_export, write_export
from reachcast.sources.folders import new_shared_path
from reachcast.sources.tables import read_table
from reachcast.sources.uploads import Uploads, campaign_columns


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic customer dataset with the same row count as the campaign history."""
    n_customers = read_table(spark, data_dir, "campaign_customers").count()
    return synthetic.generate_customers(spark, n_customers)


def generate_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic open labels for new customers using the strong and mild response rules."""
    rules = (synthetic.STRONG_RESPONSE, synthetic.MILD_RESPONSE)
    return read_table(spark, data_dir, "new_customers").select(
        CUSTOMER_COL,
        *(rule.probability().alias(f"{rule.name}_prob") for rule in rules),
        *(rule.outcome().alias(f"{rule.name}_opened") for rule in rules),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data rows of all CSV uploads into one typed DataFrame, flagging malformed rows."""
    uploads = Uploads.from_table(read_table(spark, data_dir, "customer_uploads"))
    return uploads.records().select(
        "upload_id", "row_no", *campaign_columns(), "malformed"
    )


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload's header for required training and scoring columns, listing any missing."""
    return Uploads.from_table(
        read_table(spark, data_dir, "customer_uploads")
    ).column_report()


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the campaign history as CSV twice to the same directory, then read it back."""
    customers_df = read_table(spark, data_dir, "campaign_customers")
    output_path = new_shared_path(spark, "export")
    write_export(customers_df, output_path)
    write_export(customers_df, output_path)
    return read_export(spark, output_path, customers_df.schema)


CSV_SINK_SQL = """
SELECT * REPLACE (nullif(campaign_channel, '') AS campaign_channel,
                  nullif(campaign_type, '') AS campaign_type)
FROM campaign_customers
"""


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed customer records from all accepted scoring requests."""
    requests_df = read_table(spark, data_dir, "score_requests")
    records_df, _ = validate_requests(requests_df, new_shared_path(spark, "requests"))
    return records_df


def json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors in the scoring requests, by request, record and field."""
    requests_df = read_table(spark, data_dir, "score_requests")
    _, errors_df = validate_requests(requests_df, new_shared_path(spark, "requests"))
    return errors_df
