"""Write transaction features and update them incrementally as new transactions arrive."""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reachcast.frames import MissingColumnsError, require_columns
from reachcast.operators.transactions import (
    get_derivable_features,
    engineer_features,
    get_input_columns,
    get_enabled_features,
    with_latest_features,
)
from reachcast.settings import (
    FeatureEngineeringConfig,
    FeatureConfig,
    Settings,
    TransactionColumns,
)
from reachcast.sources.csv_files import CSV_ERROR_COL, read_csv
from reachcast.sources.folders import scratch_folder, stage
from reachcast.sources.keyed_table import KeyedTable
from reachcast.sources.tables import SCHEMAS, write_table

MERGE_ACTION_COLUMN = "merge_action"


def write_transaction_features(
    transactions: DataFrame,
    output_path: str,
    config: FeatureEngineeringConfig = FeatureEngineeringConfig(),
) -> DataFrame:
    """Write and return the deduplicated transactions with the configured feature columns."""
    return write_table(engineer_features(transactions, config), output_path)


def write_customer_features(
    customers: DataFrame,
    transactions: DataFrame,
    output_path: str,
    config: FeatureEngineeringConfig = FeatureEngineeringConfig(),
) -> DataFrame:
    """Write and return the customers, enriched with the features of their latest transaction."""
    return write_table(
        with_latest_features(customers, transactions, config), output_path
    )


def import_transactions(
    spark: SparkSession,
    path: str,
    output_dir: str,
    config: FeatureEngineeringConfig = FeatureEngineeringConfig(),
) -> DataFrame:
    """Load CSV exports, then write and return typed, deduplicated ``transactions`` with features.

    Invalid lines are written to ``rejected``; see :func:`read_transaction_csv`.
    """
    with scratch_folder(spark) as scratch:
        valid_rows = read_transaction_csv(
            spark, path, config, f"{output_dir}/rejected", scratch
        )
        return write_transaction_features(
            valid_rows, f"{output_dir}/transactions", config
        )


def read_transaction_csv(
    spark: SparkSession,
    path: str,
    config: FeatureEngineeringConfig,
    rejected_dir: str,
    scratch: str,
) -> DataFrame:
    """Read transactions from a CSV file, or a directory of CSV files whose headers may differ.

    Every file must have the columns required by the configured features; unknown ones are dropped.
    Lines with invalid quoting, the wrong field count, an unparseable value or no id are written to
    ``rejected_dir`` with the ``reason`` and the raw ``line``.
    """
    column_mapping = dict(
        zip(astuple(TransactionColumns()), astuple(config.columns), strict=True)
    )
    schema = StructType()
    for field in StructType.fromDDL(SCHEMAS["card_transactions"]):
        schema.add(
            column_mapping.get(field.name, field.name),
            field.dataType,
            field.name != "tx_id",
        )
    input_cols = get_input_columns(get_enabled_features(config), config)
    required_cols = list(dict.fromkeys([config.columns.key, *input_cols]))
    lines = read_csv(
        spark, path, schema, required=required_cols, strict_values=True, scratch=scratch
    )
    lines = stage(
        lines.select(*(n for n in schema.names if n in lines.columns), CSV_ERROR_COL),
        scratch,
    )
    error = col(CSV_ERROR_COL)
    rejected = lines.where(error.isNotNull()).select(
        error.cause.alias("reason"), f"{CSV_ERROR_COL}.line"
    )
    write_table(rejected, rejected_dir)
    return lines.where(error.isNull()).drop(CSV_ERROR_COL)


def add_model_inputs(
    customers: DataFrame,
    transactions: DataFrame,
    settings: Settings = Settings(),
    scratch: str | None = None,
) -> tuple[DataFrame, Settings]:
    """Enable feature engineering for training.

    Returns the customers with their latest transaction's features (0 if missing), and settings that
    list them as numeric features. Features are computed over the full history, before any split.
    A model fitted with these settings stores the feature engineering config.
    """
    config = settings.engineering.pinned()
    feature_names = get_derivable_features(transactions, config)
    numeric = tuple(dict.fromkeys([*settings.features.numeric, *feature_names]))
    features = replace(settings.features, numeric=numeric, derived_by=config)
    enriched = with_model_inputs(customers, transactions, features)
    return stage(enriched, scratch), replace(settings, features=features)


def with_model_inputs(
    customers: DataFrame, transactions: DataFrame | None, features: FeatureConfig
) -> DataFrame:
    """Add the transaction features listed in ``features``, using the training-time config."""
    if (config := features.derived_by) is None:
        return customers
    feature_names = [
        name for name in get_enabled_features(config) if name in features.numeric
    ]
    if transactions is None:
        raise MissingColumnsError(
            feature_names, "The model needs transactions to derive them from"
        )
    require_columns(transactions, get_input_columns(feature_names, config))
    return with_latest_features(customers, transactions, config).fillna(
        0, feature_names
    )


class FeatureTable:
    """A persisted table of transactions and their features that supports incremental merges.

    ``config`` applies when the table is built. It is saved along with its reference date, and
    merges use the saved config. ``merge_action`` records the last change to a row: ``kept`` if
    unchanged since the build, ``inserted`` if added by a merge, or ``refreshed`` if recomputed
    because a merge added another transaction for the same user.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        config: FeatureEngineeringConfig = FeatureEngineeringConfig(),
    ) -> None:
        self.spark = spark
        self.config = config
        key_col = config.columns.key
        user_col = config.columns.user
        locality_expr = f"coalesce(string(`{user_col}`), string(`{key_col}`))"
        self._table = KeyedTable(spark, root, [key_col], locality=locality_expr)

    def exists(self) -> bool:
        """Return whether the table has been built."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the current row for each transaction."""
        return self._table.read()

    def build(self, transactions: DataFrame) -> None:
        """Build the table from the full transaction history, replacing any existing contents."""
        config = self.config.pinned()
        rows = engineer_features(transactions, config)
        self._table.replace(
            rows.withColumn(MERGE_ACTION_COLUMN, lit("kept")), config.to_json()
        )

    def merge(self, batch: DataFrame) -> None:
        """Insert new transactions, including late arrivals, and recompute only the affected users.

        The merge is atomic, and is a no-op if the batch has no new transactions.
        """
        with scratch_folder(self.spark) as scratch:
            new_rows = stage(self._table.unknown(batch), scratch)
            if new_rows.isEmpty():
                return
            config = FeatureEngineeringConfig.from_json(self._table.note())
            existing_rows = self._table.lookup(new_rows, [config.columns.user])
            histories = new_rows.withColumn(
                MERGE_ACTION_COLUMN, lit("inserted")
            ).unionByName(
                existing_rows.select(*new_rows.columns).withColumn(
                    MERGE_ACTION_COLUMN, lit("refreshed")
                )
            )
            changes = engineer_features(
                stage(histories, scratch), config, has_repeats=False
            )
            self._table.upsert(changes, "merge")
