"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachcast.jobs import features as feature_jobs
from reachcast.jobs.assignment import assign_arms
from reachcast.jobs.audience import build_audience, report_audience
from reachcast.jobs.evaluate import evaluate
from reachcast.jobs.monitor import monitor_drift
from reachcast.jobs.predict import explain, predict, score_uploads
from reachcast.jobs.requests import score_batch_requests, validate_requests
from reachcast.jobs.retrain import retrain
from reachcast.jobs.study import study_models, tune_forest
from reachcast.jobs.train import train
from reachcast.jobs.upload_report import report_uploads
from reachcast.models.encoding import Encoding
from reachcast.models.store import FOREST, ModelStore
from reachcast.operators.experiments import compare_arms
from reachcast.operators.run_history import performance_history
from reachcast.session import build_session
from reachcast.settings import (
    CUSTOMER_COL,
    SCORE_COL,
    FeatureEngineeringConfig,
    Settings,
    load_settings,
    apply_overrides,
)
from reachcast.sources import synthetic
from reachcast.sources.csv_files import read_csv, write_export
from reachcast.sources.folders import scratch_folder, stage
from reachcast.sources.run_log import RunLog
from reachcast.sources.tables import SCHEMAS, write_table
from reachcast.sources.uploads import Uploads
from reachcast.streaming import customers, experiments, scoring, user_profiles, velocity
from reachcast.streaming.feeds import FileSource

_SYNTHETIC_RULES = {
    rule.name: rule for rule in (synthetic.STRONG_RESPONSE, synthetic.MILD_RESPONSE)
}

_OPTIONS = {
    "input": {
        "required": True,
        "help": "input table, or the folder that a stream watches",
    },
    "output": {
        "required": True,
        "help": "folder for the results; a rerun replaces them",
    },
    "models": {
        "required": True,
        "help": "folder of releases; to read, also a logged model path",
    },
    "run-log": {"required": True, "help": "folder of the log of training runs"},
    "format": {
        "choices": ["parquet", "csv"],
        "help": "of the input table (default: by suffix)",
    },
    "multi-line": {"action": "store_true", "help": "CSV values may hold line breaks"},
    "transactions": {"help": "transactions whose features are added to the customers"},
    "transactions-format": {
        "choices": ["parquet", "csv"],
        "help": "(default: by suffix)",
    },
    "strict": {
        "action": "store_true",
        "help": "refuse levels that the model never saw",
    },
    "scores": {
        "nargs": "+",
        "default": [SCORE_COL],
        "help": "score columns (default: %(default)s)",
    },
    "baseline-end": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "an ISO date",
    },
    "max-psi": {"type": float, "help": "drift above which a week raises an alert"},
    "min-auc": {"type": float, "help": "AUC below which a week raises an alert"},
    "model": {
        "default": FOREST,
        "help": "name of the saved model (default: %(default)s)",
    },
    "training-id": {
        "help": "names this training, so that a retry trains and logs nothing twice"
    },
    "period": {"required": True, "help": "names this retraining, such as 2024-W27"},
    "score": {"default": SCORE_COL, "help": "score column (default: %(default)s)"},
    "key": {
        "default": CUSTOMER_COL,
        "help": "unique column that breaks ties (default: %(default)s)",
    },
    "fraction": {"type": float, "help": "share of the candidates to contact"},
    "cost-per-send": {"type": float, "help": "cost of one message"},
    "conversion-rate": {"type": float, "help": "share of opens that lead to an order"},
    "order-value": {"type": float, "help": "revenue from one order"},
    "rows": {
        "type": int,
        "default": 10_000,
        "help": "number of customers (default: %(default)s)",
    },
    "seed": {"type": int, "default": 42, "help": "random seed (default: %(default)s)"},
    "sent-share": {
        "type": float,
        "default": 0.8,
        "help": "share sent to (default: %(default)s)",
    },
    "rule": {
        "choices": list(_SYNTHETIC_RULES),
        "default": "strong",
        "help": "how predictable opens are",
    },
    "files-per-batch": {
        "type": int,
        "default": FileSource.files_per_batch,
        "help": "size of a batch",
    },
    "interval": {
        "help": "keep watching, such as '1 minute' (default: stop when caught up)"
    },
}

# CLI options that override the settings file, keyed by settings section.
_SETTINGS_OVERRIDES = {
    "targeting": ("fraction",),
    "economics": ("cost_per_send", "conversion_rate", "order_value"),
    "alerts": ("max_psi", "min_auc"),
}

_CUSTOMER_OPTIONS = (
    "input",
    "format",
    "multi-line",
    "transactions",
    "transactions-format",
)
_AUDIENCE_OPTIONS = ("fraction", "cost-per-send", "conversion-rate", "order-value")
_STREAM_OPTIONS = ("input", "output", "files-per-batch", "interval")


@dataclass
class CommandContext:
    """Spark session, parsed options, settings and temporary directory for one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace
    settings: Settings
    scratch: str

    def is_csv(self, path: str, format_option: str = "format") -> bool:
        """Check whether the path is CSV, using the format option if set, else the file suffix."""
        suffix = path.rstrip("/").rpartition(".")[2].lower()
        return (getattr(self.options, format_option) or suffix) == "csv"

    def table(self) -> DataFrame:
        """Read the input as a Parquet table."""
        return self.spark.read.parquet(self.options.input)

    def customers(self) -> DataFrame:
        """Read customers from Parquet or CSV. CSV input is staged so it is parsed only once."""
        if not self.is_csv(self.options.input):
            return self.table()
        schema = StructType.fromDDL(SCHEMAS["campaign_customers"])
        for col_name in (
            *self.settings.features.numeric,
            getattr(self.options, "score", SCORE_COL),
        ):
            if col_name not in schema.names:
                schema.add(col_name, "double")
        args = self.options
        df = read_csv(
            self.spark,
            args.input,
            schema,
            multi_line=args.multi_line,
            scratch=self.scratch,
        )
        return stage(df, self.scratch)

    def transactions(
        self, config: FeatureEngineeringConfig, output: str
    ) -> DataFrame | None:
        """Read transactions, if provided. Malformed CSV rows go to ``rejected_transactions``."""
        if not (path := self.options.transactions):
            return None
        if not self.is_csv(path, "transactions_format"):
            return self.spark.read.parquet(path)
        rejected_path = f"{output}/rejected_transactions"
        return feature_jobs.read_transaction_csv(
            self.spark, path, config, rejected_path, self.scratch
        )

    def transactions_for_model(self) -> DataFrame | None:
        """Read transactions using the model's saved feature config, if the model needs them."""
        model_path = ModelStore(self.spark, self.options.models).locate(
            self.options.model
        )
        config = Encoding.load(self.spark, model_path).derived_by
        return self.transactions(config, self.options.output) if config else None

    def model_inputs(self) -> tuple[DataFrame, Settings]:
        """Return customers and settings for training, adding transaction features if available."""
        customers_df = self.customers()
        transactions_df = self.transactions(
            self.settings.engineering, self.options.models
        )
        if transactions_df is None:
            return customers_df, self.settings
        return feature_jobs.add_model_inputs(
            customers_df, transactions_df, self.settings, self.scratch
        )

    def uploads(self) -> Uploads:
        """Read the input as a table of uploaded files or a directory of CSV files."""
        path = self.options.input
        features = self.settings.features
        if self.is_csv(path):
            return Uploads.from_folder(self.spark, path, features, self.scratch)
        return Uploads.from_table(self.table(), features)

    def feed(self) -> FileSource:
        """Return a streaming file source for the input directory."""
        return FileSource(
            self.options.input, self.options.files_per_batch, self.options.interval
        )


Command = Callable[[CommandContext], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("generate", "output", "format", "rows", "seed", "sent-share", "rule")
def _generate(call: CommandContext) -> DataFrame:
    """Generate a synthetic campaign history."""
    args = call.options
    history_df = synthetic.generate_campaign(
        call.spark, args.rows, args.seed, args.sent_share, _SYNTHETIC_RULES[args.rule]
    )
    write = write_export if call.is_csv(args.output) else write_table
    write(history_df, args.output)
    return history_df


@_register_command("train", *_CUSTOMER_OPTIONS, "models", "run-log", "training-id")
def _train(call: CommandContext) -> DataFrame:
    """Train, test, save and log the random forest and gradient-boosted tree models."""
    args, (history_df, settings) = call.options, call.model_inputs()
    return train(
        history_df, args.models, args.run_log, settings, training_id=args.training_id
    )


@_register_command("evaluate", "models", "model", "output", *_AUDIENCE_OPTIONS)
def _evaluate(call: CommandContext) -> DataFrame:
    """Evaluate a saved model on its holdout."""
    args = call.options
    return evaluate(call.spark, args.models, args.output, call.settings, args.model)


@_register_command(
    "retrain", *_CUSTOMER_OPTIONS, "models", "run-log", "output", "period"
)
def _retrain(call: CommandContext) -> DataFrame:
    """Train and then evaluate; safe to retry."""
    args, (history_df, settings) = call.options, call.model_inputs()
    return retrain(
        history_df, args.models, args.run_log, args.output, args.period, settings
    )


@_register_command("tune", *_CUSTOMER_OPTIONS, "models", "run-log", "output")
def _tune(call: CommandContext) -> DataFrame:
    """Grid search the random forest hyperparameters and save the best model."""
    args, (history_df, settings) = call.options, call.model_inputs()
    return tune_forest(history_df, args.models, args.run_log, args.output, settings)


@_register_command("study", *_CUSTOMER_OPTIONS, "models", "run-log", "output")
def _compare_models(call: CommandContext) -> DataFrame:
    """Compare the baseline forest, a tuned forest and boosted trees."""
    args, (history_df, settings) = call.options, call.model_inputs()
    return study_models(history_df, args.models, args.run_log, args.output, settings)


@_register_command("predict", *_CUSTOMER_OPTIONS, "models", "model", "output", "strict")
def _predict(call: CommandContext) -> DataFrame:
    """Predict each customer's open probability."""
    args = call.options
    customers_df = call.customers()
    transactions_df = call.transactions_for_model()
    return predict(
        customers_df,
        args.models,
        args.output,
        args.model,
        transactions=transactions_df,
        strict=args.strict,
    )


@_register_command("explain", *_CUSTOMER_OPTIONS, "models", "model", "output")
def _explain(call: CommandContext) -> DataFrame:
    """Compute per-feature contributions to each customer's score."""
    args = call.options
    customers_df = call.customers()
    transactions_df = call.transactions_for_model()
    return explain(
        customers_df, args.models, args.output, args.model, transactions=transactions_df
    )


@_register_command(
    "audience",
    *_CUSTOMER_OPTIONS,
    "models",
    "model",
    "output",
    "strict",
    *_AUDIENCE_OPTIONS,
)
def _build_audience(call: CommandContext) -> DataFrame:
    """Score customers and export the send list."""
    args = call.options
    fraction = call.settings.targeting.fraction
    economics = call.settings.economics
    predict_kwargs = {
        "transactions": call.transactions_for_model(),
        "strict": args.strict,
    }
    customers_df = call.customers()
    return build_audience(
        customers_df,
        args.models,
        args.output,
        fraction,
        economics,
        args.model,
        **predict_kwargs,
    )


@_register_command(
    "assign-arms", *_CUSTOMER_OPTIONS, "models", "model", "output", "fraction", "seed"
)
def _assign_arms(call: CommandContext) -> DataFrame:
    """Set up an A/B test with equal-sized score-based and random send lists."""
    args = call.options
    fraction = call.settings.targeting.fraction
    model = ModelStore(call.spark, args.models).load(args.model)
    features = model.encoding.features
    customers_df = feature_jobs.with_model_inputs(
        call.customers(), call.transactions_for_model(), features
    )
    return assign_arms(
        customers_df, model.score, args.output, fraction, args.seed, features
    )


@_register_command(
    "drift", "input", "output", "scores", "key", "baseline-end", "max-psi", "min-auc"
)
def _monitor_drift(call: CommandContext) -> DataFrame:
    """Report each score's weekly drift and AUC, with alerts."""
    args, alerts = call.options, call.settings.alerts
    return monitor_drift(
        call.table(), args.scores, args.key, args.output, args.baseline_end, alerts
    )


@_register_command(
    "audience-report",
    "input",
    "format",
    "multi-line",
    "output",
    "score",
    "key",
    *_AUDIENCE_OPTIONS,
)
def _audience_report(call: CommandContext) -> DataFrame:
    """Report capture and profit for the audience of an already scored table."""
    args = call.options
    fraction = call.settings.targeting.fraction
    economics = call.settings.economics
    return report_audience(
        call.customers(), args.output, args.score, args.key, fraction, economics
    )


@_register_command(
    "upload-report", "input", "format", "models", "model", "output", *_AUDIENCE_OPTIONS
)
def _upload_report(call: CommandContext) -> DataFrame:
    """Report on each file in an uploads table, or in a directory with --format csv."""
    args = call.options
    return report_uploads(
        call.uploads(), args.models, args.output, call.settings, args.model
    )


@_register_command(
    "score-uploads", "input", "format", "models", "model", "output", "strict"
)
def _score_uploads(call: CommandContext) -> DataFrame:
    """Score each CSV row in an uploads table, or in a directory with --format csv."""
    args = call.options
    return score_uploads(
        call.uploads(), args.models, args.output, args.model, strict=args.strict
    )


@_register_command("check-requests", "input", "output")
def _validate_requests(call: CommandContext) -> DataFrame:
    """Parse scoring requests into typed records and list validation errors."""
    _, errors_df = validate_requests(
        call.table(), call.options.output, call.settings.features
    )
    return errors_df


@_register_command("answer-batches", "input", "models", "model", "output")
def _score_batch_requests(call: CommandContext) -> DataFrame:
    """Process batch scoring requests in bulk."""
    args = call.options
    return score_batch_requests(call.table(), args.models, args.output, args.model)


@_register_command("features", "input", "output")
def _features(call: CommandContext) -> DataFrame:
    """Write transactions with their derived features."""
    config = call.settings.engineering
    return feature_jobs.write_transaction_features(
        call.table(), call.options.output, config
    )


@_register_command("import-transactions", "input", "output")
def _import_transactions(call: CommandContext) -> DataFrame:
    """Load transactions from CSV exports and write typed records with derived features."""
    args = call.options
    config = call.settings.engineering
    return feature_jobs.import_transactions(call.spark, args.input, args.output, config)


@_register_command("merge-features", "input", "output")
def _merge_features(call: CommandContext) -> None:
    """Merge a batch of transactions into a feature table, creating the table if needed."""
    table = feature_jobs.FeatureTable(
        call.spark, call.options.output, call.settings.engineering
    )
    load = table.merge if table.exists() else table.build
    load(call.table())


@_register_command("history", "run-log", "output")
def _history(call: CommandContext) -> DataFrame:
    """Write the experiment's model performance history."""
    runs_df = RunLog(call.spark, call.options.run_log).read()
    history_df = write_table(
        performance_history(runs_df, call.settings.experiment), call.options.output
    )
    return history_df.orderBy("run_no", ascending=False)


@_register_command("ab-test", "input", "output")
def _ab_test(call: CommandContext) -> DataFrame:
    """Check A/B test outcomes for statistical significance."""
    return write_table(compare_arms(call.table()), call.options.output)


@_register_command("score-stream", *_STREAM_OPTIONS, "models", "model")
def _score_stream(call: CommandContext) -> None:
    """Start or resume scoring single-customer requests as they arrive."""
    args = call.options
    scoring.start(
        call.spark, call.feed(), args.models, args.output, args.model
    ).awaitTermination()


@_register_command("velocity-stream", *_STREAM_OPTIONS)
def _velocity_stream(call: CommandContext) -> None:
    """Start or resume computing velocity counts for incoming transactions."""
    output_dir = call.options.output
    window_hours = call.settings.engineering.window_hours
    velocity.start(call.spark, call.feed(), output_dir, window_hours).awaitTermination()


@_register_command("profile-stream", *_STREAM_OPTIONS)
def _profile_stream(call: CommandContext) -> None:
    """Start or resume updating user profiles from incoming transactions."""
    output_dir = call.options.output
    window_size = call.settings.engineering.window_transactions
    user_profiles.start(
        call.spark, call.feed(), output_dir, window_size
    ).awaitTermination()


@_register_command("customer-stream", *_STREAM_OPTIONS)
def _customer_stream(call: CommandContext) -> None:
    """Start or resume upserting customer records from incoming uploads."""
    customers.start(call.spark, call.feed(), call.options.output).awaitTermination()


@_register_command("ab-test-stream", *_STREAM_OPTIONS)
def _ab_test_stream(call: CommandContext) -> None:
    """Start or resume tracking A/B tests from incoming outcomes."""
    experiments.start(call.spark, call.feed(), call.options.output).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reachcast", description="Decide whom a campaign contacts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--settings", help="TOML file with the parameters to change"
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _resolve_settings(args: argparse.Namespace) -> Settings:
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    overrides = {
        section: {name: provided_args[name] for name in names if name in provided_args}
        for section, names in _SETTINGS_OVERRIDES.items()
    }
    return apply_overrides(
        load_settings(args.settings) if args.settings else Settings(), overrides
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of any result. Returns the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        settings = _resolve_settings(args)
        spark = build_session()
        with scratch_folder(spark) as scratch_dir:
            result_df = args.run(CommandContext(spark, args, settings, scratch_dir))
            if result_df is not None:
                result_df.show(truncate=40)
    except (AnalysisException, FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"reachcast: {error}", file=sys.stderr)
        return 1
    return 0
