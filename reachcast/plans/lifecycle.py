"""End-to-end jobs for training, retraining, evaluation, and batch and streaming scoring."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachcast.jobs.audience import build_audience
from reachcast.jobs.evaluate import evaluate
from reachcast.jobs.features import add_model_inputs
from reachcast.jobs.predict import predict, score_uploads
from reachcast.jobs.requests import score_batch_requests
from reachcast.jobs.retrain import retrain
from reachcast.jobs.study import study_models
from reachcast.jobs.train import train
from reachcast.jobs.upload_report import report_uploads
from reachcast.models.fitting import fit_model
from reachcast.models.store import FOREST, ModelStore
from reachcast.operators.campaigns import get_training_rows
from reachcast.operators.run_history import compare_run_logs
from reachcast.operators.sampling import stratified_split
from reachcast.operators.targeting import RANK
from reachcast.plans.transactions import ALL_FEATURES, FEATURE_NAMES
from reachcast.settings import CUSTOMER_COL, SCORE_COL, Settings
from reachcast.sources.folders import new_shared_path, scratch_folder
from reachcast.sources.run_log import RunLog
from reachcast.sources.tables import read_table
from reachcast.sources.uploads import Uploads
from reachcast.streaming import customers, scoring
from reachcast.streaming.feeds import FileSource

DAILY_FEATURES = replace(
    ALL_FEATURES, window_hours=24, window_transactions=3, as_of=datetime(2024, 7, 15)
)


def _read_campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_customers")


def _train_and_release_forest(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[str, str]:
    """Train and release the random forest. Return the model store and job output directories."""
    history = _read_campaign_history(spark, data_dir)
    root = new_shared_path(spark, "serving")
    train(history, f"{root}/models", f"{root}/runs", settings, model_names=[FOREST])
    return f"{root}/models", f"{root}/output"


def train_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train, save and log both models, and return their row counts and test AUC."""
    root = new_shared_path(spark, "training")
    return train(
        _read_campaign_history(spark, data_dir),
        f"{root}/models",
        f"{root}/runs",
        settings,
    )


def retrain_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the same retraining twice to simulate a retry, and report the run log changes."""
    root = new_shared_path(spark, "retraining")
    previous_runs = read_table(spark, data_dir, "training_runs")
    job_dirs = f"{root}/models", f"{root}/runs", f"{root}/evaluations"
    log = RunLog(spark, f"{root}/runs")
    log.append(previous_runs)
    retrain(_read_campaign_history(spark, data_dir), *job_dirs, "scheduled", settings)
    retrain(_read_campaign_history(spark, data_dir), *job_dirs, "scheduled", settings)
    return compare_run_logs(previous_runs, log.read(), settings.experiment)


def model_study_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare the baseline forest, tuned forest and boosted trees on the same split."""
    root = new_shared_path(spark, "study")
    job_dirs = f"{root}/models", f"{root}/runs", f"{root}/output"
    return study_models(_read_campaign_history(spark, data_dir), *job_dirs, settings)


def evaluate_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the saved forest's metrics and lift over random targeting on the saved holdout."""
    return evaluate(
        spark, *_train_and_release_forest(spark, data_dir, settings), settings
    )


def predict_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Predict each new customer's open probability with the saved forest."""
    new_customers = read_table(spark, data_dir, "new_customers")
    scores = predict(
        new_customers, *_train_and_release_forest(spark, data_dir, settings)
    )
    return scores.select(CUSTOMER_COL, "rejected", SCORE_COL)


def engineered_predict_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Score new customers with added transaction features, using the forest's saved settings."""
    history = _read_campaign_history(spark, data_dir)
    root = new_shared_path(spark, "serving")
    transactions = read_table(spark, data_dir, "card_transactions")
    with scratch_folder(spark) as scratch_dir:
        settings = replace(settings, engineering=DAILY_FEATURES)
        history, settings = add_model_inputs(
            history, transactions, settings, scratch_dir
        )
        labelled_df = get_training_rows(history, settings.features)
        split_config = settings.splits
        train_df = stratified_split(
            labelled_df, split_config.test_fraction, split_config.seed
        ).where("NOT is_test")
        forest = fit_model(train_df, settings.forest, settings.features)
    ModelStore(spark, f"{root}/models").save({FOREST: forest})

    new_customers = read_table(spark, data_dir, "new_customers")
    scores = predict(
        new_customers, f"{root}/models", f"{root}/output", transactions=transactions
    )
    return scores.select(CUSTOMER_COL, *FEATURE_NAMES, "rejected", SCORE_COL)


def pinned_model_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Score with the served forest, retrain, then score with the pinned and new versions."""
    history = _read_campaign_history(spark, data_dir)
    root = new_shared_path(spark, "serving")
    models_dir = f"{root}/models"
    log_dir = f"{root}/runs"

    def with_score(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
        return predict(df, model_path, f"{root}/{output_col}").withColumn(
            output_col, col(SCORE_COL)
        )

    train(history, models_dir, log_dir, settings, model_names=[FOREST])
    pinned_path = RunLog(spark, log_dir).read().first().model_path
    scores = with_score(
        read_table(spark, data_dir, "new_customers"), models_dir, "prob_original"
    )
    balanced_settings = replace(
        settings, forest=replace(settings.forest, class_weight="balanced")
    )
    train(history, models_dir, log_dir, balanced_settings, model_names=[FOREST])
    scores = with_score(
        with_score(scores, pinned_path, "prob_pinned"), models_dir, "prob_current"
    )
    return scores.select(CUSTOMER_COL, "prob_original", "prob_pinned", "prob_current")


def strict_scoring_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each uploaded line's status and score, rejecting any file with an unseen level."""
    root = new_shared_path(spark, "serving")
    train_df = get_training_rows(
        _read_campaign_history(spark, data_dir), settings.features
    )
    forest = fit_model(train_df, settings.forest, settings.features)
    ModelStore(spark, f"{root}/models").save({FOREST: forest})
    uploads = Uploads.from_table(
        read_table(spark, data_dir, "customer_uploads"), settings.features
    )
    return score_uploads(uploads, f"{root}/models", f"{root}/output", strict=True)


def audience_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build the next campaign's audience from the top 30% of new customers by forest score."""
    audience = build_audience(
        read_table(spark, data_dir, "new_customers"),
        *_train_and_release_forest(spark, data_dir, settings),
        settings.targeting.fraction,
        settings.economics,
    )
    return audience.select(RANK, CUSTOMER_COL, SCORE_COL, "expected_profit")


def upload_report_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report audience size, capture rate and profit for each uploaded file."""
    uploads = Uploads.from_table(
        read_table(spark, data_dir, "customer_uploads"), settings.features
    )
    return report_uploads(
        uploads, *_train_and_release_forest(spark, data_dir, settings), settings
    )


def batch_request_job(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the response to each batch scoring request."""
    requests = read_table(spark, data_dir, "score_requests")
    return score_batch_requests(
        requests, *_train_and_release_forest(spark, data_dir, settings)
    )


def score_stream(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Replay all single-customer scoring requests as a stream and return the responses."""
    models_dir, output_dir = _train_and_release_forest(spark, data_dir, settings)
    with FileSource.replaying(spark, data_dir, "score_requests") as source:
        scoring.start(spark, source, models_dir, output_dir).awaitTermination()
    return scoring.read(spark, output_dir)


def upload_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads from a stream and return the latest record for each customer."""
    output_dir = new_shared_path(spark, "customers")
    with FileSource.replaying(spark, data_dir, "customer_uploads") as source:
        customers.start(spark, source, output_dir).awaitTermination()
    return customers.read(spark, output_dir)
