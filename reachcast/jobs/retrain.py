"""Periodic retraining job: train, replace the served models, append to the run log and evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reachcast.jobs.evaluate import evaluate_release
from reachcast.jobs.train import train
from reachcast.models.store import ModelStore
from reachcast.settings import Settings
from reachcast.sources.versions import VersionedDir


def retrain(
    customers: DataFrame,
    models_dir: str,
    run_log_dir: str,
    evaluations_dir: str,
    training_id: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and then evaluate, stopping at the first stage that fails; return the training summary.

    ``training_id`` identifies the period, such as ``2024-W27``. A rerun with the same id skips
    completed stages, so a scheduler can safely retry the job.
    """
    spark = customers.sparkSession
    summary = train(
        customers, models_dir, run_log_dir, settings, training_id=training_id
    )
    evaluations = VersionedDir(spark, evaluations_dir)
    if not evaluations.has(training_id):
        release = ModelStore(spark, models_dir).release_of(training_id)
        with evaluations.publish(training_id) as output_dir:
            evaluate_release(release, output_dir, settings)
    return summary
