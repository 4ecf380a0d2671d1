"""Reports on the training run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    nanvl,
    struct,
    transform,
    when,
)

from reachcast.functions.clock import epoch_micros
from reachcast.functions.validity import is_probability
from reachcast.operators.ranking import ROW_RANK, rank_rows


def run_name() -> Column:
    """Return the run name, or ``unknown`` if it is null."""
    return coalesce("run_name", lit("unknown")).alias("run_name")


def params_text() -> Column:
    """Format a run's parameters as semicolon-separated ``name=value`` pairs, in stored order."""

    def format_param(param: Column) -> Column:
        return concat_ws("", param.param_name, lit("="), param.param_value)

    return concat_ws(";", transform(array_compact("params"), format_param)).alias(
        "params_text"
    )


def get_experiment_runs(runs: DataFrame, experiment: str) -> DataFrame:
    """Return an experiment's runs without deduplicating. NaN metrics become null."""
    metric = nanvl("roc_auc", lit(None).cast("double")).alias("roc_auc")
    experiment_runs = runs.where(col("experiment") == experiment)
    return experiment_runs.select("run_id", "start_time", run_name(), metric)


def performance_history(runs: DataFrame, experiment: str) -> DataFrame:
    """Return an experiment's AUC history, with ``run_no`` numbering runs from oldest to newest."""
    experiment_runs = get_experiment_runs(runs, experiment)
    order = [epoch_micros(col("start_time")), "run_id"]
    ranked = rank_rows(experiment_runs.distinct(), order, like=experiment_runs)
    numbered = ranked.withColumnRenamed(ROW_RANK, "run_no")
    return numbered.select("run_id", "run_no", "start_time", "run_name", "roc_auc")


def best_runs(runs: DataFrame) -> DataFrame:
    """Return the run count, best run and latest AUC for each experiment and model name."""
    distinct_runs = runs.select(
        "run_id", "experiment", run_name(), "start_time", "roc_auc", "model_path"
    ).distinct()
    has_valid_auc = is_probability("roc_auc")
    auc_sort_key = struct(-col("roc_auc"), "run_id", "roc_auc", "model_path")
    time_sort_key = struct("start_time", "run_id", "roc_auc")
    best = F.min(when(has_valid_auc, auc_sort_key))
    latest = F.max(when(has_valid_auc, time_sort_key))
    return distinct_runs.groupBy("experiment", "run_name").agg(
        count("*").alias("n_runs"),
        count_if(has_valid_auc).alias("measured_runs"),
        best.run_id.alias("best_run_id"),
        best.roc_auc.alias("best_roc_auc"),
        best.model_path.alias("best_model_path"),
        latest.roc_auc.alias("latest_roc_auc"),
    )


def compare_run_logs(before: DataFrame, after: DataFrame, experiment: str) -> DataFrame:
    """Compare an experiment's runs across two snapshots of the log.

    Returns, per model name, the run count in each snapshot and the AUC of the latest new run.
    """
    snapshots = get_experiment_runs(before, experiment).withColumn(
        "is_before", lit(True)
    )
    snapshots = snapshots.union(
        get_experiment_runs(after, experiment).withColumn("is_before", lit(False))
    )
    runs = snapshots.groupBy("run_id", "start_time", "run_name", "roc_auc").agg(
        bool_or("is_before").alias("was_logged"),
        bool_or(~col("is_before")).alias("is_logged"),
    )
    new_run_sort_key = when(~col("was_logged"), struct("start_time", "run_id"))
    return runs.groupBy("run_name").agg(
        count_if("was_logged").alias("runs_before"),
        count_if("is_logged").alias("runs_after"),
        max_by("roc_auc", new_run_sort_key).alias("new_roc_auc"),
    )
