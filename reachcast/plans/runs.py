"""Training run logging and reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachcast.functions.clock import timestamp_ntz_lit
from reachcast.operators import run_history
from reachcast.settings import Settings
from reachcast.sources.folders import new_shared_path
from reachcast.sources.run_log import RunLog
from reachcast.sources.tables import read_table


def run_log(
    spark: SparkSession,
    data_dir: str,
    first_batch_cutoff: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Build a run log from two overlapping batches: runs before the cutoff, then all runs."""
    runs = read_table(spark, data_dir, "training_runs")
    log = RunLog(spark, new_shared_path(spark, "runs"))
    log.append(runs.where(col("start_time") < timestamp_ntz_lit(first_batch_cutoff)))
    log.append(runs)
    metadata_cols = ["run_id", "experiment", "start_time", "run_name"]
    return log.read().select(
        *metadata_cols, "roc_auc", run_history.params_text(), "model_path"
    )


RUN_LOG_SQL = """
SELECT DISTINCT run_id, experiment, start_time, run_name, roc_auc,
       coalesce(array_to_string(
           [concat(p.param_name, '=', p.param_value) FOR p IN params IF p IS NOT NULL], ';'), '')
           AS params_text,
       model_path
FROM training_runs
"""


def performance_history(
    spark: SparkSession, data_dir: str, experiment: str = Settings.experiment
) -> DataFrame:
    """Return an experiment's AUC history, oldest run first."""
    return run_history.performance_history(
        read_table(spark, data_dir, "training_runs"), experiment
    )


PERFORMANCE_HISTORY_SQL = """
SELECT run_id, row_number() OVER (ORDER BY start_time, run_id) AS run_no, start_time,
       coalesce(run_name, 'unknown') AS run_name,
       CASE WHEN NOT isnan(roc_auc) THEN roc_auc END AS roc_auc
FROM (SELECT DISTINCT * FROM training_runs WHERE experiment = 'open_model')
"""


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count, best run and latest AUC per experiment and model name."""
    return run_history.best_runs(read_table(spark, data_dir, "training_runs"))


BEST_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT *, roc_auc BETWEEN 0 AND 1 AS measured FROM training_runs)
SELECT experiment, coalesce(run_name, 'unknown') AS run_name, count(*) AS n_runs,
       count(*) FILTER (measured) AS measured_runs,
       first(run_id ORDER BY roc_auc DESC, run_id) FILTER (measured) AS best_run_id,
       max(roc_auc) FILTER (measured) AS best_roc_auc,
       first(model_path ORDER BY roc_auc DESC, run_id) FILTER (measured) AS best_model_path,
       last(roc_auc ORDER BY start_time, run_id) FILTER (measured) AS latest_roc_auc
FROM runs GROUP BY 1, 2
"""
