"""Monitor weekly drift and AUC for the served models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from reachcast.frames import require_columns
from reachcast.operators.drift import compute_weekly_drift
from reachcast.settings import LABEL_COL, SENT_COL, AlertConfig
from reachcast.sources.folders import scratch_folder
from reachcast.sources.tables import write_table


def monitor_drift(
    scored: DataFrame,
    score_cols: Sequence[str],
    key_col: str,
    output_dir: str,
    baseline_end: datetime,
    alert_config: AlertConfig = AlertConfig(),
) -> DataFrame:
    """Write and return the ``weekly`` drift and AUC of each score, and write the ``alerts``."""
    require_columns(scored, [*score_cols, key_col, "scored_at", SENT_COL, LABEL_COL])
    with scratch_folder(scored.sparkSession) as scratch:
        report = compute_weekly_drift(
            scored, score_cols, key_col, baseline_end, alert_config, scratch=scratch
        )
        weekly = write_table(report, f"{output_dir}/weekly")
    write_table(weekly.where("drift_alert OR auc_alert"), f"{output_dir}/alerts")
    return weekly
