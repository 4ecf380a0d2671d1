"""Build the full targeting report for all uploaded files in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reachcast.frames import run_concurrently
from reachcast.functions.money import money_columns
from reachcast.models.store import FOREST, ModelStore
from reachcast.operators.backtest import lift_by_run, lift_over_control, monthly_opens
from reachcast.operators.targeting import (
    RANK,
    SELECTED,
    Selection,
    compute_audience_outcome,
)
from reachcast.settings import CUSTOMER_COL, SCORE_COL, EconomicsConfig, Settings
from reachcast.sources.folders import scratch_folder, stage
from reachcast.sources.tables import write_table
from reachcast.sources.uploads import Uploads


def report_uploads(
    uploads: Uploads,
    models_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    model_name: str = FOREST,
) -> DataFrame:
    """Validate and score each file, select its audience, and compute capture rate and profit.

    Writes and returns ``report``, with one row per file. Also writes ``refused_files``,
    ``rejected_lines`` and ``audience``, and for labelled files ``monthly_opens`` and ``lift`` (the
    backtest against random targeting) and ``control_test`` (the test against a random control).
    """
    spark = uploads.files.sparkSession
    targeting = settings.targeting
    model = ModelStore(spark, models_dir).load(model_name)
    selection = Selection(SCORE_COL, "row_no", targeting.fraction, by=("upload_id",))

    def write_output(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{output_dir}/{name}")

    with scratch_folder(spark) as scratch:
        lines = stage(model.score(uploads.accepted_records()), scratch)
        is_valid = col("reason").isNull()
        ranked = stage(selection.mark_and_rank(lines.where(is_valid)), scratch)
        labelled = ranked.where("has_labels")
        audience_cols = [
            "upload_id",
            RANK,
            "row_no",
            CUSTOMER_COL,
            SCORE_COL,
            *uploads.features.names,
        ]

        def run_backtest() -> None:
            opens_by_month = write_output(
                monthly_opens(labelled, selection, targeting), "monthly_opens"
            )
            write_output(lift_by_run(opens_by_month, selection.by), "lift")

        report, *_ = run_concurrently(
            spark,
            lambda: write_output(
                _build_report(uploads, ranked, selection, settings.economics), "report"
            ),
            lambda: write_output(
                ranked.where(SELECTED).select(*audience_cols), "audience"
            ),
            lambda: write_output(uploads.refused_files(), "refused_files"),
            lambda: write_output(
                lines.where(~is_valid).drop(SCORE_COL), "rejected_lines"
            ),
            lambda: write_output(
                lift_over_control(labelled, selection, targeting.seed), "control_test"
            ),
            run_backtest,
        )
    return report


def _build_report(
    uploads: Uploads,
    ranked: DataFrame,
    selection: Selection,
    economics: EconomicsConfig,
) -> DataFrame:
    """Build one report row per file, with null metrics for rejected files.

    A file's header determines whether it is labelled.
    """
    count_cols = [
        "scored_rows",
        "sends",
        "total_opens",
        "audience_opens",
        "predicted_opens",
    ]
    outcome = compute_audience_outcome(ranked, selection).select(
        "upload_id", "capture_rate", *count_cols
    )
    files = uploads.verdicts().join(outcome, "upload_id", "left").fillna(0, count_cols)

    has_labels = col("has_labels")
    opens = when(has_labels, col("audience_opens")).otherwise(col("predicted_opens"))
    metrics = {
        "scored_rows": col("scored_rows"),
        "sends": col("sends"),
        "has_labels": has_labels,
        "total_opens": when(has_labels, col("total_opens")),
        "audience_opens": opens,
        "capture_rate": col("capture_rate"),
        "profit": money_columns(col("sends"), opens, economics)["profit"],
    }
    metric_cols = [
        when(col("accepted"), value).alias(name) for name, value in metrics.items()
    ]
    return files.select("upload_id", "accepted", *metric_cols)
