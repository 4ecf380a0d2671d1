"""Weekly model monitoring: score drift from a baseline period (PSI) and ranking quality (AUC)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    date_sub,
    greatest,
    lit,
    log,
    size,
    weekday,
    when,
    zip_with,
)

from reachcast.functions.clock import timestamp_ntz_lit, whole_periods
from reachcast.functions.validity import is_probability
from reachcast.operators.metrics import filter_evaluable_rows, roc_auc
from reachcast.operators.ranking import GROUP_SIZE, ROW_RANK, rank_at_cutoffs
from reachcast.operators.score_columns import unpivot_scores
from reachcast.settings import LABEL_COL, SENT_COL, AlertConfig
from reachcast.sources.folders import stage

N_BINS = 10

# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty.
MIN_BIN_SHARE = 0.0001

_COMPARISON_DECIMALS = 9
_WEEK_KEYS = ("score_name", "week_start")


def compute_weekly_drift(
    scored_df: DataFrame,
    score_cols: Sequence[str],
    key_col: str,
    baseline_end: datetime,
    alert_config: AlertConfig = AlertConfig(),
    time_col: str = "scored_at",
    scratch: str | None = None,
) -> DataFrame:
    """Compute ``scored_rows``, ``psi``, ``roc_auc`` and alert flags per score and week.

    Weeks start on Monday. ``psi`` is the population stability index over the exact deciles of the
    scores before ``baseline_end``; it is null if there are none. The AUC covers only the rows that
    were sent and labelled.
    """
    day = col(time_col).cast("date")
    dated_df = scored_df.withColumns(
        {
            "week_start": date_sub(day, weekday(day)),
            "in_baseline": col(time_col) < timestamp_ntz_lit(baseline_end),
        }
    )
    unpivoted_df = unpivot_scores(
        dated_df,
        score_cols,
        [key_col, SENT_COL, LABEL_COL, "week_start", "in_baseline"],
    )
    unpivoted_df = unpivoted_df.where(is_probability("score"))

    # Safe to broadcast: the edges and the baseline have one row per score, regardless of input size.
    edges_df = _compute_decile_edges(unpivoted_df.where("in_baseline"), key_col)
    bin_index = size(F.filter("edges", lambda edge: edge < col("score"))).alias("bin")
    joined_df = unpivoted_df.join(broadcast(edges_df), "score_name", "left")
    counts_df = stage(
        joined_df.groupBy(*_WEEK_KEYS, "in_baseline", bin_index).count(), scratch
    )
    baseline_df = (
        counts_df.where("in_baseline")
        .groupBy("score_name")
        .agg(_bin_shares().alias("expected"))
    )
    row_count = F.sum("count").alias("scored_rows")
    weekly_df = counts_df.groupBy(*_WEEK_KEYS).agg(
        row_count, _bin_shares().alias("actual")
    )

    psi_terms = zip_with("actual", "expected", lambda a, b: (a - b) * log(a / b))
    psi = aggregate(psi_terms, lit(0.0), lambda total, term: total + term)
    auc_df = roc_auc(filter_evaluable_rows(unpivoted_df, "score"), "score", _WEEK_KEYS)
    report_df = weekly_df.join(broadcast(baseline_df), "score_name", "left").join(
        auc_df, list(_WEEK_KEYS), "left"
    )
    alert_flags = {
        "drift_alert": (
            F.round("psi", _COMPARISON_DECIMALS) > alert_config.max_psi
        ).eqNullSafe(True),
        "auc_alert": (
            F.round("roc_auc", _COMPARISON_DECIMALS) < alert_config.min_auc
        ).eqNullSafe(True),
    }
    return report_df.select(
        *_WEEK_KEYS, "scored_rows", psi.alias("psi"), "roc_auc"
    ).withColumns(alert_flags)


def _compute_decile_edges(baseline_df: DataFrame, key_col: str) -> DataFrame:
    """Return each score's values at ranks ceil(k * n / 10), sorting only the slices holding them."""

    def get_decile_ranks(group_size: Column) -> list[Column]:
        return [
            whole_periods(group_size * k + N_BINS - 1, N_BINS) for k in range(1, N_BINS)
        ]

    scores_df = baseline_df.select("score_name", "score", key_col)
    ranked_df = rank_at_cutoffs(
        scores_df, ["score", key_col], get_decile_ranks, ["score_name"]
    )
    edges = (
        F.max(when(col(ROW_RANK) <= k, col("score")))
        for k in get_decile_ranks(col(GROUP_SIZE))
    )
    return ranked_df.groupBy("score_name").agg(array(*edges).alias("edges"))


def _bin_shares() -> Column:
    bin_counts = (F.sum(when(col("bin") == i, col("count"))) for i in range(N_BINS))
    return array(
        *(greatest(count / F.sum("count"), lit(MIN_BIN_SHARE)) for count in bin_counts)
    )
