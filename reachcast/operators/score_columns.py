"""Reshaping helpers for reports that compare multiple score columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reachcast.frames import create_local_df


def unpivot_scores(
    scored: DataFrame, scores: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot score columns into ``score_name`` and ``score`` to evaluate them all in one pass."""
    return scored.unpivot(list(id_cols), list(scores), "score_name", "score")


def fill_missing_scores(
    report: DataFrame, scores: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a report row for each missing score, with 0 in ``count_cols`` and nulls elsewhere."""
    score_names = create_local_df(
        report.sparkSession, [(name,) for name in scores], "score_name string"
    )
    return score_names.join(broadcast(report), "score_name", "left").fillna(
        0, list(count_cols)
    )
