"""Select the top-scoring fraction of candidates and measure the outcome of targeting them.

These operators take a score column rather than a model, so they work with any scorer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    first,
    floor,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reachcast.frames import require_columns
from reachcast.functions.money import money_columns
from reachcast.functions.validity import (
    all_of,
    is_binary_flag,
    is_probability,
    is_flag_set,
)
from reachcast.operators.ranking import (
    GROUP_SIZE,
    ROW_RANK,
    top_n_per_group,
    rank_at_cutoffs,
    rank_rows,
)
from reachcast.operators.score_columns import fill_missing_scores, unpivot_scores
from reachcast.settings import (
    CUSTOMER_COL,
    LABEL_COL,
    SCORE_COL,
    EconomicsConfig,
    check_fraction,
)

RANK = "audience_rank"
SELECTED = "selected"
CANDIDATES = "candidates"


def audience_size(n_candidates: Column, fraction: float) -> Column:
    """Return floor(fraction * n), computed in double precision, so 35% of 180 is 62."""
    return floor(n_candidates * float(fraction))


@dataclass(frozen=True)
class Selection:
    """An audience selection rule.

    Candidates are the rows whose score is a valid probability. Within each ``by`` group, the
    audience is the top floor(fraction * n) candidates by score descending, then ``key`` ascending.
    """

    score: str = SCORE_COL
    key: str = CUSTOMER_COL
    fraction: float = 0.3
    by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        check_fraction("fraction", self.fraction)

    @property
    def order(self) -> list[Column | str]:
        """Ascending sort keys that put the highest-scoring candidate first."""
        return [-col(self.score), self.key]

    def size(self, n_candidates: Column) -> Column:
        """Return the audience size for the given candidate count."""
        return audience_size(n_candidates, self.fraction)

    def candidates(self, scored_df: DataFrame) -> DataFrame:
        """Return the rows whose score is a valid probability."""
        require_columns(scored_df, [self.score, self.key, *self.by])
        return scored_df.where(is_probability(self.score))

    def audience(self, scored_df: DataFrame) -> DataFrame:
        """Return the selected rows with a 1-based ``audience_rank``."""
        top_df = top_n_per_group(
            self.candidates(scored_df), self.order, self.size, self.by
        )
        return top_df.withColumnRenamed(ROW_RANK, RANK).drop(GROUP_SIZE)

    def mark(self, scored_df: DataFrame) -> DataFrame:
        """Return all candidates with a ``selected`` flag and a per-group ``candidates`` count."""
        candidates_df = self.candidates(scored_df)
        ranked_df = rank_at_cutoffs(
            candidates_df, self.order, lambda n: [self.size(n)], self.by
        )
        return self._with_marks(ranked_df).drop(ROW_RANK)

    def mark_and_rank(self, scored_df: DataFrame) -> DataFrame:
        """Like :meth:`mark`, but add every candidate's ``audience_rank``. Requires a full sort."""
        ranked_df = rank_rows(self.candidates(scored_df), self.order, self.by)
        return self._with_marks(ranked_df).withColumnRenamed(ROW_RANK, RANK)

    def _with_marks(self, ranked_df: DataFrame) -> DataFrame:
        flagged_df = ranked_df.withColumn(
            SELECTED, col(ROW_RANK) <= self.size(col(GROUP_SIZE))
        )
        return flagged_df.withColumnRenamed(GROUP_SIZE, CANDIDATES)


def preview_audience(
    scored_df: DataFrame,
    score_col: str,
    key_col: str,
    fraction: float = 0.3,
    limit: int = 20,
) -> DataFrame:
    """Return the top ``limit`` audience members, ranked, using top-k to avoid a full sort."""
    selection = Selection(score_col, key_col, fraction)
    candidates_df = selection.candidates(scored_df)
    n_rows = min(limit, math.floor(fraction * candidates_df.count()))
    top_df = candidates_df.orderBy(*selection.order).limit(n_rows)
    return top_df.withColumn(RANK, row_number().over(Window.orderBy(*selection.order)))


def with_customer_details(preview_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Left join customer columns onto a preview; unmatched customers get nulls.

    The preview and its matches are bounded in size, so both are broadcast to avoid a shuffle.
    """
    matched_df = customers_df.join(
        broadcast(preview_df.select(CUSTOMER_COL)), CUSTOMER_COL, "left_semi"
    )
    return preview_df.join(broadcast(matched_df), CUSTOMER_COL, "left")


def compute_audience_outcome(
    flagged_df: DataFrame,
    selection: Selection,
    economics: EconomicsConfig = EconomicsConfig(),
    *,
    estimate_unlabelled: bool = False,
    label: str = LABEL_COL,
) -> DataFrame:
    """Aggregate sends, captured opens and financial metrics per group of flagged candidates.

    Financial metrics are based on ``expected_opens``, the audience's observed opens. With
    ``estimate_unlabelled``, a group with no labels uses the sum of its audience's scores instead.
    """
    is_selected = col(SELECTED)
    is_opened = is_flag_set(label)
    totals_df = flagged_df.groupBy(*selection.by).agg(
        count("*").alias("scored_rows"),
        count_if(is_selected).alias("sends"),
        (count_if(is_binary_flag(label)) > 0).alias("has_labels"),
        count_if(is_opened).alias("total_opens"),
        count_if(is_selected & is_opened).alias("audience_opens"),
        zeroifnull(F.sum(when(is_selected, col(selection.score)))).alias(
            "predicted_opens"
        ),
    )
    use_observed = col("has_labels") | lit(not estimate_unlabelled)
    opens = when(use_observed, col("audience_opens")).otherwise(col("predicted_opens"))
    return totals_df.withColumns(
        {
            "capture_rate": try_divide("audience_opens", "total_opens"),
            "expected_opens": opens,
            **money_columns(col("sends"), opens, economics),
        }
    )


def capture_by_model(
    scored_df: DataFrame,
    score_cols: Sequence[str],
    key_col: str,
    fraction: float = 0.3,
    label: str = LABEL_COL,
) -> DataFrame:
    """Compute the share of opens each model's audience captures, on rows scored by all models."""
    valid_df = scored_df.where(all_of(map(is_probability, score_cols)))
    selection = Selection("score", key_col, fraction, by=("score_name",))
    flagged_df = selection.mark(unpivot_scores(valid_df, score_cols, [key_col, label]))
    count_cols = ["sends", "total_opens", "audience_opens"]
    outcome_df = compute_audience_outcome(flagged_df, selection, label=label)
    return fill_missing_scores(
        outcome_df.select("score_name", *count_cols, "capture_rate"),
        score_cols,
        count_cols,
    )


def fraction_sweep(
    scored_df: DataFrame,
    score_col: str,
    key_col: str,
    percentages: Sequence[int] = tuple(range(10, 51, 5)),
    economics: EconomicsConfig = EconomicsConfig(),
    label: str = LABEL_COL,
) -> DataFrame:
    """Compute cutoff, capture rate and profit for several audience sizes from a single ranking."""
    selection = Selection(score_col, key_col)

    def get_audience_sizes(n_candidates: Column) -> list[Column]:
        return [
            audience_size(n_candidates, percentage / 100) for percentage in percentages
        ]

    def build_metrics(percentage: int, size: Column) -> Column:
        is_selected = col(ROW_RANK) <= size
        return struct(
            lit(percentage).alias("top_pct"),
            count_if(is_selected).alias("sends"),
            F.min(when(is_selected, col(score_col))).alias("cutoff"),
            count_if(is_selected & is_flag_set(label)).alias("audience_opens"),
        )

    ranked_df = rank_at_cutoffs(
        selection.candidates(scored_df), selection.order, get_audience_sizes
    )
    metrics = array(
        *map(build_metrics, percentages, get_audience_sizes(col(GROUP_SIZE)))
    )
    totals_df = ranked_df.agg(
        metrics.alias("audiences"), count_if(is_flag_set(label)).alias("opens")
    )
    profit = money_columns(col("sends"), col("audience_opens"), economics)["profit"]
    return (
        totals_df.select(inline("audiences"), "opens")
        .withColumns(
            {"capture_rate": try_divide("audience_opens", "opens"), "profit": profit}
        )
        .drop("opens")
    )


def approximate_cutoffs(
    scored_df: DataFrame,
    score_cols: Sequence[str],
    fraction: float = 0.3,
    rank_error: float = 0.0001,
    label: str = LABEL_COL,
) -> DataFrame:
    """Estimate the top-``fraction`` cutoff per score column with a quantile sketch, not a sort.

    The cutoff is an observed score. Row and open counts at or above it are exact.
    """
    check_fraction("fraction", fraction)
    long_df = unpivot_scores(scored_df, score_cols, [label]).where(
        is_probability("score")
    )
    cutoff = percentile_approx("score", 1 - fraction, math.ceil(1 / rank_error))
    cutoffs_df = long_df.groupBy("score_name").agg(cutoff.alias("cutoff"))
    is_selected = col("score") >= col("cutoff")
    grouped = long_df.join(broadcast(cutoffs_df), "score_name").groupBy("score_name")
    report_df = grouped.agg(
        count("*").alias("scored_rows"),
        first("cutoff").alias("cutoff"),
        count_if(is_selected).alias("selected_rows"),
        count_if(is_selected & is_flag_set(label)).alias("selected_opens"),
    )
    return fill_missing_scores(
        report_df, score_cols, ["scored_rows", "selected_rows", "selected_opens"]
    )
