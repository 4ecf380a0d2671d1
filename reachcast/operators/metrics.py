"""Binary classification metrics for scores that predict opens.

The functions expect a non-null score and a 0/1 label; use :func:`filter_evaluable_rows` to select
such rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reachcast.functions.validity import (
    all_of,
    is_binary_flag,
    is_probability,
    is_flag_set,
)
from reachcast.operators.score_columns import fill_missing_scores, unpivot_scores
from reachcast.operators.sliced_window import SlicedWindow
from reachcast.operators.slicing import SLICE
from reachcast.settings import LABEL_COL, SCORE_COL, SENT_COL
from reachcast.sources.folders import stage

CLASSES = (0, 1)


def filter_evaluable_rows(
    scored: DataFrame, *scores: str, label: str = LABEL_COL
) -> DataFrame:
    """Return rows flagged as sent that have a 0/1 label and a valid probability in each score."""
    return scored.where(
        is_flag_set(SENT_COL)
        & is_binary_flag(label)
        & all_of(map(is_probability, scores))
    )


def predicted_class(score: str = SCORE_COL) -> Column:
    """Return 1 if the score exceeds 0.5, else 0, or null if it is not a valid probability."""
    return when(is_probability(score), (col(score) > 0.5).cast("int"))


def roc_auc(
    scored: DataFrame,
    score: str = SCORE_COL,
    by: Sequence[str] = (),
    label: str = LABEL_COL,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact AUC (null if a class is absent) per group.

    Rows are first aggregated by distinct score to handle ties. Concordant pairs are then counted
    within slices of the score range, and finally across slices.
    """
    window = SlicedWindow.over(
        _score_counts(scored, score, by, label), [score], by, like=scored
    )
    per_slice = _count_concordant_pairs(window.rows, window.ordered_part, [*by, SLICE])
    per_group = _count_concordant_pairs(
        per_slice, Window.partitionBy(*by).orderBy(SLICE), by, col("half_wins")
    )
    return per_group.select(
        *by, "positives", "negatives", _auc_from_counts().alias("roc_auc")
    )


def compare_models(
    scored: DataFrame, scores: Sequence[str], label: str = LABEL_COL
) -> DataFrame:
    """Rank score columns by exact AUC on the same rows. Ties share a rank."""
    aucs = roc_auc(
        unpivot_scores(scored, scores, [label]), "score", ["score_name"], label
    )
    rank = F.rank().over(Window.orderBy(desc("roc_auc")))
    return fill_missing_scores(aucs, scores, ["positives", "negatives"]).select(
        "score_name",
        (col("positives") + col("negatives")).alias("n_rows"),
        "positives",
        "roc_auc",
        when(col("roc_auc").isNotNull(), rank).alias("auc_rank"),
    )


def approximate_auc(
    scored: DataFrame,
    scores: Sequence[str],
    max_error: float = 0.002,
    label: str = LABEL_COL,
) -> DataFrame:
    """Estimate each score's AUC within ``max_error`` in one pass, shuffling only quantile sketches.

    Each class is approximated by evenly spaced quantiles of its scores. This shifts its CDF, and
    therefore the AUC, by at most half the spacing plus the sketch's rank error, regardless of the
    distribution or ties. Each score is evaluated on the rows where it is a valid probability.
    """
    n_quantiles = math.ceil(2 / max_error)
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    valid_scores = unpivot_scores(scored, scores, [label]).where(
        is_probability("score")
    )
    class_stats = valid_scores.groupBy("score_name", label).agg(
        count("*").alias("n_rows"),
        percentile_approx("score", probabilities, 4 * n_quantiles).alias("quantiles"),
    )
    # Each quantile is weighted by its class size, so totals are n_quantiles times the true counts.
    quantiles = class_stats.select(
        "score_name", label, "n_rows", explode("quantiles").alias("score")
    )
    counts = quantiles.repartition("score_name").groupBy("score_name", "score")
    counts = counts.agg(
        F.sum(col("n_rows") * col(label)).alias("positives"),
        F.sum(col("n_rows") * (1 - col(label))).alias("negatives"),
    )
    pair_counts = _count_concordant_pairs(
        counts, Window.partitionBy("score_name").orderBy("score"), ["score_name"]
    )
    report = pair_counts.select(
        "score_name",
        expr(f"positives div {n_quantiles}").alias("positives"),
        expr(f"negatives div {n_quantiles}").alias("negatives"),
        _auc_from_counts().alias("approx_auc"),
    )
    return fill_missing_scores(report, scores, ["positives", "negatives"])


def roc_curve(
    scored: DataFrame, score: str = SCORE_COL, label: str = LABEL_COL
) -> DataFrame:
    """Compute ROC curve points, numbered by descending threshold with the origin as point 0.

    An intermediate point is dropped when the steps before and after it are equal. The input is
    scanned once, to aggregate counts per score.
    """
    positives = col("positives")
    negatives = col("negatives")
    counts = stage(_score_counts(scored, score, (), label))
    score_window = (
        SlicedWindow.over(counts, [score])
        .with_running_totals(opens=positives, others=negatives)
        .with_trailing_totals(
            lower_positives=(positives, 1), lower_negatives=(negatives, 1)
        )
    )
    is_max_score = col("opens") + col("others") == col("opens_total") + col(
        "others_total"
    )
    step_changed = (positives != col("lower_positives")) | (
        negatives != col("lower_negatives")
    )
    point_window = (
        score_window.restarted()
        .where(is_max_score | step_changed)
        .with_running_totals(points=lit(1))
    )

    false_positives = col("others_total") - col("others") + negatives
    true_positives = col("opens_total") - col("opens") + positives
    points = point_window.result().select(
        (col("points_total") - col("points") + 1).alias("point_no"),
        col(score).alias("threshold"),
        false_positives.alias("false_positives"),
        true_positives.alias("true_positives"),
        try_divide(false_positives, "others_total").alias("fpr"),
        try_divide(true_positives, "opens_total").alias("tpr"),
    )
    zero = lit(0)
    origin_rates = [
        try_divide(zero, F.sum(class_count)) for class_count in (negatives, positives)
    ]
    return points.union(counts.agg(zero, lit(None), zero, zero, *origin_rates))


def confusion_matrix(
    scored: DataFrame, score: str = SCORE_COL, label: str = LABEL_COL
) -> DataFrame:
    """Count rows for all four combinations of actual and predicted class, including zeros."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            _confusion_cell(actual, predicted).alias("n_rows"),
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return _count_confusion_cells(scored, score, label).select(inline(array(*cells)))


def classification_report(
    scored: DataFrame, score: str = SCORE_COL, label: str = LABEL_COL
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages.

    Accuracy is reported in the F1 column. A ratio with a zero denominator is 0.
    """

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def build_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
        aliases = ("precision_score", "recall_score", "f1_score")
        metric_cols = [
            metric.alias(alias) for metric, alias in zip(metrics, aliases, strict=True)
        ]
        return struct(
            lit(name).alias("row_name"), *metric_cols, support.alias("support")
        )

    supports, class_metrics = [], []
    for value in CLASSES:
        tp = _confusion_cell(value, value)
        support, n_predicted = tp + _confusion_cell(
            value, 1 - value
        ), tp + _confusion_cell(1 - value, value)
        f1_score = safe_divide(2 * tp, support + n_predicted)
        supports.append(support)
        class_metrics.append(
            [safe_divide(tp, n_predicted), safe_divide(tp, support), f1_score]
        )

    total = supports[0] + supports[1]
    null_metric = lit(None).cast("double")
    metric_pairs = list(zip(*class_metrics, strict=True))
    weighted_avgs = [
        safe_divide(a * supports[0] + b * supports[1], total) for a, b in metric_pairs
    ]
    report_rows = array(
        *(
            build_row(f"class_{value}", class_metrics[value], supports[value])
            for value in CLASSES
        ),
        build_row(
            "accuracy",
            [
                null_metric,
                null_metric,
                safe_divide(_confusion_cell(0, 0) + _confusion_cell(1, 1), total),
            ],
            total,
        ),
        build_row("macro_avg", [(a + b) / 2 for a, b in metric_pairs], total),
        build_row("weighted_avg", weighted_avgs, total),
    )
    return _count_confusion_cells(scored, score, label).select(inline(report_rows))


def _score_counts(
    scored: DataFrame, score: str, by: Sequence[str], label: str
) -> DataFrame:
    """Count positives and negatives per distinct score."""
    return scored.groupBy(*by, score).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )


def _count_concordant_pairs(
    bins: DataFrame,
    ascending_window: WindowSpec,
    by: Sequence[str],
    within_bin_count: Column | None = None,
) -> DataFrame:
    """Aggregate score bins, adding 2 to ``half_wins`` per pair with a positive above a negative.

    ``within_bin_count`` is the same count within a bin. By default a bin is a single score, where
    each tied pair adds 1. Decimal arithmetic keeps the count exact beyond 64 bits.
    """
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn(
        "below", coalesce(F.sum("negatives").over(preceding_window), lit(0))
    )
    positives = col("positives").cast("decimal(17,0)")
    if within_bin_count is None:
        weighted_pair_count = positives * (2 * col("below") + col("negatives"))
    else:
        weighted_pair_count = positives * (2 * col("below")) + within_bin_count
    return bins.groupBy(*by).agg(
        zeroifnull(F.sum("positives")).alias("positives"),
        zeroifnull(F.sum("negatives")).alias("negatives"),
        F.sum(weighted_pair_count).alias("half_wins"),
    )


def _auc_from_counts() -> Column:
    n_pairs = col("positives").cast("double") * col("negatives")
    return try_divide(col("half_wins").cast("double"), 2 * n_pairs)


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"cell_{actual}_{predicted}")


def _count_confusion_cells(scored: DataFrame, score: str, label: str) -> DataFrame:
    predictions = scored.withColumn("predicted", predicted_class(score))
    return predictions.agg(
        *(
            count_if((col(label) == a) & (col("predicted") == p)).alias(f"cell_{a}_{p}")
            for a in CLASSES
            for p in CLASSES
        )
    )
