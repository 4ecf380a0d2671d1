import math

import pytest
from pyspark.sql.functions import col

from reachcast.frames import create_local_df
from reachcast.operators import campaigns, metrics
from tests.helpers import assert_same_rows


def make_scored_df(spark, scores, labels):
    return create_local_df(
        spark, zip(scores, labels, strict=True), "pred_open_prob double, opened int"
    )


def test_classification_metrics_match_hand_computed_values(spark):
    scores = [0.9, 0.8, 0.7, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
    df = make_scored_df(spark, scores, [1, 1, 0, 1, 0, 1, 0, 0, 0, 0])
    assert_same_rows(metrics.roc_auc(df).collect(), [(4, 6, 21.5 / 24)])
    points = sorted(metrics.roc_curve(df).collect())
    curve = [(point.false_positives, point.true_positives) for point in points]
    assert curve == [(0, 0), (0, 1), (0, 2), (1, 3), (2, 3), (2, 4), (6, 4)]
    expected_matrix = [(0, 0, 4), (0, 1, 2), (1, 0, 1), (1, 1, 3)]
    assert_same_rows(metrics.confusion_matrix(df).collect(), expected_matrix)


def test_auc_and_false_positive_rate_are_null_without_negatives(spark):
    df = make_scored_df(spark, [0.2, 0.6], [1, 1])
    assert_same_rows(metrics.roc_auc(df).collect(), [(2, 0, None)])
    points = [
        (0, None, 0, 0, None, 0.0),
        (1, 0.6, 0, 1, None, 0.5),
        (2, 0.2, 0, 2, None, 1.0),
    ]
    assert_same_rows(metrics.roc_curve(df).collect(), points)


def test_models_with_equal_auc_share_a_rank(spark):
    score = col("pred_open_prob")
    df = make_scored_df(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])
    df = df.withColumns({"plain": score, "squared": score**2, "reversed": 1 - score})
    ranked_df = metrics.compare_models(df, ["plain", "squared", "reversed"])
    expected = [("plain", 0.75, 1), ("squared", 0.75, 1), ("reversed", 0.25, 3)]
    assert_same_rows(
        ranked_df.select("score_name", "roc_auc", "auc_rank").collect(), expected
    )


def test_box_plot_stats_match_hand_computed_values(spark):
    df = create_local_df(
        spark, [(v, 1) for v in (1, 2, 3, 4, 5, 100)], "income bigint, opened int"
    )
    stats_df = campaigns.compute_box_plot_stats(df, ["income"])
    assert_same_rows(stats_df.collect(), [("income", 1, 6, 2.25, 3.5, 4.75, 1, 5, 1)])
