"""Test queries against hand-calculated results on small datasets."""

import math
from datetime import date, datetime, timedelta

import pytest

from reachcast.plans import (
    experiments,
    exploration,
    metrics,
    runs,
    targeting,
    transactions,
)
from tests.helpers import assert_same_rows, write_rows

NAN = float("nan")
NUMERIC_FEATURE_VALUES = (30, 50_000, 12, 20, 80)


def timestamp_on_day(day_of_year, minutes=0):
    """Return midnight on the given day of 2024 plus `minutes`. Day 1 is a Monday."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_year - 1, minutes=minutes)


TABLES = {
    # id, features, sent, opened
    "campaign_customers": [
        (1, *NUMERIC_FEATURE_VALUES, "email", "loyalty", 1, 1),
        (2, *NUMERIC_FEATURE_VALUES, "email", "loyalty", 1, 0),
        (3, *NUMERIC_FEATURE_VALUES, "email", "loyalty", 0, 1),
        (4, *NUMERIC_FEATURE_VALUES, None, "loyalty", 1, None),
        (5, *NUMERIC_FEATURE_VALUES, "unknown", "loyalty", 2, -1),
        (6, *NUMERIC_FEATURE_VALUES, "Email", "loyalty", 1, 0),
    ],
    # id, campaign, customer, timestamp, forest score, tuned score, boosted score, sent, opened
    "scored_contacts": [
        (1, 1, 1, timestamp_on_day(2), 0.9, 0.8, 0.1, 1, 1),
        (2, 1, 2, timestamp_on_day(1), 0.7, 0.8, 0.2, 1, 0),
        (3, 1, 3, timestamp_on_day(3), 0.7, 0.4, 0.3, 1, 1),
        (4, 1, 4, timestamp_on_day(3), 0.5, 0.1, 0.4, 1, 0),
        (5, 1, 5, timestamp_on_day(3), 0.4, 0.9, 0.5, 0, 1),
        (6, 1, 6, timestamp_on_day(3), 0.3, 0.2, 0.6, 1, 0),
        (7, 1, 6, timestamp_on_day(3), 0.2, 0.3, 0.7, 0, 1),
        (8, 2, 99, timestamp_on_day(30), 0.8, 0.1, 0.8, 1, None),
        (9, 2, None, timestamp_on_day(30), 0.6, 0.1, 0.9, 1, None),
        (10, 2, 1, timestamp_on_day(30), 0.1, 0.1, 0.0, 1, None),
        (11, 2, 2, timestamp_on_day(30), 0.0, 0.1, 0.0, 1, None),
        (12, 3, 3, timestamp_on_day(4), NAN, 0.5, -1.0, 1, 1),
    ],
    # id, experiment, start time, name, AUC, parameters, path
    "training_runs": [
        (1, "open_model", timestamp_on_day(3), "forest", 0.8, None, "a"),
        (1, "open_model", timestamp_on_day(3), "forest", 0.8, None, "a"),
        (2, "open_model", timestamp_on_day(1), "forest", 0.8, None, "b"),
        (3, "open_model", timestamp_on_day(3), "forest", 0.7, None, "c"),
        (4, "open_model", timestamp_on_day(9), "forest", NAN, None, "d"),
        (5, "open_model", timestamp_on_day(2), None, 1.5, None, "e"),
        (6, "Open_Model", timestamp_on_day(1), "forest", 0.9, None, None),
    ],
    # id, user, timestamp, amount, fraud flag, issue date, arrival time
    "card_transactions": [
        (1, 1, timestamp_on_day(1), 10.0, 1, datetime(2024, 6, 1), timestamp_on_day(1)),
        (
            2,
            1,
            timestamp_on_day(1, 60),
            20.0,
            0,
            datetime(2024, 6, 1),
            timestamp_on_day(1),
        ),
        (
            3,
            1,
            timestamp_on_day(1, 60),
            30.0,
            None,
            datetime(2024, 6, 20, 1),
            timestamp_on_day(1),
        ),
        (
            3,
            1,
            timestamp_on_day(1, 60),
            30.0,
            None,
            datetime(2024, 6, 20, 1),
            timestamp_on_day(1),
        ),
        (4, 2, None, 5.0, 0, None, timestamp_on_day(1)),
        (5, 99, timestamp_on_day(1), 5.0, 0, None, timestamp_on_day(1)),
    ],
    # id, campaign, customer, arm, opened, timestamp
    "ab_outcomes": [
        *(
            (i, 1, i, "control", int(i == 0), timestamp_on_day(1))
            for i in (0, 0, 1, 2, 3)
        ),
        *((i, 1, i, "model", int(i < 8), timestamp_on_day(1)) for i in range(4, 10)),
        (10, 1, 10, "staff", 1, timestamp_on_day(1)),
        (11, 1, 11, "model", None, timestamp_on_day(1)),
    ],
}

EXPECTED = {
    exploration.response_summary: [(6, 4, 4, 2, 2 / 4, 1 / 3)],
    exploration.response_by_segment: [
        ("email", "loyalty", 3, 3, 2, 2 / 3),
        ("unknown", "loyalty", 2, 0, 0, None),
        ("Email", "loyalty", 1, 1, 0, 0.0),
    ],
    # Campaign 1 has six opener/non-opener pairs: the opener scores higher in four and ties in one.
    metrics.auc_by_campaign: [
        (1, timestamp_on_day(1), 2, 3, 4.5 / 6),
        (3, timestamp_on_day(4), 1, 0, None),
    ],
    # Ranked by forest score, the eleven scored contacts start with IDs 1, 8, 2, 3, 9.
    targeting.audience_preview: [
        (1, 1, 1, 0.9, *NUMERIC_FEATURE_VALUES, "email", "loyalty"),
        (2, 8, 99, 0.8, *[None] * 7),
        (3, 2, 2, 0.7, *NUMERIC_FEATURE_VALUES, "email", "loyalty"),
    ],
    targeting.fraction_sweep: [
        *((percent, 1, 0.9, 1, 1 / 4, 9.95) for percent in (10, 15)),
        *((percent, 2, 0.8, 1, 1 / 4, 9.9) for percent in (20, 25)),
        *((percent, 3, 0.7, 1, 1 / 4, 9.85) for percent in (30, 35)),
        *((percent, 4, 0.7, 2, 2 / 4, 19.8) for percent in (40, 45)),
        (50, 5, 0.6, 2, 2 / 4, 19.75),
    ],
    targeting.campaign_audiences: [
        (1, 1, 1, 1, 0.9),
        (2, 1, 2, 2, 0.7),
        (8, 2, 1, 99, 0.8),
    ],
    # Audience contact IDs by model: forest (1, 8, 2), tuned (5, 1, 2), boosted (9, 8, 7).
    targeting.capture_rate: [
        ("forest_score", 3, 4, 1, 1 / 4),
        ("tuned_score", 3, 4, 2, 2 / 4),
        ("boosted_score", 3, 4, 1, 1 / 4),
    ],
    targeting.cost_benefit: [
        (1, True, 2, 1.0, 0.1, 10.0, 0.1, 9.9),
        (2, False, 1, 0.8, 0.08, 8.0, 0.05, 7.95),
    ],
    runs.performance_history: [
        (2, 1, timestamp_on_day(1), "forest", 0.8),
        (5, 2, timestamp_on_day(2), "unknown", 1.5),
        (1, 3, timestamp_on_day(3), "forest", 0.8),
        (3, 4, timestamp_on_day(3), "forest", 0.7),
        (4, 5, timestamp_on_day(9), "forest", None),
    ],
    runs.best_runs: [
        ("open_model", "forest", 4, 3, 1, 0.8, "a", 0.7),
        ("open_model", "unknown", 1, 0, None, None, None, None),
        ("Open_Model", "forest", 1, 1, 6, 0.9, None, 0.9),
    ],
    transactions.customer_feature_table: [
        (1, 3, 3, 3, 1.0, 1 / 2, 10),
        (2, 1, *[None] * 5),
        *((customer_id, 0, *[None] * 5) for customer_id in (3, 4, 5, 6)),
    ],
    # The pooled open rate is 5/10, with four contacts in the control arm and six in the model arm.
    experiments.ab_expected_counts: [
        (1, "control", 1, 1, 2.0),
        (1, "control", 0, 3, 2.0),
        (1, "model", 1, 4, 3.0),
        (1, "model", 0, 2, 3.0),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for table_name, rows in TABLES.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(spark, tiny_dir, query):
    assert_same_rows(query(spark, tiny_dir).collect(), EXPECTED[query])


def test_drift_report_matches_hand_calculated_result(spark, tiny_dir):
    # Baseline scores 0.1 to 0.7 give bin edges .1 .2 .3 .3 .4 .5 .5 .6 .7, so seven bins hold 1/7
    # each. The later week splits evenly between the first bin and the last (empty in the baseline).
    bin_proportions = [(0.5, 1 / 7), *[(0.0001, 1 / 7)] * 6, (0.5, 0.0001)]
    psi = sum(
        (current - base) * math.log(current / base) for current, base in bin_proportions
    )
    report_df = metrics.drift_monitor_job(spark, tiny_dir).where(
        "score_name = 'boosted_score'"
    )
    expected = [
        ("boosted_score", date(2024, 1, 1), 7, 0.0, 1 / 6, False, True),
        ("boosted_score", date(2024, 1, 29), 4, psi, None, True, False),
    ]
    assert_same_rows(report_df.collect(), expected)
