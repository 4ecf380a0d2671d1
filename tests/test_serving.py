"""Tests for scoring with saved settings, pinned model paths, strict encoding and A/B assignment."""

import math

import pytest
from pyspark.sql import functions as F
from reachcast.jobs.assignment import assign_arms
from reachcast.operators.transactions import with_latest_features
from reachcast.plans import lifecycle
from reachcast.plans.transactions import FEATURE_NAMES
from reachcast.settings import FeatureConfig
from reachcast.sources.tables import read_table
from tests import brute_force
from tests.helpers import FAST_SETTINGS, assert_same_rows, to_pandas


def test_scoring_uses_feature_config_from_training(spark, small_dir):
    scored_df = lifecycle.engineered_predict_job(spark, small_dir, FAST_SETTINGS)
    tables = (
        read_table(spark, small_dir, name)
        for name in ("new_customers", "card_transactions")
    )
    expected_df = with_latest_features(*tables, lifecycle.DAILY_FEATURES).fillna(0)
    columns = ("customer_id", *FEATURE_NAMES)
    assert_same_rows(
        scored_df.select(*columns).collect(), expected_df.select(*columns).collect()
    )
    assert scored_df.where("rejected <> (pred_open_prob IS NULL)").isEmpty()


def test_pinned_model_scores_are_unchanged_after_retraining(spark, small_dir):
    scored_pdf = to_pandas(lifecycle.pinned_model_job(spark, small_dir, FAST_SETTINGS))
    assert scored_pdf.prob_pinned.equals(scored_pdf.prob_original)
    assert scored_pdf.prob_current.mean() > scored_pdf.prob_pinned.mean() + 0.05


def expected_line_statuses(csv_text, known_levels, strict):
    header, lines = brute_force.parse_csv_file(csv_text)

    def get_rejection_reason(line):
        if not set(FeatureConfig().names) <= set(header):
            return "missing_columns"
        if line["malformed"]:
            return "malformed"
        if any(line[name] is None for name in FeatureConfig().numeric):
            return "null_feature"
        if strict and any(
            line[name] not in (None, *levels) for name, levels in known_levels.items()
        ):
            return "unseen_level"
        return None

    reasons = [get_rejection_reason(line) for line in lines]
    default_status = "file_refused" if "unseen_level" in reasons else "scored"
    return [
        (line["row_no"], line["customer_id"], reason or default_status)
        for line, reason in zip(lines, reasons)
    ]


def test_arm_assignment_depends_on_seed_not_row_order(spark, small_dir, tmp_path):
    customers_df = read_table(spark, small_dir, "new_customers")

    def run_assignment(df, seed):
        def score(input_df):
            return input_df.withColumn("pred_open_prob", F.abs("age") % 10 / 10)

        return sorted(assign_arms(df, score, str(tmp_path), 0.5, seed).collect())

    baseline = run_assignment(customers_df, 1)
    assert (
        baseline
        == run_assignment(customers_df.repartition(3), 1)
        != run_assignment(customers_df, 2)
    )
    assert spark.read.parquet(
        f"{tmp_path}/rejected"
    ).count() == customers_df.count() - len(baseline)
    assert (
        spark.read.parquet(f"{tmp_path}/control_send_list").count()
        == len(baseline) // 4
    )
    assert run_assignment(customers_df.limit(0), 1) == []
