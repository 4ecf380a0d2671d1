"""Tests for physical plan properties that matter at scale but go unnoticed on small tables."""

import re

import pytest
from pyspark.sql.functions import col
from reachcast.operators.transactions import engineer_features
from reachcast.plans import experiments, ingest, metrics, preparation, targeting
from reachcast.plans.transactions import ALL_FEATURES
from reachcast.sources.folders import stage
from reachcast.sources.requests import accepted_records, validate_requests
from reachcast.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ingest.csv_scan,
        preparation.one_hot,
        metrics.roc_curve,
        targeting.fraction_sweep,
        targeting.cost_benefit,
        experiments.backtest_lift,
        experiments.ab_chi_square,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(spark, small_dir))
    )


@pytest.mark.parametrize("query", [preparation.holdout_split, preparation.preprocess])
def test_splitting_and_encoding_do_not_shuffle(spark, small_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, small_dir))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(metrics.roc_auc(spark, small_dir))
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert read_schema == "struct<boosted_score:double,sent:int,opened:int>"
    assert "EqualNullSafe(sent,1)" in re.search("PushedFilters: (.*)", plan)[1]


def test_all_features_use_one_shuffle_and_one_sort_without_skew(
    spark, small_dir, plan_of
):
    transactions_df = read_table(spark, small_dir, "card_transactions")
    unskewed_df = stage(transactions_df.distinct().withColumn("user_id", col("tx_id")))
    plan = plan_of(engineer_features(unskewed_df, ALL_FEATURES))
    assert (plan.count(") Exchange"), plan.count(") Sort\n")) == (1, 1)


def test_all_features_use_one_extra_sort_for_skewed_users(spark, small_dir, plan_of):
    transactions_df = read_table(spark, small_dir, "card_transactions")
    skewed_df = stage(transactions_df.withColumn("user_id", col("tx_id") % 2))
    plan = plan_of(engineer_features(skewed_df, ALL_FEATURES))
    sort_orders = re.findall(r"\) Sort\nInput.*\nArguments: (.*)", plan)
    assert sum(bool(re.search(r"tx_id#\w+ ASC", order)) for order in sort_orders) == 2


def test_payload_is_parsed_once(spark, small_dir, plan_of):
    validated_df = validate_requests(read_table(spark, small_dir, "score_requests"))
    assert (
        plan_of(accepted_records(validated_df.where("accepted"))).count("parseJson")
        == 1
    )


@pytest.mark.parametrize(
    ("query", "most_scans"),
    [(metrics.roc_curve, 7), (experiments.ab_lift_by_campaign, 2)],
)
def test_branching_plans_scan_staged_table_not_source(
    spark, small_dir, plan_of, query, most_scans
):
    locations = re.findall("Location: (.*)", plan_of(query(spark, small_dir)))
    assert len(locations) <= most_scans and not any(
        "scored_contacts" in path for path in locations
    )
