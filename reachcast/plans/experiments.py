"""Compare score-based and random targeting with backtests and live A/B tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachcast.operators import backtest, experiments
from reachcast.operators.targeting import Selection
from reachcast.plans.targeting import ACROSS_CAMPAIGNS, PER_CAMPAIGN
from reachcast.sources.folders import new_shared_path
from reachcast.sources.tables import read_table
from reachcast.streaming import experiments as streamed_experiments
from reachcast.streaming.feeds import FileSource


def _marked(spark: SparkSession, data_dir: str, selection: Selection) -> DataFrame:
    return selection.mark(read_table(spark, data_dir, "scored_contacts"))


def targeting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly opens over ten runs: three months targeted at random and three by score."""
    return backtest.monthly_opens(
        _marked(spark, data_dir, ACROSS_CAMPAIGNS), ACROSS_CAMPAIGNS
    )


def backtest_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentage lift in opens over random targeting, per backtest run and on average."""
    return backtest.lift_by_run(targeting_backtest(spark, data_dir))


def ab_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift in opens and its significance for the top-scoring 30% versus a random 30%."""
    return backtest.lift_over_control(
        _marked(spark, data_dir, ACROSS_CAMPAIGNS), ACROSS_CAMPAIGNS
    )


def ab_lift_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift over random targeting and its significance for each past campaign."""
    flagged_df = backtest.stage_marks(
        _marked(spark, data_dir, PER_CAMPAIGN), PER_CAMPAIGN
    )
    return backtest.lift_over_control(flagged_df, PER_CAMPAIGN)


_OUTCOMES_SQL = """
WITH outcomes AS (
    SELECT DISTINCT * FROM ab_outcomes WHERE arm IN ('control', 'model') AND opened IN (0, 1)
)"""


def ab_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on the open rates of the two arms of each live A/B test."""
    return experiments.compare_arms(read_table(spark, data_dir, "ab_outcomes"))


def ab_expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and expected counts for each live A/B test's chi-square statistic."""
    return experiments.build_contingency_table(
        read_table(spark, data_dir, "ab_outcomes")
    )


AB_EXPECTED_COUNTS_SQL = f"""{_OUTCOMES_SQL}, cells AS (
    SELECT campaign_id, unnest(['control', 'control', 'model', 'model']) AS arm,
           unnest([0, 1, 0, 1]) AS opened
    FROM (SELECT DISTINCT campaign_id FROM outcomes)
), counted AS (
    SELECT campaign_id, arm, opened, count(outcome_id) AS observed
    FROM cells LEFT JOIN outcomes USING (campaign_id, arm, opened) GROUP BY ALL
)
SELECT *, sum(observed) OVER (PARTITION BY campaign_id, arm)
          * sum(observed) OVER (PARTITION BY campaign_id, opened)
          / sum(observed) OVER (PARTITION BY campaign_id) AS expected
FROM counted
"""


def ab_test_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all outcomes, then return cumulative counts and lift by day for each live A/B test."""
    output_path = new_shared_path(spark, "experiments")
    with FileSource.replaying(spark, data_dir, "ab_outcomes") as source:
        streamed_experiments.start(spark, source, output_path).awaitTermination()
    return streamed_experiments.read(spark, output_path)


AB_TEST_STREAM_SQL = f"""{_OUTCOMES_SQL}, days AS (
    SELECT DISTINCT campaign_id, recorded_at::DATE AS outcome_date,
           count(*) FILTER (arm = 'control') OVER so_far AS control_size,
           count(*) FILTER (arm = 'control' AND opened = 1) OVER so_far AS control_opens,
           count(*) FILTER (arm = 'model') OVER so_far AS model_size,
           count(*) FILTER (arm = 'model' AND opened = 1) OVER so_far AS model_opens
    FROM outcomes WINDOW so_far AS (PARTITION BY campaign_id ORDER BY recorded_at::DATE)
)
SELECT *, model_opens / nullif(model_size, 0) / (nullif(control_opens, 0) / control_size) - 1
              AS rate_lift
FROM days
"""
