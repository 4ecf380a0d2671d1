"""Exploratory analysis of opens in the campaign history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachcast.operators import campaigns
from reachcast.settings import FeatureConfig
from reachcast.sources.tables import read_table


def response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, sends, opens and open rates across the campaign history."""
    return campaigns.summarize_responses(
        read_table(spark, data_dir, "campaign_customers")
    )


RESPONSE_SUMMARY_SQL = """
SELECT count(*) AS n_customers, count(*) FILTER (sent = 1) AS sent_rows,
       count(*) FILTER (opened IN (0, 1)) AS labelled_rows, count(*) FILTER (opened = 1) AS opens,
       avg(opened) FILTER (opened IN (0, 1)) AS open_rate,
       avg(opened) FILTER (opened IN (0, 1) AND sent = 1) AS sent_open_rate
FROM campaign_customers
"""


def response_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open rate by channel and campaign type."""
    customers_df = read_table(spark, data_dir, "campaign_customers")
    segments_df = campaigns.summarize_responses(
        customers_df, by=FeatureConfig().categorical
    )
    return segments_df.drop("sent_rows", "sent_open_rate")


RESPONSE_BY_SEGMENT_SQL = """
SELECT coalesce(campaign_channel, 'unknown') AS campaign_channel,
       coalesce(campaign_type, 'unknown') AS campaign_type, count(*) AS n_customers,
       count(*) FILTER (opened IN (0, 1)) AS labelled_rows, count(*) FILTER (opened = 1) AS opens,
       avg(opened) FILTER (opened IN (0, 1)) AS open_rate
FROM campaign_customers GROUP BY 1, 2
"""


def distribution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of recency and income for openers and non-openers."""
    return campaigns.compute_box_plot_stats(
        read_table(spark, data_dir, "campaign_customers")
    )


DISTRIBUTION_BY_LABEL_SQL = """
WITH points AS (
    SELECT feature, opened, x
    FROM campaign_customers UNPIVOT (x FOR feature IN (last_purchase_days, income))
    WHERE opened IN (0, 1)
), boxes AS (
    SELECT feature, opened, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
           quantile_cont(x, 0.75) AS q3
    FROM points GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM points JOIN boxes USING (feature, opened)
)
SELECT feature, opened, count(*) AS n_values, q1, q2, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""


def distribution_by_label_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quartiles of all numeric features by label."""
    return campaigns.approximate_quartiles(
        read_table(spark, data_dir, "campaign_customers")
    )
