"""Audience selection and backtesting on scored contacts from past campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachcast.jobs.audience import report_audience
from reachcast.operators import targeting
from reachcast.operators.campaigns import select_features
from reachcast.operators.targeting import RANK, Selection
from reachcast.settings import CUSTOMER_COL, FeatureConfig
from reachcast.sources.folders import new_shared_path
from reachcast.sources.tables import LOGGED_SCORE_COLS, read_table

ACROSS_CAMPAIGNS = Selection("forest_score", "contact_id")
PER_CAMPAIGN = Selection("forest_score", "contact_id", by=("campaign_id",))

_FINANCIAL_COLUMNS = ("conversions", "revenue", "send_cost", "profit")


def _read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_contacts")


_RANKED_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER ({0} ORDER BY forest_score DESC, contact_id) AS audience_rank,
           count(*) OVER ({0}) AS n, audience_rank <= floor(0.3::DOUBLE * n) AS selected
    FROM scored_contacts WHERE forest_score BETWEEN 0 AND 1 AND NOT isnan(forest_score)
)"""
_ACROSS_CAMPAIGNS_SQL = _RANKED_SQL.format("")
_PER_CAMPAIGN_SQL = _RANKED_SQL.format("PARTITION BY campaign_id")


def top_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rank the exact top 30% of all contacts by score."""
    audience = ACROSS_CAMPAIGNS.audience(_read_contacts(spark, data_dir))
    return audience.select("contact_id", RANK, CUSTOMER_COL, "forest_score")


TOP_FRACTION_SQL = f"""{_ACROSS_CAMPAIGNS_SQL}
SELECT contact_id, audience_rank, customer_id, forest_score FROM ranked WHERE selected
"""


def top_fraction_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's score cutoff for the top 30% of contacts."""
    return targeting.approximate_cutoffs(
        _read_contacts(spark, data_dir), LOGGED_SCORE_COLS
    )


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rank the top 30% of contacts by score within each campaign."""
    audience = PER_CAMPAIGN.audience(_read_contacts(spark, data_dir))
    return audience.select(
        "contact_id", "campaign_id", RANK, CUSTOMER_COL, "forest_score"
    )


CAMPAIGN_AUDIENCES_SQL = f"""{_PER_CAMPAIGN_SQL}
SELECT contact_id, campaign_id, audience_rank, customer_id, forest_score FROM ranked WHERE selected
"""


def audience_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 audience members with their current features."""
    contacts = _read_contacts(spark, data_dir).select(
        "contact_id", CUSTOMER_COL, "forest_score"
    )
    preview = targeting.preview_audience(contacts, "forest_score", "contact_id")
    customers = select_features(read_table(spark, data_dir, "campaign_customers"))
    enriched_df = targeting.with_customer_details(preview, customers)
    return enriched_df.select(RANK, *contacts.columns, *FeatureConfig().names)


AUDIENCE_PREVIEW_SQL = f"""{_ACROSS_CAMPAIGNS_SQL}
SELECT audience_rank::INT AS audience_rank, contact_id, customer_id, forest_score, age, income,
       tenure, last_purchase_days, avg_order_value, campaign_channel, campaign_type
FROM ranked LEFT JOIN campaign_customers USING (customer_id)
WHERE selected AND audience_rank <= 20
"""


def audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sends, captured opens and profit when targeting only the top 30% by score."""
    output_dir = new_shared_path(spark, "audience-report")
    report = report_audience(
        _read_contacts(spark, data_dir), output_dir, "forest_score", "contact_id"
    )
    capture_cols = ("total_opens", "audience_opens", "capture_rate")
    return report.select("scored_rows", "sends", *capture_cols, *_FINANCIAL_COLUMNS)


AUDIENCE_REPORT_SQL = f"""{_ACROSS_CAMPAIGNS_SQL}
SELECT count(*) AS scored_rows, count(*) FILTER (selected) AS sends,
       count(*) FILTER (opened = 1) AS total_opens,
       count(*) FILTER (selected AND opened = 1) AS audience_opens,
       audience_opens / nullif(total_opens, 0) AS capture_rate,
       0.1::DOUBLE * audience_opens AS conversions, 100 * conversions AS revenue,
       0.05::DOUBLE * sends AS send_cost, revenue - send_cost AS profit
FROM ranked
"""


def capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of all opens captured by each model's top 30%."""
    return targeting.capture_by_model(
        _read_contacts(spark, data_dir), LOGGED_SCORE_COLS, "contact_id"
    )


CAPTURE_RATE_SQL = """
WITH common AS (
    SELECT * FROM scored_contacts
    WHERE forest_score BETWEEN 0 AND 1 AND tuned_score BETWEEN 0 AND 1
      AND boosted_score BETWEEN 0 AND 1
      AND NOT isnan(forest_score) AND NOT isnan(tuned_score) AND NOT isnan(boosted_score)
), ranked AS (
    SELECT score_name, opened,
           row_number() OVER (PARTITION BY score_name ORDER BY score DESC, contact_id)
               <= floor(0.3::DOUBLE * count(*) OVER (PARTITION BY score_name)) AS selected
    FROM common UNPIVOT (score FOR score_name IN (forest_score, tuned_score, boosted_score))
)
SELECT score_name, count(*) FILTER (selected) AS sends, count(*) FILTER (opened = 1) AS total_opens,
       count(*) FILTER (selected AND opened = 1) AS audience_opens,
       audience_opens / nullif(total_opens, 0) AS capture_rate
FROM (VALUES ('forest_score'), ('tuned_score'), ('boosted_score')) models(score_name)
LEFT JOIN ranked USING (score_name) GROUP BY score_name
"""


def cost_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate profit for each campaign's top 30% from actual opens, or scores if unlabelled."""
    flagged_df = PER_CAMPAIGN.mark(_read_contacts(spark, data_dir))
    outcome = targeting.compute_audience_outcome(
        flagged_df, PER_CAMPAIGN, estimate_unlabelled=True
    )
    return outcome.select(
        "campaign_id", "has_labels", "sends", "expected_opens", *_FINANCIAL_COLUMNS
    )


COST_BENEFIT_SQL = f"""{_PER_CAMPAIGN_SQL}
SELECT campaign_id, count(*) FILTER (opened IN (0, 1)) > 0 AS has_labels,
       count(*) FILTER (selected) AS sends,
       CASE WHEN has_labels THEN count(*) FILTER (selected AND opened = 1)
            ELSE coalesce(sum(forest_score) FILTER (selected), 0)
       END AS expected_opens,
       0.1 * expected_opens AS conversions, 100 * conversions AS revenue,
       0.05::DOUBLE * sends AS send_cost, revenue - send_cost AS profit
FROM ranked GROUP BY campaign_id
"""


def fraction_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare score cutoff, capture rate and profit across audience sizes from 10% to 50%."""
    return targeting.fraction_sweep(
        _read_contacts(spark, data_dir), "forest_score", "contact_id"
    )


FRACTION_SWEEP_SQL = f"""{_ACROSS_CAMPAIGNS_SQL}
SELECT pct::INT AS top_pct, count(contact_id) AS sends, min(forest_score) AS cutoff,
       count(*) FILTER (opened = 1) AS audience_opens,
       audience_opens / (SELECT nullif(count(*), 0) FROM ranked WHERE opened = 1) AS capture_rate,
       audience_opens * 0.1::DOUBLE * 100 - sends * 0.05::DOUBLE AS profit
FROM range(10, 51, 5) sizes(pct) LEFT JOIN ranked ON audience_rank <= floor(pct / 100 * n)
GROUP BY pct
"""
