"""Queries using the deployed random forest, which was trained externally and stored as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachcast.frames import ensure_min_partitions
from reachcast.jobs.assignment import assign_arms
from reachcast.models.imported_forest import ImportedForest
from reachcast.operators.targeting import RANK
from reachcast.settings import CUSTOMER_COL, SCORE_COL
from reachcast.sources.folders import new_shared_path
from reachcast.sources.tables import read_table


def _load_forest(spark: SparkSession, data_dir: str) -> ImportedForest:
    return ImportedForest(read_table(spark, data_dir, "saved_forest"))


def _read_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "new_customers"))


_NODES_SQL = """
nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_id, unnest(nodes, recursive := true)
    FROM saved_forest
)"""


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new customer's open probability with the deployed forest."""
    customers_df = _read_new_customers(spark, data_dir)
    return (
        _load_forest(spark, data_dir)
        .score(customers_df)
        .select(CUSTOMER_COL, SCORE_COL)
    )


SAVED_FOREST_SCORES_SQL = f"""
WITH RECURSIVE {_NODES_SQL}, walk AS (
    SELECT customer_id, unnest((SELECT list(tree_id) FROM saved_forest)) AS tree_id, 0 AS node_id
    FROM new_customers
    WHERE list_count([age, income, tenure, last_purchase_days, avg_order_value]) = 5
    UNION ALL
    SELECT customer_id, tree_id,
           CASE WHEN threshold >= CASE feature
               WHEN 'age' THEN age
               WHEN 'income' THEN income
               WHEN 'tenure' THEN tenure
               WHEN 'last_purchase_days' THEN last_purchase_days
               WHEN 'avg_order_value' THEN avg_order_value
               WHEN 'campaign_channel_' || campaign_channel THEN 1
               WHEN 'campaign_type_' || campaign_type THEN 1
               ELSE 0
           END THEN left_child ELSE right_child END
    FROM walk JOIN nodes USING (tree_id, node_id) JOIN new_customers USING (customer_id)
    WHERE feature IS NOT NULL
), scores AS (
    SELECT customer_id, avg(n_opened / n_rows) AS pred_open_prob
    FROM walk JOIN nodes USING (tree_id, node_id) WHERE feature IS NULL GROUP BY customer_id
)
SELECT customer_id, pred_open_prob FROM new_customers LEFT JOIN scores USING (customer_id)
"""


def saved_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed forest's features by impurity-based importance."""
    return _load_forest(spark, data_dir).importance()


SAVED_FOREST_IMPORTANCE_SQL = f"""
WITH {_NODES_SQL}, impure AS (
    SELECT *, 2 * n_opened * (1 - n_opened / n_rows) AS impurity FROM nodes
), splits AS (
    SELECT p.tree_id, p.feature, p.impurity - l.impurity - r.impurity AS gain,
           sum(gain) OVER (PARTITION BY p.tree_id) AS tree_gain
    FROM impure p
    JOIN impure l ON l.tree_id = p.tree_id AND l.node_id = p.left_child
    JOIN impure r ON r.tree_id = p.tree_id AND r.node_id = p.right_child
), inputs AS (
    SELECT unnest(['age', 'income', 'tenure', 'last_purchase_days', 'avg_order_value',
                   'campaign_channel_push', 'campaign_channel_social',
                   'campaign_type_loyalty', 'campaign_type_promotional']) AS feature
), shares AS (
    SELECT feature, count(gain) AS n_splits,
           coalesce(sum(gain / tree_gain) FILTER (tree_gain > 0)
                    / (SELECT count(DISTINCT tree_id) FROM splits WHERE tree_gain > 0), 0)
               AS importance
    FROM inputs LEFT JOIN splits USING (feature) GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY importance DESC, feature)::INT AS importance_rank FROM shares
"""


def saved_forest_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each new customer's predicted probability into per-feature contributions."""
    return _load_forest(spark, data_dir).attributions(
        _read_new_customers(spark, data_dir)
    )


def audience_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring 30% of new customers, each with their top contributing feature."""
    customers_df = _read_new_customers(spark, data_dir)
    audience_df = _load_forest(spark, data_dir).audience_with_reasons(customers_df)
    return audience_df.select(
        CUSTOMER_COL, RANK, SCORE_COL, "top_feature", "top_contribution"
    )


def ab_assignment_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split new customers into two arms, selecting 30% of each: one by score, one at random."""
    customers_df = _read_new_customers(spark, data_dir)
    output_path = new_shared_path(spark, "assignment")
    return assign_arms(
        customers_df, _load_forest(spark, data_dir).score, output_path, seed=seed
    )
