"""An externally trained random forest, loaded from a table with one row per tree."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    posexplode,
    raise_error,
    row_number,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from reachcast.frames import create_local_df
from reachcast.functions.validity import all_not_null
from reachcast.models import attribution
from reachcast.models.node_tables import collect_trees, predict_trees
from reachcast.models.tree_math import TreeArrays
from reachcast.operators.campaigns import select_features
from reachcast.operators.targeting import Selection
from reachcast.settings import CUSTOMER_COL, SCORE_COL, FeatureConfig
from reachcast.sources.folders import stage

# The (column, category) pairs that the forest expects as one-hot indicators.
INDICATORS = (
    ("campaign_channel", "push"),
    ("campaign_channel", "social"),
    ("campaign_type", "loyalty"),
    ("campaign_type", "promotional"),
)
NUMERIC = FeatureConfig().numeric
INPUT_NAMES = [*NUMERIC, *(f"{column}_{category}" for column, category in INDICATORS)]


@dataclass(frozen=True)
class ImportedForest:
    """Scoring, feature attribution and feature importance for the pretrained trees in ``table``.

    Each tree's ``nodes`` store their split feature and their counts of training rows and opens.
    The model inputs are the unscaled numeric features and the four one-hot indicators.
    """

    table: DataFrame

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add the leaf open rate averaged over trees, or null if any numeric feature is missing."""
        probability = predict_trees(self._trees, _build_input_array())
        return customers_df.withColumn(
            SCORE_COL, when(all_not_null(NUMERIC), probability)
        )

    def attributions(self, customers_df: DataFrame) -> DataFrame:
        """Return exact feature contributions, with one row per scorable customer and feature."""
        contributions_df = attribution.compute_contributions(
            _select_complete_rows(customers_df),
            self._trees,
            _build_input_array(),
            INPUT_NAMES,
        )
        return contributions_df.select(
            CUSTOMER_COL, "feature", "feature_value", "contribution", "base_value"
        )

    def audience_with_reasons(
        self, customers_df: DataFrame, fraction: float = 0.3
    ) -> DataFrame:
        """Return the top-scoring customers, each with the feature that raises their score most."""
        rounded_score = F.round(SCORE_COL, attribution.COMPARISON_DECIMALS)
        scored_df = stage(
            self.score(_select_complete_rows(customers_df)).withColumn(
                "_rounded", rounded_score
            )
        )
        audience_df = (
            Selection("_rounded", CUSTOMER_COL, fraction)
            .audience(scored_df)
            .drop("_rounded")
        )
        return attribution.with_top_contribution(
            audience_df, self._trees, _build_input_array(), INPUT_NAMES
        )

    def importance(self) -> DataFrame:
        """Return each feature's normalized Gini importance, averaged over trees with nonzero gain."""
        nodes = col("nodes")

        def compute_split_gain(node: Column) -> Column:
            # Weighted impurity decrease, in a form that is exactly 0 for equal open rates.
            left = nodes[node.left_child]
            right = nodes[node.right_child]
            rate_diff = left.n_opened / left.n_rows - right.n_opened / right.n_rows
            gain = 2 * (left.n_rows / node.n_rows) * right.n_rows * rate_diff**2
            return struct(node.feature.alias("feature"), gain.alias("gain"))

        splits = transform(
            F.filter(nodes, lambda node: node.feature.isNotNull()), compute_split_gain
        )
        tree_gain = aggregate("splits.gain", lit(0.0), lambda acc, x: acc + x)
        feature_stats_df = (
            self.table.select(splits.alias("splits"))
            .withColumn("tree_gain", tree_gain)
            .select(inline("splits"), "tree_gain")
            .where(col("feature").isin(INPUT_NAMES))
            .groupBy("feature")
            .agg(
                count("*").alias("n_splits"),
                F.sum(try_divide("gain", "tree_gain")).alias("shares"),
            )
        )
        features_df = create_local_df(
            self.table.sparkSession, zip(INPUT_NAMES), "feature string"
        )
        all_stats_df = features_df.join(
            broadcast(feature_stats_df), "feature", "left"
        ).fillna(0)
        # Normalized gains sum to 1 for each tree with nonzero gain, so the total counts those trees.
        n_trees = F.sum("shares").over(Window.partitionBy())
        importance = zeroifnull(try_divide("shares", n_trees))
        rank = row_number().over(Window.orderBy(desc("importance"), "feature"))
        ranked_df = all_stats_df.withColumn("importance", importance).withColumn(
            "importance_rank", rank
        )
        return ranked_df.drop("shares")

    @cached_property
    def _trees(self) -> TreeArrays:
        feature_name = col("node.feature")
        unknown_feature_error = raise_error(
            concat(lit("The forest splits on an unknown input: "), feature_name)
        )
        position = array_position(lit(INPUT_NAMES), feature_name)
        nodes_df = self.table.select(
            "tree_id", posexplode("nodes").alias("node_id", "node")
        ).select(
            "tree_id",
            "node_id",
            (col("node.n_opened") / col("node.n_rows")).alias("value"),
            col("node.n_rows").alias("weight"),
            "node.n_rows",
            when(position == 0, unknown_feature_error)
            .otherwise(position - 1)
            .alias("feature"),
            "node.threshold",
            "node.left_child",
            "node.right_child",
        )
        return collect_trees(nodes_df)


def _build_input_array() -> Column:
    indicators = (col(column).eqNullSafe(category) for column, category in INDICATORS)
    return array(*(value.cast("double") for value in (*map(col, NUMERIC), *indicators)))


def _select_complete_rows(customers_df: DataFrame) -> DataFrame:
    return select_features(customers_df).where(all_not_null(NUMERIC))
