"""Explain each row's score as a base value plus one exact Shapley value per feature."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, get, lit, posexplode, struct, zip_with

from reachcast.functions.validity import all_not_null
from reachcast.models import tree_math
from reachcast.models.node_tables import (
    collect_trees,
    map_large_batches,
    read_node_table,
)
from reachcast.models.open_model import OpenModel
from reachcast.operators.campaigns import select_features
from reachcast.settings import CUSTOMER_COL, SCORE_COL

# Scores and contributions that match to this many decimals differ only by floating-point error.
COMPARISON_DECIMALS = 9


def explain_model(customers: DataFrame, model: OpenModel, model_path: str) -> DataFrame:
    """Return a saved model's contributions, with one row per customer and encoded feature.

    Customers with a null numeric feature are excluded. The base value and contributions sum to
    ``pred_open_prob`` for a random forest, and to ``log_odds`` for boosted trees.
    """
    nodes = read_node_table(
        customers.sparkSession, model.trees, model.trees_path(model_path)
    )
    features = model.encoding.features
    output_col = "log_odds" if model.is_boosted else SCORE_COL
    complete_df = select_features(customers, features).where(
        all_not_null(features.numeric)
    )
    contributions_df = compute_contributions(
        model.with_tree_output(complete_df, output_col),
        collect_trees(nodes),
        model.encoding.array(),
        model.encoding.names,
    )
    return contributions_df.select(
        CUSTOMER_COL,
        "feature",
        "feature_value",
        "contribution",
        "base_value",
        output_col,
    )


def compute_contributions(
    df: DataFrame,
    trees: tree_math.TreeArrays,
    features_col: Column,
    feature_names: Sequence[str],
) -> DataFrame:
    """Explode rows by ``feature``, adding ``feature_value``, ``contribution``, ``base_value``."""
    leaf_boxes = tree_math.build_leaf_boxes(trees)
    shapley_df = df.withColumn("_inputs", features_col).withColumn(
        "_shapley", _shapley_column(trees, leaf_boxes, col("_inputs"))
    )
    exploded_df = shapley_df.select(
        "*", posexplode("_shapley").alias("_index", "contribution")
    )
    return exploded_df.select(
        *df.columns,
        get(lit(list(feature_names)), "_index").alias("feature"),
        get("_inputs", "_index").alias("feature_value"),
        "contribution",
        lit(tree_math.base_value(leaf_boxes)).alias("base_value"),
    )


def with_top_contribution(
    df: DataFrame,
    trees: tree_math.TreeArrays,
    features_col: Column,
    feature_names: Sequence[str],
) -> DataFrame:
    """Add ``top_feature``, which raises the row's score most, and its ``top_contribution``.

    Ties are broken alphabetically by feature name.
    """

    def to_ranked_struct(contribution: Column, name: Column) -> Column:
        rank = (-F.round(contribution, COMPARISON_DECIMALS)).alias("rank")
        return struct(
            rank, name.alias("top_feature"), contribution.alias("top_contribution")
        )

    shapley_col = _shapley_column(
        trees, tree_math.build_leaf_boxes(trees), features_col
    )
    top_col = array_min(
        zip_with("_shapley", lit(list(feature_names)), to_ranked_struct)
    )
    shapley_df = df.withColumn("_shapley", shapley_col).withColumn("_top", top_col)
    return shapley_df.select(*df.columns, "_top.top_feature", "_top.top_contribution")


def _shapley_column(
    trees: tree_math.TreeArrays,
    leaf_boxes: list[tree_math.LeafBoxes],
    features_col: Column,
) -> Column:
    return map_large_batches(
        partial(tree_math.batch_shapley_values, trees, leaf_boxes), features_col
    )
