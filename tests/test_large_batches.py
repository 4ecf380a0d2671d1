"""Tests that batched predictions and Shapley values match row-by-row results."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from reachcast.models import histograms, node_tables, tree_math
from reachcast.models.binned_fit import BinnedTrees
from reachcast.session import changed_settings


def test_batch_shapley_values_match_per_row_values(monkeypatch):
    monkeypatch.setattr(tree_math, "GRID_CELLS", 40)
    rng = np.random.default_rng(0)
    block = 0, rng.integers(0, 6, (5, 300), np.uint8), rng.integers(0, 2, 300, np.uint8)
    tree_params = [
        histograms.Growth((6,) * 5, 7, min_leaf, 42) for min_leaf in (1, 5, 1000)
    ]
    fitted = [
        histograms.grow_on_block(params, block, i)
        for i, params in enumerate(tree_params)
    ]
    trees = BinnedTrees(fitted, [1.0] * 3, [np.arange(5) + 0.5] * 5).arrays()
    boxes = tree_math.build_leaf_boxes(trees)
    features = rng.integers(-1, 12, (150, 6)) / 2
    features[:3, 0] = np.nan, -np.inf, np.inf

    per_row = np.vstack(
        [tree_math.compute_shapley_values(boxes, row[None]) for row in features]
    )
    batched = tree_math.batch_shapley_values(trees, boxes, features)
    np.testing.assert_allclose(batched, per_row, rtol=0, atol=1e-13)


def test_map_large_batches_concatenates_up_to_limit_and_keeps_row_alignment(
    spark, monkeypatch
):
    monkeypatch.setattr(node_tables, "LARGE_BATCH_CELLS", 30)
    mapped_col = node_tables.map_large_batches(
        lambda matrix: np.column_stack([matrix, np.full(len(matrix), len(matrix))]),
        array(col("id").cast("double")),
    )
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        result = spark.range(0, 75, 1, 1).select("id", mapped_col).collect()
    assert result == [(i, [i, 30 if i < 60 else 15]) for i in range(75)]


@pytest.mark.parametrize("shared_tests", [0, 40, 512])
def test_predictions_with_shared_splits_match_per_row_traversal(
    monkeypatch, shared_tests
):
    monkeypatch.setattr(tree_math, "MAX_SHARED_TESTS", shared_tests)
    monkeypatch.setattr(tree_math, "WALKED_ROWS", 70)
    rng = np.random.default_rng(0)
    block = (
        0,
        rng.integers(0, 20, (5, 900), np.uint8),
        rng.integers(0, 2, 900, np.uint8),
    )
    tree_params = [
        histograms.Growth((20,) * 5, 14, min_leaf, 42) for min_leaf in (1, 60, 1000)
    ]
    fitted = [
        histograms.grow_on_block(params, block, i)
        for i, params in enumerate(tree_params)
    ]
    trees = BinnedTrees(fitted, [1.0] * 3, [np.arange(19) + 0.5] * 5).arrays()
    features = rng.integers(-1, 40, (150, 5)) / 2
    features[:3] = [[np.nan], [-np.inf], [np.inf]]

    def predict_row(row, node):
        while trees.children[node, 0] != node:
            node = trees.children[
                node, int(row[trees.feature[node]] > trees.threshold[node])
            ]
        return trees.value[node]

    per_row = [
        sum(predict_row(row, root) for root in trees.roots) / 3 for row in features
    ]
    np.testing.assert_array_equal(tree_math.tree_output(trees, features), per_row)


@pytest.mark.parametrize("widths", [(32, 32, 9, *(2,) * 11, 1), (300, 5), (2, 2)])
def test_large_batch_uses_traversal_only_beyond_depth_ten(monkeypatch, widths):
    rng = np.random.default_rng(0)
    train_data = np.array(
        [rng.integers(0, width, 3_000) for width in (*widths, 2)], np.uint16
    )
    limits = (10, 10_000), (2, 1), (5, 1), (8, 1), (9, 1), (10, 1), (10, 40), (14, 1)
    tree_params = [
        histograms.Growth(widths, depth, min_leaf, 42) for depth, min_leaf in limits
    ]
    block = 0, train_data[:-1], train_data[-1]
    fitted = [
        histograms.grow_on_block(params, block, i)
        for i, params in enumerate(tree_params)
    ]
    thresholds = [np.arange(width - 1) + 0.5 for width in widths]
    features = rng.integers(-1, 2 * np.array(widths), (40_000, len(widths))) / 2
    features[:3] = [[np.nan], [-np.inf], [np.inf]]

    def assert_predictions_match_traversal(fitted_trees):
        trees = BinnedTrees(
            fitted_trees, [1.0] * len(fitted_trees), thresholds
        ).arrays()
        nodes = np.repeat(trees.roots[:, None], len(features), axis=1)
        for _ in range(14):
            feature_values = features[np.arange(len(features)), trees.feature[nodes]]
            nodes = trees.children[
                nodes, (feature_values > trees.threshold[nodes]).astype(int)
            ]
        expected = sum(trees.value[nodes]) / len(fitted_trees)
        np.testing.assert_array_equal(tree_math.tree_output(trees, features), expected)

    assert_predictions_match_traversal(fitted)
    monkeypatch.setattr(tree_math, "_to_leaves", None)
    assert_predictions_match_traversal(fitted[:-1])
    assert_predictions_match_traversal(fitted[:1])
