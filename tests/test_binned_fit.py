"""Test the binned training path used for large tables against MLlib on a small dataset."""

import gc
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, get, lit, nullif, size, when

from reachcast.models import (
    binned_fit,
    fitting,
    histograms,
    node_tables,
    open_model,
    tree_math,
)
from reachcast.models.fitting import fit_model
from reachcast.models.open_model import OpenModel
from reachcast.operators.campaigns import get_training_rows
from reachcast.settings import Boosting, Forest
from reachcast.sources.folders import stage
from reachcast.sources.synthetic import generate_campaign
from tests import brute_force
from tests.helpers import to_pandas


@pytest.fixture(scope="module")
def rows(spark):
    training_df = stage(get_training_rows(generate_campaign(spark, 24_000)))
    assert training_df.count() > binned_fit.BINNING_SAMPLE_ROWS
    return training_df


def fit_binned(df, config):
    with patch.object(fitting, "MAX_MLLIB_ROW_LEVELS", 0):
        return fit_model(df, config)


def score_to_pandas(model, df):
    scores_pdf = to_pandas(model.score(df).withColumn("inputs", model.encoding.array()))
    return scores_pdf.sort_values("customer_id", ignore_index=True)


def test_binned_boosting_matches_mllib(rows, monkeypatch):
    monkeypatch.setattr(binned_fit, "TREES_PER_CHECKPOINT", 2)
    config = Boosting(n_rounds=4)
    binned_model = fit_binned(rows, config)
    mllib_model = fit_model(rows, config)
    assert binned_model.trees.totalNumNodes == mllib_model.trees.totalNumNodes
    np.testing.assert_allclose(
        *(score_to_pandas(m, rows).pred_open_prob for m in (binned_model, mllib_model)),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        *(m.trees.featureImportances.toArray() for m in (binned_model, mllib_model))
    )


@pytest.mark.parametrize("class_weight", [None, "balanced"])
def test_binned_forest_trains_on_all_rows_and_approximates_mllib(
    rows, monkeypatch, class_weight
):
    monkeypatch.setattr(binned_fit, "MAX_BROADCAST_ROWS", 0)
    config = Forest(n_trees=60, max_depth=6, class_weight=class_weight)
    model = fit_binned(rows, config)
    binned_pdf = score_to_pandas(model, rows)
    mllib_pdf = score_to_pandas(fit_model(rows, config), rows)
    assert model.arrays.n_rows[model.arrays.roots].mean() == pytest.approx(
        len(binned_pdf), rel=0.005
    )
    assert (binned_pdf.pred_open_prob - mllib_pdf.pred_open_prob).abs().mean() < 0.02
    aucs = [
        brute_force.auc(pdf.pred_open_prob[:3000], pdf.opened[:3000])
        for pdf in (binned_pdf, mllib_pdf)
    ]
    assert aucs[0] == pytest.approx(aucs[1], abs=0.01)


def test_forest_is_independent_of_parallelism_and_partitioning(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(binned_fit, "MAX_BROADCAST_ROWS", 0)

    def fit_trees(parallelism):
        with patch.object(type(spark.sparkContext), "defaultParallelism", parallelism):
            return fit_binned(
                rows.repartition(parallelism), Forest(n_trees=3, max_depth=4)
            ).arrays

    np.testing.assert_equal(tuple(fit_trees(1)), tuple(fit_trees(7)))


def test_batch_scoring_matches_mllib_before_and_after_reload(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(open_model, "MAX_ROW_WISE_NODES", 0)
    config = Forest(n_trees=5, max_depth=0)
    full_model = fit_binned(rows, config)
    pruned_model = fit_binned(rows, replace(config, min_split=40))
    pruned_model.save(spark, f"{tmp_path}/model")
    loaded_model = OpenModel.load(spark, f"{tmp_path}/model")
    assert loaded_model.arrays is not None

    nan_or_null = when(col("customer_id") % 20 == 0, float("nan"))
    missing_age_df = rows.withColumn(
        "age", when(col("customer_id") % 10 > 0, col("age")).otherwise(nan_or_null)
    )
    expected = score_to_pandas(replace(pruned_model, arrays=None), missing_age_df)
    for model in (pruned_model, loaded_model):
        np.testing.assert_array_equal(
            score_to_pandas(model, missing_age_df).pred_open_prob,
            expected.pred_open_prob,
        )
    pruned_arrays = full_model.arrays._replace(
        value=tree_math.compute_pruned_values(full_model.arrays, 30, 40)
    )
    non_null_pdf = expected.dropna()
    predictions = tree_math.tree_output(pruned_arrays, np.stack(non_null_pdf.inputs))
    np.testing.assert_allclose(predictions, non_null_pdf.pred_open_prob)


def test_level_wise_growth_matches_single_block_growth(monkeypatch):
    monkeypatch.setattr(histograms, "NODES_PER_PASS", 5)
    rng = np.random.default_rng(0)
    block = 0, rng.integers(0, 8, (4, 500), np.uint8), rng.integers(0, 2, 500, np.uint8)
    params = histograms.Growth((8,) * 4, 9, 3, 42)
    tree = histograms.init_tree()
    while tree["is_open"].any():
        [(_, counts)] = histograms.compute_class_histograms(params, {7: tree}, [block])
        tree = histograms.extend_tree(params, 7, tree, counts)
    np.testing.assert_array_equal(tree, histograms.grow_on_block(params, block, 7))
    assert tree["depth"].max() == 9 and tree["sums"][:, 0].min() == 3
    np.testing.assert_array_equal(
        tree["sums"][tree["gain"] == 0].sum(axis=0), tree["sums"][0]
    )


def random_block(key, n_rows, n_bins=8):
    data = np.random.default_rng(key).integers(0, n_bins, (6, n_rows))
    data = data.astype(np.min_scalar_type(n_bins - 1))
    return key, data[:-1], data[-1] % 2


def find_leaf(tree, bins):
    node = 0
    while tree["left"][node] != node:
        node = tree["left"][node] + (
            bins[tree["feature"][node]] > tree["last_bin"][node]
        )
    return node


@pytest.mark.parametrize("n_bins", [8, 200, 300])
def test_histograms_count_all_bootstrap_samples_without_traversing_from_root(
    monkeypatch, n_bins
):
    monkeypatch.setattr(histograms, "CELLS_PER_PASS", 5_000)
    blocks = [random_block(0, 701, n_bins), random_block(1, 320, n_bins)]
    params = histograms.Growth((n_bins,) * 5, 12, 1, 42)
    trees = {tree_id: histograms.init_tree() for tree_id in range(3)}
    for _ in range(9):
        class_histograms = histograms.compute_class_histograms(params, trees, blocks)
        trees = {
            n: histograms.extend_tree(params, n, trees[n], counts)
            for n, counts in class_histograms
        }
    with patch.object(histograms, "_descend", wraps=histograms._descend) as descend_spy:
        actual = dict(histograms.compute_class_histograms(params, trees, blocks))

    for tree_id, tree in trees.items():
        nodes, features = histograms._candidates(params, tree_id, tree)
        expected = np.zeros((3, len(nodes), n_bins, 2))
        for block in blocks:
            for row, n_draws in zip(
                *histograms._bootstrap_sample(params, tree_id, block), strict=True
            ):
                bins, label = block[1][:, row], block[2][row]
                for node_idx in np.flatnonzero(nodes == find_leaf(tree, bins)):
                    expected[
                        range(3), node_idx, bins[features[node_idx]], label
                    ] += n_draws
        np.testing.assert_array_equal(actual[tree_id], expected)
    assert {call.args[-1] for call in descend_spy.call_args_list} == {1}


@pytest.mark.parametrize(
    ("widths", "class_weights"),
    [
        ((32, 2, 9, *(2,) * 8, 1, 32), (1, 1)),
        ((300, 5, 2), (0.7, 1.9)),
        ((2, 2, 2), (1, 1)),
    ],
)
def test_histogram_subtraction_grows_identical_trees(widths, class_weights):
    rng = np.random.default_rng(0)
    dtype = np.min_scalar_type(max(widths))
    data = np.array([rng.integers(0, width, 3_000) for width in (*widths, 2)], dtype)
    blocks = [
        (key, part[:-1], part[-1])
        for key, part in enumerate(np.split(data, [1_999], 1))
    ]
    params = histograms.Growth(widths, 11, 2, 42, class_weights)
    for tree_id in range(3):
        tree, parent_counts = histograms.init_tree(), None
        while tree["is_open"].any():
            [(_, full_counts)] = histograms.compute_class_histograms(
                params, {tree_id: tree}, blocks
            )
            [(_, smaller_child_counts)] = histograms.compute_smaller_child_histograms(
                params, {tree_id: tree}, blocks
            )
            n_draws = smaller_child_counts.sum() / len(
                histograms.pack_binary_features(params, blocks[0])[1]
            )
            assert parent_counts is None or n_draws <= tree["sums"][0, 0] / 2
            expected = histograms.extend_tree(params, tree_id, tree, full_counts)
            tree, parent_counts = histograms.extend_by_subtraction(
                params, tree_id, tree, smaller_child_counts, parent_counts
            )
            np.testing.assert_array_equal(tree, expected)


def test_forest_is_independent_of_histogram_cache_size(spark, monkeypatch):
    blocks = spark.sparkContext.parallelize(
        [random_block(key, 400) for key in range(2)], 3
    )
    params = histograms.Growth((8,) * 5, 6, 1, 42)
    forests = []
    for n_cells in (0, 400, 10**6):
        monkeypatch.setattr(histograms, "MAX_KEPT_CELLS", n_cells)
        forests.append(np.concatenate(binned_fit._grow_by_level(blocks, params, 4)))
    for forest in forests[1:]:
        np.testing.assert_array_equal(forest, forests[0])


def test_binned_fit_skips_vector_assembly_and_matches_mllib_on_edge_case_categories(
    rows,
):
    categories = lit(["", "Push", "push", 'a "b"', "メール", None])
    channel = get(categories, (col("customer_id") % 4 + 2 * col("opened")).cast("int"))
    edge_case_df = rows.withColumn("campaign_channel", channel)
    config = Boosting(n_rounds=2)
    with patch.object(fitting.Encoding, "with_vector", None):
        binned_model = fit_binned(edge_case_df, config)
    models = binned_model, fit_model(edge_case_df, config)
    np.testing.assert_allclose(
        *(score_to_pandas(m, edge_case_df).pred_open_prob for m in models), atol=1e-9
    )


@pytest.mark.parametrize("widths", [(2, 8, *(2,) * 8, 1, 8), (8, 8), (2, 2, 2)])
def test_boosting_reads_bit_packed_binary_features(widths):
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(0, width, 400) for width in widths], np.uint8)
    labels = rng.integers(0, 2, 400, np.uint8)
    margins = rng.normal(size=400)
    params = histograms.Growth(widths, 6, 5, 42)
    tree = histograms.grow_on_block(params, (0, bins, labels), 0)
    block = histograms.pack_binary_features(params, (0, bins, labels))
    assert len(block[1]) == widths.count(8) + -(-(len(widths) - widths.count(8)) // 8)

    row_leaves = np.array([find_leaf(tree, row) for row in bins.T])
    _, updated_margins = histograms.add_tree(params, tree, 0.3, (block, margins))
    np.testing.assert_array_equal(
        updated_margins, margins + 0.3 * histograms.node_values(tree)[row_leaves]
    )

    leaves = np.unique(row_leaves)
    signs = 2.0 * labels - 1
    [sums] = histograms.residual_sums(params, tree, leaves.tolist(), [(block, margins)])
    counts, residuals = np.zeros((2, *sums[:, 0].shape))
    for feature, feature_bins in enumerate(bins):
        indices = leaves.searchsorted(row_leaves), feature, feature_bins
        np.add.at(counts, indices, 1)
        np.add.at(residuals, indices, 4 * signs / (1 + np.exp(2 * signs * margins)))
    np.testing.assert_array_equal(sums[:, 0], counts)
    np.testing.assert_allclose(
        sums[:, 1] * histograms.RESIDUAL_UNIT, residuals, atol=1e-6
    )


def test_boosting_persists_blocks_deserialized(rows, monkeypatch):
    fit_residuals = binned_fit._fit_residuals
    storage_levels = []

    def fit_residuals_spy(blocks, growth):
        storage_levels.append(blocks.getStorageLevel())
        return fit_residuals(blocks, growth)

    monkeypatch.setattr(binned_fit, "_fit_residuals", fit_residuals_spy)
    fit_binned(rows, Boosting(n_rounds=3, max_depth=2))
    assert [(level.deserialized, level.useDisk) for level in storage_levels[1:]] == [
        (True, True)
    ] * 2


def test_gc_scans_only_new_objects_after_boosting_task():
    params = histograms.Growth((8,) * 5, 6, 1, 42)
    scored_blocks = [
        (histograms.pack_binary_features(params, random_block(0, 50)), None)
    ]
    gc.unfreeze()
    try:
        list(
            histograms.residual_sums(params, histograms.init_tree(), [0], scored_blocks)
        )
        new_object = []
        list(
            histograms.residual_sums(params, histograms.init_tree(), [0], scored_blocks)
        )
        tracked_objects = gc.get_objects()
        assert len(tracked_objects) < 20_000 and any(
            obj is new_object for obj in tracked_objects
        )
    finally:
        gc.unfreeze()


@pytest.mark.parametrize(("n_rows", "min_leaf"), [(1, 1), (2000, 1), (2000, 7)])
def test_sparse_split_search_matches_dense_for_deep_trees(n_rows, min_leaf):
    block = random_block(0, n_rows, 32)
    params = histograms.Growth((32,) * 5, 30, min_leaf, 42)
    for tree_id in range(6):
        expected = histograms.grow_on_block(
            params._replace(class_weights=(2, 2)), block, tree_id
        )
        expected["sums"][:, 1:] /= 2
        with patch.object(histograms, "split", None):
            np.testing.assert_array_equal(
                histograms.grow_on_block(params, block, tree_id), expected
            )


@pytest.mark.parametrize(
    ("widths", "n_steps"),
    [((*(32,) * 5, *(2,) * 10), 4), ((3, 5, 7, 2, 1), 1), ((2_000, 9, 9), 2)],
)
def test_upper_tree_levels_use_joint_feature_histograms(widths, n_steps):
    rng = np.random.default_rng(0)
    dtype = np.min_scalar_type(max(widths))
    data = np.array([rng.integers(0, width, 2_000) for width in (*widths, 2)], dtype)
    blocks = [(0, data[:-1], data[-1])]
    params = histograms.Growth(widths, 4, 1, 42)
    tree = histograms.init_tree()
    parent_counts = None
    histogram_cls = histograms._SmallerChildHistograms
    while tree["is_open"].any():
        with patch.object(
            histogram_cls, "add", autospec=True, side_effect=histogram_cls.add
        ) as add_spy:
            [(_, joint_counts)] = histograms.compute_smaller_child_histograms(
                params, {0: tree}, blocks
            )
        assert len(add_spy.call_args.args[2]) == n_steps
        with patch.object(histograms, "MAX_JOINT_NODES", 0):
            [(_, per_feature_counts)] = histograms.compute_smaller_child_histograms(
                params, {0: tree}, blocks
            )
        np.testing.assert_array_equal(joint_counts, per_feature_counts)
        tree, parent_counts = histograms.extend_by_subtraction(
            params, 0, tree, joint_counts, parent_counts
        )


def test_saved_node_rows_are_built_on_executors_not_during_planning(spark):
    block = random_block(0, 300)
    params = histograms.Growth((8,) * 5, 5, 1, 42)
    trees = [histograms.grow_on_block(params, block, tree_id) for tree_id in range(3)]
    forest = binned_fit.BinnedTrees(trees, [1.0] * 3, [np.arange(7) + 0.5] * 5)
    nodes_df = forest._saved_nodes(spark, is_boosted=False)
    assert (
        nodes_df._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .data()
        .size()
        == 3
    )
    actual = to_pandas(nodes_df.select("treeID", "nodeData.*").orderBy("treeID", "id"))
    assert actual.id.tolist() == [node for tree in trees for node in range(len(tree))]
    np.testing.assert_array_equal(actual.prediction, forest.arrays().value)


@pytest.mark.parametrize(
    "edges", [[], [np.nan], [-np.inf, 0.5, np.nan], range(63), range(300)]
)
def test_binning_uses_binary_search_only_for_many_thresholds(edges):
    values = np.append(np.arange(-2, 610) / 2, [np.nan, -np.inf, np.inf])
    category_indices = np.arange(len(values)) % 2
    zeros = np.zeros(len(values), int)
    batch = pa.record_batch(
        {"part": zeros, "number": values, "place": category_indices, "label": zeros}
    )
    thresholds = [np.array(edges, float), np.array([0.5])]
    with patch.object(np, "searchsorted", wraps=np.searchsorted) as search_spy:
        [packed] = histograms.pack({"number": 0, "place": 1}, thresholds, 1, [batch])
    _, bins, _ = histograms.unpack(thresholds, (0, packed["cells"][0].as_py()))
    np.testing.assert_array_equal(
        bins, [thresholds[0].searchsorted(values), category_indices]
    )
    assert search_spy.call_count == (len(edges) == 300)


def test_scoring_passes_one_value_per_categorical_feature_regardless_of_cardinality(
    rows,
):
    training_channel = (col("customer_id") % 40 + 20 * col("opened")).cast("string")
    training_df = rows.withColumns(
        {"campaign_channel": training_channel, "campaign_type": lit("only")}
    )
    model = fit_binned(training_df, Forest(n_trees=3, max_depth=6))
    scoring_channel = nullif(col("customer_id") % 70, lit(5)).cast("string")
    scoring_df = rows.withColumn("campaign_channel", scoring_channel)
    mapper = node_tables.map_large_batches
    with patch.object(node_tables, "map_large_batches", wraps=mapper) as mapper_spy:
        actual = score_to_pandas(model, scoring_df)
    assert scoring_df.select(size(mapper_spy.call_args.args[1])).first()[0] == 6
    expected = score_to_pandas(replace(model, arrays=None), scoring_df)
    np.testing.assert_array_equal(actual.pred_open_prob, expected.pred_open_prob)
