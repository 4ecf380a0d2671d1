"""Tests for the holdout performance and invariants of fitted models."""

import math
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from reachcast.models import tree_math
from reachcast.models.fitting import fit_model
from reachcast.models.node_tables import collect_trees, read_node_table
from reachcast.operators.campaigns import get_training_rows
from reachcast.settings import Forest
from reachcast.sources.synthetic import generate_campaign
from reachcast.sources.tables import read_table
from tests import brute_force
from tests.helpers import to_pandas


def held_out(scored_pdf):
    assert scored_pdf.is_test.sum() == math.ceil(0.2 * len(scored_pdf))
    assert scored_pdf.pred_open_prob.between(0, 1).all()
    test_pdf = scored_pdf[scored_pdf.is_test]
    assert 0.72 < brute_force.auc(test_pdf.pred_open_prob, test_pdf.opened) < 0.86
    return test_pdf


@pytest.fixture
def rows(spark, small_dir):
    return get_training_rows(read_table(spark, small_dir, "campaign_customers"))


def test_pruned_forest_matches_forest_fitted_with_min_split(spark, rows, tmp_path):
    config = Forest(n_trees=5, max_depth=7)
    full = fit_model(rows, config)
    pre_pruned = fit_model(rows, replace(config, min_split=60))
    full.save(spark, f"{tmp_path}/grown")
    pre_pruned.save(spark, f"{tmp_path}/stopped")
    splits_df = read_node_table(
        spark, pre_pruned.trees, f"{tmp_path}/stopped/forest"
    ).dropna()
    assert to_pandas(splits_df).n_rows.min() >= 60

    trees = collect_trees(
        read_node_table(spark, full.trees, f"{tmp_path}/grown/forest")
    )
    pruned = trees._replace(
        value=tree_math.compute_pruned_values(trees, max_depth=7, min_split=60)
    )
    scored_pdf = to_pandas(
        pre_pruned.score(rows).withColumn("inputs", full.encoding.array())
    )
    features = np.stack(scored_pdf.inputs)
    np.testing.assert_allclose(
        tree_math.tree_output(pruned, features), scored_pdf.pred_open_prob
    )
    assert not np.allclose(
        tree_math.tree_output(trees, features), scored_pdf.pred_open_prob
    )


def test_scores_are_independent_of_parallelism_and_partitioning(spark, medium_dir):
    train_df = get_training_rows(read_table(spark, medium_dir, "campaign_customers"))

    def fit_and_score(n_cores):
        with patch.object(type(spark.sparkContext), "defaultParallelism", n_cores):
            model = fit_model(
                train_df.repartition(n_cores), Forest(n_trees=4, max_depth=6)
            )
        return sorted(
            model.score(train_df).select("customer_id", "pred_open_prob").collect()
        )

    assert fit_and_score(1) == fit_and_score(7)
