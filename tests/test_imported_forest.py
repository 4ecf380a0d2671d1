import math

import numpy as np
import pytest

from reachcast.frames import create_local_df
from reachcast.models.imported_forest import INPUT_NAMES, NUMERIC, ImportedForest
from reachcast.plans import imported_forest as plans
from reachcast.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.helpers import assert_same_rows, read_rows, to_pandas


def brute_force_explanations(data_dir, limit=None):
    trees = read_rows(data_dir, "saved_forest")
    for customer in read_rows(data_dir, "new_customers")[:limit]:
        if all(customer[name] is not None for name in NUMERIC):
            features = brute_force.encode_features(customer)
            yield customer["customer_id"], features, *brute_force.exact_shapley_values(
                trees, features
            )


def make_zero_gain_stump(spark, feature):
    """Build a forest with a single split whose leaves have the same open rate."""
    leaves = [(None, None, None, None, 30, 10), (None, None, None, None, 21, 7)]
    nodes = [(feature, 5.0, 1, 2, 51, 17), *leaves]
    return ImportedForest(create_local_df(spark, [(1, nodes)], SCHEMAS["saved_forest"]))


def attribution_rows(explanations):
    return [
        (customer_id, *attribution, base_value)
        for customer_id, features, base_value, _, contributions in explanations
        for attribution in zip(INPUT_NAMES, features, contributions, strict=True)
    ]


def test_saved_forest_attributions_are_exact_and_sum_to_prediction(spark, small_dir):
    result_df = plans.saved_forest_attributions(spark, small_dir)
    expected = attribution_rows(brute_force_explanations(small_dir, limit=5))
    subset_df = result_df.where(
        result_df.customer_id.isin([row[0] for row in expected])
    )
    assert_same_rows(subset_df.collect(), expected, 1e-12)

    by_customer = to_pandas(result_df).groupby("customer_id")
    scores = to_pandas(plans.saved_forest_scores(spark, small_dir)).sort_values(
        "customer_id"
    )
    reconstructed_scores = by_customer.contribution.sum() + by_customer.base_value.max()
    np.testing.assert_allclose(reconstructed_scores, scores.pred_open_prob.dropna())


def test_zero_gain_forest_has_zero_feature_importance(spark):
    ranked = enumerate(sorted(INPUT_NAMES), 1)
    expected = [(name, int(name == "tenure"), 0.0, rank) for rank, name in ranked]
    assert_same_rows(
        make_zero_gain_stump(spark, "tenure").importance().collect(), expected
    )
