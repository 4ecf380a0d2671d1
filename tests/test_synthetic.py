import math

import numpy as np
import pytest

from reachcast.plans import ingest
from reachcast.sources import synthetic
from tests.helpers import read_rows, to_pandas


def assert_mean(values, expected_mean, stddev):
    assert abs(values.mean() - expected_mean) < 5 * stddev / math.sqrt(len(values))


def assert_share(flags, expected_rate):
    assert_mean(flags, expected_rate, math.sqrt(expected_rate * (1 - expected_rate)))


def test_generated_features_match_distributions_and_are_uncorrelated(spark, medium_dir):
    pdf = to_pandas(ingest.generate_customers(spark, medium_dir))
    n_customers = len(read_rows(medium_dir, "campaign_customers"))
    assert sorted(pdf.customer_id) == list(range(1, n_customers + 1))
    for name, low, high in [
        ("age", 18, 69),
        ("tenure", 1, 119),
        ("last_purchase_days", 1, 364),
    ]:
        assert (pdf[name].min(), pdf[name].max()) == (low, high)
        assert_mean(pdf[name], (low + high) / 2, (high - low) / math.sqrt(12))
    assert_mean(pdf.income, 50_000, 15_000)
    assert_share(pdf.income > 65_000, math.erfc(1 / math.sqrt(2)) / 2)
    assert_mean(pdf.avg_order_value, 99.5, 30)
    assert pdf.avg_order_value.min() == 20
    assert_share(pdf.sent, 0.8)
    for channel, campaign_type in zip(
        synthetic.CHANNELS, synthetic.CAMPAIGN_TYPES, strict=True
    ):
        assert_share(
            (pdf.campaign_channel == channel) & (pdf.campaign_type == campaign_type),
            1 / 9,
        )
    correlations = pdf.corr(numeric_only=True).to_numpy()
    assert np.abs(np.triu(correlations, 1)).max() < 5 / math.sqrt(n_customers)


def test_generated_rows_depend_only_on_seed(spark):
    baseline = synthetic.generate_campaign(spark, 100).collect()
    assert baseline == synthetic.generate_campaign(spark, 1000).head(100)
    assert baseline != synthetic.generate_campaign(spark, 100, seed=1).collect()


def test_label_rates_match_response_probabilities(spark, medium_dir):
    pdf = to_pandas(ingest.generate_response(spark, medium_dir))
    for rule in ("strong", "mild"):
        for probability, group in pdf.groupby(f"{rule}_prob"):
            assert_share(group[f"{rule}_opened"], probability)
