import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, lit

from reachcast.frames import create_local_df
from reachcast.operators import sampling
from reachcast.plans import preparation
from tests.helpers import assert_same_rows, to_pandas


def make_labelled_df(spark, *labels):
    return create_local_df(spark, enumerate(labels), "customer_id bigint, opened int")


def assert_uniform_over_ids(pdf, flag_col):
    is_selected = pdf.sort_values("customer_id")[flag_col].to_numpy()
    rate = is_selected.mean()
    for decile in np.array_split(is_selected, 10):
        assert abs(decile.mean() - rate) < 5 * math.sqrt(
            rate * (1 - rate) / len(decile)
        )


@pytest.mark.parametrize(
    ("n_rows", "sampled", "held"), [(0, 0, 0), (1, 0, 1), (15, 4, 3), (25, 8, 5)]
)
def test_sample_size_rounds_half_to_even_and_holdout_size_rounds_up(
    spark, n_rows, sampled, held
):
    df = spark.range(n_rows).toDF("customer_id")
    assert sampling.sample_fraction(df).where("in_sample").count() == sampled
    assert sampling.holdout_split(df).where("is_holdout").count() == held


@pytest.mark.parametrize("mark", [sampling.stratified_split, sampling.shuffle_rows])
def test_sampling_depends_on_seed_not_partitioning(spark, mark):
    df = make_labelled_df(spark, *[0, 0, 1] * 100)
    baseline = sorted(mark(df).collect())
    assert baseline == sorted(
        mark(df.orderBy(desc("customer_id")).repartition(3)).collect()
    )
    assert baseline != sorted(mark(df, seed=43).collect())


@pytest.mark.parametrize(
    ("negatives", "positives", "tested"),
    [(7, 3, [0, 1]), (2, 2, [1]), (9, 2, [0, 0, 1]), (4, 0, [0])],
)
def test_training_rows_are_allocated_by_largest_remainder_with_ties_to_class_zero(
    spark, negatives, positives, tested
):
    split_df = sampling.stratified_split(
        make_labelled_df(spark, *[0] * negatives, *[1] * positives)
    )
    train_df, test_df = sampling.split_by_flag(split_df, "is_test")
    assert sorted(row.opened for row in test_df.collect()) == tested
    assert train_df.columns == test_df.columns == ["customer_id", "opened"]


def test_stratified_split_rejects_single_row_class(spark):
    with pytest.raises(ValueError, match="opened = 1 has just one row"):
        sampling.stratified_split(make_labelled_df(spark, 0, 0, 0, 1))


def test_sampling_fails_when_duplicate_keys_prevent_exact_size(spark):
    df = spark.range(100_000).select(lit(1).alias("customer_id"))
    with pytest.raises(PySparkException, match="many rows share their key"):
        sampling.sample_fraction(df)


def test_shuffle_is_a_permutation_uncorrelated_with_ids(spark, medium_dir):
    pdf = to_pandas(preparation.shuffle_rows(spark, medium_dir)).sort_values(
        "customer_id"
    )
    positions = pdf.shuffle_pos.to_numpy()
    tolerance = 5 / math.sqrt(len(pdf))
    assert sorted(positions) == list(range(len(pdf)))
    assert abs(np.corrcoef(positions, np.arange(len(positions)))[0, 1]) < tolerance
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < tolerance


def test_stratified_folds_are_contiguous_with_round_robin_sizes(spark):
    assignments = sorted(
        sampling.stratified_folds(make_labelled_df(spark, *[1] * 7, *[0] * 6)).collect()
    )
    assert [row.fold for row in assignments] == [0, 0, 1, 1, 2, 3, 4, 0, 1, 2, 2, 3, 4]


@pytest.mark.parametrize(
    ("weighting", "weights"),
    [("balanced", (0.625, 2.5)), (None, (1.0, 1.0)), ({1: 3}, (1.0, 3.0))],
)
def test_class_weights(spark, weighting, weights):
    df = make_labelled_df(spark, *[0] * 8, 1, 1)
    weights_df = df.select("opened", sampling.class_weight(df, weighting)).distinct()
    assert_same_rows(weights_df.collect(), enumerate(weights))
