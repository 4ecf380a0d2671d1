"""Tests that sliced windows match native Spark windows and spread skewed groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    row_number,
    when,
    zeroifnull,
)

from reachcast.frames import create_local_df
from reachcast.operators import matching, ranking, sliced_window, slicing
from reachcast.operators.sliced_window import SlicedWindow
from reachcast.operators.slicing import SLICE, Slicing
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    groups = (
        ["large"] * 150
        + [None] * 60
        + [f"small {rng.randrange(40)}" for _ in range(90)]
    )
    values = [
        (i, group, rng.randrange(4), rng.randrange(-5, 9))
        for i, group in enumerate(groups)
    ]
    return create_local_df(
        spark, values, "id bigint, team string, score int, value int"
    )


@pytest.fixture(params=[1, 1000], ids=["long slices", "one row per slice"])
def slice_length(request, monkeypatch):
    monkeypatch.setattr(slicing, "SLICES_PER_CORE", request.param)


def order():
    return [col("score"), col("id")]


@pytest.mark.usefixtures("slice_length")
@pytest.mark.parametrize("limit", [10_000, 0], ids=["broadcast", "unhinted"])
def test_chained_aggregations_match_native_window(rows, monkeypatch, limit):
    monkeypatch.setattr(sliced_window, "MAX_BROADCAST_ROWS", limit)
    value = col("value")
    sliced = (
        SlicedWindow.over(rows, order(), ["team"])
        .with_running_totals(running=value)
        .with_trailing_totals(
            last_one=(value, 1), last_five=(value, 5), none=(value, 0)
        )
        .with_group_aggregates(mean=avg(value))
        .with_group_aggregates(spread=F.max(F.abs(value - col("mean"))))
    )
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy(*order())
    native_exprs = {
        "running": F.sum(value).over(ordered_window),
        "running_total": F.sum(value).over(team_window),
        "last_one": zeroifnull(F.sum(value).over(ordered_window.rowsBetween(-1, -1))),
        "last_five": zeroifnull(F.sum(value).over(ordered_window.rowsBetween(-5, -1))),
        "none": lit(0),
        "mean": avg(value).over(team_window),
    }
    expected_df = rows.withColumns(native_exprs)
    expected_df = expected_df.withColumn(
        "spread", F.max(F.abs(value - col("mean"))).over(team_window)
    )
    assert sorted(sliced.result().columns) == sorted(expected_df.columns)
    assert_same_rows(
        sliced.result().select(*expected_df.columns).collect(), expected_df.collect()
    )


@pytest.mark.usefixtures("slice_length")
@pytest.mark.parametrize("by", [(), ("team",)])
def test_ranks_match_row_number(rows, by):
    def get_cutoff(size):
        return floor(size / 3)

    window = Window.partitionBy(*by)
    rank = row_number().over(window.orderBy(*order()))
    size = count("*").over(window)
    expected_df = rows.withColumns({"place": rank, "group_size": size})
    is_top_third = col("place") <= get_cutoff(col("group_size"))

    assert_same_rows(
        ranking.rank_rows(rows, order(), by).collect(), expected_df.collect()
    )
    top_df = ranking.top_n_per_group(rows, order(), get_cutoff, by)
    assert_same_rows(top_df.collect(), expected_df.where(is_top_third).collect())
    approx_df = ranking.rank_at_cutoffs(rows, order(), lambda n: [get_cutoff(n)], by)
    columns = ["id", "group_size", is_top_third]
    assert_same_rows(
        approx_df.select(*columns).collect(), expected_df.select(*columns).collect()
    )


def test_skewed_group_with_tied_scores_is_sliced_evenly(spark):
    team = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(300_000).select("id", team.alias("team"), lit(1).alias("score"))
    slice_sizes_df = (
        SlicedWindow.over(df, order(), ["team"]).rows.groupBy("team", SLICE).count()
    )
    n_slices = slicing.SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2.5 * 300_000 / n_slices


def test_detects_skew_caused_by_duplicate_rows(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(300_000).select(key.alias("id"), key.alias("team"))
    is_split = Slicing(["id"], ["team"]).fitted_to(df).is_split
    assert df.where(is_split).distinct().collect() == [(0, 0)]


@pytest.mark.parametrize("limit", [1000, 0], ids=["broadcast", "shuffled"])
def test_filter_by_keys_matches_semi_join(spark, rows, monkeypatch, limit):
    monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", limit)
    join_keys = [
        ("large", 1),
        ("large", 1),
        ("large", 3),
        ("small 3", 0),
        (None, 1),
        ("absent", 1),
    ]
    keys_df = create_local_df(spark, join_keys, "team string, score int")
    expected_df = rows.join(keys_df, keys_df.columns, "left_semi").select(*rows.columns)
    assert_same_rows(
        matching.filter_by_keys(rows, keys_df, ["id"]).collect(), expected_df.collect()
    )
