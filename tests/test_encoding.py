import math
import re

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, format_string, get, lit

from reachcast.frames import MissingColumnsError, create_local_df
from reachcast.models.encoding import Encoding
from reachcast.operators import levels
from reachcast.operators.campaigns import get_sent_customers
from reachcast.plans import preparation
from reachcast.settings import FeatureConfig
from reachcast.sources.tables import read_table
from tests.helpers import write_rows

SCHEMA = "rising bigint, constant bigint, absent bigint, channel string"
FEATURES = FeatureConfig(("rising", "constant", "absent"), ("channel",))


def test_reloaded_encoding_transforms_new_data(spark, tmp_path):
    training_rows = [
        (1, 5, None, "push"),
        (2, 5, None, "email"),
        (3, 5, None, "social"),
    ]
    Encoding.fit(create_local_df(spark, training_rows, SCHEMA), FEATURES).save(
        spark, str(tmp_path)
    )
    encoding = Encoding.load(spark, str(tmp_path))
    assert encoding.names[2:] == [
        "num__absent",
        "cat__channel_push",
        "cat__channel_social",
    ]

    new_df = create_local_df(
        spark, [(3, 7, 1, "social"), (None, 5, 1, "sms"), (2, 5, 1, None)], SCHEMA
    )
    encoded_rows = (
        encoding.with_vector(new_df, "vector")
        .select(encoding.array(), "vector")
        .collect()
    )
    assert [array for array, _ in encoded_rows] == [
        [pytest.approx(1.224745), 2, None, 0, 1],
        [None, 0, None, 0, 0],
        [0, 0, None, 0, 0],
    ]
    assert all(
        list(vector) == [value or 0 for value in array]
        for array, vector in encoded_rows
    )


@pytest.mark.parametrize(("n_files", "n_rows"), [(4, 47), (3, 49)])
def test_constant_feature_has_unit_scale_regardless_of_partitioning(
    spark, tmp_path, n_files, n_rows
):
    def write_history(outlier_id):
        table_dir = tmp_path / f"{outlier_id}" / "campaign_customers.parquet"
        table_dir.mkdir(parents=True)
        for file_idx in range(n_files):
            ids = range(file_idx * n_rows, (file_idx + 1) * n_rows)
            rows = [
                (i, i, i, 12 + (i == outlier_id), i, i, "push", "loyalty", 1, i % 2)
                for i in ids
            ]
            write_rows(table_dir / f"{file_idx}.parquet", "campaign_customers", rows)
        return str(table_dir.parent)

    constant_dir = write_history(None)
    new_customer = (1, 1, 1, 13, 1, 1, "push", "loyalty")
    write_rows(f"{constant_dir}/new_customers.parquet", "new_customers", [new_customer])
    assert preparation.standard_scale(spark, constant_dir).first().num__tenure == 1.0

    test_customer_id = (
        preparation.preprocess(spark, constant_dir).where("is_test").first().customer_id
    )
    feature_rows = preparation.preprocess(
        spark, write_history(test_customer_id)
    ).collect()
    assert all(
        row.features[2] == (row.customer_id == test_customer_id) for row in feature_rows
    )


@pytest.mark.parametrize("broadcast_bytes", [levels.MAX_BROADCAST_BYTES, 0])
def test_one_hot_encodes_over_ten_thousand_categories(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(levels, "MAX_BROADCAST_BYTES", broadcast_bytes)
    history = [(i, 1, 1, 1, 1, 1, f"c{i:05d}", "loyalty", 1, 0) for i in range(10_050)]
    channels = ("c10049", "c00000", "other", None)
    new_customers = [
        (i, 1, 1, 1, 1, 1, channel, "loyalty") for i, channel in enumerate(channels)
    ]
    write_rows(tmp_path / "campaign_customers.parquet", "campaign_customers", history)
    write_rows(tmp_path / "new_customers.parquet", "new_customers", new_customers)
    encoded_rows = preparation.one_hot(spark, str(tmp_path)).collect()
    assert len(set(encoded_rows)) == len(encoded_rows) == 4 * 10_049
    assert [row for row in encoded_rows if row[2]] == [
        (0, "cat__campaign_channel_c10049", 1)
    ]


def test_high_cardinality_feature_produces_sparse_vectors(spark):
    df = spark.range(10_050).withColumn("code", format_string("c%05d", "id"))
    encoding = Encoding.fit(df, FeatureConfig((), ("code",)))
    encoded_df = encoding.with_vector(df.where("id = 7"), "vector")
    vector, array = encoded_df.select("vector", encoding.array()).first()
    assert isinstance(vector, SparseVector) and vector == SparseVector(10_049, {6: 1.0})
    assert array == vector.toArray().tolist()


def test_get_sent_customers_selects_configured_features(spark, small_dir):
    history_df = read_table(spark, small_dir, "campaign_customers")
    selected_df = get_sent_customers(history_df, FeatureConfig(("tenure", "age"), ()))
    assert selected_df.columns == ["customer_id", "tenure", "age", "opened", "usable"]
    with pytest.raises(MissingColumnsError, match="column: income$"):
        get_sent_customers(history_df.drop("sent", "income"))


def test_low_cardinality_encoding_avoids_higher_order_functions(spark):
    categories = lit(["", "Push", 'a "b"', "unseen", None])
    df = spark.range(5).select(
        "id", get(categories, col("id").cast("int")).alias("channel")
    )
    encoding = Encoding(5, {"id": 1.0}, {"id": 2.0}, {"channel": ["", "Push", 'a "b"']})
    encoded_df = encoding.with_scoring_vector(df, "vector").select(
        "vector", encoding.array()
    )
    expected = [[-0.5, 0, 0], [0, 1, 0], [0.5, 0, 1], [1, 0, 0], [1.5, 0, 0]]
    actual = [(list(vector), array) for vector, array in encoded_df.collect()]
    assert actual == [(values, values) for values in expected]
    assert (
        "lambdafunction"
        not in encoded_df._jdf.queryExecution().optimizedPlan().toString()
    )
