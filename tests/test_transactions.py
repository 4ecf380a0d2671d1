from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from reachcast.frames import MissingColumnsError, create_local_df
from reachcast.jobs.features import (
    FeatureTable,
    import_transactions,
    write_transaction_features,
)
from reachcast.operators.transactions import engineer_features, with_latest_features
from reachcast.plans.transactions import ALL_FEATURES
from reachcast.settings import FeatureEngineeringConfig, TransactionColumns
from reachcast.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_features_match_hand_computed_values_with_custom_column_names(spark):
    # Input: id, user, seconds, amount, label. Expected: rolling count, z-score, 3-row fraud rate.
    cases = [
        (1, 1, 0, 10.0, 0, 1, -1.264911, 0.0),
        (2, 1, 1800, 20.0, 1, 2, -0.632456, 0.5),
        (3, 1, 1800, 30.0, 0, 3, 0.0, 1 / 3),
        (4, 1, 3600, 40.0, 0, 4, 0.632456, 1 / 3),
        (5, 1, 3600.000001, 50.0, 0, 4, 1.264911, 0.0),
        (6, 2, 0, 7.0, 1, 1, None, 1.0),
        (7, 3, 0, 5.0, None, 1, 0.0, None),
        (8, 3, 7200, 5.0, 1, 1, 0.0, 1.0),
        (9, None, 0, 9.0, 1, None, None, None),
    ]
    start = datetime(2024, 1, 1, 12)
    rows = [
        (i, user, str(start + timedelta(seconds=s)), a, f)
        for i, user, s, a, f, *_ in cases
    ]
    tx_df = create_local_df(
        spark, rows, "id int, account int, paid string, total double, bad int"
    )
    columns = TransactionColumns("id", "account", "paid", "total", "bad")
    config = replace(ALL_FEATURES, window_transactions=3, columns=columns)
    result_df = engineer_features(tx_df, config).drop("account", "paid", "total", "bad")
    assert_same_rows(
        result_df.collect(), [(row[0], *row[5:]) for row in cases], tolerance=1e-6
    )


def test_z_scores_are_scale_and_shift_invariant(spark):
    transforms = [(1.0, 0.0), (1e308, 0.0), (1e-300, 0.0), (1.0, 1e15)]
    rows = [
        (3 * user + i, user, amount * scale + shift)
        for user, (scale, shift) in enumerate(transforms)
        for i, amount in enumerate((-1, 1, 1))
    ]
    result_df = engineer_features(
        create_local_df(spark, rows, "tx_id int, user_id int, amount double")
    )
    expected = [(row[0], (1 if row[0] % 3 else -2) / 3**0.5) for row in rows]
    assert_same_rows(result_df.select("tx_id", "amount_z_score").collect(), expected)


def test_long_history_is_split_across_tasks_without_changing_features(
    spark, monkeypatch
):
    tx_df = spark.range(12_000).selectExpr(
        "id AS tx_id",
        "if(id % 3 = 0, -1, id % 1500) AS user_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, int(id)) AS tx_time",
    )
    config = FeatureEngineeringConfig(velocity=True, z_score=False)
    customers_df = spark.range(-1, 1500).toDF("customer_id")
    expected = engineer_features(tx_df, config).collect()
    expected_latest = with_latest_features(customers_df, tx_df, config).collect()

    monkeypatch.setattr("reachcast.operators.transactions.EVENTS_PER_TASK", 600)
    result = (
        engineer_features(tx_df, config).select("*", spark_partition_id()).collect()
    )
    assert max(Counter(row[-1] for row in result).values()) < 1_600
    assert_same_rows([row[:-1] for row in result], expected)
    assert_same_rows(
        with_latest_features(customers_df, tx_df, config).collect(), expected_latest
    )


def test_features_cover_full_history_of_requested_users_only(spark):
    tx_df = spark.range(6_000).selectExpr(
        "id AS tx_id",
        "if(id % 3 = 0, -1, id % 1500) AS user_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id) AS tx_time",
        "double(id % 17) AS amount",
        "int(id % 7 = 0) AS is_fraud",
    )
    tx_df = tx_df.union(tx_df.where("tx_id < 100"))
    ids = [-1, 1, 1, 2, 9_999, None]
    customers_df = create_local_df(spark, zip(ids), "customer_id bigint")
    expected = engineer_features(tx_df, ALL_FEATURES).where("user_id < 3").collect()
    filtered_df = engineer_features(tx_df, ALL_FEATURES, needed_users=customers_df)
    assert_same_rows(filtered_df.collect(), expected)

    tx_counts = Counter(row.user_id for row in expected)
    latest = {row.user_id: (row.tx_id, *row[5:]) for row in sorted(expected)}
    expected_latest = [
        (user, tx_counts[user], *latest.get(user, [None] * 4)) for user in ids
    ]
    assert_same_rows(
        with_latest_features(customers_df, tx_df, ALL_FEATURES).collect(),
        expected_latest,
    )


def test_history_that_fits_in_one_task_is_sorted_without_duplicating_rows(
    spark, capsys
):
    seconds = [0, 0, 3600, 3600.000001, 7200, 7200, 20_000, None]
    expected_counts = [1, 2, 3, 2, 3, 4, 1, None]
    start = datetime(1969, 12, 31, 23)
    timestamps = [None if s is None else start + timedelta(seconds=s) for s in seconds]
    rows = [
        (8 * user + i, user, ts)
        for user in range(500)
        for i, ts in enumerate(timestamps)
    ]
    tx_df = create_local_df(
        spark, rows, "tx_id int, user_id int, tx_time timestamp_ntz"
    )
    result_df = engineer_features(
        tx_df, FeatureEngineeringConfig(velocity=True, z_score=False)
    )
    assert [
        row.tx_rolling for row in sorted(result_df.collect())
    ] == expected_counts * 500
    result_df.explain()
    assert "_is_leaving" not in capsys.readouterr().out


def test_card_age_counts_whole_days_until_now_by_default(spark):
    now = datetime.now(UTC).replace(tzinfo=None)
    rows = enumerate(now - timedelta(hours=hours) for hours in (2, -2, 50))
    cards_df = create_local_df(spark, rows, "tx_id int, card_issue_date timestamp_ntz")
    config = FeatureEngineeringConfig(z_score=False, card_age=True)
    result = sorted(engineer_features(cards_df, config).collect())
    assert [row.card_age_days for row in result] == [0, -1, 2]
    with pytest.raises(MissingColumnsError, match="tx_id"):
        engineer_features(cards_df.drop("tx_id"), config)


def test_features_depend_on_config_and_available_columns(spark, small_dir, tmp_path):
    tx_df = read_table(spark, small_dir, "card_transactions")
    written_df = write_transaction_features(tx_df, f"{tmp_path}/features")
    assert written_df.columns == [*tx_df.columns, "amount_z_score"]
    no_dates_df = tx_df.drop("tx_time", "card_issue_date")
    assert engineer_features(no_dates_df, ALL_FEATURES).columns == [
        *no_dates_df.columns,
        "amount_z_score",
    ]
    with pytest.raises(MissingColumnsError, match="amount, is_fraud"):
        engineer_features(tx_df.drop("amount", "is_fraud"), ALL_FEATURES)


def test_merge_computes_card_age_as_of_build_time(spark, tmp_path):
    issued_at = datetime.now(UTC).replace(tzinfo=None) - timedelta(days=10, hours=1)
    schema = "tx_id bigint, user_id bigint, card_issue_date timestamp_ntz"
    config = FeatureEngineeringConfig(z_score=False, card_age=True)
    FeatureTable(spark, str(tmp_path), config).build(
        create_local_df(spark, [(1, 1, issued_at)], schema)
    )
    reopened_table = FeatureTable(
        spark, str(tmp_path), replace(config, as_of=datetime(2999, 1, 1))
    )
    reopened_table.merge(create_local_df(spark, [(2, 2, issued_at)], schema))
    assert [row.card_age_days for row in reopened_table.read().collect()] == [10, 10]


def test_csv_import_casts_types_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic malformed lines: too many fields, an unparseable amount and a missing ID.
    malformed = {
        "3,1,,1.0,x,0": "field_count",
        "4,1,,much,x": "bad_amount",
        ",1,,1.0,x": "bad_tx_id",
    }
    input_dir = tmp_path / "exports"
    output_dir = f"{tmp_path}/output"
    input_dir.mkdir()
    lines_a = [
        "tx_id,user_id,tx_time,amount,note",
        "1,1,2024-03-10 02:30:00.000001,1.0,x",
        *malformed,
    ]
    lines_b = ["amount,tx_time,user_id,tx_id", "-Infinity,2024-03-10T03:00:00,1,2"]
    (input_dir / "a.csv").write_text("\n".join(lines_a))
    (input_dir / "b.csv").write_text(
        "\n".join([*lines_b, "1,2024-03-10T02:30:00.000001,1,1"])
    )

    config = FeatureEngineeringConfig(velocity=True, z_score=False)
    for _ in range(2):
        imported_df = import_transactions(spark, str(input_dir), output_dir, config)
    assert sorted(imported_df.collect()) == [
        (1, 1, datetime(2024, 3, 10, 2, 30, 0, 1), 1.0, 1),
        (2, 1, datetime(2024, 3, 10, 3), float("-inf"), 2),
    ]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected")
    assert dict(rejected_df.select("line", "reason").collect()) == malformed
    with pytest.raises(MissingColumnsError, match="is_fraud, card_issue_date$"):
        import_transactions(spark, str(input_dir), output_dir, ALL_FEATURES)
