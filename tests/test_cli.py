import shlex
import shutil

import pytest

from reachcast.cli import main
from reachcast.settings import Settings, TargetingConfig, load_settings, apply_overrides
from reachcast.sources.csv_files import write_export
from reachcast.sources.synthetic import generate_campaign
from reachcast.sources.tables import read_table

SETTINGS_TOML = """
experiment = "spring"

[forest]
n_trees = 5
max_depth = 4
class_weight = { 1 = 2.0 }

[boosting]
n_rounds = 2
max_depth = 2

[grid]
n_trees = [3]
max_depth = [2, 3]
min_split = [2]

[splits]
folds = 2

[engineering]
card_age = true
as_of = 2024-07-01T00:00:00
"""


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "settings.toml").write_text(SETTINGS_TOML)
    return lambda command: main(
        shlex.split(f"{command} --settings {tmp_path}/settings.toml")
    )


def test_builds_send_list_from_csv_end_to_end(spark, run, tmp_path):
    write_export(
        generate_campaign(spark, 500).drop("customer_id"), f"{tmp_path}/history.csv"
    )
    model_args = f"--models {tmp_path}/models"
    log_args = f"--run-log {tmp_path}/runs"
    assert run(f"train --input {tmp_path}/history.csv {model_args} {log_args}") == 0
    assert run(f"generate --rows 100 --seed 1 --output {tmp_path}/new.csv") == 0
    input_args = f"--input {tmp_path}/new.csv"
    targeting_args = "--fraction 0.1 --cost-per-send 2"
    assert (
        run(
            f"audience {input_args} {model_args} --output {tmp_path}/list {targeting_args}"
        )
        == 0
    )
    totals = spark.read.parquet(f"{tmp_path}/list/totals").first()
    assert (totals.sends, totals.send_cost) == (10, 20)
    assert run(f"history {log_args} --output {tmp_path}/quality") == 0
    assert spark.read.parquet(f"{tmp_path}/quality").count() == 2


def test_transaction_features_are_used_in_training_and_scoring(
    spark, run, small_dir, tmp_path, capsys
):
    model_args = f"--models {tmp_path}/models"
    write_export(
        read_table(spark, small_dir, "card_transactions"), f"{tmp_path}/payments.csv"
    )
    transaction_args = f"--transactions {tmp_path}/payments.csv"
    input_args = f"--input {small_dir}/campaign_customers.parquet"
    assert (
        run(
            f"train {input_args} {transaction_args} {model_args} --run-log {tmp_path}/runs"
        )
        == 0
    )
    explain_command = f"explain --input {small_dir}/new_customers.parquet {model_args} --output {tmp_path}/why"
    assert run(explain_command) == 1
    assert (
        "Missing required columns: amount_z_score, card_age_days"
        in capsys.readouterr().err
    )
    assert run(f"{explain_command} {transaction_args}") == 0
    contributions_df = spark.read.parquet(f"{tmp_path}/why/contributions")
    assert contributions_df.where("feature = 'num__card_age_days'").count() > 0


def test_malformed_csv_lines_are_quarantined_from_training_and_scoring(
    spark, run, tmp_path
):
    history_df = generate_campaign(spark, 200)
    # Synthetic malformed records: an unquoted thousands separator and a truncated line.
    malformed_lines = [
        "901,30,50,000,12,20,80,email,loyalty,1,1",
        "902,30,50000,12,20,80,email",
    ]
    lines = [
        ",".join(map(str, row)) for row in [history_df.columns, *history_df.collect()]
    ]
    (tmp_path / "history.csv").write_text("\n".join(lines + malformed_lines))
    common_args = f"--input {tmp_path}/history.csv --models {tmp_path}/models"
    assert run(f"train {common_args} --run-log {tmp_path}/runs") == 0
    assert run(f"predict {common_args} --output {tmp_path}/output") == 0

    [release_dir] = (tmp_path / "models").glob("0*")
    for output_dir in (release_dir, tmp_path / "output"):
        rejected_df = spark.read.parquet(f"{output_dir}/rejected").select(
            "reason", "csv_fault.line"
        )
        assert sorted(rejected_df.collect()) == [
            ("malformed", line) for line in malformed_lines
        ]
    summary = spark.read.parquet(f"{release_dir}/summary").first()
    assert (summary.input_rows, summary.rejected_rows, summary.holdout_rows) == (
        202,
        2,
        40,
    )
    scores_df = spark.read.parquet(f"{tmp_path}/output/scores")
    assert scores_df.where("pred_open_prob IS NOT NULL").count() == 200


def test_missing_model_prints_error_and_exits_nonzero(run, tmp_path, capsys):
    assert run(f"evaluate --models {tmp_path}/models --output {tmp_path}/output") == 1
    assert "Run the training job first" in capsys.readouterr().err


def test_settings_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "settings.toml").write_text("[targeting]\nfraction = 0.1")
    assert load_settings(f"{tmp_path}/settings.toml") == Settings(
        targeting=TargetingConfig(fraction=0.1)
    )


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"forest": {"trees": 5}}, "Unknown settings in Forest: trees"),
        ({"targeting": {"fraction": 30}}, "between 0 and 1"),
    ],
)
def test_rejects_invalid_settings(changes, message):
    with pytest.raises(ValueError, match=message):
        apply_overrides(Settings(), changes)
