from pathlib import Path

import pytest

from reachcast.frames import MissingColumnsError, create_local_df
from reachcast.sources.uploads import Uploads, campaign_columns
from tests import brute_force
from tests.helpers import assert_same_rows


def expected_lines(uploads):
    return [
        (upload["upload_id"], *record.values())
        for upload in uploads
        for record in brute_force.parse_csv_file(upload["csv_text"])[1]
    ]


def test_from_folder_rejects_empty_files(spark, tmp_path):
    (tmp_path / "empty list.csv").write_text("")
    (tmp_path / "blank.csv").write_text("\n\n")
    (tmp_path / "sound list.csv").write_text(",".join(campaign_columns()))
    result_df = (
        Uploads.from_folder(spark, str(tmp_path))
        .verdicts()
        .select("file_name", "accepted")
    )
    expected = [
        ("empty list.csv", False),
        ("blank.csv", False),
        ("sound list.csv", True),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_from_table_requires_csv_text_column(spark):
    with pytest.raises(MissingColumnsError, match="csv_text"):
        Uploads.from_table(create_local_df(spark, [(1,)], "upload_id bigint"))


def test_records_flag_missing_columns_without_building_column_list(spark):
    columns = campaign_columns()[:-2]
    headers = [
        columns,
        *([name for name in columns if name != missing] for missing in columns),
    ]
    files = [
        (i, f"{','.join(header)}\n{','.join('1' * len(header))}")
        for i, header in enumerate(headers)
    ]
    uploads = Uploads.from_table(
        create_local_df(spark, files, "upload_id bigint, csv_text string")
    )
    records_df = uploads.records()
    accepted_df = uploads.accepted_records()
    has_features_by_upload = {
        row.upload_id: row.has_features for row in records_df.collect()
    }
    assert has_features_by_upload == {i: i < 2 for i in range(len(headers))}
    assert [row.upload_id for row in accepted_df.collect()] == [0]
    for df in (records_df, accepted_df):
        assert (
            "filter(array(" not in df._jdf.queryExecution().optimizedPlan().toString()
        )
