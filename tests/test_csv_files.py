import csv
from itertools import product

import pytest
from pyspark.sql.types import StructType

from reachcast.frames import MissingColumnsError, create_local_df
from reachcast.session import changed_settings
from reachcast.sources.csv_files import (
    CSV_ERROR_COL,
    read_csv,
    read_export,
    write_export,
)
from tests.helpers import assert_same_rows

SCHEMA = StructType().add("id", "long").add("age", "integer").add("income", "long")


def test_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic data: all short sequences of characters that CSV writers commonly mishandle.
    chars = ["a", " ", ",", '"', "\\", "\n", "\r", "#", "\t", "é", "\ufeff", "\0"]
    texts = [
        "".join(parts) for size in (1, 2, 3) for parts in product(chars, repeat=size)
    ]
    rows = [
        (row_id, text, text)
        for row_id, text in enumerate([*texts, "null", "NaN", None])
    ]
    df = create_local_df(spark, rows, "id bigint, inner string, last string")
    write_export(df, f"{tmp_path}/export")
    assert_same_rows(
        read_export(spark, f"{tmp_path}/export", df.schema).collect(), rows
    )


def test_every_exported_file_is_standard_csv_with_a_header(spark, tmp_path):
    df = create_local_df(
        spark, [(1, 'say "hi", \\'), (2, " x ")], "id bigint, note string"
    )
    write_export(df, f"{tmp_path}/absent/export")
    rows = []
    for part_file in (tmp_path / "absent" / "export").glob("*.csv"):
        header, *data = csv.reader(part_file.read_text().splitlines())
        assert header == ["id", "note"]
        rows += data
    assert sorted(rows) == [["1", 'say "hi", \\'], ["2", " x "]]


def test_read_csv_casts_columns_by_name(spark, tmp_path):
    (tmp_path / "list.csv").write_text("\ufeffnote,age,id\r\nx,42.0,1\r\n,old,2\r\n")
    df = read_csv(spark, f"{tmp_path}/list.csv", SCHEMA)
    assert df.dtypes[:-1] == [("note", "string"), ("age", "int"), ("id", "bigint")]
    assert_same_rows(df.collect(), [("x", 42, 1, None), (None, None, 2, None)])


@pytest.mark.parametrize("multi_line", [False, True])
def test_wrong_field_count_yields_null_values(spark, tmp_path, multi_line):
    # Synthetic malformed records: an unquoted thousands separator and a truncated line.
    (tmp_path / "list.csv").write_text('id,income,note\n1,50,000,x\n2,7\n3,8,"a,b"\n')
    df = read_csv(spark, f"{tmp_path}/list.csv", SCHEMA, multi_line=multi_line)
    assert sorted(row.income or 0 for row in df.select("income").collect()) == [0, 0, 8]
    errors = [row[CSV_ERROR_COL] for row in df.collect() if row[CSV_ERROR_COL]]
    assert sorted((cause, line.strip()) for cause, line in errors) == [
        ("field_count", "1,50,000,x"),
        ("field_count", "2,7"),
    ]


def test_read_csv_uses_per_file_headers_across_input_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\nid,age\n" + "".join(f"{i},{i + 1}\n" for i in range(40))
    )
    (tmp_path / "b.csv").write_text('the.note,age,id\nx,51,50\n"x,52,51\nx,old,52\n')
    (tmp_path / "empty.csv").write_text("")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        df = read_csv(spark, str(tmp_path), SCHEMA, required=["id"], strict_values=True)
        rows = df.select("id", "age", "`the.note`", f"{CSV_ERROR_COL}.cause").collect()
    malformed_rows = [(None, None, None, cause) for cause in ("bad_quotes", "bad_age")]
    valid_rows = [(i, i + 1, None, None) for i in range(40)]
    assert_same_rows(rows, [*valid_rows, (50, 51, "x", None), *malformed_rows])
    with pytest.raises(MissingColumnsError, match="columns: the.note, income$"):
        read_csv(spark, str(tmp_path), SCHEMA, required=["id", "the.note", "income"])
