"""Test helpers for reading, writing and comparing small tables."""

import math
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachcast.settings import Boosting, Forest, GridSearchConfig, Settings, SplitConfig
from reachcast.sources import folders
from reachcast.sources.tables import SCHEMAS

# Small ensembles for tests that check job behavior and don't need the full-size models.
FAST_SETTINGS = Settings(
    forest=Forest(n_trees=20, max_depth=6),
    boosting=Boosting(n_rounds=6, max_depth=3),
    grid=GridSearchConfig(n_trees=(8, 16), max_depth=(4, 7), min_split=(10, 200)),
    splits=SplitConfig(folds=3),
)


def write_rows(path, table, rows):
    """Write tuples to Parquet using a standard table's schema. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_rows(data_dir, table):
    """Read a standard table into a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. Non-float values must uniquely identify each row."""

    def sort_key(row):
        return [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b and type(a) is type(b)

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def stopped_before_publishing(marker="_published"):
    """Inject and expect a failure just before publishing a path that contains ``marker``."""
    create_file = folders.create_file

    def failing_create_file(spark, path, text=""):
        if marker in path:
            raise OSError("simulated stop")
        create_file(spark, path, text)

    with patch.object(folders, "create_file", failing_create_file), pytest.raises(
        Exception, match="simulated"
    ):
        yield
