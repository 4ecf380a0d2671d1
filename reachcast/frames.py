"""DataFrame utilities shared across the package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, columns: Sequence[str], hint: str | None = None) -> None:
        noun = "column" if len(columns) == 1 else "columns"
        message = f"Missing required {noun}: {', '.join(columns)}"
        super().__init__(f"{message}. {hint}." if hint else message)
        self.columns = list(columns)


def require_columns(
    df: DataFrame, col_names: Iterable[str], *, first_only: bool = False
) -> None:
    """Raise an error listing missing columns before any job starts. Extra columns are allowed."""
    existing_cols = set(df.columns)
    missing_cols = [
        col_name
        for col_name in dict.fromkeys(col_names)
        if col_name not in existing_cols
    ]
    if missing_cols:
        raise MissingColumnsError(missing_cols[:1] if first_only else missing_cols)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work.

    A DataFrame that already has more partitions than cores is returned as is, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
