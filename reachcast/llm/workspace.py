"""Stage the intermediate tables of multi-step jobs in a directory shared by all executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reachcast.session import changed_settings
from reachcast.sources.folders import scratch_folder, stage

Save = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep text batches small: the JVM and Python hold several off-heap copies of each.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def settle(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialize ``rows`` to storage and read it back, freeing its shuffle files immediately."""
    with changed_settings(rows.sparkSession, _STEP_SETTINGS):
        return stage(rows, scratch)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Save]:
    """Yield :func:`settle` bound to a scratch directory that is deleted on exit."""
    with scratch_folder(spark) as scratch:
        yield partial(settle, scratch=scratch)
