"""Parquet file sources and streaming queries that upsert them into a table exactly once.

Rows and their duplicates can arrive arbitrarily late, so no watermark could safely evict streaming
state. The queries therefore avoid the state store and persist state in tables on shared storage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachcast.sources.folders import scratch_folder, stage
from reachcast.sources.keyed_table import KeyedTable, id_range_bucket
from reachcast.sources.tables import SCHEMAS, read_table, table_path


@dataclass(frozen=True)
class FileSource:
    """A streaming source that reads files from a landing directory.

    With an ``interval`` such as ``"1 minute"``, the query keeps polling the directory. Without one,
    it processes the available files and then stops.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    @classmethod
    @contextmanager
    def replaying(
        cls, spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
    ) -> Iterator[FileSource]:
        """Yield a source that replays a stored table in several batches, e.g. for a backfill.

        A table with enough files is read in place. Otherwise its rows are copied unchanged into
        smaller temporary files, which are deleted when the context exits.
        """
        df = read_table(spark, data_dir, table_name)
        source_dir = table_path(data_dir, table_name)
        n_files = len(df.inputFiles())
        with scratch_folder(spark) as scratch:
            if n_files < n_batches:
                source_dir, rows_per_file = f"{scratch}/replay", math.ceil(
                    df.count() / n_batches
                )
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
                n_files = len(
                    spark.read.schema(df.schema).parquet(source_dir).inputFiles()
                )
            yield cls(source_dir, math.ceil(n_files / n_batches))

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of the given standard table."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        # By default Spark skips files more than a week older than the newest one it has seen.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(self.folder)

    @property
    def trigger(self) -> dict[str, str | bool]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, its batch ID, and a scratch directory scoped to the batch."""

    rows: DataFrame
    number: int
    scratch: str


def start_upserts(
    source: FileSource,
    stream_df: DataFrame,
    output_dir: str,
    table: KeyedTable,
    build_upserts: Callable[[MicroBatch], DataFrame],
    once_per: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that upserts each batch's ``build_upserts`` result into a table.

    If ``once_per`` is set, rows are deduplicated across batches on that ID column.

    After a restart, Spark replays the unfinished batch with the same batch ID. Committed writes are
    skipped, and uncommitted writes have no visible effect. Seen IDs are committed last, so a retry
    treats the same rows as new as the first attempt did.
    """
    spark, seen_ids = stream_df.sparkSession, None
    if once_per:
        root = f"{output_dir}/seen"
        schema = f"{once_per} bigint"
        locality = id_range_bucket(once_per)
        seen_ids = KeyedTable(
            spark, root, [once_per], schema, locality=locality, append_only=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Include the query ID: a new checkpoint restarts batch IDs at 0 under a new query ID.
        label = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
        )
        if (seen_ids or table).has_applied(label):
            return
        with scratch_folder(spark) as scratch:
            if seen_ids:
                batch_df = stage(seen_ids.unknown(batch_df), scratch)
            if not table.has_applied(label):
                table.upsert(
                    build_upserts(MicroBatch(batch_df, batch_id, scratch)), label
                )
            if seen_ids:
                seen_ids.upsert(batch_df.select(once_per), label)

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**source.trigger)
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
