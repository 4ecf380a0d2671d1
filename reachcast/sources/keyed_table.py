"""Parquet tables that support upserts by key without a full rewrite."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from reachcast.frames import create_local_df
from reachcast.operators.matching import filter_by_keys
from reachcast.operators.sliced_window import MAX_BROADCAST_ROWS
from reachcast.sources import folders
from reachcast.sources.versions import VersionedDir

WRITES_PER_COMPACTION = 8
ROWS_PER_PARTITION = 1_000_000

_FULL_OVERWRITE = "whole-table"
_PARTITION_COL = "_partition"


def id_range_bucket(column: str) -> str:
    """Return a ``locality`` expression that buckets sequential IDs to co-locate recent ones."""
    return f"`{column}` div 65536"


class _Commit(NamedTuple):
    """A published directory and the metadata from its ``layout.json``."""

    path: str
    subfolder: str
    n_rows: int
    n_partitions: int
    schema: dict
    note: str | None


class KeyedTable:
    """A merge-on-read table with one current row per key and atomic commits.

    A commit holds only the changed rows, and readers skip rows superseded by a later commit.
    Every 8th commit also compacts the previous 7, every 64th the previous 63, and so on. This
    keeps both read and write amplification low as commits accumulate.

    ``locality`` is an SQL expression, by default the first key column, that must never change for
    a key. Rows are hash-partitioned by it, into enough partitions to keep each small. Lookups use
    partition pruning, so their cost does not grow with the table.
    An ``append_only`` table assumes that no key is written twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        schema: str | None = None,
        *,
        locality: str | None = None,
        append_only: bool = False,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._folder = VersionedDir(spark, root)
        self._schema = schema
        self._locality = expr(locality) if locality else col(key[0])
        self._append_only = append_only

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._paths())

    def has_applied(self, label: str) -> bool:
        """Return whether the upsert with this label was committed."""
        return self._folder.has(label)

    def note(self) -> str | None:
        """Return the note stored by the last full overwrite."""
        return next((commit.note for commit in self._live(self._paths())), None)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._current(self._live(self._paths()))

    def lookup(self, keys_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the current rows that match ``keys_df`` in the ``on`` columns, by default all.

        ``keys_df`` must have the ``locality`` columns, and matching rows must share its value.
        """
        commits = self._live(self._paths())
        on = list(on or keys_df.columns)
        rows = self._current(commits, keys_df.dropna(subset=on))
        return filter_by_keys(rows, keys_df.select(*on), self.key) if commits else rows

    def unknown(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate ``batch_df`` by key and return the rows whose keys are not in the table."""
        existing_df = self.lookup(batch_df, self.key)
        new_df = batch_df.dropDuplicates(self.key).join(
            existing_df, self.key, "left_anti"
        )
        return new_df.select(*batch_df.columns)

    def replace(self, rows: DataFrame, note: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, [], _FULL_OVERWRITE, note)

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Insert or replace rows by key; keys must be unique within ``changes``.

        Deletes directories written by this instance that an earlier commit already compacted.
        Readers therefore have a grace period of one commit to finish.
        """
        paths = self._paths()
        live_commits = self._live(paths)
        count = len(paths) + 1
        self._folder.expire([commit.path for commit in live_commits])
        compaction_paths = set(paths[count - _count_compacted_writes(count) :])
        to_compact = [
            commit for commit in live_commits if commit.path in compaction_paths
        ]
        self._write(
            changes, to_compact, label, live_commits[0].note if live_commits else None
        )

    def _write(
        self,
        changes: DataFrame,
        to_compact: list[_Commit],
        label: str,
        note: str | None,
    ) -> None:
        """Write changes unpartitioned, rewriting them only for compaction or a large batch."""
        with self._folder.publish(label) as folder:
            staging_dir = folders.ManagedDir(self.spark, f"{folder}/changes")
            changes.write.mode("append").parquet(staging_dir.path)
            subfolder = staging_dir.path.rpartition("/")[2]
            schema = changes.schema.jsonValue()
            commit = self._counted(_Commit(folder, subfolder, 0, 1, schema, note))
            if to_compact or commit.n_rows > ROWS_PER_PARTITION:
                commit = self._merge([*to_compact, commit])
                staging_dir.remove()
            layout = {
                field: value
                for field, value in commit._asdict().items()
                if field != "path"
            }
            folders.create_file(self.spark, f"{folder}/layout.json", json.dumps(layout))

    def _merge(self, commits: list[_Commit]) -> _Commit:
        """Compact the commits into one partitioned dataset in the last commit's directory."""
        n_partitions = max(
            math.ceil(sum(commit.n_rows for commit in commits) / ROWS_PER_PARTITION), 1
        )
        merged = commits[-1]._replace(subfolder="rows", n_partitions=n_partitions)
        rows = self._current(commits).withColumn(
            _PARTITION_COL, self._partition(n_partitions)
        )
        rows = rows.hint("rebalance", _PARTITION_COL).sortWithinPartitions(
            _PARTITION_COL, self._locality
        )
        rows.write.partitionBy(_PARTITION_COL).parquet(
            f"{merged.path}/{merged.subfolder}"
        )
        return self._counted(merged)

    def _counted(self, commit: _Commit) -> _Commit:
        return commit._replace(n_rows=self._rows(commit).count())

    def _paths(self) -> list[str]:
        """Return the commit paths from the last full overwrite onward, oldest first."""
        versions = self._folder.versions()
        overwrite_indices = [
            i for i, version in enumerate(versions) if version.label == _FULL_OVERWRITE
        ]
        return [
            version.path for version in versions[max(overwrite_indices, default=0) :]
        ]

    def _live(self, paths: list[str]) -> list[_Commit]:
        """Return the commits that have not been compacted into a later one, oldest first."""
        commits, count = [], len(paths)
        while count:
            layout = json.loads(
                folders.read_file(self.spark, f"{paths[count - 1]}/layout.json")
            )
            commits.insert(0, _Commit(paths[count - 1], **layout))
            count -= _count_compacted_writes(count)
        return commits

    def _partition(self, n_partitions: int) -> Column:
        # Cast to string so that equal numbers hash the same regardless of type width.
        return pmod(xxhash64(self._locality.cast("string")), n_partitions)

    def _rows(self, commit: _Commit, keys_df: DataFrame | None = None) -> DataFrame:
        schema, paths = StructType.fromJson(commit.schema), [
            f"{commit.path}/{commit.subfolder}"
        ]
        if keys_df is not None and commit.n_partitions > 1:
            partitions = (
                keys_df.select(self._partition(commit.n_partitions))
                .distinct()
                .collect()
            )
            partition_dirs = {
                f"{_PARTITION_COL}={partition_id}" for (partition_id,) in partitions
            }
            existing_dirs = partition_dirs.intersection(
                folders.list_dir(self.spark, paths[0])
            )
            paths = [f"{paths[0]}/{name}" for name in sorted(existing_dirs)]
        return self.spark.read.schema(schema).parquet(*paths).drop(_PARTITION_COL)

    def _current(
        self, commits: list[_Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key by anti-joining on newer keys, broadcasting small sets."""
        if not commits:
            if self._schema is None:
                raise FileNotFoundError(
                    f"No table has been written at {self._folder.root}"
                )
            return create_local_df(self.spark, [], self._schema)
        dfs = [self._rows(commit, keys_df) for commit in commits]
        current_dfs = []
        for i, rows in enumerate(dfs, 1):
            if dfs[i:] and not self._append_only:
                newer_keys = reduce(
                    DataFrame.union, (df.select(*self.key) for df in dfs[i:])
                )
                if sum(commit.n_rows for commit in commits[i:]) <= MAX_BROADCAST_ROWS:
                    newer_keys = broadcast(newer_keys)
                rows = rows.join(newer_keys, self.key, "left_anti").select(
                    *rows.columns
                )
            current_dfs.append(rows)
        return reduce(DataFrame.unionByName, current_dfs)


def _count_compacted_writes(count: int) -> int:
    """Return how many commits are compacted into commit number ``count``, including itself."""
    n_compacted = 1
    while count % (n_compacted * WRITES_PER_COMPACTION) == 0:
        n_compacted *= WRITES_PER_COMPACTION
    return n_compacted
