"""Atomic, versioned outputs that make an interrupted job safe to rerun.

Each attempt writes to a new subdirectory and then creates an empty commit marker. Readers see only
committed subdirectories. Nothing is renamed or overwritten, so this is also atomic on object
stores. A directory supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from reachcast.sources import folders

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_VERSION_NAME_RE = re.compile(
    rf"(?P<number>[0-9]+)-(?P<label>{_LABEL_PATTERN})-[0-9a-f]+"
)


class Version(NamedTuple):
    """A published subdirectory, with a label that serves as an idempotency key for retries."""

    number: int
    label: str
    path: str


class VersionedDir:
    """A directory of numbered versions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: list[folders.ManagedDir] = []

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        matches = map(
            _VERSION_NAME_RE.fullmatch,
            folders.list_dir(self.spark, f"{self.root}/_published"),
        )
        return [
            Version(int(m["number"]), m["label"], f"{self.root}/{m[0]}")
            for m in matches
            if m
        ]

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been published."""
        return any(version.label == label for version in self.versions())

    @contextmanager
    def publish(self, label: str) -> Iterator[str]:
        """Yield a new subdirectory to write to. Publish it on success and remove it on failure."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label may hold only letters, digits, '.', '-' and '_': {label!r}"
            )
        next_version = (
            max((version.number for version in self.versions()), default=0) + 1
        )
        version_dir = folders.ManagedDir(
            self.spark, f"{self.root}/{next_version:010d}-{label}"
        )
        try:
            yield version_dir.path
        except BaseException:
            version_dir.remove()
            raise
        folders.create_file(
            self.spark, f"{self.root}/_published/{version_dir.path.rpartition('/')[2]}"
        )
        self._own.append(version_dir)

    def expire(self, retained_paths: Collection[str]) -> None:
        """Delete the data of versions published by this instance, except for ``retained_paths``.

        Commit markers are kept, so expired version numbers and labels are still listed.
        """
        for version_dir in [
            version_dir
            for version_dir in self._own
            if version_dir.path not in retained_paths
        ]:
            version_dir.remove()
            self._own.remove(version_dir)
