"""Versioned storage for served models.

A release holds the models from one training run together with their holdout set. It replaces the
previous release atomically, so a failed run leaves the previous models in use.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachcast.models.open_model import ModelNotFoundError, OpenModel
from reachcast.sources import folders
from reachcast.sources.csv_files import read_export, write_export
from reachcast.sources.versions import VersionedDir

FOREST = "random_forest"
BOOSTED = "boosted_trees"
TUNED = "tuned_forest"


@dataclass(frozen=True)
class Release:
    """The artifact directory of one training run."""

    spark: SparkSession
    training_id: str
    path: str

    @classmethod
    def holding(cls, spark: SparkSession, model_path: str) -> tuple[Release, str]:
        """Resolve a model path to its release and model name."""
        store_root, release_dir, _, name = model_path.rsplit("/", 3)
        for release in ModelStore(spark, store_root).releases():
            if release.path == f"{store_root}/{release_dir}":
                return release, name
        raise FileNotFoundError(f"The model at {model_path} is not part of a release.")

    def model_path(self, name: str) -> str:
        """Return the path of the named model."""
        return f"{self.path}/models/{name}"

    def save_model(self, name: str, model: OpenModel) -> None:
        """Save a model and its encoding to this release."""
        model.save(self.spark, self.model_path(name))

    def load_model(self, name: str = FOREST) -> OpenModel:
        """Load a model and its encoding from this release."""
        return OpenModel.load(self.spark, self.model_path(name))

    def save_holdout(self, df: DataFrame) -> None:
        """Save the holdout set as CSV, with a sidecar schema file."""
        write_export(df, f"{self.path}/holdout")
        folders.create_file(
            self.spark, f"{self.path}/holdout_schema.json", df.schema.json()
        )

    def load_holdout(self) -> DataFrame:
        """Load the holdout set using its saved schema.

        An empty category is read back as null. This does not affect scores: the empty string sorts
        before every other level, so it never has an indicator column either.
        """
        if not folders.exists(self.spark, f"{self.path}/holdout"):
            raise FileNotFoundError(
                f"No holdout at {self.path}. Run the training job first."
            )
        schema = json.loads(
            folders.read_file(self.spark, f"{self.path}/holdout_schema.json")
        )
        return read_export(
            self.spark, f"{self.path}/holdout", StructType.fromJson(schema)
        )


class ModelStore:
    """A directory of model releases.

    For reading, ``root`` may also be the path of a single model, as reported in the run log. That
    pins the served model, regardless of the name requested.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = VersionedDir(spark, root)

    def releases(self) -> list[Release]:
        """List the completed releases, newest first."""
        return [
            Release(self.spark, v.label, v.path)
            for v in reversed(self._folder.versions())
        ]

    def release_of(self, training_id: str | None) -> Release | None:
        """Return the release published by the given training run, or None if there is none."""
        return next((r for r in self.releases() if r.training_id == training_id), None)

    def serving(self, name: str = FOREST) -> Release:
        """Return the latest release that contains the named model."""
        for release in self.releases():
            if folders.exists(self.spark, release.model_path(name)):
                return release
        raise ModelNotFoundError(
            f"No saved model {name!r} in {self._folder.root}. Run the training job first."
        )

    def locate(self, name: str = FOREST) -> str:
        """Return the path of the current version of the named model."""
        if OpenModel.is_saved_at(self.spark, self._folder.root):
            return self._folder.root
        return self.serving(name).model_path(name)

    def load(self, name: str = FOREST) -> OpenModel:
        """Load the current version of the named model; defaults to the random forest."""
        return OpenModel.load(self.spark, self.locate(name))

    @contextmanager
    def publish(self, training_id: str | None = None) -> Iterator[Release]:
        """Yield a new release to write to, and publish it if the block exits without an error."""
        training_id = training_id or uuid.uuid4().hex
        with self._folder.publish(training_id) as path:
            yield Release(self.spark, training_id, path)

    def save(self, models: Mapping[str, OpenModel]) -> Release:
        """Publish the models as a new release, superseding earlier models with the same names."""
        with self.publish() as release:
            for name, model in models.items():
                release.save_model(name, model)
        return release
