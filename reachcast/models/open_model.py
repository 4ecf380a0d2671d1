"""A fitted model bundled with its feature encoding, for scoring raw customer columns."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, greatest, least, lit, nanvl, when

from reachcast.frames import create_local_df, require_columns
from reachcast.functions.validity import all_not_null
from reachcast.models.encoding import ENCODING_FILE, Encoding
from reachcast.models.node_tables import (
    MAX_NODES,
    Trees,
    collect_trees,
    predict_trees_compact,
    read_node_table,
)
from reachcast.models.tree_math import TreeArrays
from reachcast.settings import SCORE_COL
from reachcast.sources import folders

# Temporary columns for MLlib's feature vector and prediction.
VECTOR = "_vector"
OUTPUT = "_output"

# MLlib scores one row at a time against all trees, which is slow once they exceed the CPU cache.
MAX_ROW_WISE_NODES = 50_000


class ModelNotFoundError(FileNotFoundError):
    """Raised when a required saved model does not exist."""


@dataclass(frozen=True)
class OpenModel:
    """Predicts each customer's open probability.

    A large forest is also stored as ``arrays``, which produce the same scores in vectorized batches.
    """

    encoding: Encoding
    trees: Trees
    arrays: TreeArrays | None = field(default=None, compare=False, repr=False)

    @property
    def is_boosted(self) -> bool:
        """Whether the tree outputs sum to log-odds, rather than average to a probability."""
        return isinstance(self.trees, GBTClassificationModel)

    def score(self, rows: DataFrame, name: str = SCORE_COL) -> DataFrame:
        """Add the open probability column; it is null for rows with a null numeric feature.

        This is a projection, so it needs no shuffle and also works on streaming DataFrames.
        """
        scored_df = self.with_tree_output(rows, name)
        return (
            scored_df.withColumn(name, 1 / (1 + exp(-F.col(name))))
            if self.is_boosted
            else scored_df
        )

    def with_tree_output(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the raw prediction: a probability for a forest, log-odds for boosted trees."""
        features = self.encoding.features
        require_columns(rows, features.names)
        if self.arrays is None or rows.isStreaming:
            predictions_df = self.trees.transform(
                self.encoding.with_scoring_vector(rows, VECTOR)
            )
        else:
            # Map NaN to infinity to match MLlib, which routes NaN to the right child at every split.
            inputs = array(
                *(nanvl(col, lit(math.inf)) for col in self.encoding.compact())
            )
            leaf_mean = predict_trees_compact(
                self.arrays, inputs, self.encoding.n_indicators
            )
            predictions_df = rows.withColumn(OUTPUT, leaf_mean)
        if self.is_boosted:
            # MLlib's margin is half the log-odds.
            output = 2 * vector_to_array(F.col(OUTPUT))[1]
        else:
            # Clamp to [0, 1]: rounding error can push a weighted mean of 0/1 labels out of range.
            output = least(greatest(OUTPUT, lit(0.0)), lit(1.0))
        output_or_null = when(all_not_null(features.numeric), output)
        return predictions_df.withColumn(name, output_or_null).drop(VECTOR, OUTPUT)

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank the encoded features by impurity-based importance, breaking ties by name."""
        importances = zip(
            self.encoding.names, self.trees.featureImportances.toArray(), strict=True
        )
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
        rows = [
            (name, float(importance), rank)
            for rank, (name, importance) in enumerate(ranked, 1)
        ]
        return create_local_df(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The encoding is written last as a completion marker."""
        self.trees.save(self.trees_path(path))
        self.encoding.save(spark, path)

    @staticmethod
    def is_saved_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a complete saved model."""
        return folders.exists(spark, f"{path}/{ENCODING_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OpenModel:
        """Load a saved model; no training data is needed."""
        if not cls.is_saved_at(spark, path):
            raise ModelNotFoundError(
                f"No saved model at {path}. Run the training job first."
            )
        encoding = Encoding.load(spark, path)
        if folders.exists(spark, f"{path}/boosted"):
            return cls(encoding, GBTClassificationModel.load(f"{path}/boosted"))
        forest = RandomForestRegressionModel.load(f"{path}/forest")
        if (
            encoding.is_narrow
            and MAX_ROW_WISE_NODES < forest.totalNumNodes <= MAX_NODES
        ):
            nodes_df = read_node_table(spark, forest, f"{path}/forest")
            return cls(encoding, forest, collect_trees(nodes_df))
        return cls(encoding, forest)

    def trees_path(self, path: str) -> str:
        """Return the location of the MLlib files within the model directory."""
        return f"{path}/boosted" if self.is_boosted else f"{path}/forest"
