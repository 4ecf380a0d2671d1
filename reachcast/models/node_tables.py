"""Node-table representation of tree ensembles, and batch inference over a feature array column.

A node table has ``tree_id``, ``node_id`` (contiguous, with the root at 0), ``value``, ``weight``
and ``n_rows``. Split nodes also have ``feature`` (an index into the inputs), ``threshold``,
``left_child`` and ``right_child``; those four are null for leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, lit, when

from reachcast.models import tree_math, tree_tops

cloudpickle.register_pickle_by_value(tree_math)
cloudpickle.register_pickle_by_value(tree_tops)

# Trees are broadcast to every executor. At 56 bytes per node, this limit stays under 600 MB.
MAX_NODES = 10_000_000

LARGE_BATCH_CELLS = 5_000_000

Trees = RandomForestRegressionModel | GBTClassificationModel


def read_node_table(spark: SparkSession, trees: Trees, path: str) -> DataFrame:
    """Read the MLlib tree ensemble saved at ``path`` as a node table."""
    value = col("prediction")
    if isinstance(trees, GBTClassificationModel):
        # Log-odds are twice the weighted sum of the trees. Scale by n, as outputs are averaged.
        weights = [2 * trees.getNumTrees * weight for weight in trees.treeWeights]
        value = value * get(lit(weights), "treeID")
    is_split = col("leftChild") >= 0
    return (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .select(
            col("treeID").alias("tree_id"),
            col("id").alias("node_id"),
            value.alias("value"),
            get("impurityStats", 0).alias("weight"),
            col("rawCount").alias("n_rows"),
            when(is_split, col("split.featureIndex")).alias("feature"),
            when(is_split, get("split.leftCategoriesOrThreshold", 0)).alias(
                "threshold"
            ),
            when(is_split, col("leftChild")).alias("left_child"),
            when(is_split, col("rightChild")).alias("right_child"),
        )
    )


def collect_trees(nodes_df: DataFrame) -> tree_math.TreeArrays:
    """Collect a node table into arrays, after checking that it is small enough to broadcast."""
    n_nodes = nodes_df.count()
    if not 0 < n_nodes <= MAX_NODES:
        raise ValueError(
            f"A model must have 1 to {MAX_NODES} nodes; this one has {n_nodes}"
        )
    table = nodes_df.toArrow().sort_by(
        [("tree_id", "ascending"), ("node_id", "ascending")]
    )

    def get_column(name: str, fill_value: pa.ChunkedArray | int = 0) -> np.ndarray:
        return table[name].fill_null(fill_value).to_numpy()

    root_indices = np.arange(n_nodes) - get_column("node_id")
    children = [
        root_indices + get_column(side, table["node_id"])
        for side in ("left_child", "right_child")
    ]
    return tree_math.TreeArrays(
        roots=np.unique(root_indices),
        children=np.column_stack(children),
        feature=get_column("feature").astype(np.intp),
        threshold=get_column("threshold"),
        value=get_column("value"),
        weight=get_column("weight"),
        n_rows=get_column("n_rows"),
    )


def map_large_batches(
    function: Callable[[np.ndarray], np.ndarray], inputs: Column, widening: float = 1
) -> Column:
    """Apply a matrix-to-matrix function to a column of fixed-length arrays of doubles.

    Spark broadcasts the function and its bound arrays if they are large. The function builds lookup
    tables on every call, so each task buffers batches until they hold ``LARGE_BATCH_CELLS`` values.
    The count is scaled by ``widening``, the factor by which the function expands its input.
    """

    def process_buffer(batches: list[pa.Array]) -> Iterator[pa.Array]:
        batch_ends = np.cumsum([len(batch) for batch in batches])
        flat_values = pa.concat_arrays(batches).flatten().to_numpy(zero_copy_only=False)
        for result in np.split(
            function(flat_values.reshape(batch_ends[-1], -1)), batch_ends[:-1]
        ):
            offsets = np.arange(
                0, result.size + 1, result.size // len(result), dtype=np.int32
            )
            yield pa.ListArray.from_arrays(offsets, result.ravel())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if (
                widening * sum(len(buffered.values) for buffered in buffer)
                >= LARGE_BATCH_CELLS
            ):
                yield from process_buffer(buffer)
                buffer = []
        if buffer:
            yield from process_buffer(buffer)

    # Nondeterministic, so the optimizer never copies the UDF into a filter and evaluates it twice.
    return arrow_udf(process_batches, "array<double>").asNondeterministic()(inputs)


def predict_trees(trees: tree_math.TreeArrays, inputs: Column) -> Column:
    """Return each row's mean leaf value across the trees."""
    return map_large_batches(partial(tree_math.tree_output, trees), inputs)[0]


def predict_trees_compact(
    trees: tree_math.TreeArrays, inputs: Column, n_indicators: list[int]
) -> Column:
    """Predict from index-encoded categorical inputs; see :func:`tree_math.expand_indicators`."""

    def predict_batch(matrix: np.ndarray) -> np.ndarray:
        return tree_math.tree_output(
            trees, tree_math.expand_indicators(matrix, n_indicators)
        )

    expansion_factor = sum(max(count, 1) for count in n_indicators) / len(n_indicators)
    return map_large_batches(predict_batch, inputs, expansion_factor)[0]
