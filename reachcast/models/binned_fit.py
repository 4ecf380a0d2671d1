"""Forests and boosted trees on tables that are too large for MLlib's estimators.

MLlib caches a draw and a node number for every row and tree, about a kilobyte for each row of a
forest. Here a row is cached as one byte for each feature. Every level of the trees is one Spark
job, in which all rows are counted into histograms and these are merged. The result loads as an
MLlib model. Boosted trees are those that MLlib would fit. A forest has MLlib's bins and follows its
rules, but draws its bootstrap samples and candidate features by other random numbers.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from reachcast.frames import create_local_df
from reachcast.models import histograms
from reachcast.models.encoding import N_INDICATORS
from reachcast.models.histograms import Growth
from reachcast.models.node_tables import Trees
from reachcast.models.tree_math import TreeArrays
from reachcast.settings import LABEL_COL, Boosting, Forest
from reachcast.sources import folders

cloudpickle.register_pickle_by_value(histograms)

WEIGHT = "class_weight"

# As in MLlib, the edges of the bins come from about this many rows.
BINNING_SAMPLE_ROWS = 10_000
CELLS_PER_TASK = 64_000_000
# On so few rows the histograms outweigh the rows, so tasks share out the trees instead.
MAX_BROADCAST_ROWS = 2 * histograms.BLOCK_ROWS
TREES_PER_CHECKPOINT = 10
# Blocks are read up to hundreds of times. A serialized cache would decompress them every time.
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class BinnedTrees:
    """Trees that split by bins, their weights, and each feature's thresholds between bins."""

    trees: list[np.ndarray]
    weights: list[float]
    thresholds: list[np.ndarray]

    def stopped_below(self, min_split: int) -> BinnedTrees:
        """The trees that would have grown had no node of fewer rows been split."""
        return replace(
            self, trees=[histograms.prune_tree(tree, min_split) for tree in self.trees]
        )

    def arrays(self) -> TreeArrays:
        """The trees, unweighted, as they apply to encoded features."""
        sizes = [len(tree) for tree in self.trees]
        nodes = np.concatenate(self.trees)
        roots = np.cumsum([0, *sizes[:-1]])
        is_split = nodes["gain"] > 0
        left = nodes["left"] + np.repeat(roots, sizes)
        starts = np.cumsum([0, *map(len, self.thresholds)])
        places = np.where(is_split, starts[nodes["feature"]] + nodes["last_bin"], -1)
        return TreeArrays(
            roots=roots,
            children=np.column_stack([left, left + is_split]),
            feature=nodes["feature"].astype(np.intp),
            threshold=np.concatenate([*self.thresholds, [0.0]])[places],
            value=histograms.node_values(nodes),
            weight=nodes["sums"][:, 1].copy(),
            n_rows=nodes["sums"][:, 0].astype(np.int64),
        )

    def model(
        self, spark: SparkSession, estimator: RandomForestRegressor | GBTClassifier
    ) -> Trees:
        """The trees as a model with the estimator's parameters, by way of MLlib's saved form."""
        is_boosted = isinstance(estimator, GBTClassifier)
        kind = GBTClassificationModel if is_boosted else RandomForestRegressionModel

        def described(name: str, parameters: dict[str, object]) -> str:
            return json.dumps(
                {
                    "class": name.replace("pyspark", "org.apache.spark"),
                    "timestamp": 0,
                    "sparkVersion": spark.version,
                    "uid": uuid.uuid4().hex,
                    "paramMap": parameters,
                    "defaultParamMap": {},
                    "numFeatures": len(self.thresholds),
                    "numTrees": len(self.trees),
                }
            )

        parameters = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        whole = [(described(f"{kind.__module__}.{kind.__name__}", parameters),)]
        members = [
            (
                number,
                described("pyspark.ml.regression.DecisionTreeRegressionModel", {}),
                weight,
            )
            for number, weight in enumerate(self.weights)
        ]
        members = create_local_df(
            spark, members, "treeID int, metadata string, weights double"
        )
        with folders.scratch_folder(spark) as path:
            create_local_df(spark, whole, "value string").coalesce(1).write.text(
                f"{path}/metadata"
            )
            members.coalesce(1).write.parquet(f"{path}/treesMetadata")
            self._saved_nodes(spark, is_boosted).write.parquet(f"{path}/data")
            return kind.load(path)

    def _saved_nodes(self, spark: SparkSession, is_boosted: bool) -> DataFrame:
        nodes = np.concatenate(self.trees)
        arrays = self.arrays()
        tree_ids = np.repeat(
            np.arange(len(self.trees)), [len(tree) for tree in self.trees]
        )
        columns = {
            "treeID": tree_ids.astype(np.int32),
            "id": (np.arange(len(nodes)) - arrays.roots[tree_ids]).astype(np.int32),
            **{name: nodes[name].copy() for name in ("feature", "left", "gain")},
            **{
                name: getattr(arrays, name)
                for name in ("threshold", "value", "weight", "n_rows")
            },
        }
        value = col("value")
        weight = col("weight")
        is_split = col("gain") > 0
        # Squared residuals are not summed, as neither splits, scores nor importances need them.
        mean_square = lit(math.nan) if is_boosted else value
        split = struct(
            when(is_split, col("feature")).otherwise(-1).alias("featureIndex"),
            array_repeat("threshold", is_split.cast("int")).alias(
                "leftCategoriesOrThreshold"
            ),
            lit(-1).alias("numCategories"),
        )
        node = struct(
            "id",
            value.alias("prediction"),
            (mean_square - value * value).alias("impurity"),
            array(weight, weight * value, weight * mean_square).alias("impurityStats"),
            col("n_rows").alias("rawCount"),
            when(is_split, col("gain")).otherwise(-1.0).alias("gain"),
            when(is_split, col("left")).otherwise(-1).alias("leftChild"),
            when(is_split, col("left") + 1).otherwise(-1).alias("rightChild"),
            split.alias("split"),
        )
        # Spark works through a local table's rows while planning, so it gets one for each tree.
        bounds = np.append(arrays.roots, len(nodes)).astype(np.int32)
        lists = {
            name: pa.ListArray.from_arrays(bounds, own) for name, own in columns.items()
        }
        rows = spark.createDataFrame(pa.table(lists)).select(inline(arrays_zip(*lists)))
        return rows.select("treeID", node.alias("nodeData"))


def fit_forest(matrix: DataFrame, n_rows: int, forest: Forest) -> BinnedTrees:
    """Grow a forest on a training matrix, down to a ``max_depth`` of 1 or more."""
    weights = dict(matrix.groupBy(LABEL_COL).agg(F.max(WEIGHT)).collect())
    class_weights = weights.get(0, 1.0), weights.get(1, 1.0)
    with _cache_binned_blocks(matrix, n_rows, forest) as (blocks, thresholds, growth):
        growth = growth._replace(min_leaf=forest.min_leaf, class_weights=class_weights)
        grow = _grow_by_tree if n_rows <= MAX_BROADCAST_ROWS else _grow_by_level
        return BinnedTrees(
            grow(blocks, growth, forest.n_trees), [1.0] * forest.n_trees, thresholds
        )


def fit_boosted_trees(
    matrix: DataFrame, n_rows: int, boosting: Boosting
) -> BinnedTrees:
    """Fit one tree after another to the gradient of the log loss. Margins stay with their rows."""
    rates = [1.0] + [float(boosting.learning_rate)] * (boosting.n_rounds - 1)
    trees = []
    with _cache_binned_blocks(matrix, n_rows, boosting) as (blocks, thresholds, growth):
        growth = growth._replace(min_leaf=max(1, boosting.min_leaf_share * n_rows))
        earlier = scored = blocks.map(
            lambda block: (histograms.pack_binary_features(growth, block), None)
        )
        try:
            trees.append(_fit_residuals(scored, growth))
            for rate in rates[:-1]:
                add_tree = partial(histograms.add_tree, growth, trees[-1], rate)
                earlier, scored = scored, scored.map(add_tree)
                scored.persist(_UNCOMPRESSED)
                if len(trees) % TREES_PER_CHECKPOINT == 0:
                    scored.checkpoint()
                trees.append(_fit_residuals(scored, growth))
                earlier.unpersist()
        finally:
            earlier.unpersist()
            scored.unpersist()
    return BinnedTrees(trees, rates, thresholds)


@contextmanager
def _cache_binned_blocks(
    matrix: DataFrame, n_rows: int, learner: Forest | Boosting
) -> Iterator[tuple[RDD, list[np.ndarray], Growth]]:
    """Cache all rows as blocks. These follow from the matrix alone, whichever task holds them."""
    inputs = _inputs(matrix)
    thresholds = _compute_bin_thresholds(matrix, n_rows, learner)
    widths = tuple(len(own) + 1 for own in thresholds)
    cores = matrix.sparkSession.sparkContext.defaultParallelism
    tasks = cores * math.ceil(n_rows * len(thresholds) / (cores * CELLS_PER_TASK))
    pack = partial(histograms.pack, inputs, thresholds, matrix.rdd.getNumPartitions())
    rows = matrix.select(spark_partition_id(), *inputs, col(LABEL_COL).cast("int"))
    packed = rows.mapInArrow(pack, "key bigint, cells binary").rdd.partitionBy(
        tasks, int
    )
    blocks = packed.map(partial(histograms.unpack, thresholds))
    blocks.persist(_UNCOMPRESSED)
    try:
        yield blocks, thresholds, Growth(widths, learner.max_depth, 1, learner.seed)
    finally:
        blocks.unpersist()


def _inputs(matrix: DataFrame) -> dict[str, int]:
    """The compact columns, each with the number of indicators it stands for; 0 for a number."""
    fields = matrix.drop(LABEL_COL, WEIGHT).schema
    return {field.name: field.metadata.get(N_INDICATORS, 0) for field in fields}


def _compute_bin_thresholds(
    matrix: DataFrame, n_rows: int, learner: Forest | Boosting
) -> list[np.ndarray]:
    """The edges of the bins, from the very rows that MLlib would draw for them under this seed."""
    spark = matrix.sparkSession
    share = min(1.0, max(BINNING_SAMPLE_ROWS, learner.max_bins**2) / n_rows)
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        learner.seed
    ).nextInt()
    drawn = matrix._jdf.javaRDD().sample(False, share, seed)
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(drawn, matrix._jdf.schema()), spark
    )
    table = sample.toArrow()
    columns = (
        own.astype(float) for own in histograms.encode_features(_inputs(matrix), table)
    )
    weights = table[WEIGHT].to_numpy()
    expected = share * matrix.agg(F.sum(WEIGHT)).first()[0]
    return [
        histograms.compute_thresholds(own, weights, expected, learner.max_bins)
        for own in columns
    ]


def _grow_by_level(blocks: RDD, growth: Growth, n_trees: int) -> list[np.ndarray]:
    """Histograms are shuffled by tree, so only the grown trees come back to this process."""
    trees = _grow_upper_levels(blocks, growth, n_trees)

    def step(growing: dict[int, np.ndarray]) -> list[tuple[int, np.ndarray]]:
        def extended(merged: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
            number, counts = merged
            return number, histograms.extend_tree(
                growth, number, sent.value[number], counts
            )

        sent = blocks.context.broadcast(growing)
        counts = blocks.mapPartitions(
            lambda own: histograms.compute_class_histograms(growth, sent.value, own)
        )
        tasks = min(len(growing), blocks.getNumPartitions())
        merged = counts.reduceByKey(partial(np.add, dtype=np.int64), tasks)
        try:
            return merged.map(extended).collect()
        finally:
            sent.destroy()

    while growing := _get_active_trees(trees):
        trees.update(step(growing))
    return list(trees.values())


def _grow_upper_levels(
    blocks: RDD, growth: Growth, n_trees: int
) -> dict[int, np.ndarray]:
    """Of two siblings only the smaller is counted, while the executors can keep their parent's."""
    trees = {number: histograms.init_tree() for number in range(n_trees)}
    tasks = min(n_trees, blocks.getNumPartitions())

    def step(growing: dict[int, np.ndarray], above: RDD | None) -> RDD:
        def extended(merged: tuple) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
            number, (counts, (tree, kept)) = merged
            return number, histograms.extend_by_subtraction(
                growth, number, tree, counts, kept
            )

        # A lost partition is rebuilt from the levels above it, so their trees stay to the end.
        sent = blocks.context.broadcast(growing)
        cleanup.callback(sent.destroy)
        found = blocks.mapPartitions(
            lambda own: histograms.compute_smaller_child_histograms(
                growth, sent.value, own
            )
        )
        merged = found.reduceByKey(partial(np.add, dtype=np.int64), tasks)
        if above is None:
            merged = merged.mapValues(
                lambda counts: (counts, (histograms.init_tree(), None))
            )
        else:
            merged = merged.join(above, tasks)
        level = merged.map(extended, preservesPartitioning=True).persist(_UNCOMPRESSED)
        cleanup.callback(level.unpersist)
        return level

    with ExitStack() as cleanup:
        level = None
        while (
            growing := _get_active_trees(trees)
        ) and histograms.should_use_subtraction(growth, growing):
            level = step(growing, level)
            trees.update(level.mapValues(itemgetter(0)).collect())
    return trees


def _get_active_trees(trees: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {number: tree for number, tree in trees.items() if tree["is_open"].any()}


def _grow_by_tree(blocks: RDD, growth: Growth, n_trees: int) -> list[np.ndarray]:
    context = blocks.context
    _, bins, labels = zip(
        *sorted(blocks.collect(), key=lambda block: block[0]), strict=True
    )
    sent = context.broadcast((0, np.hstack(bins), np.hstack(labels)))
    numbers = context.parallelize(
        range(n_trees), min(n_trees, context.defaultParallelism)
    )
    try:
        return numbers.map(
            lambda nth: histograms.grow_on_block(growth, sent.value, nth)
        ).collect()
    finally:
        sent.destroy()


def _fit_residuals(scored: RDD, growth: Growth) -> np.ndarray:
    """Of two siblings only the smaller is counted; the other has the rest of its parent's sums."""

    def counted(tree: np.ndarray, nodes: list[int]) -> np.ndarray:
        count = partial(histograms.residual_sums, growth, tree, nodes)
        return sum(scored.mapPartitions(count).collect())

    tree = histograms.init_tree()
    known = {0: counted(tree, [0])[0]}
    while len(nodes := np.flatnonzero(tree["is_open"])):
        counts, residuals = np.stack([known[node] for node in nodes], axis=1)
        sums = np.stack([counts, counts, residuals * histograms.RESIDUAL_UNIT])
        features = np.tile(np.arange(growth.n_features), (len(nodes), 1))
        tree = histograms.split(growth, tree, nodes, features, sums)
        families = [
            (
                parent,
                *sorted((left, left + 1), key=lambda child: tree["sums"][child, 0]),
            )
            for parent, left in zip(
                nodes.tolist(), tree["left"][nodes].tolist(), strict=True
            )
            if left != parent and tree["is_open"][left : left + 2].any()
        ]
        found = (
            counted(tree, [smaller for _, smaller, _ in families]) if families else []
        )
        for (parent, smaller, larger), own in zip(families, found, strict=True):
            known[smaller], known[larger] = own, known[parent] - own
    return tree
