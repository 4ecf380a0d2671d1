"""Train random forests and gradient-boosted trees with MLlib, or on binned data for large inputs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reachcast.frames import create_local_df, run_concurrently, ensure_min_partitions
from reachcast.models import binned_fit
from reachcast.models.binned_fit import WEIGHT, BinnedTrees
from reachcast.models.encoding import Encoding
from reachcast.models.open_model import OUTPUT, VECTOR, OpenModel
from reachcast.operators.sampling import class_weight, stratified_sample
from reachcast.settings import CUSTOMER_COL, LABEL_COL, Boosting, FeatureConfig, Forest
from reachcast.sources import folders

# Maximum tree depth supported by MLlib, used when no depth limit is configured.
MAX_TREE_DEPTH = 30

# Each task sends statistics for every open node regardless of its row count. Compute and
# communication costs balance at roughly sqrt(n_rows / MIN_ROWS_PER_TASK) tasks.
MIN_ROWS_PER_TASK = {Forest: 1_000, Boosting: 6_000}
STATISTICS_MB_PER_TASK = 64

# Use MLlib's estimators while row count * tree depth is within this limit. They are also used for
# encodings that are too wide to send to Python as dense arrays.
MAX_MLLIB_ROW_LEVELS = 1_500_000


def fit_model(
    rows: DataFrame,
    learner: Forest | Boosting,
    features: FeatureConfig = FeatureConfig(),
    max_fit_rows: int | None = None,
) -> OpenModel:
    """Fit the encoding and tree ensemble on rows with a 0/1 label and complete numeric features."""
    return fit_trees(rows, Encoding.fit(rows, features), learner, max_fit_rows)


def fit_trees(
    rows: DataFrame,
    encoding: Encoding,
    learner: Forest | Boosting,
    max_fit_rows: int | None = None,
) -> OpenModel:
    """Fit a tree ensemble on the same rows that were used to fit ``encoding``."""
    with training_matrix(rows, encoding, learner, max_fit_rows) as train_df:
        if isinstance(learner, Boosting):
            return OpenModel(encoding, _fit_gbt(train_df, learner))
        forest = grow_forest(train_df, learner)
    if isinstance(forest, BinnedTrees):
        forest = forest.stopped_below(learner.min_split)
        mllib_model = forest.model(rows.sparkSession, _build_regressor(learner))
        return OpenModel(encoding, mllib_model, forest.arrays())
    if learner.min_split > 2 * learner.min_leaf:
        forest = _prune_small_splits(rows.sparkSession, forest, learner.min_split)
    return OpenModel(encoding, forest)


@contextmanager
def training_matrix(
    rows: DataFrame,
    encoding: Encoding,
    learner: Forest | Boosting,
    max_fit_rows: int | None = None,
) -> Iterator[DataFrame]:
    """Encode and cache the rows, or a stratified sample of at most ``max_fit_rows`` of them.

    MLlib's bootstrap sampling depends on partitioning and row order. Both are derived only from
    the data, so training is reproducible across clusters and when a partition is recomputed after
    executor loss.

    Only MLlib needs feature vectors. Binned training uses the encoding's compact columns instead.
    """
    n_rows = encoding.n_rows
    if n_rows == 0:
        raise ValueError("There are no rows to learn from")
    if max_fit_rows is not None:
        rows = stratified_sample(rows, max_fit_rows, learner.seed)
        n_rows = min(n_rows, max_fit_rows)
    folders.enable_checkpoints(rows.sparkSession)
    n_partitions = math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_TASK[type(learner)]))

    weight = class_weight(
        rows, learner.class_weight if isinstance(learner, Forest) else None
    )
    columns = [CUSTOMER_COL, LABEL_COL, *encoding.features.names]
    sorted_df = (
        rows.select(*columns)
        .repartition(n_partitions, CUSTOMER_COL)
        .sortWithinPartitions(*columns)
    )
    target_cols = LABEL_COL, weight.alias(WEIGHT)
    if _needs_binning(encoding, n_rows, learner):
        train_df = sorted_df.select(*encoding.compact(), *target_cols).persist()
    else:
        train_df = (
            encoding.with_vector(sorted_df, VECTOR)
            .select(VECTOR, *target_cols)
            .persist()
        )
    try:
        yield train_df
    finally:
        train_df.unpersist()


def grow_forest(
    train_df: DataFrame, forest: Forest
) -> RandomForestRegressionModel | BinnedTrees:
    """Train a random forest whose leaves predict open rates, without applying ``min_split``.

    For a 0/1 label, variance is half the Gini impurity, so the regressor picks the same splits as
    the classifier. However, the classifier merges sibling leaves with the same majority class,
    discarding most of the probability differences needed to rank customers.
    """
    if VECTOR in train_df.columns:
        return _build_regressor(forest).fit(train_df)
    resolved_config = replace(forest, max_depth=forest.max_depth or MAX_TREE_DEPTH)
    return binned_fit.fit_forest(train_df, train_df.count(), resolved_config)


def _needs_binning(encoding: Encoding, n_rows: int, learner: Forest | Boosting) -> bool:
    depth = learner.max_depth or (MAX_TREE_DEPTH if isinstance(learner, Forest) else 0)
    return n_rows * depth > MAX_MLLIB_ROW_LEVELS and encoding.is_narrow


def _build_regressor(forest: Forest) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=VECTOR,
        labelCol=LABEL_COL,
        weightCol=WEIGHT,
        predictionCol=OUTPUT,
        numTrees=forest.n_trees,
        maxDepth=forest.max_depth or MAX_TREE_DEPTH,
        minInstancesPerNode=forest.min_leaf,
        maxBins=forest.max_bins,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        maxMemoryInMB=STATISTICS_MB_PER_TASK,
        seed=forest.seed,
    )


def compute_loss_by_round(
    model: OpenModel, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compute mean train and test log loss after each boosting round, in one pass per DataFrame."""

    def evaluate_losses(rows: DataFrame) -> tuple[int, list[float]]:
        encoded_df = model.encoding.with_scoring_vector(
            ensure_min_partitions(rows), VECTOR
        ).select(VECTOR, LABEL_COL)
        # MLlib reports the deviance, which is twice the log loss.
        return rows.count(), [
            loss / 2 for loss in model.trees.evaluateEachIteration(encoded_df)
        ]

    spark = train_df.sparkSession
    (n_train, train_losses), (n_test, test_losses) = run_concurrently(
        spark, partial(evaluate_losses, train_df), partial(evaluate_losses, test_df)
    )
    losses = enumerate(zip(train_losses, test_losses, strict=True), 1)
    return create_local_df(
        spark,
        [
            (round_no, n_train, n_test, *round_losses)
            for round_no, round_losses in losses
        ],
        "round_no int, fit_rows bigint, test_rows bigint, "
        "fit_log_loss double, test_log_loss double",
    )


def _fit_gbt(train_df: DataFrame, boosting: Boosting) -> GBTClassificationModel:
    classifier = GBTClassifier(
        featuresCol=VECTOR,
        labelCol=LABEL_COL,
        maxIter=boosting.n_rounds,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        minWeightFractionPerNode=boosting.min_leaf_share,
        maxBins=boosting.max_bins,
        checkpointInterval=5,
        seed=boosting.seed,
    )
    n_rows = train_df.count()
    if VECTOR in train_df.columns:
        model = classifier.fit(train_df)
    else:
        model = binned_fit.fit_boosted_trees(train_df, n_rows, boosting).model(
            train_df.sparkSession, classifier
        )
    return model.setRawPredictionCol(OUTPUT).setProbabilityCol("").setPredictionCol("")


def _prune_small_splits(
    spark: SparkSession, forest: RandomForestRegressionModel, min_split: int
) -> RandomForestRegressionModel:
    """Convert every node with fewer than ``min_split`` rows into a leaf.

    MLlib only supports a minimum leaf size. Trees are grown greedily from the root, so pruning
    the saved node table is equivalent to enforcing ``min_split`` during training.
    """
    node = col("nodeData")
    leaf = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
    pruned_node = when(node.rawCount < min_split, leaf).otherwise(node)
    with folders.scratch_folder(spark) as temp_dir:
        unpruned_path = f"{temp_dir}/grown"
        pruned_path = f"{temp_dir}/cut"
        forest.save(unpruned_path)
        nodes_df = spark.read.parquet(f"{unpruned_path}/data").withColumn(
            "nodeData", pruned_node
        )
        nodes_df.write.parquet(f"{pruned_path}/data")
        spark.read.parquet(f"{unpruned_path}/treesMetadata").write.parquet(
            f"{pruned_path}/treesMetadata"
        )
        spark.read.text(f"{unpruned_path}/metadata").write.text(
            f"{pruned_path}/metadata"
        )
        return RandomForestRegressionModel.load(pruned_path)
