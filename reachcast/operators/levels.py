"""Categorical feature levels, stored as a DataFrame to support arbitrarily high cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)

from reachcast.settings import CUSTOMER_COL
from reachcast.sources.folders import stage
from reachcast.sources.tables import write_table

LEVELS_SCHEMA = "feature string, level_text string"
LEVEL_KEYS = ("feature", "level_text")

MAX_BROADCAST_BYTES = 64_000_000
MAX_LEVELS_IN_ERROR = 20

_ROW_BYTES = 64


class UnseenLevelsError(ValueError):
    """Raised when new rows contain categorical values not seen during training."""


def extract_levels(
    rows: DataFrame, categorical_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Return one row per non-null categorical value, retaining ``id_cols``."""
    return _unpivot_categories(rows, categorical_cols, id_cols).where(
        col("level_text").isNotNull()
    )


def one_hot_encode(
    rows: DataFrame,
    known_levels: DataFrame,
    categorical_cols: Sequence[str],
    key: str = CUSTOMER_COL,
) -> DataFrame:
    """One-hot encode categorical columns in long format, dropping each feature's first level.

    Returns a feature name and a 0/1 value per input row and remaining known level. The levels are
    broadcast if small enough. Otherwise the join is salted and the levels are replicated per salt,
    so that a feature's rows do not all land in one partition.
    """
    known_levels = stage(known_levels.distinct())
    estimated_bytes = F.sum(octet_length("level_text") + _ROW_BYTES)
    feature_stats = (
        known_levels.groupBy("feature")
        .agg(F.min("level_text"), estimated_bytes)
        .collect()
    )
    for feature, first_level, _ in feature_stats:
        known_levels = known_levels.where(
            (col("feature") != feature) | (col("level_text") != first_level)
        )
    known_levels = known_levels.withColumnRenamed("level_text", "_level")
    unpivoted = _unpivot_categories(rows, categorical_cols, [key])
    if sum(n_bytes for *_, n_bytes in feature_stats) <= MAX_BROADCAST_BYTES:
        joined = unpivoted.join(broadcast(known_levels), "feature")
    else:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_levels = known_levels.withColumn(
            "_task", explode(sequence(lit(0), lit(n_partitions - 1)))
        )
        unpivoted = unpivoted.withColumn("_task", pmod(F.hash(key), n_partitions))
        joined = unpivoted.join(salted_levels, ["feature", "_task"])
    return joined.select(
        key,
        concat(lit("cat__"), "feature", lit("_"), "_level").alias("feature"),
        col("level_text").eqNullSafe(col("_level")).cast("int").alias("feature_value"),
    )


def unseen_levels(
    rows: DataFrame,
    known_levels: DataFrame,
    categorical_cols: Sequence[str],
    key: str = CUSTOMER_COL,
) -> DataFrame:
    """Return levels in ``rows`` missing from ``known_levels``, with their count and minimum key.

    One-hot encoding would silently map these levels to all zeros.
    """
    level_counts = extract_levels(rows, categorical_cols, key).groupBy(*LEVEL_KEYS)
    level_counts = level_counts.agg(
        count("*").alias("n_customers"), F.min(key).alias(f"first_{key}")
    )
    return level_counts.join(known_levels.distinct(), list(LEVEL_KEYS), "left_anti")


def fail_on_unseen_levels(unseen: DataFrame, report_path: str) -> DataFrame:
    """Write all unseen levels to ``report_path``. If any exist, raise with the most frequent."""
    unseen = write_table(unseen, report_path)
    if most_frequent := unseen.orderBy(desc("n_customers")).take(MAX_LEVELS_IN_ERROR):
        examples = ", ".join(
            f"{row.feature}={row.level_text!r}" for row in most_frequent
        )
        raise UnseenLevelsError(
            f"{unseen.count()} unseen levels, all listed in {report_path}. The commonest: {examples}"
        )
    return unseen


def _unpivot_categories(
    rows: DataFrame, categorical_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    pairs = (struct(lit(name), col(name).cast("string")) for name in categorical_cols)
    typed_pairs = (pair.cast(f"struct<{LEVELS_SCHEMA}>") for pair in pairs)
    return rows.select(
        *id_cols, inline(array(*typed_pairs).cast(f"array<struct<{LEVELS_SCHEMA}>>"))
    )
