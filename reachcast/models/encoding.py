"""Standardization and one-hot encoding of features, fitted on training rows only.

MLlib's estimators give different results: its scaler uses the sample standard deviation, and its
encoder reserves a column for unseen levels. Here, fitting is a single aggregation and encoding is
a projection with one lookup per categorical feature, which works for both batch and streaming.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat,
    count,
    from_json,
    inline,
    lit,
    stddev_pop,
    struct,
    transform,
    when,
    zeroifnull,
)

from reachcast.frames import create_local_df, require_columns
from reachcast.operators.levels import LEVELS_SCHEMA
from reachcast.settings import FeatureEngineeringConfig, FeatureConfig
from reachcast.sources import folders

ENCODING_FILE = "encoding.json"

# The low-order bits of a statistic depend on partitioning. Round them off so that the same rows
# produce the same model.
_NOISE_BITS = 13

MAX_DENSE_FEATURES = 1_000

# Higher-order array functions are interpreted, so use one expression per level up to this limit.
MAX_COMPILED_LEVELS = 32

N_INDICATORS = "n_indicators"


@dataclass(frozen=True)
class Encoding:
    """Encoding state fitted on ``n_rows`` training rows.

    ``scales`` holds population standard deviations, or 1 for a constant feature. ``levels`` holds
    each categorical feature's non-null values in code point order. The first is the reference
    level and encodes as all zeros, like null and unseen values.
    """

    n_rows: int
    means: dict[str, float | None]
    scales: dict[str, float]
    levels: dict[str, list[str]]
    derived_by: FeatureEngineeringConfig | None = None

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureConfig = FeatureConfig()) -> Encoding:
        """Compute scaling statistics and categorical levels in one pass, ignoring nulls."""
        require_columns(df, features.names)
        agg_exprs = [count("*").alias("_rows")]
        for name in features.numeric:
            value = when(col("_category").isNull(), col(name).cast("double"))
            stats = (agg_fn(value) for agg_fn in (avg, stddev_pop, F.min, F.max))
            agg_exprs.append(F.array(*stats).alias(name))
        # Emit each row once per categorical feature, and once with a null category for the totals.
        group_keys = [
            _group_key(None, lit(None)),
            *(_group_key(n, col(n)) for n in features.categorical),
        ]
        exploded_df = df.select(*features.numeric, inline(F.array(*group_keys)))
        stats_rows = (
            exploded_df.groupBy("_category", "_level").agg(*agg_exprs).collect()
        )

        totals = next(
            (row.asDict() for row in stats_rows if row["_category"] is None), {}
        )
        level_pairs = sorted(
            (r["_category"], r["_level"]) for r in stats_rows if r["_level"] is not None
        )
        scalers = {
            n: _mean_and_scale(*totals.get(n, [None] * 4)) for n in features.numeric
        }
        return cls(
            n_rows=totals.get("_rows", 0),
            means={name: mean for name, (mean, _) in scalers.items()},
            scales={name: scale for name, (_, scale) in scalers.items()},
            levels={
                name: [level for feature, level in level_pairs if feature == name]
                for name in features.categorical
            },
            derived_by=features.derived_by,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        """Load saved state to encode other tables without refitting."""
        state = json.loads(folders.read_file(spark, f"{folder}/{ENCODING_FILE}"))
        derived_by = state.pop("derived_by", None)
        return cls(
            **state,
            derived_by=derived_by and FeatureEngineeringConfig.from_json(derived_by),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the state as JSON with no loss of precision."""
        state = {
            **asdict(self),
            "derived_by": self.derived_by and self.derived_by.to_json(),
        }
        folders.create_file(
            spark, f"{folder}/{ENCODING_FILE}", json.dumps(state, indent=2)
        )

    @property
    def features(self) -> FeatureConfig:
        """The raw input columns of the encoding."""
        return FeatureConfig(tuple(self.means), tuple(self.levels), self.derived_by)

    @property
    def names(self) -> list[str]:
        """Encoded feature names in order, e.g. ``num__age`` or ``cat__campaign_channel_push``."""
        indicators = (
            f"cat__{n}_{level}" for n, levels in self._indicated() for level in levels
        )
        return [*(f"num__{name}" for name in self.means), *indicators]

    @property
    def n_indicators(self) -> list[int]:
        """The one-hot indicator count of each :meth:`compact` column, or 0 if it is numeric."""
        return [0] * len(self.means) + [len(levels) for _, levels in self._indicated()]

    @property
    def is_narrow(self) -> bool:
        """Whether there are few enough features to represent rows as dense arrays."""
        return len(self.names) <= MAX_DENSE_FEATURES

    def known_levels(self, spark: SparkSession) -> DataFrame:
        """Return all fitted levels as a DataFrame of ``feature`` and ``level_text``."""
        pairs = (
            (name, level) for name, levels in self.levels.items() for level in levels
        )
        return create_local_df(spark, pairs, LEVELS_SCHEMA)

    def scaled(self) -> list[Column]:
        """Return the standardized numeric features, preserving nulls."""
        return [
            (col(name) - mean) / self.scales[name] for name, mean in self.means.items()
        ]

    def array(self) -> Column:
        """Return the encoded features as one array of doubles, in the order of :attr:`names`."""
        return self._array(self.scaled())

    def compact(self) -> list[Column]:
        """Return one encoded column per raw feature. Null numeric features are encoded as 0.

        A categorical column holds the 1-based index of the active indicator, or 0 for none. Its
        metadata stores the indicator count under ``N_INDICATORS``.
        """
        columns = [
            zeroifnull(v).alias(f"_number_{i}") for i, v in enumerate(self.scaled())
        ]
        for i, (feature, levels) in enumerate(self._indicated()):
            level_index = array_position(
                _string_array_literal(levels), col(feature).cast("string")
            ).cast("int")
            metadata = {N_INDICATORS: len(levels)}
            columns.append(
                zeroifnull(level_index).alias(f"_place_{i}", metadata=metadata)
            )
        return columns

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the encoded features as an MLlib vector, which is sparse if there are many levels.

        Null numeric features are encoded as 0.
        """
        numeric_cols = {
            f"_number_{i}": zeroifnull(value) for i, value in enumerate(self.scaled())
        }
        df = df.withColumns(numeric_cols)
        input_cols = list(numeric_cols)
        temp_cols = []
        for i, (feature, levels) in enumerate(self._indicated()):
            text_col = f"_text_{i}"
            index_col = f"_place_{i}"
            one_hot_col = f"_indicators_{i}"
            # Values not in `levels` get an extra final index, which the encoder drops.
            indexer = StringIndexerModel.from_labels(
                levels, text_col, index_col, "keep"
            )
            df = indexer.transform(df.withColumn(text_col, col(feature).cast("string")))
            index_attrs = {"type": "nominal", "num_vals": len(levels) + 1}
            df = df.withMetadata(index_col, {"ml_attr": index_attrs})
            df = (
                OneHotEncoder(inputCol=index_col, outputCol=one_hot_col)
                .fit(df)
                .transform(df)
            )
            input_cols = [*input_cols, one_hot_col]
            temp_cols = [*temp_cols, text_col, index_col]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol=output_col, handleInvalid="keep"
        )
        # Strip the per-feature ML attributes so that trees treat indicators as continuous.
        vector_metadata = {"ml_attr": {"num_attrs": len(self.names)}}
        return (
            assembler.transform(df)
            .withMetadata(output_col, vector_metadata)
            .drop(*input_cols, *temp_cols)
        )

    def with_scoring_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the feature vector, dense when narrow to avoid a sparse lookup at every split."""
        if not self.is_narrow:
            return self.with_vector(df, output_col)
        numeric_cols = [zeroifnull(value) for value in self.scaled()]
        return df.withColumn(output_col, array_to_vector(self._array(numeric_cols)))

    def _array(self, numeric_cols: list[Column]) -> Column:
        indicators = (
            _one_hot_encode(name, levels) for name, levels in self._indicated()
        )
        return concat(F.array(*numeric_cols).cast("array<double>"), *indicators)

    def _indicated(self) -> list[tuple[str, list[str]]]:
        return [
            (name, levels[1:])
            for name, levels in self.levels.items()
            if len(levels) > 1
        ]


def _mean_and_scale(
    mean: float | None,
    stddev: float | None,
    min_value: float | None,
    max_value: float | None,
) -> tuple[float | None, float]:
    # Compare min and max: rounding when merging partitions can give a constant a nonzero stddev.
    if min_value == max_value:
        return min_value, 1.0
    if not 0 < stddev < math.inf:
        return mean, stddev or 1.0
    step = math.ulp(stddev) * 2**_NOISE_BITS
    return mean - math.remainder(mean, step), stddev - math.remainder(stddev, step)


def _string_array_literal(values: list[str]) -> Column:
    return from_json(lit(json.dumps(values)), "array<string>")


def _one_hot_encode(feature: str, levels: list[str]) -> Column:
    value = col(feature).cast("string")
    if len(levels) <= MAX_COMPILED_LEVELS:
        return F.array(*(value.eqNullSafe(level).cast("double") for level in levels))
    return transform(
        _string_array_literal(levels),
        lambda level: value.eqNullSafe(level).cast("double"),
    )


def _group_key(feature: str | None, level: Column) -> Column:
    return struct(
        lit(feature).cast("string").alias("_category"),
        level.cast("string").alias("_level"),
    )
