"""Shared Spark utilities for corpus operators: batch kernels, sampling and skew-safe joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachcast.functions.draws import seeded_hash
from reachcast.llm.words import CHUNK_BYTES, iter_chunk_slices
from reachcast.operators.sampling import lowest_draws_flag
from reachcast.sources.folders import stage
from reachcast.sources.tables import table_path

MAX_BROADCAST_IDS = 1_000_000

Columns = Mapping[str, Any]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting null to an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def add_kernel_columns(
    docs: DataFrame,
    kernel: Callable[..., Columns],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``kernel(texts, *extra_cols)`` on chunks of rows.

    There is no shuffle, and only the kernel's input columns leave the JVM.
    """
    fields = arrow_schema(schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        outputs = (
            kernel(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0])
        )
        batches = (pa.RecordBatch.from_pydict(output, fields) for output in outputs)
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    kernel_udf = arrow_udf(
        apply_kernel, StructType.fromDDL(schema)
    ).asNondeterministic()
    result_col = temp_column_name()
    annotated = docs.withColumn(result_col, kernel_udf(sanitize_text(), *extra_cols))
    return annotated.withColumns(
        {name: col(result_col)[name] for name in fields.names}
    ).drop(result_col)


def flat_map_chunks(
    docs: DataFrame,
    kernel: Callable[..., Columns],
    schema: str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to any number of output rows with ``kernel(texts, *extra_cols)``."""
    fields = arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.column(0), chunk_bytes):
                yield pa.RecordBatch.from_pydict(kernel(*batch[chunk].columns), fields)

    return docs.select(sanitize_text().alias("text"), *extra_cols).mapInArrow(
        apply_kernel, schema
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the first row per ``key``, ordered by ``order_col``, and all rows with a null key.

    The keys are checked first: there are usually no duplicates, which avoids shuffling the text.
    """
    has_id = col(key).isNotNull()
    if rows.where(has_id).groupBy(key).count().where("count > 1").isEmpty():
        return rows
    rank_col = temp_column_name()
    window = Window.partitionBy(key).orderBy(
        asc_nulls_last(order_col), xxhash64(to_json(struct("*")))
    )
    ranked = rows.where(has_id).withColumn(rank_col, row_number().over(window))
    return ranked.where(col(rank_col) == 1).drop(rank_col).union(rows.where(~has_id))


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the documents whose ids are in a staged table.

    The ids are counted to choose between a broadcast join and a shuffle join.
    """
    ids = ids.select("doc_id")
    return docs.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def num_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data, which would otherwise get too few tasks."""
    return rows.repartition(num_shuffle_partitions(rows), *keys)


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by non-null ``keys`` so the result can be joined back even if the keys are skewed.

    Adaptive execution splits a skewed join only if both sides come directly from an exchange.
    Returning the keys as aggregates hides the output partitioning, which forces that exchange.
    """
    exprs = {**{key: F.min(key) for key in keys}, **aggregates}
    grouped = rows.groupBy(*(col(key).alias(temp_column_name()) for key in keys))
    return grouped.agg(*(expr.alias(name) for name, expr in exprs.items())).select(
        *exprs
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without requiring a whole group to fit in one task."""
    return rows.join(aggregate_for_skew_join(rows, keys, **aggregates), list(keys))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``(doc_id, draw, label, text)`` for a deterministic sample of labelled documents.

    At most ``max_rows`` ids are sampled. Labels other than 0 and 1 are ignored, as are ids with
    conflicting labels.
    """
    label = col(label_col).cast("int")
    draw = seeded_hash(seed, label_col, "doc_id")
    labelled = stage(
        labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
    )
    n_labelled = labelled.count()
    sampled = labelled.where(
        lowest_draws_flag(labelled, draw, n_labelled, min(n_labelled, max_rows))
    )
    sampled = sampled.select("doc_id", draw.alias("draw"), "label")
    texts = deduplicate_by_id(docs.select("doc_id", sanitize_text().alias("text")))
    return broadcast(sampled).join(texts, "doc_id")


def apply_text_edits(docs: DataFrame, edited_col: str) -> DataFrame:
    """Overwrite ``text`` with non-null ``edited_col`` values and update ``n_chars`` if present."""
    updates = {"text": coalesce(edited_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(edited_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(updates).drop(edited_col)
