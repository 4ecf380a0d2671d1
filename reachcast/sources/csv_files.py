"""Read and write CSV files with headers: exports, holdouts, customer lists and transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    octet_length,
    posexplode,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from reachcast.frames import MissingColumnsError, require_columns
from reachcast.functions import csv_text
from reachcast.functions.once import pushdown_barrier
from reachcast.sources.folders import safe_overwrite_writer, stage

CSV_ERROR_COL = "csv_fault"
MAX_BROADCAST_HEADER_BYTES = 32_000_000

# Standard quoting with inner quotes doubled. Spark's defaults use backslashes and trim on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Set the line separator so that carriage returns inside values are not read as line endings.
_EXPORT_CSV_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n"}


def write_export(rows: DataFrame, folder: str) -> None:
    """Export a table as CSV, overwriting any previous export. Every part file has a header."""
    safe_overwrite_writer(rows, folder).options(**_EXPORT_CSV_OPTIONS).csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export, failing on corrupt files. Lossless except that empty strings become null."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**_EXPORT_CSV_OPTIONS, **strict_options)
        .csv(folder)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    required: Sequence[str] = (),
    multi_line: bool = False,
    strict_values: bool = False,
    scratch: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory, casting the columns that match ``schema`` by name.

    Each file's header defines its column order and must include all ``required`` columns. Unknown
    columns remain strings. A value that fails to cast becomes null; with ``strict_values`` it makes
    the row malformed, as does an empty non-nullable field. Rows with bad quoting or a field count
    that differs from the header's are always malformed. A malformed row is all null except for
    ``csv_fault``, which holds the ``cause`` and the raw ``line``.

    Set ``multi_line`` if values contain line breaks. Files are then not splittable, and must all
    have the same header.
    """
    if multi_line:
        raw_df = _read_multiline_csv(spark, path)
    else:
        raw_df = _read_single_line_csv(spark, path, required, scratch)
    require_columns(raw_df, required)
    names = [name for name in raw_df.columns if name not in ("_line", "_cause")]
    values = {name: raw_df[_quote_identifier(name)] for name in names}
    causes = [col("_cause")]
    for field in (field for field in schema if field.name in values):
        raw = values[field.name]
        values[field.name] = typed = _try_cast_text(raw, field.dataType)
        if strict_values:
            expects_value = raw.isNotNull() | lit(not field.nullable)
            causes.append(when(expects_value & typed.isNull(), f"bad_{field.name}"))
    validated_df = raw_df.withColumn("_cause", pushdown_barrier(coalesce(*causes)))
    cause = col("_cause")
    error = when(
        cause.isNotNull(), struct(cause.alias("cause"), col("_line").alias("line"))
    )
    data_cols = (
        when(cause.isNull(), value).alias(name) for name, value in values.items()
    )
    return validated_df.select(*data_cols, error.alias(CSV_ERROR_COL))


def csv_error_reason(rows: DataFrame) -> Column:
    """Return ``malformed`` for rows with a CSV parse error, and null otherwise."""
    return when(
        col(CSV_ERROR_COL).isNotNull() if CSV_ERROR_COL in rows.columns else lit(False),
        "malformed",
    )


def _read_multiline_csv(spark: SparkSession, path: str) -> DataFrame:
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "columnPruning": False,
    }
    schema = spark.read.options(**options).csv(path).schema.add("_line", "string")
    reader = spark.read.options(**options, columnNameOfCorruptRecord="_line").schema(
        schema
    )
    return reader.csv(path).withColumn(
        "_cause", when(col("_line").isNotNull(), "field_count")
    )


def _read_single_line_csv(
    spark: SparkSession, path: str, required: Sequence[str], scratch: str | None
) -> DataFrame:
    """Read files of any size in splits, scanning only each file's first split for its header."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("_line"),
    )
    lines = lines.where("_line != ''")
    first_splits = lines.where("split = 0").withColumn(
        "serial", monotonically_increasing_id()
    )
    headers = first_splits.groupBy("file").agg(
        min_by("_line", "serial").alias("header")
    )
    headers = stage(
        headers.withColumn("names", csv_text.split_fields(col("header"))), scratch
    )
    size = octet_length(concat("file", "header"))
    n_files, n_bytes = headers.agg(count("*"), F.sum(size)).first()
    names = _merge_header_names(headers, n_files, required)

    positions = array(
        *(nullifzero(array_position("names", name)).cast("int") for name in names)
    )
    layouts = headers.withColumns({"width": F.size("names"), "places": positions}).drop(
        "names"
    )
    if (n_bytes or 0) <= MAX_BROADCAST_HEADER_BYTES:
        layouts = broadcast(layouts)
    line = col("_line")
    data_df = lines.join(layouts, "file").where(line != col("header"))
    cause = when(~csv_text.is_well_quoted(line), "bad_quotes")
    cause = cause.when(F.size("fields") != col("width"), "field_count").alias("_cause")
    values = (
        nullif(try_element_at("fields", col("places")[i]), lit("")).alias(name)
        for i, name in enumerate(names)
    )
    return data_df.withColumn("fields", csv_text.split_fields(line)).select(
        *values, line, cause
    )


def _merge_header_names(
    headers: DataFrame, n_files: int, required: Sequence[str]
) -> list[str]:
    """Return the union of header names by position, using the most common casing of each."""
    names_df = headers.select("file", posexplode("names").alias("place", "name")).where(
        "name != ''"
    )
    name_stats = (
        names_df.groupBy("name").agg(F.min("place"), count_distinct("file")).collect()
    )
    shared_names = {name for name, _, file_count in name_stats if file_count == n_files}
    if missing := [name for name in required if name not in shared_names]:
        raise MissingColumnsError(missing)
    by_frequency = sorted(name_stats, key=lambda row: (row[2], row[0]))
    canonical_names = {
        name.lower(): (position, name) for name, position, _ in by_frequency
    }
    return [name for _, name in sorted(canonical_names.values())]


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _try_cast_text(text: Column, data_type: DataType) -> Column:
    value = (
        csv_text.parse_integer(text) if isinstance(data_type, IntegralType) else text
    )
    return value.try_cast(data_type)
