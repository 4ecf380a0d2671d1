"""Parse uploaded CSV files, each with its own header, into one typed campaign table.

Files are read from a table with a ``csv_text`` column or from a directory. Invalid input never
fails a job: bad lines are flagged as malformed, and files are rejected based on their headers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    col,
    count,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    octet_length,
    parse_url,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from reachcast.frames import create_local_df, require_columns, ensure_min_partitions
from reachcast.functions import csv_text
from reachcast.functions.once import pushdown_barrier
from reachcast.functions.validity import all_of, any_of, first_missing_reason
from reachcast.settings import CUSTOMER_COL, LABEL_COL, SENT_COL, FeatureConfig
from reachcast.sources.folders import stage

LARGE_FILE_BYTES = 1_000_000


@dataclass(frozen=True)
class Uploads:
    """A set of CSV files.

    ``files`` has one row per file and ``lines`` one per data line, with ``row_no`` and ``line``.
    Both have ``upload_id``, any other file metadata, and a ``layout`` struct: ``width`` is the
    header's field count and ``places`` holds each campaign column's index (null if missing).
    """

    files: DataFrame
    lines: DataFrame
    features: FeatureConfig

    @classmethod
    def from_table(
        cls, uploads_df: DataFrame, features: FeatureConfig = FeatureConfig()
    ) -> Uploads:
        """Read each row's ``csv_text`` as a file. Only the lines of large files are shuffled."""
        require_columns(uploads_df, ["upload_id", "csv_text"])
        text = col("csv_text")

        def with_layout(files_df: DataFrame) -> DataFrame:
            return _with_layout(files_df, csv_text.first_line(text), features)

        def explode_lines(files_df: DataFrame) -> DataFrame:
            numbered_lines = posexplode(csv_text.non_empty_lines(text)).alias(
                "row_no", "line"
            )
            lines_df = (
                with_layout(files_df)
                .select("*", numbered_lines)
                .where(col("row_no") > 0)
            )
            return lines_df.withColumn("row_no", col("row_no").cast("long")).drop(
                "csv_text"
            )

        is_large = octet_length(text) > LARGE_FILE_BYTES
        large_file_lines_df = explode_lines(uploads_df.where(is_large)).repartition(
            "upload_id", "row_no"
        )
        lines_df = explode_lines(
            ensure_min_partitions(uploads_df.where(~is_large))
        ).union(large_file_lines_df)
        return cls(with_layout(uploads_df).drop("csv_text"), lines_df, features)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        input_dir: str,
        features: FeatureConfig = FeatureConfig(),
        scratch: str | None = None,
    ) -> Uploads:
        """Read every file in a directory; ``upload_id`` is a hash of the file path.

        Files of any size are read in splits. A line's number is its offset within its split plus
        the line count of the file's preceding splits.
        """
        raw_df = spark.read.text(input_dir, lineSep="\n")
        text_df = raw_df.select(
            *_file_id_columns(col("_metadata.file_path")),
            col("_metadata.file_block_start").alias("split"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
        text_df = text_df.where("line != ''").withColumn(
            "serial", monotonically_increasing_id()
        )
        text_df = stage(text_df, scratch)
        file_keys = ["upload_id", "file_name"]
        splits_df = text_df.groupBy(*file_keys, "split").agg(
            count("*").alias("n_lines"),
            F.min("serial").alias("first_serial"),
            min_by("line", "serial").alias("first_line"),
        )
        file_window = Window.partitionBy("upload_id").orderBy("split")
        split_offset = F.sum("n_lines").over(file_window) - col("n_lines")
        splits_df = splits_df.withColumns(
            {
                "earlier_lines": split_offset,
                "header": first("first_line").over(file_window),
            }
        )
        row_no = col("serial") - col("first_serial") + col("earlier_lines")
        lines_df = text_df.join(
            _with_layout(splits_df, col("header"), features), [*file_keys, "split"]
        )
        lines_df = lines_df.select(*file_keys, "layout", row_no.alias("row_no"), "line")

        # Empty files produce no rows, so recover them from Spark's existing file listing.
        paths_df = create_local_df(spark, zip(raw_df.inputFiles()), "path string")
        headers_df = splits_df.where("earlier_lines = 0")
        files_df = paths_df.select(*_file_id_columns(col("path"))).join(
            headers_df, file_keys, "left"
        )
        files_df = _with_layout(files_df, col("header"), features).select(
            *file_keys, "layout"
        )
        return cls(files_df, lines_df.where(col("row_no") > 0), features)

    def column_report(self) -> DataFrame:
        """Report whether each file can be used for training and scoring, and its missing columns."""
        missing_training = _absent([*self.features.names, LABEL_COL, SENT_COL])
        missing_scoring = _absent(self.features.names)
        return self.files.select(
            "upload_id",
            (size(missing_training) == 0).alias("can_train"),
            get(missing_training, 0).alias("first_missing_training"),
            (size(missing_scoring) == 0).alias("can_score"),
            nullif(array_join(missing_scoring, ","), lit("")).alias("missing_scoring"),
            _has_column(LABEL_COL).alias("has_labels"),
        )

    def verdicts(self) -> DataFrame:
        """Flag each file with ``accepted`` (has the customer ID and all features) and ``has_labels``."""
        missing_cols = self._missing_columns()
        return self.files.withColumns(
            {
                "accepted": size(missing_cols) == 0,
                "missing_columns": missing_cols,
                "has_labels": _has_column(LABEL_COL),
            }
        ).drop("layout")

    def refused_files(self) -> DataFrame:
        """Return the rejected files with their ``missing_columns``."""
        return self.verdicts().where(~col("accepted")).drop("accepted", "has_labels")

    def records(self) -> DataFrame:
        """Parse each data line into campaign columns, ``malformed`` and its file's ``has_features``.

        Invalid quoting or a wrong field count nulls all campaign columns. An invalid integer nulls
        only that value. Missing columns and empty fields are null but do not count as malformed.
        """
        has_features = all_of(map(_has_column, self.features.names))
        records_df = _parse_lines(self.lines, self.features)
        return records_df.withColumn("has_features", has_features).drop("layout")

    def accepted_records(self) -> DataFrame:
        """Return the records of accepted files with a rejection ``reason`` (null if valid)."""
        lines_df = self.lines.where(
            all_of(map(_has_column, [CUSTOMER_COL, *self.features.names]))
        )
        missing_reason = first_missing_reason([CUSTOMER_COL, *self.features.numeric])
        reason = when(col("malformed"), "malformed").otherwise(missing_reason)
        records_df = _parse_lines(lines_df, self.features)
        return records_df.withColumns(
            {"has_labels": _has_column(LABEL_COL), "reason": reason}
        ).drop("layout")

    def _missing_columns(self) -> Column:
        return _absent([CUSTOMER_COL, *self.features.names])


def campaign_columns(features: FeatureConfig = FeatureConfig()) -> list[str]:
    """Return the columns read from an upload, in schema order."""
    return [CUSTOMER_COL, *features.names, SENT_COL, LABEL_COL]


def _file_id_columns(uri: Column) -> tuple[Column, Column]:
    path = url_decode(replace(parse_url(uri, lit("PATH")), lit("+"), lit("%2B")))
    return xxhash64(path).alias("upload_id"), substring_index(path, "/", -1).alias(
        "file_name"
    )


def _has_column(name: str) -> Column:
    return col("layout.places")[name].isNotNull()


def _absent(col_names: Sequence[str]) -> Column:
    return array_compact(array(*(when(~_has_column(name), name) for name in col_names)))


def _with_layout(
    files_df: DataFrame, header: Column, features: FeatureConfig
) -> DataFrame:
    col_indices = [
        (nullifzero(array_position("_names", name)) - 1).cast("int").alias(name)
        for name in campaign_columns(features)
    ]
    layout = struct(size("_names").alias("width"), struct(*col_indices).alias("places"))
    headers_df = files_df.withColumn("_names", csv_text.split_fields(header))
    return headers_df.withColumn("layout", pushdown_barrier(layout)).drop("_names")


def _parse_lines(lines_df: DataFrame, features: FeatureConfig) -> DataFrame:
    col_names = campaign_columns(features)
    integer_cols = [name for name in col_names if name not in features.categorical]
    line = col("line")
    fields = col("_fields")
    well_formed = col("_sound")
    well_formed_expr = csv_text.is_well_quoted(line) & (
        size(fields) == col("layout.width")
    )
    raw_values = {
        f"_{n}": when(well_formed, get(fields, col("layout.places")[n]))
        for n in col_names
    }
    parsed_values = {
        name: csv_text.parse_integer(col(f"_{name}")) for name in integer_cols
    }
    parsed_values |= {
        name: nullif(col(f"_{name}"), lit("")) for name in features.categorical
    }
    has_parse_error = any_of(
        col(name).isNull() & (col(f"_{name}") != "") for name in integer_cols
    )
    return (
        lines_df.withColumn("_fields", csv_text.split_fields(line))
        .withColumn("_sound", well_formed_expr)
        .withColumns(raw_values)
        .withColumns(parsed_values)
        .withColumn(
            "malformed",
            pushdown_barrier(~well_formed | has_parse_error.eqNullSafe(True)),
        )
        .select(*lines_df.columns, *col_names, "malformed")
    )
