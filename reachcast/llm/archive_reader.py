"""Read ZIP-packaged web archives (WACZ) without extracting them.

First, one task per package parses the ZIP directory, locates the stored WARC members, and streams
the indexes into a table of byte ranges. The ranges are then partitioned by package and offset, so a
large package is read by many tasks, each fetching adjacent records in a single request.
Filter the index between the two steps to read only the records you need.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from posixpath import basename
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from reachcast.llm import zip_layout
from reachcast.llm.corpus import arrow_schema, repartition_for_compute
from reachcast.llm.warc_format import parse_index_entries, parse_record, payload_digest
from reachcast.llm.zip_layout import ArchiveError, ReadRange

INDEX_SCHEMA = "package string, offset bigint, length bigint, url string"
RECORDS_SCHEMA = (
    "package string, offset bigint, record_id string, record_type string, refers_to string, "
    "page_id bigint, url string, date string, status int, content_type string, payload binary, "
    "payload_bytes bigint, payload_digest string, error string"
)

SPLIT_BYTES = 8 << 20

_MAX_REQUEST_BYTES = 2 << 20
_MAX_GAP_BYTES = 64 << 10
_INDEX_BATCH_ROWS = 10_000
_CORRUPTION_ERRORS = (ValueError, KeyError, zlib.error)

ByteRange = tuple[str, int, int]


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def open_ranges(uri: str) -> Iterator[ReadRange]:
    """Yield a byte-range reader for a file on any Arrow-supported file system."""
    file_system, path = resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        yield lambda offset, length: file.read_at(length, offset)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(package, offset, length, url)`` for each indexed record in the packages at ``path``.

    Offsets are relative to the start of the package. A directory with no packages gives an empty
    DataFrame. The job fails with an error naming the package if its ZIP directory or index is
    corrupt, or if its WARC members are deflated, which prevents range reads.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(path)
    )
    schema = arrow_schema(INDEX_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package, size in _rows(batches):
            try:
                with open_ranges(package) as read_range:
                    entries = (
                        {"package": package, **entry}
                        for entry in _read_index_entries(read_range, size)
                    )
                    while rows := list(islice(entries, _INDEX_BATCH_ROWS)):
                        yield pa.RecordBatch.from_pylist(rows, schema)
            except _CORRUPTION_ERRORS as error:
                raise ArchiveError(
                    f"Cannot read {unquote(package)}: {error}"
                ) from error

    return files.select("_metadata.file_path", "length").mapInArrow(
        read_partition, INDEX_SCHEMA
    )


def read_records(
    index: DataFrame, *, with_payloads: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Fetch and parse the record for each index row; see ``RECORDS_SCHEMA`` for the columns.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read, so they are null for
    revisits. A corrupt record or digest mismatch gives a row with an ``error`` and no parsed fields.
    """
    schema = arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package, package_ranges in groupby(_rows(batches), itemgetter(0)):
            with open_ranges(package) as read_range:
                for request in _coalesce_ranges(package_ranges):
                    start, end = request[0][1], max(
                        offset + length for _, offset, length in request
                    )
                    data, rows = read_range(start, end - start), []
                    for _, offset, length in request:
                        row = _parse_record_row(
                            data[offset - start : offset - start + length],
                            with_payloads,
                        )
                        rows.append({"package": package, "offset": offset, **row})
                    yield pa.RecordBatch.from_pylist(rows, schema)

    byte_ranges = index.select("package", "offset", "length")
    splits = repartition_for_compute(
        byte_ranges, "package", floor(col("offset") / split_bytes)
    )
    return splits.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its original response to fill in the payload and ``original_page_id``.

    Both are null if that response is not in ``records``. The input is read twice.
    """
    payload_cols = ("payload", "payload_bytes", "payload_digest")
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where("record_type = 'response'").select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *payload_cols,
    )
    revisits = (
        records.where(is_revisit)
        .drop(*payload_cols)
        .join(originals, "refers_to", "left")
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _read_index_entries(read_range: ReadRange, size: int) -> Iterator[dict]:
    members = zip_layout.list_members(read_range, size)
    archives = {
        basename(m.name): m for m in members if m.name.endswith((".warc", ".warc.gz"))
    }
    indexes = [
        m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if archives and not indexes:
        raise ArchiveError("it has no index")
    if deflated := [m.name for m in archives.values() if m.method != zip_layout.STORED]:
        raise ArchiveError(f"{deflated[0]} is not stored as it is")
    data_offsets = {
        name: zip_layout.get_data_offset(read_range, member)
        for name, member in archives.items()
    }
    for index in indexes:
        for entry in parse_index_entries(
            zip_layout.stream_member(read_range, index), index.name.endswith(".gz")
        ):
            name = basename(entry["filename"])
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset < offset + length <= archives[name].size:
                raise ArchiveError(f"its index points outside {name}")
            yield {
                "offset": data_offsets[name] + offset,
                "length": length,
                "url": entry.get("url"),
            }


def _coalesce_ranges(places: Iterable[ByteRange]) -> Iterator[list[ByteRange]]:
    """Coalesce byte ranges, sorted by offset, into read requests with bounded size and gaps."""
    request: list[ByteRange] = []
    for byte_range in places:
        if request:
            (_, start, _), (_, prev_offset, prev_length), (_, offset, _) = (
                request[0],
                request[-1],
                byte_range,
            )
            if (
                offset - start > _MAX_REQUEST_BYTES
                or offset - prev_offset - prev_length > _MAX_GAP_BYTES
            ):
                yield request
                request = []
        request.append(byte_range)
    yield request


def _parse_record_row(data: bytes, with_payload: bool) -> dict:
    try:
        headers, status, content_type, payload = parse_record(data)
        page_id = (
            int(headers["warc-source-page"]) if "warc-source-page" in headers else None
        )
    except _CORRUPTION_ERRORS as error:
        return {"error": str(error)}
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": page_id,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "status": status,
        "content_type": content_type,
    }
    if row["record_type"] == "revisit":
        return row
    digest = payload_digest(payload)
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if (
        algorithm == "sha1"
        and len(expected_digest) == len(digest)
        and expected_digest.upper() != digest
    ):
        return {"error": "the payload does not have its declared digest"}
    payload_metadata = {"payload_bytes": len(payload), "payload_digest": digest}
    return {**row, **payload_metadata, "payload": payload if with_payload else None}
