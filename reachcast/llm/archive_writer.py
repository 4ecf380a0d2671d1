"""Write web pages as WARC records in indexed ZIP packages (WACZ), deduplicating payloads."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, unhex, when, xxhash64

from reachcast.llm.archive_reader import resolve_filesystem
from reachcast.llm.corpus import (
    deduplicate_by_id,
    aggregate_for_skew_join,
    sanitize_text,
)
from reachcast.llm.urls import sort_key
from reachcast.llm.warc_format import REVISIT_PROFILE, format_index_line, pack_record
from reachcast.llm.workspace import Save, settle, workspace
from reachcast.sources import folders

MANIFEST_SCHEMA = "package string, n_records bigint"

_WARC_FILENAME = "data.warc.gz"
_INDEX_SHARE = 16


@dataclass(frozen=True)
class ArchiveWriter:
    """WACZ writer that deduplicates payloads of at least ``min_revisit_bytes``.

    Among pages with identical payloads, the one with the smallest id is written as a response and
    the rest as revisits that refer to it. Smaller payloads are always written as responses.

    The writer rolls over to a new package at ``package_bytes``, or when the index reaches 1/16 of
    that size.
    """

    min_revisit_bytes: int = 0
    package_bytes: int = 1 << 30
    gzip_level: int = 3

    def write(
        self, pages: DataFrame, output_dir: str, captured_at: datetime | None = None
    ) -> DataFrame:
        """Archive ``(page_id, url, html)`` to a new or empty directory; return one row per package.

        The payload is the UTF-8 encoded HTML, of any length, or empty if the HTML is null. Null URLs
        are omitted from their records. Rows are deduplicated by id, and rows with a null id are
        written as responses. Other columns are ignored, and empty input writes no files. A package
        is renamed to its final path only once complete, and a retried task rewrites the same package.
        """
        spark = pages.sparkSession
        if existing_names := folders.list_dir(spark, output_dir):
            raise FileExistsError(
                f"{output_dir} is not empty: it holds {existing_names[0]}"
            )
        uri = folders.ensure_dir(spark, output_dir)
        captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for start in range(0, len(batch), 256)
                for row in batch[start : start + 256].to_pylist()
            )
            file_system, path = resolve_filesystem(uri)
            for package_number, first_row in enumerate(rows):
                name = f"part-{TaskContext.get().partitionId():06d}-{package_number:04d}.wacz"
                temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
                with file_system.open_output_stream(
                    temp_path, buffer_size=1 << 20
                ) as file:
                    n_records = self._package(
                        file, chain([first_row], rows), captured_at_utc
                    )
                file_system.move(temp_path, f"{path}/{name}")
                yield pa.record_batch(
                    {"package": [f"{uri}/{name}"], "n_records": [n_records]}
                )

        with workspace(spark) as save:
            marked = self._mark_revisits(pages, save).sortWithinPartitions(
                "page_id", "sha1", "url"
            )
            return settle(
                marked.withColumn("key", sort_key("url")).mapInArrow(
                    write_partition, MANIFEST_SCHEMA
                )
            )

    def _mark_revisits(self, pages: DataFrame, save: Save) -> DataFrame:
        """Mark each page that has a duplicate payload with the id of its ``original`` page.

        Only digests are aggregated. Pages are shuffled by id, so a common payload causes no skew.
        """
        pages = deduplicate_by_id(
            pages.select("page_id", "url", "html"), "page_id", "html"
        )
        payload = sanitize_text("html").cast("binary")
        pages = pages.select("page_id", "url", payload.alias("payload"))
        sha1 = unhex(F.sha1("payload")).alias("sha1")
        is_eligible = col("page_id").isNotNull() & (
            length("payload") >= self.min_revisit_bytes
        )
        digests = save(pages.where(is_eligible).select("page_id", sha1))
        originals = aggregate_for_skew_join(
            digests, ["sha1"], original=F.min("page_id"), n=count("*")
        )
        revisits = digests.join(originals.where("n > 1"), "sha1").where(
            "page_id <> original"
        )
        # Salt null ids with a content hash to avoid skew in the join.
        salt = when(col("page_id").isNull(), xxhash64("url", "payload")).otherwise(0)
        revisits = revisits.select(
            "page_id", lit(0).cast("long").alias("spread"), "original"
        )
        marked = pages.withColumn("spread", salt).join(
            revisits, ["page_id", "spread"], "left"
        )
        return marked.select("page_id", "url", "payload", "original", sha1)

    def _package(
        self, file: BinaryIO, rows: Iterator[dict], captured_at: datetime
    ) -> int:
        """Write one package, consuming rows only until it is full; return the record count."""
        index_lines: list[bytes] = []
        date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        timestamp = f"{captured_at:%Y%m%d%H%M%S}"

        def iter_records() -> Iterator[bytes]:
            offset = index_bytes = 0
            for row in rows:
                digest = f"sha1:{base64.b32encode(row['sha1']).decode()}"
                record = self._record(row, digest, date)
                index_entry = {
                    "url": row["url"],
                    "mime": "text/html" if row["original"] is None else "warc/revisit",
                    "status": 200,
                    "digest": digest,
                    "length": len(record),
                    "offset": offset,
                    "filename": _WARC_FILENAME,
                }
                index_lines.append(
                    format_index_line(row["key"], timestamp, index_entry)
                )
                yield record
                offset = offset + len(record)
                index_bytes = index_bytes + len(index_lines[-1])
                if max(offset, index_bytes * _INDEX_SHARE) >= self.package_bytes:
                    return

        with zipfile.ZipFile(file, "w") as package:
            resources = [
                _write_member(
                    package,
                    f"archive/{_WARC_FILENAME}",
                    iter_records(),
                    zipfile.ZIP_STORED,
                ),
                _write_member(
                    package,
                    "indexes/index.cdxj",
                    sorted(index_lines),
                    zipfile.ZIP_DEFLATED,
                ),
            ]
            metadata = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _write_member(
                package,
                "datapackage.json",
                [json.dumps(metadata).encode()],
                zipfile.ZIP_DEFLATED,
            )
        return len(index_lines)

    def _record(self, row: dict, digest: str, date: str) -> bytes:
        is_revisit = row["original"] is not None
        warc_headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(row["page_id"], digest, date),
            "WARC-Date": date,
            "WARC-Target-URI": row["url"],
            "WARC-Source-Page": row["page_id"],
            "WARC-Payload-Digest": digest,
            "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": (
                _record_id(row["original"], digest, date) if is_revisit else None
            ),
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(row['payload'])}\r\n\r\n"
        ).encode()
        return pack_record(
            warc_headers,
            http_headers if is_revisit else http_headers + row["payload"],
            self.gzip_level,
        )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can reference a record written by another task.

    Pages without an id get a random record id.
    """
    if page_id is None:
        return f"<{uuid.uuid4().urn}>"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _write_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes], compression: int
) -> dict:
    """Stream a member into the package and return its resource entry for ``datapackage.json``."""
    info = zipfile.ZipInfo(path)
    checksum = hashlib.sha256()
    info.compress_type = compression
    with package.open(info, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            checksum.update(chunk)
    name = path.rpartition("/")[2]
    digest = f"sha256:{checksum.hexdigest()}"
    return {"name": name, "path": path, "hash": digest, "bytes": info.file_size}
