"""Tests for reading and writing web archives. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import UTC, datetime

import pytest

from reachcast.frames import create_local_df
from reachcast.llm import zip_layout
from reachcast.llm.archive_reader import read_index, read_records, resolve_revisits
from reachcast.llm.archive_writer import ArchiveWriter
from tests.llm.samples import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, (content, compression) in members.items():
            zip_file.writestr(name, content, compression)
    return buffer.getvalue()


@pytest.mark.parametrize("zip64_from", [0, 1000, zipfile.ZIP64_LIMIT])
@pytest.mark.parametrize(
    "comment", [b"", b"PK\x05\x06" + b"not the end" * 5000], ids=len
)
def test_reads_zip_and_zip64_members(monkeypatch, zip64_from, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "é/a": (b"a" * 3_000_000, 0),
        "empty": (b"", 0),
        "b": (generate_text(1, 500).encode(), 8),
    }
    data, read_sizes = make_zip(contents, comment), []

    def read_range(offset, length):
        read_sizes.append(length)
        return data[offset : offset + length]

    members = zip_layout.list_members(read_range, len(data))
    assert sum(read_sizes) < 70_000 and (b"PK\x06\x06" in data) == (zip64_from <= 1000)
    assert {
        m.name: (b"".join(zip_layout.stream_member(read_range, m)), m.method)
        for m in members
    } == contents


@pytest.mark.parametrize(
    "data", [b"", b"PK", b"no archive" * 9, make_zip({"a": (b"a", 0)})[:-3]]
)
def test_rejects_file_without_central_directory(data):
    with pytest.raises(zip_layout.ArchiveError, match="no ZIP directory"):
        zip_layout.list_members(
            lambda offset, length: data[offset : offset + length], len(data)
        )


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    htmls = [
        None,
        "",
        "é",
        "é",
        "WARC/1.1\r\n\r\n\x00",
        generate_text(1, 500_000),
        *["<p>same</p>"] * 20,
    ]
    htmls += [generate_text(i, 200) for i in range(40)]
    urls = [
        None,
        "",
        "no url",
        "http://a.example/x y\r\nWARC-Type: evil",
        "https://例え.example/?q",
    ]
    rows = [(i - 3, urls[i % len(urls)], html) for i, html in enumerate(htmls)]
    rows += [(None, None, "<p>same</p>")] * 2
    pages_df = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[8]], PAGES_SCHEMA)
    )
    output_dir = tmp_path / "with space %41"
    timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    writer = ArchiveWriter(min_revisit_bytes, package_bytes=60_000)
    manifest = writer.write(pages_df, str(output_dir), timestamp).collect()

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        first_id = min(
            i
            for i, _, other_html in rows
            if i is not None and (other_html or "") == (html or "")
        )
        is_revisit = (
            page_id not in (None, first_id) and len(payload) >= min_revisit_bytes
        )
        record_type, original_id = (
            ("revisit", first_id) if is_revisit else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        safe_url = url and url.replace("\r\n", "%0D%0A")
        expected.append(
            (page_id, safe_url, payload, len(payload), digest, record_type, original_id)
        )
    records_df = resolve_revisits(
        read_records(read_index(spark, str(output_dir)), split_bytes=5000)
    )
    columns = (
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id",
    )
    actual_df = records_df.where("date = '2024-03-10T02:30:00Z'").select(
        "page_id", "url", *columns
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)

    assert len(manifest) == len(list(output_dir.iterdir())) > 3
    for path in output_dir.iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                content = package.read(resource["path"])
                assert (
                    resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
                )
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    with pytest.raises(FileExistsError):
        writer.write(pages_df, str(output_dir))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        ArchiveWriter()
        .write(create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path))
        .collect()
        == []
    )
    assert (
        resolve_revisits(read_records(read_index(spark, str(tmp_path)))).collect() == []
    )


def make_third_party_archive(compression=zipfile.ZIP_STORED):
    """Build a ZIP with one plain WARC, one gzipped WARC and a multi-member gzip index."""

    def make_record(block, *fields):
        headers = [b"WARC/1.0", *fields, b"content-length: %d" % len(block)]
        return b"\r\n".join([*headers, b"", block, b"", b""])

    chunked = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked += b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    archives = {
        "plain.warc": [
            make_record(
                chunked, b"WARC-Type: response", b"Content-Type:\r\n application/http"
            ),
            make_record(b"changed", b"WARC-Payload-Digest: sha1:" + b"A" * 32),
        ],
        "packed.warc.gz": [
            b"\x1f\x8bbad",
            gzip.compress(make_record(b"note", b"WARC-Type: resource")),
        ],
    }
    index_lines = [b"!meta 0 {}\n"]
    for name, records in archives.items():
        for i, data in enumerate(records):
            offset = sum(map(len, records[:i]))
            location = {"filename": name, "offset": str(offset), "length": len(data)}
            index_lines.append(
                f"key 2024 {json.dumps({'url': f'{name}/{i}', **location})}\n".encode()
            )
    members = {
        f"archive/{name}": (b"".join(records), compression)
        for name, records in archives.items()
    }
    return make_zip(
        {
            "indexes/index.cdx.gz": (b"".join(map(gzip.compress, index_lines)), 0),
            **members,
        }
    )


def test_reads_third_party_archive_with_corrupt_records(spark, tmp_path):
    (tmp_path / "crawl.zip").write_bytes(make_third_party_archive())
    index_df = read_index(spark, str(tmp_path))
    records = sorted(read_records(index_df).collect())
    assert [(r.record_type, r.status, r.payload, bool(r.error)) for r in records] == [
        ("response", 404, b"abc", False),
        (None, None, None, True),
        (None, None, None, True),
        ("resource", None, b"note", False),
    ]
    assert (
        read_records(index_df.where("url = 'packed.warc.gz/1'")).collect()
        == records[-1:]
    )


def test_deflated_member_error_includes_package_name(spark, tmp_path):
    (tmp_path / "deflated.wacz").write_bytes(
        make_third_party_archive(zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(
        Exception, match="deflated.wacz: archive/plain.warc is not stored"
    ):
        read_index(spark, str(tmp_path)).collect()
