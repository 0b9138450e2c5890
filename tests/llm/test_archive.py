"""Test that WARC records round-trip losslessly through the archive and through files."""

import base64
import gzip
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablon.llm.archive import ContentArchive
from tablon.llm.jobs import archive_pages
from tablon.llm.warc import read_warc_files, write_warc_files
from tests.llm.support import (
    write_corpus_folder,
    create_corpus_df,
    add_conflicting_columns,
)
from tests.support.rows import collect_sorted_tuples

CAPTURED_AT = "2024-05-01T09:30:00Z"
# All pages and records are synthetic; some contain text that mimics WARC header lines.
WARC_INJECTION_TEXT = "ñ😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (None, "https://a.example/", "<p>same</p>"),
    (-4, "https://b.example/\r\nWARC-Type: revisit", WARC_INJECTION_TEXT),
    (1, None, None),
    (2, "https://c.example/", ""),
    (9, "https://d.example/", "<p>same</p>"),
    (10, "https://e.example/", "<p>same</p>"),
    (11, "https://f.example/", "long " * 500_000),
]


def record(
    warc_type: str, block: bytes, content_type: str = "application/http"
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_archive_pages_returns_digests_and_is_idempotent(spark, tmp_path):
    original_id_by_duplicate = {None: 9, 2: 1, 10: 9}
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        warc_type = "revisit" if page_id in original_id_by_duplicate else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                warc_type,
                original_id_by_duplicate.get(page_id),
            )
        )
    for modified_at in (0, 86_400):
        data_dir = write_corpus_folder(tmp_path, pages=PAGES + PAGES[3:5])
        os.utime(tmp_path / "pages.parquet", (modified_at, modified_at))
        assert (
            collect_sorted_tuples(archive_pages(spark, data_dir, f"{tmp_path}/archive"))
            == expected
        )
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 4


def test_exported_files_match_archived_records(spark, tmp_path):
    archive = ContentArchive(spark, f"{tmp_path}/archive")
    archive.add_pages(
        add_conflicting_columns(
            create_corpus_df(spark, "pages", PAGES), "payload", "content_key", "size"
        ),
        CAPTURED_AT,
    )
    write_warc_files(archive.records(), f"{tmp_path}/files")
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "files").glob("*.warc.gz")
    )
    records = [
        record_bytes
        for (record_bytes,) in collect_sorted_tuples(archive.records(), "record")
    ]
    assert len(content) == sum(map(len, records))
    assert all(record_bytes in content for record_bytes in records)
    assert collect_sorted_tuples(
        read_warc_files(spark, f"{tmp_path}/files")
    ) == collect_sorted_tuples(archive.records(), "header", "payload")


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256))
    records = [
        record("warcinfo", b"software: other\r\n", "application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\n\r\n"),
        record("response", b"HTTP/1.1 200 OK\r\nX-Odd:\xff\r\n\r\n" + image),
        record("resource", image, "image/png"),
        record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive = ContentArchive(spark, f"{tmp_path}/archive")
    archive.add_records(read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"))
    assert collect_sorted_tuples(archive.records(), "record") == [
        (record_bytes,) for record_bytes in sorted(records)
    ]
    assert (
        pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist().count(image)
        == 1
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("resource", b"content", "text/plain")[:-6]
    )
    with pytest.raises(Exception, match="broken record"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_corrupted_payload_raises(spark, tmp_path):
    content_keys = [hashlib.sha256(b"original").digest()]
    tables = {"headers": {"header": [b"head"]}, "payloads": {"payload": [b"altered"]}}
    for name, columns in tables.items():
        pq.write_to_dataset(
            pa.table(columns | {"content_key": content_keys}), tmp_path / name
        )
    with pytest.raises(Exception, match="lost or altered"):
        ContentArchive(spark, str(tmp_path)).records().collect()
