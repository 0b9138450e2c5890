"""Build, read and write WARC 1.1 records for web pages, represented as ``header`` and ``payload`` columns.

``header`` holds the exact bytes preceding the payload, including HTTP headers. ``payload`` is null if the record has
none. A complete ``record`` is the header and payload followed by a blank line.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    min_by,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from tablon.llm.tasks import Columns, map_batches, store
from tablon.sinks.run_files import change_suffix

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 8 << 20


def page_payload() -> Column:
    """Return the ``html`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("html", lit("")).cast("binary")


def content_key(payload: Column) -> Column:
    """Return the SHA-256 deduplication key. The SHA-1 digest that WARC readers expect is not collision-resistant."""
    return unhex(sha2(payload, 256))


def record_id(header: Column) -> Column:
    """Extract the ``WARC-Record-ID`` from a :func:`build_page_headers` header. It is independent of capture time."""
    return regexp_extract(header.cast("string"), "\r\nWARC-Record-ID: (<[^>]+>)", 1)


def build_page_headers(pages: DataFrame, captured_at: str) -> DataFrame:
    """Build the ``header`` and payload ``content_key`` for each page (``page_id``, ``url``, ``html``).

    Among pages with identical payloads, including empty ones, the page with the lowest id becomes the response record.
    The rest become revisit records that refer to it and have no payload. Null ids sort last, the URL breaks ties, and
    rows are deduplicated on all three columns. Null URLs become ``about:blank``, and line breaks in URLs are escaped.
    """
    url = coalesce(make_valid_utf8("url"), lit("about:blank"))
    payload = page_payload()
    metadata = pages.select(
        "page_id",
        replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")).alias(
            "url"
        ),
        content_key(payload).alias("content_key"),
        F.sha1(payload).alias("sha1"),
        length(payload).alias("size"),
    )
    capture_hash = md5(concat(col("url").cast("binary"), "content_key"))
    record_urn = format_string("<urn:page:%s:%s>", "page_id", capture_hash)
    captures = store(metadata.distinct().withColumn("record_id", record_urn))
    sort_key = struct(col("page_id").isNull(), "page_id", "url")
    response_ids = store(
        captures.groupBy("content_key").agg(
            min_by("record_id", sort_key).alias("first_id")
        )
    )

    is_revisit = col("record_id") != col("first_id")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": captured_at,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return captures.join(response_ids, "content_key").select(
        concat(_format_header_block("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("header"),
        when(~is_revisit, col("content_key")).alias("content_key"),
    )


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Extract ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` from page records.

    Size and digest (Base32 SHA-1) are computed from the payload for responses and parsed from the header for revisits.
    """

    def extract_field(pattern: str) -> Column:
        return regexp_extract("header", f"\r\n{pattern}", 1)

    payload_stats = records.select(
        col("header").cast("string"),
        length("payload").alias("size"),
        F.sha1("payload").alias("sha1"),
    )
    declared_size = extract_field("Content-Length: ([0-9]+)\r\n\r\n\\z").try_cast(
        "bigint"
    )
    declared_digest = extract_field("WARC-Payload-Digest: sha1:([A-Z2-7]+)")
    return payload_stats.select(
        extract_field("WARC-Record-ID: <urn:page:(-?[0-9]+):")
        .try_cast("bigint")
        .alias("page_id"),
        coalesce("size", declared_size).alias("payload_bytes"),
        coalesce(_hex_to_base32(col("sha1")), declared_digest).alias("payload_digest"),
        extract_field("WARC-Type: ([a-z]+)").alias("record_type"),
        extract_field("WARC-Refers-To: <urn:page:(-?[0-9]+):")
        .try_cast("bigint")
        .alias("refers_to"),
    )


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write the records as gzipped WARC files into a new folder, in no particular order."""
    content = concat("header", coalesce("payload", lit(b""))).cast("string")
    records.select(content).write.text(
        folder, compression="gzip", lineSep=RECORD_END.decode()
    )
    change_suffix(records.sparkSession, folder, ".txt.gz", ".warc.gz")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files. Each task loads one file at a time and fails if a file is malformed."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                yield from _read_file(
                    gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream,
                    file_path,
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, parse_files, "header binary, payload binary")


def _read_file(stream: BinaryIO, file_path: str) -> Iterator[Columns]:
    headers, payloads, batch_bytes = [], [], 0
    while warc_header := stream.readline():
        while (
            warc_header.startswith(b"WARC/")
            and not warc_header.endswith(RECORD_END)
            and (line := stream.readline())
        ):
            warc_header += line
        length_match = re.search(
            rb"\r\ncontent-length:[ \t]*([0-9]+)", warc_header, re.IGNORECASE
        )
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{file_path} has a broken record before byte {stream.tell()}"
            )
        is_http = re.search(
            rb"\r\ncontent-type:[ \t]*application/http", warc_header, re.IGNORECASE
        )
        http_header, separator, payload = (
            block.partition(RECORD_END) if is_http else (b"", b"", block)
        )
        is_revisit = re.search(
            rb"\r\nwarc-type:[ \t]*revisit", warc_header, re.IGNORECASE
        )
        headers.append(warc_header + http_header + separator)
        payloads.append(None if is_revisit and not payload else payload)
        batch_bytes += len(warc_header) + len(block)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield {"header": headers, "payload": payloads}
            headers, payloads, batch_bytes = [], [], 0
    yield {"header": headers, "payload": payloads}


def _format_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(RECORD_END.decode()))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every 10 hex digits to 8 Base32 digits."""
    groups = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
