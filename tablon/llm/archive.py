"""A content-addressed store for WARC records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tablon.llm.tasks import freeing_shuffles
from tablon.llm.warc import (
    RECORD_END,
    content_key,
    build_page_headers,
    page_payload,
    record_id,
)
from tablon.scratch import resolve_hadoop_path
from tablon.session import create_empty_df

_TABLE_SCHEMAS = {
    "payloads": "content_key binary, payload binary",
    "headers": "header binary, content_key binary",
}
_ROW_GROUP_BYTES = 16 << 20


class ContentArchive:
    """Archive of two Parquet tables in ``folder``: ``payloads``, unique by SHA-256, and verbatim record ``headers``.

    Only missing rows are appended, payloads first. Writes are therefore idempotent, and an interrupted write
    can be completed by retrying it. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def add_pages(self, pages: DataFrame, captured_at: str) -> None:
        """Add a record for each page not yet archived, as defined by :func:`tablon.llm.warc.build_page_headers`."""
        self._add_payloads(pages.select(page_payload().alias("payload")))
        self._add_headers(build_page_headers(pages, captured_at), record_id)

    def add_records(self, records: DataFrame) -> None:
        """Add existing records (``header``, ``payload``) unchanged, skipping headers that are already stored."""
        records = records.select("header", "payload").filter(col("header").isNotNull())
        self._add_payloads(records.select("payload").dropna())
        headers = records.select(
            "header", content_key(col("payload")).alias("content_key")
        )
        self._add_headers(headers.distinct(), content_key)

    def records(self) -> DataFrame:
        """``header``, ``payload`` and the whole original ``record``. A lost or altered payload is an error."""
        headers = self._table("headers")
        is_header_only = col("content_key").isNull()
        error = raise_error(
            concat(
                lit("the archive's payload is lost or altered: "), F.hex("content_key")
            )
        )
        verified = when(
            content_key(col("payload")) == col("content_key"), col("payload")
        ).otherwise(error)
        joined = (
            headers.filter(~is_header_only)
            .hint("shuffle_hash")
            .join(self._table("payloads"), "content_key", "left")
        )
        parts = joined.select("header", verified.alias("payload")).unionByName(
            headers.filter(is_header_only).select("header"), allowMissingColumns=True
        )
        return parts.withColumn(
            "record", concat("header", coalesce("payload", lit(b"")), lit(RECORD_END))
        )

    def _add_payloads(self, payloads: DataFrame) -> None:
        """Append new payloads, deduplicated by content. If two new payloads collide on a digest, both are stored."""
        keyed_payloads = payloads.select(
            content_key(col("payload")).alias("content_key"), "payload"
        )
        new_payloads = keyed_payloads.join(
            self._table("payloads"), "content_key", "left_anti"
        ).distinct()
        self._write("payloads", new_payloads)
        collision = (
            self._table("payloads")
            .groupBy("content_key")
            .count()
            .filter(col("count") > 1)
            .first()
        )
        if collision:
            raise ValueError(
                f"{self.folder} holds several payloads with the digest {collision.content_key.hex()}"
            )

    def _add_headers(
        self, headers: DataFrame, key_func: Callable[[Column], Column]
    ) -> None:
        existing_keys = self._table("headers").select(
            key_func(col("header")).alias("known")
        )
        self._write(
            "headers",
            headers.join(
                existing_keys, key_func(col("header")) == col("known"), "left_anti"
            ),
        )

    def _write(self, table_name: str, df: DataFrame) -> None:
        with freeing_shuffles(self.spark):
            writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.parquet(
                f"{self.folder}/{table_name}", mode="append", compression="zstd"
            )

    def _table(self, table_name: str) -> DataFrame:
        file_system, path = resolve_hadoop_path(
            self.spark, f"{self.folder}/{table_name}"
        )
        if not file_system.exists(path):
            return create_empty_df(self.spark, _TABLE_SCHEMAS[table_name])
        return self.spark.read.schema(_TABLE_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}"
        )
