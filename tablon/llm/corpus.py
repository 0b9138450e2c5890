"""Corpus table schemas and helpers for reading, sampling and identifying rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    pmod,
    xxhash64,
)

from tablon.scratch import resolve_hadoop_path
from tablon.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

_MIN_SPLIT_BYTES = 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores if it is too small for one input split per core."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        file_system.getContentSummary(hadoop_path).getLength()
        < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text_hash_fraction() -> Column:
    """Hash ``text`` to a uniform value in [0, 1), so that sampling is deterministic across retries."""
    return pmod(xxhash64("text"), lit(1 << 48)) / (1 << 48)


def row_key(docs: DataFrame) -> Column:
    """Return a digest of ``doc_id`` and ``text`` that identifies a document even with null or duplicate ids."""
    return md5(
        concat_ws(":", coalesce(docs["doc_id"].cast("string"), lit("")), docs["text"])
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Expects a materialized table of narrow rows."""
    return broadcast(df) if df.count() <= max_rows else df
