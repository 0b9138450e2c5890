"""Read the fetcher's result and error files, which are named after the start time of the run that wrote them."""

import json
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    regexp_extract,
    replace,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)

from tablon.functions.text import lookup_value
from tablon.functions.utc import run_stamp
from tablon.operators.partitioning import coalesce_small_files
from tablon.scratch import exists
from tablon.session import bulk_file_listing, create_empty_df
from tablon.sinks.excel_csv import EXCEL_CSV_OPTIONS
from tablon.sources.listing_fields import FIELD_NAMES, HEADINGS

# The subfolder for each kind of file. File names have the form "<kind><run timestamp>.csv".
SUBFOLDERS = {"items": "results", "jsonError": "results/notfound"}
_FILE_NAME_PATTERN = rf"(?s)\A({'|'.join(SUBFOLDERS)})(.*)\.csv\z"


def file_pattern(folder: str, kind: str) -> str:
    """Return the glob pattern for all files of the given kind."""
    return f"{folder}/{SUBFOLDERS[kind]}/{kind}*.csv"


def list_files(folder: str, runs: DataFrame) -> DataFrame:
    """List each file's relative ``path``, ``kind``, ``file_id`` and a ``digest`` of its size and modification time.

    ``run_id`` is set if exactly one run matches the timestamp in the file name, and is null otherwise.
    """
    spark = runs.sparkSession
    patterns = [file_pattern(folder, kind) for kind in SUBFOLDERS]
    files = _list_matching_files(
        spark, [pattern for pattern in patterns if exists(spark, pattern)]
    )
    kind, timestamp = (
        regexp_extract("name", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    unique_run_id = when(count("*") == 1, F.min("run_id")).alias("run_id")
    run_timestamps = runs.groupBy(run_stamp("started_at").alias("stamp")).agg(
        unique_run_id
    )
    return (
        files.filter(col("name").rlike(_FILE_NAME_PATTERN))
        .withColumns(
            {
                "kind": kind,
                "stamp": timestamp,
                "path": concat_ws("/", lookup_value(SUBFOLDERS, kind), "name"),
            }
        )
        .join(run_timestamps, "stamp", "left")
        .select("path", "kind", "run_id", "file_id", "digest")
    )


def read_result_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read result files into ``file_id`` and the 27 string fields. Mismatched headers raise an error."""
    if not paths:
        return create_empty_df(
            spark,
            ", ".join(["file_id bigint", *(f"{name} string" for name in FIELD_NAMES)]),
        )
    reader = spark.read.schema(
        ", ".join(f"`{heading}` string" for heading in HEADINGS)
    ).options(**EXCEL_CSV_OPTIONS)
    with bulk_file_listing(spark):
        records = reader.csv(list(paths), enforceSchema=False).select(
            _input_file_id(), *HEADINGS
        )
    return coalesce_small_files(records).toDF("file_id", *FIELD_NAMES).fillna("")


def read_error_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read error files into ``file_id`` and ``line``, with one row per batch."""
    if not paths:
        return create_empty_df(spark, "file_id bigint, line string")
    with bulk_file_listing(spark):
        return coalesce_small_files(
            spark.read.text(list(paths)).select(
                _input_file_id(), col("value").alias("line")
            )
        )


def _list_matching_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Return ``file_id``, ``name`` and ``digest`` for each matching file without opening it.

    Names come from the file listing because the scan itself skips empty files.
    """
    if not patterns:
        return create_empty_df(spark, "file_id bigint, name string, digest bigint")
    with bulk_file_listing(spark):
        binary_df = spark.read.load(patterns, "binaryFile")
    # DataFrame.inputFiles would make a separate JVM call for each file name.
    java_uris = binary_df._jdf.inputFiles()
    uris = json.loads(
        spark._jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString(
            java_uris
        )
    )
    names = pa.array([unquote(uri.rpartition("/")[2]) for uri in uris], pa.string())
    files = spark.createDataFrame(pa.table({"name": names})).select(
        "name", _file_id(col("name"))
    )
    digests = binary_df.select(
        _input_file_id(),
        xxhash64("length", unix_millis("modificationTime")).alias("digest"),
    )
    return files.join(coalesce_small_files(digests), "file_id", "left").fillna(
        0, "digest"
    )


def _input_file_id() -> Column:
    """Return the input file's id. Spark URI-encodes the name, so escape ``+`` to avoid decoding it as a space."""
    return _file_id(url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))))


def _file_id(file_name: Column) -> Column:
    return xxhash64(file_name).alias("file_id")
