"""Read and cast historical result files, in which every column is a string."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    try_to_timestamp,
)
from pyspark.sql.types import StringType, StructField, StructType

from tablon.functions.cells import (
    cell_number,
    null_if_placeholder,
    to_decimal_point,
    is_missing,
)
from tablon.operators.groups import get_latest_per_key
from tablon.operators.running import count_preceding, running_in_slices
from tablon.sinks.excel_csv import EXCEL_CSV_OPTIONS
from tablon.sinks.run_files import RunLedger
from tablon.sources.listing_fields import (
    COORDINATES,
    FIELD_NAMES,
    HEADINGS,
    ListingField,
    get_fields_by_name,
)

_RUN_FOLDER_PATTERN = r"/run_id=(-?[0-9]+)/"
_RUN_TIMESTAMP_PATTERN = r"items([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})"


def cast_export_field(field: ListingField) -> Column:
    """Cast a raw cell to the field's type. Placeholders and invalid numbers become null."""
    cell = col(field.name)
    if field.data_type == "string":
        return null_if_placeholder(cell)
    return cell_number(
        to_decimal_point(cell) if field.name in COORDINATES else cell, field.data_type
    )


def get_latest_lines(exports: DataFrame, *field_names: str) -> DataFrame:
    """Return ``id``, ``written_at``, ``line_id`` and the given raw fields from each listing's latest line."""
    lines_with_id = exports.filter(~is_missing(col("id")))
    return get_latest_per_key(
        lines_with_id.select("id", "written_at", "line_id", *field_names),
        ["id"],
        ["written_at", "line_id"],
    )


def get_current_listings(exports: DataFrame, *field_names: str) -> DataFrame:
    """Like :func:`get_latest_lines`, but with each field cast to its type."""
    return get_latest_lines(exports, *field_names).withColumns(
        {
            field.name: cast_export_field(field)
            for field in get_fields_by_name(field_names)
        }
    )


def get_nightly_listings(exports: DataFrame, *field_names: str) -> DataFrame:
    """Return the current listings with a positive nightly ``price``, including the given fields."""
    listings = get_current_listings(exports, "rate_type", "price", *field_names)
    return listings.filter((col("rate_type") == "nightly") & (col("price") > 0))


def read_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV files under ``path`` into the ``listing_exports`` schema.

    All files must have the 27 expected headers and the same line ending, either LF or CRLF. Lines are numbered
    from 1 in file name order. ``run_id`` comes from a ``run_id=`` folder, if any. ``written_at`` is the start time
    in the path, falling back to the file's modification time. For a harvest's ``results``, only current files are read.
    """
    output, _, name = path.rstrip("/").rpartition("/")
    paths = RunLedger(spark, output or ".").current_folders(name) or [path]
    schema = StructType([StructField(heading, StringType()) for heading in HEADINGS])
    reader = spark.read.schema(schema).options(**EXCEL_CSV_OPTIONS)
    raw_df = reader.csv(
        paths,
        enforceSchema=False,
        recursiveFileLookup=True,
        lineSep=_detect_line_ending(spark, paths),
    )
    lines = raw_df.select(
        *[col(heading).alias(name) for heading, name in zip(HEADINGS, FIELD_NAMES)],
        "_metadata.file_path",
        "_metadata.file_modification_time",
        monotonically_increasing_id().alias("read_order"),
    )
    timestamp_text = concat(
        regexp_extract("file_path", _RUN_TIMESTAMP_PATTERN, 1), lit("Z")
    )
    started_at = try_to_timestamp(timestamp_text, lit("yyyy-MM-dd_HH-mm-ssX"))
    return running_in_slices(
        lines, [], ["file_path", "read_order"], position=count_preceding()
    ).select(
        (col("position") + 1).alias("line_id"),
        regexp_extract("file_path", _RUN_FOLDER_PATTERN, 1)
        .try_cast("bigint")
        .alias("run_id"),
        coalesce(started_at, "file_modification_time").alias("written_at"),
        *FIELD_NAMES,
    )


def _detect_line_ending(spark: SparkSession, paths: list[str]) -> str:
    """Detect the line ending from a header row. The CSV reader's auto-detection drops the CR of a CRLF in a cell."""
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    header_row = lines.filter("_metadata.file_block_start = 0").first()
    return "\r\n" if header_row and header_row.value.endswith("\r") else "\n"
