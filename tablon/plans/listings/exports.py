"""Prepare historical listing exports for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    broadcast,
    col,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from tablon.functions.bitmaps import block_index, bitmap_word_agg
from tablon.functions.cells import is_missing
from tablon.functions.contacts import DEMO_SALT, hash_identifier
from tablon.functions.numbers import percentage
from tablon.scratch import materialize
from tablon.sinks.versioned import publish
from tablon.sources.exports import (
    get_current_listings,
    read_result_files,
    cast_export_field,
)
from tablon.sources.listing_fields import FIELD_NAMES, FIELDS
from tablon.sources.tables import read_table

_ANALYST_FIELDS = (
    "city",
    "neighborhood",
    "room_type_category",
    "rate_type",
    "bedrooms",
    "price",
)


def cast_export_lines(exports: DataFrame) -> DataFrame:
    """Deduplicate export rows and cast their fields, listing numeric fields that fail to parse in ``bad_cells``."""
    invalid_fields = [
        when(
            ~is_missing(col(field.name)) & cast_export_field(field).isNull(), field.name
        )
        for field in sorted(FIELDS)
        if field.data_type != "string"
    ]
    return exports.distinct().select(
        "line_id",
        "run_id",
        "written_at",
        *[cast_export_field(field).alias(field.name) for field in FIELDS],
        array_compact(array(*invalid_fields)).alias("bad_cells"),
    )


def compute_field_completeness(exports: DataFrame) -> DataFrame:
    """Compute each column's percentage of non-missing values, per run and across all runs."""
    # Count distinct rows per missing-value pattern before exploding to one row per column.
    counts = materialize(
        exports.withColumn("gaps", transform(array(*FIELD_NAMES), is_missing))
        .groupBy("run_id", "gaps", block_index("line_id"))
        .agg(bit_count(bitmap_word_agg("line_id")).alias("count"))
        .select("run_id", "count", posexplode("gaps").alias("index", "is_missing"))
        .groupBy("run_id", get(lit(list(FIELD_NAMES)), "index").alias("column_name"))
        .agg(
            F.sum("count").alias("lines"),
            F.sum(col("count") * col("is_missing").cast("int")).alias("missing"),
        )
    )
    filled = col("lines") - col("missing")
    overall = counts.groupBy("column_name").agg(
        percentage(F.sum(filled), F.sum("lines")).alias("overall_pct")
    )
    # ``overall`` has only 27 rows (one per field), so it is safe to broadcast.
    return counts.join(broadcast(overall), "column_name").select(
        "run_id",
        "column_name",
        "lines",
        "missing",
        percentage(filled, "lines").alias("filled_pct"),
        "overall_pct",
    )


def pseudonymize_owners(exports: DataFrame, salt: str) -> DataFrame:
    """Return the current listings with the owner's name, ID and picture replaced by a salted hash of the ID."""
    listings = get_current_listings(exports, "owner_id", *_ANALYST_FIELDS)
    return listings.select(
        "id", hash_identifier("owner_id", salt).alias("owner_key"), *_ANALYST_FIELDS
    )


def reload_listing_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    result_files: str | None = None,
) -> DataFrame:
    """Cast all-string export rows back to their field types and publish them as ``typed_listings``.

    If ``result_files`` is set, read those CSV files instead of the ``listing_exports`` table.
    """
    exports = (
        read_result_files(spark, result_files)
        if result_files
        else read_table(spark, data_dir, "listing_exports")
    )
    return publish(cast_export_lines(exports), output, "typed_listings")


def export_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column completeness per run to detect fields that the portal stopped sending."""
    return compute_field_completeness(read_table(spark, data_dir, "listing_exports"))


def pseudonymous_listings(
    spark: SparkSession, data_dir: str, output: str | None = None, salt: str = DEMO_SALT
) -> DataFrame:
    """Publish the listings without personal data as ``analyst_listings``."""
    return publish(
        pseudonymize_owners(read_table(spark, data_dir, "listing_exports"), salt),
        output,
        "analyst_listings",
    )
