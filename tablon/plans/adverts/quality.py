"""Code list validation and address normalization for property adverts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    trim,
    upper,
    when,
)

from tablon.functions.domains import OPERATIONS, UNIT_TYPES, parse_street_type
from tablon.functions.text import first_token
from tablon.sources.adverts import current_adverts
from tablon.sources.tables import read_table

CODE_LISTS = {"operation": OPERATIONS, "unit_type": UNIT_TYPES}


def profile_coded_fields(sightings: DataFrame) -> DataFrame:
    """Count the raw values of each coded field per portal and map them to their canonical codes.

    Each value is classified as ``valid``, ``fixable`` (by upper-casing and trimming), ``missing`` or ``unknown``.
    """
    value_counts = (
        sightings.select("advert_id", "seen_at", "portal", *CODE_LISTS)
        .distinct()
        .unpivot(["advert_id", "portal"], list(CODE_LISTS), "field", "raw_value")
        .groupBy("portal", "field", "raw_value")
        .agg(
            count("*").alias("sightings"), count_distinct("advert_id").alias("adverts")
        )
    )
    cleaned = upper(trim("raw_value"))
    code = coalesce(
        *[
            when((col("field") == field) & cleaned.isin(*codes), cleaned)
            for field, codes in CODE_LISTS.items()
        ]
    )
    validation_status = (
        when(code == col("raw_value"), "valid")
        .when(code.isNotNull(), "fixable")
        .when(cleaned != "", "unknown")
        .otherwise("missing")
    )
    return value_counts.select(
        "portal",
        "field",
        "raw_value",
        validation_status.alias("verdict"),
        code.alias("code"),
        "sightings",
        "adverts",
    )


def extract_street_types(sightings: DataFrame) -> DataFrame:
    """Extract the first token of each advert's address and parse it as a street type."""
    tokens = current_adverts(sightings, "address").select(
        "advert_id", first_token("address").alias("token")
    )
    return tokens.withColumn("street_type", parse_street_type(col("token")))


def advert_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each portal's operations and unit types against the code lists."""
    return profile_coded_fields(read_table(spark, data_dir, "property_adverts"))


def street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize street type spellings in addresses to nine canonical values."""
    return extract_street_types(read_table(spark, data_dir, "property_adverts"))
