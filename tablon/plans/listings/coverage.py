"""Measure crawl completeness and listing overlap across search regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, posexplode_outer

from tablon.functions.numbers import positive_or_null, safe_divide
from tablon.functions.status import is_ok
from tablon.operators.cover import find_irredundant_cover
from tablon.operators.groups import join_group_values
from tablon.operators.overlap import compute_set_overlaps
from tablon.scratch import materialize
from tablon.sources.requests import CRAWL_KEYS
from tablon.sources.responses import (
    element_schema,
    parse_responses,
    extract_listing_observations,
)
from tablon.sources.tables import read_documents, read_table

COMPLETENESS_THRESHOLD_PCT = 95


def compute_capture_ratios(
    responses: DataFrame,
    request_log: DataFrame,
    complete_pct: int = COMPLETENESS_THRESHOLD_PCT,
) -> DataFrame:
    """Compare each crawl's distinct listing count with the total reported by the portal."""
    ids = col("elements.listing.id").alias("ids")
    captured = (
        parse_responses(responses, element_schema(["id"]))
        .select("request_id", *CRAWL_KEYS, ids)
        .distinct()
        .select(*CRAWL_KEYS, posexplode_outer("ids").alias("index", "id"))
        .groupBy(*CRAWL_KEYS)
        .agg(count("index").alias("elements"), count_distinct("id").alias("captured"))
    )
    reported_totals = (
        request_log.filter(is_ok())
        .groupBy(*CRAWL_KEYS)
        .agg(F.max("total_items").alias("announced"))
    )
    return captured.join(reported_totals, list(CRAWL_KEYS), "left").withColumns(
        {
            "ratio": safe_divide("captured", positive_or_null("announced")),
            "complete": col("captured") * 100
            >= col("announced").cast("bigint") * complete_pct,
        }
    )


def extract_region_listings(responses: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``region`` and listing ``id`` across all runs.

    The result is materialized so that response bodies are parsed only once.
    """
    return materialize(
        extract_listing_observations(responses, []).select("region", "id").distinct()
    )


def compute_region_overlaps(responses: DataFrame) -> DataFrame:
    """Compute the listing counts, intersection size and Jaccard index for each pair of regions sharing a listing."""
    region_listings = extract_region_listings(responses)
    listing_counts = region_listings.groupBy("region").count()
    pairs = compute_set_overlaps(region_listings, "region", "id").toDF(
        "region_a", "region_b", "shared"
    )
    for side in ("a", "b"):
        pairs = join_group_values(
            pairs,
            listing_counts.toDF(f"region_{side}", f"listings_{side}"),
            [f"region_{side}"],
        )
    jaccard = safe_divide(
        "shared", col("listings_a") + col("listings_b") - col("shared")
    )
    return pairs.select(
        "region_a",
        "region_b",
        "listings_a",
        "listings_b",
        "shared",
        jaccard.alias("jaccard"),
    )


def compute_region_cover(responses: DataFrame) -> DataFrame:
    """Count total and exclusive listings per region, and flag the regions chosen for a set cover of all listings."""
    region_listings = extract_region_listings(responses)
    listing_counts = region_listings.groupBy("region").agg(count("*").alias("listings"))
    exclusive_counts = (
        region_listings.groupBy("id")
        .agg(F.min("region").alias("region"), count("*").alias("regions"))
        .filter(col("regions") == 1)
        .groupBy("region")
        .agg(count("*").alias("exclusive_listings"))
    )
    chosen_regions = find_irredundant_cover(region_listings, "region", "id").withColumn(
        "chosen", lit(True)
    )
    regions = responses.select("region").distinct()
    for region_stats in (listing_counts, exclusive_counts, chosen_regions):
        regions = regions.join(region_stats, "region", "left")
    return regions.fillna({"listings": 0, "exclusive_listings": 0, "chosen": False})


def crawl_capture_ratio(
    spark: SparkSession, data_dir: str, complete_pct: int = COMPLETENESS_THRESHOLD_PCT
) -> DataFrame:
    """Check whether each crawl captured at least ``complete_pct`` percent of the portal's reported listings."""
    responses = read_documents(spark, data_dir, "search_responses")
    return compute_capture_ratios(
        responses, read_table(spark, data_dir, "request_log"), complete_pct
    )


def place_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search regions that return overlapping listings."""
    return compute_region_overlaps(read_documents(spark, data_dir, "search_responses"))


def minimal_place_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of search regions that covers every listing and contains no redundant region."""
    return compute_region_cover(read_documents(spark, data_dir, "search_responses"))
