"""A unified table of property adverts, second-hand adverts, holiday lets and reviews."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablon.sinks.versioned import publish
from tablon.sources.adverts import current_adverts
from tablon.sources.exports import get_current_listings
from tablon.sources.tables import read_tables


def union_all_items(
    property_sightings: DataFrame,
    used_sightings: DataFrame,
    exports: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Union all sources into one row per advert, holiday listing or review, filling missing columns with null."""
    price = col("price").cast("double")
    properties = current_adverts(
        property_sightings, "unit_type", "city", "price", "area_m2"
    )
    used_items = current_adverts(
        used_sightings, "vertical", "category", "city", "price"
    )
    listings = get_current_listings(exports, "room_type_category", "city", "price")
    source_dfs = [
        properties.select(
            *_build_item_columns(
                "property_adverts", "advert_id", lit("property"), "seen_at", "unit_type"
            ),
            price,
            "area_m2"
        ),
        used_items.select(
            *_build_item_columns(
                "used_adverts", "advert_id", col("vertical"), "seen_at", "category"
            ),
            price
        ),
        listings.select(
            *_build_item_columns(
                "listing_exports",
                "id",
                lit("holiday_let"),
                "written_at",
                "room_type_category",
            ),
            price
        ),
        reviews.select(
            *_build_item_columns(
                "reviews", "review_id", lit("review"), "posted_at", "kind"
            ),
            "score"
        ).distinct(),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )


def _build_item_columns(
    table: str, id_col: str, vertical: Column, timestamp_col: str, category_col: str
) -> list[Column]:
    return [
        lit(table).alias("source_table"),
        col(id_col).cast("string").alias("item_id"),
        vertical.alias("vertical"),
        col(timestamp_col).alias("observed_at"),
        col(category_col).alias("category"),
        col("city"),
    ]


def combine_verticals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all sources as a single ``items`` table, partitioned by vertical."""
    tables = read_tables(
        spark,
        data_dir,
        "property_adverts",
        "used_adverts",
        "listing_exports",
        "reviews",
    )
    items = union_all_items(*tables)
    # The vertical is never null, but an empty partition value is read back as null.
    return publish(items, output, "items", partition_by=["vertical"]).fillna(
        {"vertical": ""}
    )
