"""Holiday let price estimates based on nearby comparable listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from tablon.functions.geo import is_valid_position
from tablon.functions.numbers import array_mean, safe_divide
from tablon.operators.neighbours import add_nearest_neighbours
from tablon.sources.exports import get_nightly_listings
from tablon.sources.tables import read_table

_COMPARABLE_KEY = ("room_type_category", "bedrooms")


def compare_prices_to_neighbours(
    exports: DataFrame, comparables: int, radius_m: int
) -> DataFrame:
    """Compare each listing's nightly price with the mean price of its nearest neighbours.

    Neighbours must have the same room category and number of bedrooms.
    """
    listings = (
        get_nightly_listings(exports, *_COMPARABLE_KEY, "lat", "lng")
        .dropna(subset=_COMPARABLE_KEY)
        .filter(is_valid_position(col("lat"), col("lng")))
    )
    estimates = add_nearest_neighbours(
        listings, "id", _COMPARABLE_KEY, "price", comparables, radius_m
    ).select(
        "id",
        "price",
        col("nearest.id").alias("comparable_ids"),
        array_max("nearest.metres").alias("farthest_m"),
        array_mean("nearest.value").alias("estimate"),
    )
    return estimates.withColumn("ratio", safe_divide("price", "estimate"))


def holiday_let_comparables(
    spark: SparkSession, data_dir: str, comparables: int = 5, radius_m: int = 1000
) -> DataFrame:
    """Benchmark each holiday let's price against nearby comparables and list their IDs."""
    return compare_prices_to_neighbours(
        read_table(spark, data_dir, "listing_exports"), comparables, radius_m
    )
