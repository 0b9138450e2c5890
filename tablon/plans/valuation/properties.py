"""Explainable property valuations based on comparable adverts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tablon.functions.domains import OPERATIONS
from tablon.functions.geo import is_valid_position
from tablon.functions.numbers import array_mean, safe_divide, snap_to_zero
from tablon.operators.groups import join_group_values
from tablon.operators.neighbours import add_nearest_neighbours
from tablon.operators.quantiles import compute_exact_quantiles
from tablon.scratch import materialize
from tablon.sources.adverts import current_adverts, add_price_per_m2
from tablon.sources.tables import read_table

MARKET_KEY = ("city", "operation", "unit_type")
QUARTILES = {"q1_m2": 0.25, "median_m2": 0.5, "q3_m2": 0.75}


def estimate_value_by_market(sightings: DataFrame) -> DataFrame:
    """Value each advert at its market's median price per square metre, and include the market quartiles."""
    adverts = materialize(_get_market_adverts(sightings).drop("seen_at", "price"))
    market_stats = compute_exact_quantiles(
        adverts, MARKET_KEY, "price_m2", QUARTILES, count("*").alias("comparables")
    )
    return join_group_values(adverts, market_stats, MARKET_KEY).select(
        "advert_id",
        "price_m2",
        "comparables",
        *QUARTILES,
        (col("median_m2") * col("area_m2")).alias("estimate"),
        safe_divide("price_m2", "median_m2").alias("ratio"),
    )


def estimate_value_by_neighbours(
    sightings: DataFrame, comparables: int, radius_m: int
) -> DataFrame:
    """Value each advert at the mean price per square metre of its nearest neighbours.

    Neighbours must have the same operation and unit type.
    """
    group_keys = ["operation", "unit_type"]
    adverts = (
        add_price_per_m2(
            current_adverts(sightings, *group_keys, "price", "area_m2", "lat", "lng")
        )
        .dropna(subset=group_keys)
        .filter(is_valid_position(col("lat"), col("lng")))
    )
    return add_nearest_neighbours(
        adverts, "advert_id", group_keys, "price_m2", comparables, radius_m
    ).select(
        "advert_id",
        col("nearest.id").alias("comparable_ids"),
        array_max("nearest.metres").alias("farthest_m"),
        (col("area_m2") * array_mean("nearest.value")).alias("estimate"),
    )


def fit_price_regressions(sightings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on area for each market.

    The slope, intercept and R-squared are null when all areas in the market are equal.
    """
    price = col("price").cast("double")
    area = col("area_m2").cast("double")
    areas_differ, prices_differ = (
        F.min(column) < F.max(column) for column in (area, price)
    )
    regression_exprs = {
        "slope": when(prices_differ, regr_slope(price, area)).otherwise(0.0),
        "intercept": when(prices_differ, regr_intercept(price, area)).otherwise(
            F.min(price)
        ),
        "r2": when(prices_differ, regr_r2(price, area)),
    }
    return (
        _get_market_adverts(sightings)
        .groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("adverts"),
            *[
                when(areas_differ, snap_to_zero(expr)).alias(name)
                for name, expr in regression_exprs.items()
            ],
        )
    )


def compute_gross_yields(sightings: DataFrame) -> DataFrame:
    """Compute the gross rental yield per city and unit type.

    The yield is the annualised median rent as a percentage of the median sale price, both per square metre.
    """
    adverts = _get_market_adverts(sightings).filter(col("operation").isin(*OPERATIONS))
    is_sale = col("operation") == "BUY"
    return (
        compute_exact_quantiles(
            adverts,
            MARKET_KEY,
            "price_m2",
            {"median": 0.5},
            count("*").alias("adverts"),
        )
        .groupBy("city", "unit_type")
        .agg(
            F.sum(when(is_sale, col("adverts")).otherwise(0)).alias("sale_adverts"),
            F.sum(when(~is_sale, col("adverts")).otherwise(0)).alias("rent_adverts"),
            F.max(when(is_sale, col("median"))).alias("sale_m2"),
            F.max(when(~is_sale, col("median"))).alias("rent_m2"),
        )
        .withColumn("gross_yield_pct", safe_divide(col("rent_m2") * 1200, "sale_m2"))
    )


def _get_market_adverts(sightings: DataFrame) -> DataFrame:
    return add_price_per_m2(
        current_adverts(sightings, *MARKET_KEY, "price", "area_m2")
    ).dropna(subset=MARKET_KEY)


def property_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each property against all adverts with the same city, operation and unit type."""
    return estimate_value_by_market(read_table(spark, data_dir, "property_adverts"))


def nearest_comparables(
    spark: SparkSession, data_dir: str, comparables: int = 5, radius_m: int = 1000
) -> DataFrame:
    """Value each property from its nearest comparable adverts and list their IDs."""
    return estimate_value_by_neighbours(
        read_table(spark, data_dir, "property_adverts"), comparables, radius_m
    )


def valuation_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on floor area in each market, giving a valuation model that can be checked by hand."""
    return fit_price_regressions(read_table(spark, data_dir, "property_adverts"))


def rental_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gross buy-to-let yield for each city and unit type."""
    return compute_gross_yields(read_table(spark, data_dir, "property_adverts"))
