"""Holiday-let market analysis: ownership concentration, stay costs and comparison with long-term rentals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, rint, struct, when

from tablon.functions.domains import HOME_TYPES
from tablon.functions.numbers import positive_or_null, safe_divide
from tablon.functions.text import parse_amenities, normalize_name
from tablon.operators.groups import join_group_values
from tablon.operators.quantiles import compute_exact_quantiles
from tablon.sources.adverts import current_adverts
from tablon.sources.exports import get_current_listings, get_nightly_listings
from tablon.sources.tables import read_table, read_tables


def compute_ownership_concentration(exports: DataFrame) -> DataFrame:
    """Compute the market shares of multi-listing owners and the largest owner, and the Herfindahl index, per city."""
    listing_count = col("held")
    city_owner_counts = (
        get_current_listings(exports, "city", "owner_id")
        .filter(col("owner_id").isNotNull())
        .groupBy("city", "owner_id")
        .agg(count("*").alias("held"))
    )
    owner_totals = city_owner_counts.groupBy("owner_id").agg(
        F.sum(listing_count).alias("held_everywhere")
    )
    city_total = F.sum(listing_count)
    return (
        join_group_values(city_owner_counts, owner_totals, ["owner_id"])
        .groupBy("city")
        .agg(
            city_total.alias("listings"),
            count("*").alias("owners"),
            safe_divide(
                F.sum(when(col("held_everywhere") > 1, listing_count).otherwise(0)),
                city_total,
            ).alias("multi_share"),
            safe_divide(F.max(listing_count), city_total).alias("top_owner_share"),
            safe_divide(F.sum(listing_count**2), city_total**2).alias("concentration"),
        )
    )


def compare_prices_by_amenity(exports: DataFrame) -> DataFrame:
    """Compare the mean nightly price with and without each amenity, per room category."""
    category = "room_type_category"
    price = col("price")
    listings = get_nightly_listings(exports, category, "preview_amenities").filter(
        col(category).isNotNull()
    )
    # Sum whole euros separately: that sum is exact, so subtracting an outlier from a total loses no precision.
    sums = struct(
        count("*").alias("listings"),
        F.sum(rint(price)).alias("euros"),
        F.sum(price - rint(price)).alias("rest"),
    )
    category_totals = listings.groupBy(category).agg(sums.alias("all"))
    amenity_totals = (
        listings.withColumn("amenity", explode(parse_amenities()))
        .groupBy(category, "amenity")
        .agg(sums.alias("with"))
    )

    def total_without(field: str) -> Column:
        return col("all")[field] - col("with")[field]

    mean_with = safe_divide(col("with.euros") + col("with.rest"), "with.listings")
    mean_without = safe_divide(
        total_without("euros") + total_without("rest"), total_without("listings")
    )
    return join_group_values(amenity_totals, category_totals, [category]).select(
        category,
        "amenity",
        "with.listings",
        mean_with.alias("mean_with"),
        mean_without.alias("mean_without"),
        safe_divide(mean_with, mean_without).alias("price_ratio"),
    )


def compute_stay_costs(exports: DataFrame) -> DataFrame:
    """Compute the mean nightly, weekly and monthly cost and the service fee ratio per city and room category."""

    def avg_stay_cost(nights: int, factor_col: str) -> Column:
        multiplier = when(
            (col(factor_col) > 0) & (col(factor_col) <= 1), col(factor_col)
        ).otherwise(1.0)
        return avg(col("price") * nights * multiplier)

    return (
        get_nightly_listings(
            exports,
            "city",
            "room_type_category",
            "price_with_fee",
            "weekly_factor",
            "monthly_factor",
        )
        .groupBy("city", "room_type_category")
        .agg(
            count("*").alias("listings"),
            avg("price").alias("night_cost"),
            avg_stay_cost(7, "weekly_factor").alias("week_cost"),
            avg_stay_cost(30, "monthly_factor").alias("month_cost"),
            avg(safe_divide(positive_or_null("price_with_fee"), "price")).alias(
                "fee_ratio"
            ),
        )
    )


def compute_break_even_nights(exports: DataFrame, sightings: DataFrame) -> DataFrame:
    """Divide the median monthly rent of homes by their median nightly price, per city and bedroom count."""
    keys = ["city", "rooms"]
    rooms = when(col("bedrooms") % 1 == 0, col("bedrooms").try_cast("int"))
    holiday_lets = (
        get_nightly_listings(exports, "city", "room_type_category", "bedrooms")
        .filter(col("room_type_category") == "entire_home")
        .select(normalize_name("city").alias("city"), rooms.alias("rooms"), "price")
    )
    rentals = (
        current_adverts(sightings, "operation", "unit_type", "city", "rooms", "price")
        .filter(
            (col("operation") == "RENT")
            & col("unit_type").isin(*HOME_TYPES)
            & (col("price") > 0)
        )
        .select(normalize_name("city").alias("city"), "rooms", "price")
    )
    nightly = compute_exact_quantiles(
        holiday_lets.dropna(),
        keys,
        "price",
        {"nightly_price": 0.5},
        count("*").alias("listings"),
    )
    monthly = compute_exact_quantiles(
        rentals.dropna(),
        keys,
        "price",
        {"monthly_rent": 0.5},
        count("*").alias("rentals"),
    )
    break_even = safe_divide("monthly_rent", "nightly_price").alias("break_even_nights")
    return nightly.join(monthly, keys).select(
        *keys, "listings", "rentals", "nightly_price", "monthly_rent", break_even
    )


def owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holiday-let ownership concentration per city without identifying any owner."""
    return compute_ownership_concentration(
        read_table(spark, data_dir, "listing_exports")
    )


def amenity_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nightly prices of holiday lets with and without each amenity."""
    return compare_prices_by_amenity(read_table(spark, data_dir, "listing_exports"))


def stay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of short and long stays in each city, after discounts."""
    return compute_stay_costs(read_table(spark, data_dir, "listing_exports"))


def holiday_vs_long_let(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of holiday-let nights needed to match one month of long-term rent."""
    return compute_break_even_nights(
        *read_tables(spark, data_dir, "listing_exports", "property_adverts")
    )
