"""Customer retention: find customer assets that are missing from the CRM and match them to offers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit

from tablon.functions.contacts import normalize_assets, is_unknown_asset
from tablon.functions.domains import HOME_TYPES
from tablon.functions.text import folded, normalize_name, lookup_value
from tablon.operators.fan_out import join_many_to_many
from tablon.sinks.versioned import publish
from tablon.sources.adverts import current_adverts, normalize_contacts
from tablon.sources.tables import read_tables

# Second-home offer for each company sector.
SECTOR_OFFERS = {
    "insurer": "home_insurance",
    "telecom": "internet_tv",
    "energy": "electricity_gas",
    "security": "alarm",
    "bank": "renovation_loan",
    "transport": "travel_promotion",
}


def match_unrecorded_assets(adverts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join adverts to customers on ``contact``, keeping matches whose ``asset_ref`` is not a known asset.

    Adds ``customer_id`` and ``sector`` and drops ``contact``. Neither side is grouped by the join key before or
    after the join, so adaptive query execution can split partitions skewed by an agency phone with many adverts.
    """
    known_assets = normalize_assets("known_assets").alias("known")
    owners = normalize_contacts(customers).select(
        "contact", "customer_id", "sector", known_assets
    )
    matches = join_many_to_many(
        adverts.withColumn("asset", folded("asset_ref")),
        owners,
        "contact",
        "customer_id",
    )
    return matches.filter(is_unknown_asset("asset", "known")).drop(
        "contact", "asset", "known"
    )


def find_unrecorded_assets(
    customers: DataFrame, property_observations: DataFrame, used_observations: DataFrame
) -> DataFrame:
    """Return each customer's current adverts for items that are not among their known assets."""

    def select_adverts(
        source: str, observations: DataFrame, kind_col: str
    ) -> DataFrame:
        current = current_adverts(
            observations, "phone", "asset_ref", "city", "price", kind_col
        )
        return current.withColumnRenamed(kind_col, "kind").withColumn(
            "source", lit(source)
        )

    adverts = select_adverts("property", property_observations, "unit_type").union(
        select_adverts("used", used_observations, "category")
    )
    matches = match_unrecorded_assets(normalize_contacts(adverts), customers)
    return matches.select("customer_id", "source", "advert_id", "kind", "city", "price")


def build_rental_home_offers(
    customers: DataFrame,
    observations: DataFrame,
    offers: Mapping[str, str] = SECTOR_OFFERS,
) -> DataFrame:
    """Build a sector-specific offer for each unrecorded flat or house that a customer advertises for rent."""
    with_counts = observations.withColumn(
        "photo_count", coalesce(array_size("photos"), lit(0))
    )
    adverts = current_adverts(
        with_counts,
        "phone",
        "asset_ref",
        "operation",
        "unit_type",
        "city",
        "price",
        "photo_count",
    )
    homes = adverts.filter(
        (col("operation") == "RENT") & col("unit_type").isin(*HOME_TYPES)
    )
    return match_unrecorded_assets(
        normalize_contacts(homes), customers.filter(col("sector").isin(*offers))
    ).select(
        "customer_id",
        "advert_id",
        "sector",
        lookup_value(offers, "sector").alias("offer"),
        "city",
        col("price").alias("monthly_rent"),
        "photo_count",
    )


def count_second_home_routes(
    customers: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count transport customers who advertise a home in another city, and their adverts, per city pair.

    Each customer and each advert has a single contact, so both sides can be pre-aggregated by contact and
    city before the join, and the counts summed without double counting.
    """

    def count_by_city(df: DataFrame, city_col: str, count_col: str) -> DataFrame:
        return (
            normalize_contacts(df)
            .groupBy("contact", normalize_name("city").alias(city_col))
            .agg(count("*").alias(count_col))
        )

    homes = current_adverts(observations, "phone", "unit_type", "city").filter(
        col("unit_type").isin(*HOME_TYPES)
    )
    return (
        count_by_city(
            customers.filter(col("sector") == "transport"), "home_city", "customers"
        )
        .join(count_by_city(homes, "asset_city", "adverts"), "contact")
        .filter(col("home_city") != col("asset_city"))
        .groupBy("home_city", "asset_city")
        .agg(F.sum("customers").alias("customers"), F.sum("adverts").alias("adverts"))
    )


def unknown_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties, vehicles and goods that customers advertise but that are missing from the CRM."""
    tables = read_tables(
        spark, data_dir, "crm_customers", "property_adverts", "used_adverts"
    )
    return find_unrecorded_assets(*tables)


def retention_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find customers who rent out an unrecorded home, and write ``retention_offers`` partitioned by sector."""
    offers = build_rental_home_offers(
        *read_tables(spark, data_dir, "crm_customers", "property_adverts")
    )
    return publish(offers, output, "retention_offers", partition_by=["sector"])


def travel_offer_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the travel promotion audience for each route from a home city to a second-home city."""
    return count_second_home_routes(
        *read_tables(spark, data_dir, "crm_customers", "property_adverts")
    )
