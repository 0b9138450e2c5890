"""Indicative home insurance quotes for dwellings advertised by an insurer's customers.

Insurers add a premium loading to cover the unknown risk of an uninspected dwelling. Photos reduce that
loading, but only if they are exclusive to the dwelling: a photo shared with other properties is treated as
an agency stock photo. Adverts contain file names, not images, so image content is not considered.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    transform,
    when,
    year,
)

from tablon.functions.domains import HOME_TYPES
from tablon.functions.text import folded, normalize_name, lookup_value
from tablon.functions.utc import utc_date
from tablon.operators.groups import join_group_values, get_latest_per_key
from tablon.plans.customers.retention import match_unrecorded_assets
from tablon.sinks.versioned import publish
from tablon.sources.adverts import current_adverts, normalize_contacts
from tablon.sources.tables import read_tables


@dataclass(frozen=True)
class Tariff:
    """An insurer's pricing parameters. The defaults are illustrative, not actuarial figures."""

    rebuild_cost_m2: dict[str, float] = field(
        default_factory=lambda: {"FLAT": 1100.0, "HOUSE": 1350.0}
    )
    yearly_rate: float = 0.0016
    loading_per_year_of_age: float = 0.003
    greatest_age: int = 100
    assumed_age: int = 40
    feature_loadings: dict[str, float] = field(
        default_factory=lambda: {"piscina": 0.10, "a reformar": 0.25}
    )
    unseen_loading: float = 0.20
    photos_to_see_all: int = 4
    least_premium: float = 60.0


def build_insurance_quotes(
    customers: DataFrame, observations: DataFrame, tariff: Tariff = Tariff()
) -> DataFrame:
    """Compute a yearly premium per insurance customer and unrecorded flat or house with a known area.

    If a dwelling has several adverts, the quote uses the one with the most exclusive photos.
    """
    columns = (
        "phone",
        "asset_ref",
        "unit_type",
        "city",
        "area_m2",
        "built_year",
        "features",
        "photos",
    )
    adverts = current_adverts(observations, *columns).withColumn(
        "dwelling",
        coalesce(normalize_name("asset_ref"), concat(lit("ADVERT "), "advert_id")),
    )
    homes = adverts.filter(
        col("unit_type").isin(*HOME_TYPES) & (col("area_m2") > 0)
    ).drop("photos")
    matches = (
        match_unrecorded_assets(
            normalize_contacts(homes), customers.filter(col("sector") == "insurer")
        )
        .join(_count_exclusive_photos(adverts), "advert_id", "left")
        .fillna({"own_photos": 0})
    )
    best_matches = get_latest_per_key(
        matches, ["customer_id", "dwelling"], ["own_photos", "seen_at", "advert_id"]
    )
    return _add_yearly_premium(best_matches, tariff)


def _count_exclusive_photos(adverts: DataFrame) -> DataFrame:
    """Count each advert's photos that do not appear in an advert for another dwelling."""
    photos = adverts.select(
        "advert_id", "dwelling", explode(array_distinct("photos")).alias("photo")
    ).dropna()
    reused = (
        photos.groupBy("photo")
        .agg((F.min("dwelling") != F.max("dwelling")).alias("reused"))
        .filter("reused")
    )
    return (
        join_group_values(photos, reused, ["photo"], "left_anti")
        .groupBy("advert_id")
        .agg(count("*").alias("own_photos"))
    )


def _add_yearly_premium(homes: DataFrame, tariff: Tariff) -> DataFrame:
    cost_m2 = lookup_value(tariff.rebuild_cost_m2, "unit_type")
    stated_age = year(utc_date("seen_at")) - col("built_year").cast("bigint")
    age = when(stated_age >= 0, least(stated_age, lit(tariff.greatest_age))).otherwise(
        tariff.assumed_age
    )
    features = transform("features", folded)
    risk_loading = age * tariff.loading_per_year_of_age + sum(
        when(array_contains(features, name), loading).otherwise(0.0)
        for name, loading in tariff.feature_loadings.items()
    )
    missing_photo_ratio = greatest(
        1 - col("own_photos") / tariff.photos_to_see_all, lit(0.0)
    )
    quotes = homes.select(
        "customer_id",
        "advert_id",
        "city",
        "unit_type",
        "area_m2",
        "own_photos",
        (col("area_m2") * cost_m2).alias("insured_sum"),
        risk_loading.alias("risk_loading"),
        (missing_photo_ratio * tariff.unseen_loading).alias("unseen_loading"),
    )
    premium = (
        col("insured_sum")
        * tariff.yearly_rate
        * (1 + col("risk_loading"))
        * (1 + col("unseen_loading"))
    )
    return quotes.withColumn(
        "yearly_premium",
        greatest(premium, lit(tariff.least_premium)).cast("decimal(16,2)"),
    )


def photo_adjusted_quote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quote home insurance for newly discovered dwellings, with lower premiums for those with exclusive photos."""
    quotes = build_insurance_quotes(
        *read_tables(spark, data_dir, "crm_customers", "property_adverts")
    )
    return publish(quotes, output, "insurance_quotes")
