"""Deduplicate repeated sightings of property and second-hand adverts to one row per advert."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablon.functions.contacts import contact
from tablon.functions.numbers import safe_divide
from tablon.functions.text import normalize_name
from tablon.operators.groups import get_earliest_per_key, get_latest_per_key

MODEL_KEY = ("brand", "model")


def current_adverts(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return ``advert_id``, ``seen_at`` and ``columns`` from each advert's latest sighting."""
    return get_latest_per_key(
        sightings.select("advert_id", "seen_at", *columns), ["advert_id"], ["seen_at"]
    )


def get_first_sightings(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return ``advert_id``, ``seen_at`` and ``columns`` from each advert's first sighting."""
    return get_earliest_per_key(
        sightings.select("advert_id", "seen_at", *columns), ["advert_id"], ["seen_at"]
    )


def normalize_contacts(df: DataFrame) -> DataFrame:
    """Replace ``phone`` with a normalized ``contact``, dropping rows that have no valid contact."""
    return (
        df.withColumn("contact", contact())
        .drop("phone")
        .filter(col("contact").isNotNull())
    )


def normalize_brand_and_model(used_adverts: DataFrame) -> DataFrame:
    """Normalize ``brand`` and ``model`` for matching, dropping adverts that are missing either."""
    return used_adverts.withColumns(
        {name: normalize_name(name) for name in MODEL_KEY}
    ).dropna(subset=MODEL_KEY)


def add_price_per_m2(property_adverts: DataFrame) -> DataFrame:
    """Filter to adverts with a positive price and area, and add ``price_m2``."""
    valid_adverts = property_adverts.filter((col("price") > 0) & (col("area_m2") > 0))
    return valid_adverts.withColumn("price_m2", safe_divide("price", "area_m2"))
