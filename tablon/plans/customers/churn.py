"""Churn risk detection: customers whose serviced assets are advertised for sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, datediff, explode, lit

from tablon.functions.contacts import contact, normalize_assets
from tablon.functions.numbers import positive_or_null
from tablon.functions.text import normalize_name
from tablon.functions.utc import utc_date
from tablon.operators.groups import join_group_values
from tablon.plans.market.supply import ENDED_AFTER_DAYS
from tablon.sources.adverts import current_adverts
from tablon.sources.tables import read_tables


def find_known_assets_for_sale(
    customers: DataFrame,
    property_sightings: DataFrame,
    used_sightings: DataFrame,
    ended_after_days: int = ENDED_AFTER_DAYS,
) -> DataFrame:
    """Return the count, lowest asking price and last sighting of active sale adverts per customer and known asset.

    An advert is inactive if it was last seen more than ``ended_after_days`` before the latest sighting in its table.
    Assets are joined on their registry reference, which also matches sales through an agency. ``by_customer``
    is true if any of the adverts lists the customer's own phone number.
    """

    def get_active_adverts(sightings: DataFrame, *extra_cols: str) -> DataFrame:
        latest_date = sightings.agg(utc_date(F.max("seen_at"))).scalar()
        recent = sightings.filter(
            datediff(latest_date, utc_date("seen_at")) <= ended_after_days
        )
        return current_adverts(recent, "asset_ref", "phone", "price", *extra_cols)

    properties = get_active_adverts(property_sightings, "operation").filter(
        col("operation") == "BUY"
    )
    sale_adverts = (
        properties.drop("operation")
        .union(get_active_adverts(used_sightings))
        .select(
            normalize_name("asset_ref").alias("asset"),
            contact().alias("contact"),
            "price",
            "seen_at",
        )
        .dropna(subset="asset")
    )
    asset_stats = sale_adverts.groupBy("asset").agg(
        count("*").alias("adverts"),
        F.min(positive_or_null("price")).alias("price"),
        F.max("seen_at").alias("last_seen"),
    )
    sellers = (
        sale_adverts.select("asset", "contact", lit(True).alias("by_customer"))
        .dropna()
        .distinct()
    )

    asset = explode(array_distinct(normalize_assets("known_assets"))).alias("asset")
    customer_assets = customers.select(
        "customer_id", "sector", contact().alias("contact"), asset
    )
    for_sale = join_group_values(customer_assets, asset_stats, ["asset"], "inner")
    return (
        join_group_values(for_sale, sellers, ["asset", "contact"])
        .drop("contact")
        .fillna({"by_customer": False})
    )


def churn_warnings(
    spark: SparkSession, data_dir: str, ended_after_days: int = ENDED_AFTER_DAYS
) -> DataFrame:
    """Return churn warnings for customers whose home, vehicle or product in the CRM is advertised for sale."""
    tables = read_tables(
        spark, data_dir, "crm_customers", "property_adverts", "used_adverts"
    )
    return find_known_assets_for_sale(*tables, ended_after_days)
