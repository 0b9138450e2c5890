"""Customer acquisition: advertisers who are not yet customers of any company, overall or within a sector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tablon.functions.contacts import DEMO_SALT, hash_identifier
from tablon.operators.bloom import build_bloom_filter, add_membership_flag
from tablon.operators.groups import get_top_k_per_group
from tablon.sinks.versioned import publish
from tablon.sources.adverts import current_adverts, normalize_contacts
from tablon.sources.tables import read_table, read_tables


def find_leads(
    property_sightings: DataFrame,
    used_sightings: DataFrame,
    customers: DataFrame,
    salt: str,
) -> DataFrame:
    """Find non-customer contacts with rental or second-hand adverts, and count their adverts by type."""
    rentals = current_adverts(property_sightings, "phone", "operation").filter(
        col("operation") == "RENT"
    )
    used_items = current_adverts(used_sightings, "phone", "vertical")
    return (
        normalize_contacts(rentals.unionByName(used_items, allowMissingColumns=True))
        .groupBy("contact")
        .agg(
            count("operation").alias("rentals"),
            count_if(col("vertical") == "vehicle").alias("vehicles"),
            count_if(col("vertical") != "vehicle").alias("goods"),
            F.max("seen_at").alias("last_seen"),
        )
        .join(_get_distinct_contacts(customers), "contact", "left_anti")
        .select(
            hash_identifier("contact", salt).alias("contact_key"),
            "rentals",
            "vehicles",
            "goods",
            "last_seen",
        )
    )


def find_top_landlords(
    sightings: DataFrame, customers: DataFrame, sector: str, top: int, salt: str
) -> DataFrame:
    """Return the ``top`` contacts per city by total advertised monthly rent, excluding customers in ``sector``."""
    rentals = current_adverts(sightings, "phone", "operation", "city", "price").filter(
        (col("operation") == "RENT") & (col("price") > 0) & col("city").isNotNull()
    )
    landlords = (
        normalize_contacts(rentals)
        .groupBy("city", "contact")
        .agg(count("*").alias("rentals"), F.sum("price").alias("monthly_rent"))
        .join(
            _get_distinct_contacts(customers.filter(col("sector") == sector)),
            "contact",
            "left_anti",
        )
        .withColumn("contact_key", hash_identifier("contact", salt))
    )
    ranked = get_top_k_per_group(
        landlords, ["city"], [desc("monthly_rent"), "contact_key"], top, "lead_rank"
    )
    return ranked.select("city", "lead_rank", "contact_key", "rentals", "monthly_rent")


def build_customer_bloom_filter(customers: DataFrame, salt: str) -> DataFrame:
    """Build a Bloom filter of customer contact keys that can be shared instead of the customer list."""
    keys = normalize_contacts(customers).select(
        hash_identifier("contact", salt).alias("contact_key")
    )
    return build_bloom_filter(keys, "contact_key", capacity=customers.count())


def screen_contacts(
    sightings: DataFrame, bloom_filter: DataFrame, salt: str
) -> DataFrame:
    """Count adverts per contact and flag possible customers using the Bloom filter."""
    advert_counts = (
        normalize_contacts(current_adverts(sightings, "phone"))
        .groupBy("contact")
        .count()
    )
    keys = advert_counts.select(
        hash_identifier("contact", salt).alias("contact_key"),
        col("count").alias("adverts"),
    )
    return add_membership_flag(keys, "contact_key", bloom_filter, "maybe_customer")


def _get_distinct_contacts(customers: DataFrame) -> DataFrame:
    return normalize_contacts(customers).select("contact").distinct()


def acquisition_leads(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """List landlords and second-hand sellers who are not yet customers of any company."""
    tables = read_tables(
        spark, data_dir, "property_adverts", "used_adverts", "crm_customers"
    )
    return find_leads(*tables, salt)


def top_leads_by_city(
    spark: SparkSession,
    data_dir: str,
    sector: str = "insurer",
    top: int = 10,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Rank each city's highest-value landlords who are not yet customers in ``sector``."""
    tables = read_tables(spark, data_dir, "property_adverts", "crm_customers")
    return find_top_landlords(*tables, sector, top, salt)


def customer_prescreen(
    spark: SparkSession, data_dir: str, output: str | None = None, salt: str = DEMO_SALT
) -> DataFrame:
    """Publish a Bloom filter of customer phones as ``customer_filter`` and screen advertisers using only the filter.

    There are no false negatives; the false positive rate is about 1 in 250.
    """
    bloom_filter = publish(
        build_customer_bloom_filter(read_table(spark, data_dir, "crm_customers"), salt),
        output,
        "customer_filter",
    )
    return screen_contacts(
        read_table(spark, data_dir, "property_adverts"), bloom_filter, salt
    )
