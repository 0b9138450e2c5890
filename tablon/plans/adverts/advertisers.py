"""Advertiser account profiles and identity resolution across accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tablon.functions.contacts import contact
from tablon.functions.numbers import positive_or_null, safe_divide
from tablon.operators.components import add_component_id
from tablon.operators.groups import join_group_values
from tablon.scratch import materialize
from tablon.sources.adverts import current_adverts
from tablon.sources.tables import read_tables


def build_account_profiles(
    property_sightings: DataFrame, used_sightings: DataFrame
) -> DataFrame:
    """Aggregate each advertiser's current adverts into counts, price statistics and an active date range."""
    common_cols = ("advertiser_id", "portal", "city", "price", "published_on")
    properties = current_adverts(
        property_sightings, *common_cols, "unit_type"
    ).withColumn("is_property", lit(True))
    used_items = current_adverts(used_sightings, *common_cols, "category").withColumn(
        "is_property", lit(False)
    )
    # Pre-aggregate to reduce the row count, because Spark expands each row once per distinct aggregate.
    pre_aggregated = (
        properties.withColumnRenamed("unit_type", "category")
        .unionByName(used_items)
        .filter(col("advertiser_id").isNotNull())
        .withColumn("price", positive_or_null("price"))
        .groupBy("advertiser_id", "is_property", "category", "city", "portal")
        .agg(
            count("*").alias("adverts"),
            count("price").alias("priced"),
            F.sum("price").alias("total_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min("published_on").alias("first_published"),
            F.max("seen_at").alias("last_seen"),
        )
    )

    def count_adverts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("adverts")).otherwise(0))

    return pre_aggregated.groupBy("advertiser_id").agg(
        count_adverts_if(col("is_property")).alias("property_adverts"),
        count_adverts_if(~col("is_property")).alias("used_adverts"),
        count_distinct("is_property", "category").alias("kinds"),
        count_distinct("city").alias("cities"),
        count_distinct("portal").alias("portals"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        safe_divide(F.sum("total_price"), F.sum("priced")).alias("mean_price"),
        F.min("first_published").alias("first_published"),
        F.max("last_seen").alias("last_seen"),
    )


def resolve_account_identities(
    property_sightings: DataFrame, used_sightings: DataFrame
) -> DataFrame:
    """Group accounts into connected components linked by shared contacts.

    Each account is linked to the minimum advertiser ID of each of its contacts rather than pairwise, so a
    widely shared phone number adds only one edge per account.
    """
    columns = ["advertiser_id", "phone"]
    account_contacts = materialize(
        property_sightings.select(columns)
        .union(used_sightings.select(columns))
        .filter(col("advertiser_id").isNotNull())
        .select("advertiser_id", contact().alias("contact"))
        .distinct()
    )
    valid_contacts = account_contacts.dropna()
    representatives = valid_contacts.groupBy("contact").agg(
        F.min("advertiser_id").alias("dst")
    )
    edges = join_group_values(
        valid_contacts, representatives, ["contact"]
    ).withColumnRenamed("advertiser_id", "src")

    # Attribute each contact to its representative account so it is counted once per group.
    accounts = (
        account_contacts.select("advertiser_id", lit(0).alias("contacts"))
        .union(representatives.select("dst", lit(1)))
        .groupBy("advertiser_id")
        .agg(F.sum("contacts").alias("contacts"))
    )
    members = add_component_id(accounts, "advertiser_id", edges, "group_id")
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_advertisers"), F.sum("contacts").alias("group_contacts")
    )
    return join_group_values(members.drop("contacts"), group_stats, ["group_id"])


def advertiser_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every advertiser across its property and second-hand adverts."""
    return build_account_profiles(
        *read_tables(spark, data_dir, "property_adverts", "used_adverts")
    )


def advertiser_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts that share phone numbers to a single advertiser identity."""
    return resolve_account_identities(
        *read_tables(spark, data_dir, "property_adverts", "used_adverts")
    )
