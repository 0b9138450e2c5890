"""Approximate metrics from sketches: fixed-size, single-pass summaries that merge without rescanning the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tablon.functions.cells import null_if_placeholder
from tablon.functions.contacts import DEMO_SALT, hash_identifier
from tablon.functions.utc import utc_month
from tablon.operators.partitioning import repartition_for_fan_out
from tablon.operators.running import count_preceding, running_in_slices
from tablon.plans.valuation.properties import MARKET_KEY, QUARTILES
from tablon.sinks.versioned import publish
from tablon.sources.adverts import normalize_contacts, add_price_per_m2
from tablon.sources.tables import read_table, read_tables

# 2^14 registers or hashes give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Enough counters to keep the frequency error below 0.03% of the total row count.
FREQUENCY_COUNTERS = 10_000
# Midpoint between the row share that must be reported (0.5%) and the share that may be omitted (0.4%).
HEAVY_HITTER_SHARE = 0.0045

# For low-cardinality keys, pre-aggregate sketches into this many buckets so no single task merges them all.
_MERGE_BUCKETS = 1024
_DISTINCT_COUNT_FIELDS = {"listings": "id", "owners": "owner_id"}


def build_listing_sketches(exports: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of listing IDs and owner IDs per city and month."""
    return exports.groupBy(
        null_if_placeholder(col("city")).alias("city"),
        utc_month("written_at").alias("month"),
    ).agg(
        *[
            hll_sketch_agg(null_if_placeholder(col(field)), SKETCH_BITS).alias(name)
            for name, field in _DISTINCT_COUNT_FIELDS.items()
        ]
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from the output of :func:`build_listing_sketches`.

    Counts are rolled up per city and month (``level`` 0), per city (1) and overall (2).
    """
    totals = sketches.rollup("city", "month").agg(
        bit_count(grouping_id()).alias("level"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_FIELDS
        ],
    )
    return totals.select("level", "city", "month", *_DISTINCT_COUNT_FIELDS)


def estimate_market_quartiles(sightings: DataFrame) -> DataFrame:
    """Return the sighting count and approximate quartiles of price per square metre for each market."""
    deduplicated = (
        add_price_per_m2(sightings)
        .select("advert_id", "seen_at", *MARKET_KEY, "price_m2")
        .distinct()
    )
    quartiles = percentile_approx(
        "price_m2", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return deduplicated.groupBy(*MARKET_KEY).agg(
        count("*").alias("sightings"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
    )


def find_frequent_advertisers(
    sightings: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return advertisers estimated to account for at least ``min_share`` of rows with a non-null advertiser."""
    # At most 1 / min_share advertisers can qualify; take twice as many to allow for overestimates.
    top_k = min(int(2 / min_share), FREQUENCY_COUNTERS)
    sketch = expr(f"approx_top_k_accumulate(advertiser_id, {FREQUENCY_COUNTERS})")
    heavy_hitters = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {FREQUENCY_COUNTERS}), {top_k})"
    )
    return (
        _add_merge_bucket(sightings.dropna(subset="advertiser_id"))
        .groupBy("part")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(lit("all parts"))
        .agg(heavy_hitters.alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(inline("frequent").alias("advertiser_id", "row_estimate"), "total_rows")
        .filter(col("row_estimate") >= col("total_rows") * min_share)
    )


def build_contact_sketches(sightings: DataFrame, salt: str) -> DataFrame:
    """Build a theta sketch of hashed contacts for each portal."""
    return (
        _add_merge_bucket(normalize_contacts(sightings))
        .groupBy("portal", "part")
        .agg(
            theta_sketch_agg(hash_identifier("contact", salt), SKETCH_BITS).alias(
                "sketch"
            )
        )
        .groupBy("portal")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )


def estimate_shared_contacts(sketches: DataFrame) -> DataFrame:
    """Estimate contact counts and overlap per pair of portals from the output of :func:`build_contact_sketches`.

    To produce one row per pair, portals are numbered and each is equi-joined to every lower-numbered portal.
    """
    numbered = running_in_slices(sketches, [], ["portal"], number=count_preceding())
    numbered = numbered.withColumn("contacts", theta_sketch_estimate("sketch"))
    portals_a, portals_b = (
        numbered.toDF(*[f"{name}_{side}" for name in numbered.columns])
        for side in ("a", "b")
    )
    preceding_numbers = explode(sequence(lit(0), col("number_b") - 1))
    overlap = least(
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")),
        "contacts_a",
        "contacts_b",
    )
    return (
        repartition_for_fan_out(portals_b.filter(col("number_b") > 0), "number_b")
        .withColumn("number_a", preceding_numbers)
        .join(portals_a, "number_a")
        .select(
            "portal_a", "portal_b", "contacts_a", "contacts_b", overlap.alias("shared")
        )
    )


def _add_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("part", spark_partition_id() % _MERGE_BUCKETS)


def _read_all_sightings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    property_adverts, used_adverts = read_tables(
        spark, data_dir, "property_adverts", "used_adverts"
    )
    return property_adverts.select(*columns).union(used_adverts.select(*columns))


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``listing_sketches`` per city and month, and estimate distinct listings and owners from them."""
    sketches = build_listing_sketches(read_table(spark, data_dir, "listing_exports"))
    return estimate_distinct_counts(publish(sketches, output, "listing_sketches"))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's quartiles of price per square metre over all sightings, without a full sort."""
    return estimate_market_quartiles(read_table(spark, data_dir, "property_adverts"))


def approx_heavy_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every advertiser accounting for at least 0.5% of the landed sightings, in bounded memory."""
    return find_frequent_advertisers(
        _read_all_sightings(spark, data_dir, "advertiser_id")
    )


def approx_portal_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None, salt: str = DEMO_SALT
) -> DataFrame:
    """Publish ``contact_sketches`` per portal, and estimate the contact overlap between portals from them."""
    sketches = build_contact_sketches(
        _read_all_sightings(spark, data_dir, "portal", "phone"), salt
    )
    return estimate_shared_contacts(publish(sketches, output, "contact_sketches"))
