"""Asking price history per advert, as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    when,
)

from tablon.functions.numbers import percentage
from tablon.operators.ordered import OrderedGroups
from tablon.operators.running import last_preceding, sum_preceding
from tablon.sinks.versioned import publish
from tablon.sources.tables import read_table


def build_price_history(sightings: DataFrame) -> DataFrame:
    """Collapse consecutive sightings with the same positive price into one version, valid until the next starts."""
    price = col("price")
    is_new_version = ~price.eqNullSafe(col("old_price"))
    sighting_version = col("series_before") + is_new_version.cast("int")
    belongs_to_version = col("version") == sighting_version

    def aggregate_versions(df: DataFrame) -> DataFrame:
        # Also assign the first sighting of each version to the previous version, to set its valid_to.
        versions = sequence(greatest("series_before", lit(1)), sighting_version).cast(
            "array<int>"
        )
        return (
            df.withColumn("version", explode(versions))
            .groupBy("advert_id", "version")
            .agg(
                min_by(price, "seen_at").alias("price"),
                F.min("seen_at").alias("valid_from"),
                F.min(when(~belongs_to_version, col("seen_at"))).alias("valid_to"),
                count_if(belongs_to_version).alias("sightings"),
                min_by(
                    percentage(price - col("old_price"), "old_price"), "seen_at"
                ).alias("change_pct"),
            )
        )

    return (
        OrderedGroups.of(
            sightings.filter(price > 0).select("advert_id", "seen_at", price),
            ["advert_id"],
            ["seen_at"],
        )
        .distinct()
        .with_running(old_price=last_preceding(price))
        .with_running(series_before=sum_preceding(is_new_version))
        .transform(aggregate_versions)
        .rows()
    )


def advert_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the price history of property adverts and publish it as ``price_history``."""
    return publish(
        build_price_history(read_table(spark, data_dir, "property_adverts")),
        output,
        "price_history",
    )
