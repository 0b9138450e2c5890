"""Demand metrics for second-hand adverts, based on view counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tablon.functions.numbers import safe_divide
from tablon.functions.text import folded
from tablon.functions.utc import days_between, utc_month
from tablon.operators.ordered import OrderedGroups
from tablon.operators.running import last_preceding, count_preceding
from tablon.sources.tables import read_table

DEEP_CUT_PCT = 10


def views_gained(view_count: Column, prev_count: Column) -> Column:
    """Return the view count delta. A decrease indicates a counter reset, so the delta is the current count."""
    return when(view_count >= prev_count, view_count - prev_count).otherwise(
        coalesce(view_count, lit(0))
    )


def compute_supply_and_views(sightings: DataFrame) -> DataFrame:
    """Count distinct adverts, new adverts and views gained per brand and month."""
    valid_view_count = when(col("view_count") >= 0, col("view_count"))
    return (
        _group_by_advert(sightings, "brand", "view_count")
        .with_running(
            position=count_preceding(), previous=last_preceding(valid_view_count)
        )
        .rows()
        .groupBy(folded("brand").alias("brand"), utc_month("seen_at").alias("month"))
        .agg(
            count_distinct("advert_id").alias("adverts"),
            count_if(col("position") == 0).alias("new_adverts"),
            F.sum(views_gained(valid_view_count, col("previous"))).alias("views"),
        )
        .withColumn("views_per_advert", safe_divide("views", "adverts"))
    )


def compute_views_by_price_change(
    sightings: DataFrame, deep_cut_pct: int = DEEP_CUT_PCT
) -> DataFrame:
    """Compute views per day by category and price change (``raised``, ``unchanged``, ``cut`` or ``deep_cut``).

    Only sightings with a valid price and view count are used. Each interval between consecutive sightings is
    classified by comparing its starting price with the advert's first price.
    """
    prev_price = col("previous.price")
    first_price = col("first_price")
    price_move = (
        when(prev_price > first_price, "raised")
        .when(prev_price == first_price, "unchanged")
        .when(prev_price * 100 > first_price * (100 - deep_cut_pct), "cut")
        .otherwise("deep_cut")
    )
    valid_sightings = sightings.filter((col("price") > 0) & (col("view_count") >= 0))
    return (
        _group_by_advert(valid_sightings, "category", "price", "view_count")
        .with_running(previous=last_preceding(struct("seen_at", "price", "view_count")))
        .with_aggregate("first_price", min_by("price", "seen_at"))
        .rows()
        .filter(col("previous").isNotNull())
        .groupBy("category", price_move.alias("price_move"))
        .agg(
            count_distinct("advert_id").alias("adverts"),
            F.sum(days_between("previous.seen_at", "seen_at")).alias("days"),
            F.sum(views_gained(col("view_count"), col("previous.view_count"))).alias(
                "views"
            ),
        )
        .withColumn("views_per_day", safe_divide("views", "days"))
    )


def _group_by_advert(sightings: DataFrame, *columns: str) -> OrderedGroups:
    return OrderedGroups.of(
        sightings.select("advert_id", "seen_at", *columns), ["advert_id"], ["seen_at"]
    ).distinct()


def used_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's monthly second-hand supply with the views it receives."""
    return compute_supply_and_views(read_table(spark, data_dir, "used_adverts"))


def price_cut_response(
    spark: SparkSession, data_dir: str, deep_cut_pct: int = DEEP_CUT_PCT
) -> DataFrame:
    """Report which categories of used items receive more views after a price cut."""
    return compute_views_by_price_change(
        read_table(spark, data_dir, "used_adverts"), deep_cut_pct
    )
