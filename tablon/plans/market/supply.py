"""Market supply and time-on-market metrics.

Window functions here run over daily or monthly aggregates, so partition sizes are bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    max_by,
    months_between,
    posexplode,
    product,
    sequence,
    trunc,
    when,
)

from tablon.functions.numbers import percentage, positive_or_null, safe_divide
from tablon.functions.utc import utc_date
from tablon.operators.quantiles import compute_exact_quantiles
from tablon.sinks.versioned import publish
from tablon.sources.adverts import current_adverts
from tablon.sources.tables import read_table

ENDED_AFTER_DAYS = 30
KPI_DIMENSIONS = ("operation", "unit_type", "city")


def compute_monthly_supply(sightings: DataFrame) -> DataFrame:
    """Count adverts published per city, operation and month, with median price and month-over-month change.

    Gaps between months are filled with a count of zero.
    """
    market_keys = ["city", "operation"]
    keys = [*market_keys, "month"]
    adverts = (
        current_adverts(sightings, *market_keys, "price", "published_on")
        .filter(col("published_on").isNotNull())
        .select(
            *market_keys,
            trunc("published_on", "month").alias("month"),
            positive_or_null("price").alias("price"),
        )
    )
    monthly_stats = compute_exact_quantiles(
        adverts, keys, "price", {"median_price": 0.5}, count("*").alias("adverts")
    )

    month_window = Window.partitionBy(*market_keys).orderBy("month")
    months_to_next = coalesce(
        months_between(lead("month").over(month_window), "month").cast("int"), lit(1)
    )
    has_adverts = col("later") == 0
    filled_months = (
        monthly_stats.withColumn("months_to_next", months_to_next)
        .withColumn("later", explode(sequence(lit(0), col("months_to_next") - 1)))
        .select(
            *market_keys,
            add_months("month", col("later")).alias("month"),
            when(has_adverts, col("adverts")).otherwise(0).alias("adverts"),
            when(has_adverts, col("median_price")).alias("median_price"),
        )
    )
    previous_count = lag("adverts").over(month_window)
    change = col("adverts") - previous_count
    return filled_months.withColumns(
        {"change": change, "change_pct": percentage(change, previous_count)}
    )


def compute_daily_stock(sightings: DataFrame) -> DataFrame:
    """Count active, opened and closed adverts per city and day.

    An advert is active from its first sighting to its last. The active count comes from a running sum of
    open and close events, which avoids exploding each advert into one row per day.
    """
    events = (
        _compute_lifetimes(sightings, "city")
        .select(
            "city", posexplode(array("first_day", "last_day")).alias("closes", "day")
        )
        .groupBy("city", "day")
        .agg(F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed"))
    )
    day_window = Window.partitionBy("city").orderBy("day")
    running_totals = events.withColumns(
        {
            "staying": F.sum(col("opened") - col("closed")).over(day_window),
            "days_to_next": datediff(lead("day").over(day_window), "day"),
        }
    )
    gap_days = when(col("staying") > 0, col("days_to_next") - 1).otherwise(0)
    opened, closed = (
        when(col("later") == 0, col(name)).otherwise(0) for name in ("opened", "closed")
    )
    return running_totals.withColumn(
        "later", explode(sequence(lit(0), gap_days))
    ).select(
        "city",
        date_add("day", col("later")).alias("day"),
        (col("staying") + closed).alias("active"),
        opened.alias("opened"),
        closed.alias("closed"),
    )


def estimate_survival_curves(
    sightings: DataFrame, ended_after_days: int = ENDED_AFTER_DAYS
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of advert duration for each category.

    An advert has ended if it was last seen more than ``ended_after_days`` before the latest date in the data.
    All other adverts are right-censored.
    """
    max_seen_date = sightings.agg(utc_date(F.max("seen_at"))).scalar()
    durations = (
        _compute_lifetimes(sightings, "category")
        .withColumn("has_ended", datediff(max_seen_date, "last_day") > ended_after_days)
        .groupBy("category", datediff("last_day", "first_day").alias("days"))
        .agg(
            count_if("has_ended").alias("ended"),
            count_if(~col("has_ended")).alias("running"),
        )
    )
    window = Window.partitionBy("category")
    return (
        durations.withColumn(
            "at_risk",
            F.sum(col("ended") + col("running")).over(window.orderBy(desc("days"))),
        )
        .withColumn(
            "survival",
            product(1 - safe_divide("ended", "at_risk")).over(window.orderBy("days")),
        )
        .select("category", "days", "at_risk", "ended", "running", "survival")
    )


def compute_dashboard_kpis(sightings: DataFrame) -> DataFrame:
    """Compute advert, advertiser and price KPIs with subtotals. ``level`` is the number of dimensions rolled up."""
    # Pre-aggregate by advertiser, because the rollup duplicates each input row once per level.
    advertiser_totals = (
        current_adverts(sightings, *KPI_DIMENSIONS, "advertiser_id", "price")
        .withColumn("price", positive_or_null("price"))
        .groupBy(*KPI_DIMENSIONS, "advertiser_id")
        .agg(
            count("*").alias("adverts"),
            count("price").alias("priced"),
            F.sum("price").alias("total_price"),
        )
    )
    kpis = advertiser_totals.rollup(*KPI_DIMENSIONS).agg(
        bit_count(grouping_id()).alias("level"),
        F.sum("adverts").alias("adverts"),
        count_distinct("advertiser_id").alias("advertisers"),
        F.sum("priced").alias("priced"),
        F.sum("total_price").cast("decimal(22,2)").alias("total_price"),
    )
    mean_price = safe_divide("total_price", "priced").alias("mean_price")
    return kpis.select(
        "level",
        *KPI_DIMENSIONS,
        "adverts",
        "advertisers",
        "priced",
        "total_price",
        mean_price,
    )


def _compute_lifetimes(sightings: DataFrame, group_col: str) -> DataFrame:
    """Return each advert's first and last sighting dates and its latest ``group_col`` value."""
    return sightings.groupBy("advert_id").agg(
        utc_date(F.min("seen_at")).alias("first_day"),
        utc_date(F.max("seen_at")).alias("last_day"),
        max_by(group_col, "seen_at").alias(group_col),
    )


def market_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new property supply per city and month."""
    return compute_monthly_supply(read_table(spark, data_dir, "property_adverts"))


def daily_active_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active property adverts per city and day."""
    return compute_daily_stock(read_table(spark, data_dir, "property_adverts"))


def time_on_market(
    spark: SparkSession, data_dir: str, ended_after_days: int = ENDED_AFTER_DAYS
) -> DataFrame:
    """Estimate time on market for used items, treating active adverts as right-censored."""
    return estimate_survival_curves(
        read_table(spark, data_dir, "used_adverts"), ended_after_days
    )


def kpi_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the ``dashboard`` table with the current property KPIs and their subtotals."""
    return publish(
        compute_dashboard_kpis(read_table(spark, data_dir, "property_adverts")),
        output,
        "dashboard",
    )
