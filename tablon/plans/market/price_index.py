"""Monthly repeat-listing index of nightly prices, estimated with listing fixed effects.

The model is ``ln(price) = listing effect + month effect``. Demeaning by listing eliminates the listing
effect exactly, leaving one normal equation per month. Spark aggregates these equations over all listings, so
the system solved on the driver has one row and column per calendar month, regardless of the listing count.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    log,
    sort_array,
    struct,
    when,
)

from tablon.functions.cells import cell_number, is_missing
from tablon.functions.utc import utc_month
from tablon.sources.tables import read_table

_SCHEMA = pa.schema(
    {
        "month": pa.date32(),
        "listings": pa.int64(),
        "repeat_listings": pa.int64(),
        "price_index": pa.float64(),
    }
)


def build_monthly_observations(exports: DataFrame) -> DataFrame:
    """Return the mean ``log_price`` per listing and month, over distinct export lines with a nightly price."""
    return (
        exports.filter((col("rate_type") == "nightly") & ~is_missing(col("id")))
        .select(
            "line_id",
            "id",
            utc_month("written_at").alias("month"),
            cell_number(col("price")).alias("price"),
        )
        .filter(col("price") > 0)
        .distinct()
        .groupBy("id", "month")
        .agg(avg(log("price")).alias("log_price"))
    )


def build_normal_equations(observations: DataFrame) -> DataFrame:
    """Build the normal equations for the month effects, with one ``coefficient`` per (``month``, ``other``) pair.

    Diagonal rows also hold the month's right-hand side, ``deviation``, and its listing counts.
    Listings observed in the same set of months are pre-aggregated before the month pairs are generated.
    """
    listing_histories = observations.groupBy("id").agg(
        sort_array(collect_list(struct("month", "log_price"))).alias("seen"),
        avg("log_price").alias("mean"),
    )
    month_set_totals = (
        listing_histories.select(
            col("seen.month").alias("months"), "mean", inline("seen")
        )
        .groupBy("months", "month")
        .agg(
            count("*").alias("listings"),
            F.sum(col("log_price") - col("mean")).alias("deviation"),
        )
    )
    listing_count = col("listings")
    month_count = array_size("months")
    is_diagonal = col("month") == col("other")
    return (
        month_set_totals.withColumn("other", explode("months"))
        .groupBy("month", "other")
        .agg(
            F.sum(listing_count * (is_diagonal.cast("int") - 1 / month_count)).alias(
                "coefficient"
            ),
            F.sum(when(is_diagonal, col("deviation"))).alias("deviation"),
            F.sum(when(is_diagonal, listing_count)).alias("listings"),
            F.sum(
                when(is_diagonal & (month_count > 1), listing_count).otherwise(0)
            ).alias("repeat_listings"),
        )
    )


def compute_monthly_index(exports: DataFrame) -> DataFrame:
    """Compute the monthly price index, using the first month with a repeat listing as the base.

    The index is null for months that are not connected to the base month through repeat listings.
    """
    equations = build_normal_equations(build_monthly_observations(exports)).collect()
    effects = _solve_month_effects(equations)
    rows = [
        {
            **row.asDict(),
            "price_index": (
                100 * np.exp(effects[row.month]) if row.month in effects else None
            ),
        }
        for row in sorted(equations)
        if row.month == row.other
    ]
    return exports.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))


def _solve_month_effects(equations: list[Row]) -> dict[date, float]:
    """Solve for the effects of the months connected to the base month, whose effect is fixed at 0."""
    base_month = min(
        (row.month for row in equations if row.repeat_listings), default=None
    )
    if base_month is None:
        return {}
    connected = {base_month}
    while (
        frontier := {row.other for row in equations if row.month in connected}
        - connected
    ):
        connected |= frontier

    month_to_idx = {
        month: index for index, month in enumerate(sorted(connected - {base_month}))
    }
    matrix = np.zeros((len(month_to_idx), len(month_to_idx)))
    deviations = np.zeros(len(month_to_idx))
    for row in equations:
        if row.month in month_to_idx and row.other in month_to_idx:
            matrix[month_to_idx[row.month], month_to_idx[row.other]] = row.coefficient
            deviations[month_to_idx[row.month]] += row.deviation or 0.0
    return {
        base_month: 0.0,
        **dict(zip(month_to_idx, np.linalg.solve(matrix, deviations))),
    }


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index of nightly prices, controlling for changes in the mix of listings."""
    return compute_monthly_index(read_table(spark, data_dir, "listing_exports"))
