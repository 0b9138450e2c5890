"""Aggregate holiday lets on a latitude/longitude grid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    min_by,
    when,
)

from tablon.functions.cells import cell_number, to_decimal_point
from tablon.functions.geo import is_valid_position
from tablon.operators.components import add_component_id
from tablon.operators.quantiles import compute_exact_quantiles
from tablon.scratch import materialize
from tablon.sources.exports import get_latest_lines
from tablon.sources.tables import read_table

CELL_KEY = ("cell_y", "cell_x")

# These offsets and their opposites cover all eight neighbours of a grid cell.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def assign_grid_cells(
    exports: DataFrame, cells_per_degree: int, *columns: str
) -> DataFrame:
    """Return the grid cell and ``columns`` of each listing's latest row, dropping rows with invalid coordinates.

    Coordinates are parsed as decimals to avoid floating-point error: with doubles, 0.29 * 100 floors to cell 28.
    """
    lat, lng = (
        cell_number(to_decimal_point(col(name)), "decimal(31,28)")
        for name in ("lat", "lng")
    )
    indices = [
        floor(coord * cells_per_degree).cast("int").alias(name)
        for name, coord in zip(CELL_KEY, (lat, lng))
    ]
    return (
        get_latest_lines(exports, "lat", "lng", *columns)
        .filter(is_valid_position(lat, lng))
        .select(*indices, *columns)
    )


def build_price_grid(exports: DataFrame, cells_per_degree: int) -> DataFrame:
    """Compute the listing count, entire-home count and median nightly price per grid cell."""
    price = cell_number(col("price"))
    listings = assign_grid_cells(
        exports, cells_per_degree, "room_type_category", "rate_type", "price"
    )
    return compute_exact_quantiles(
        listings.withColumn(
            "nightly_price", when((col("rate_type") == "nightly") & (price > 0), price)
        ),
        CELL_KEY,
        "nightly_price",
        {"median_price": 0.5},
        count("*").alias("listings"),
        count_if(col("room_type_category") == "entire_home").alias("entire_homes"),
    )


def find_dense_districts(
    exports: DataFrame, cells_per_degree: int, least_listings: int
) -> DataFrame:
    """Find connected components of dense grid cells that share an edge or a corner.

    Returns the first cell, cell count and listing count of each component.
    """
    row_stride = 360 * cells_per_degree + 3

    def get_cell_id(offset_y: int, offset_x: int) -> Column:
        """Return the row-major index of the cell at the given offset. Rows are padded to prevent wraparound."""
        return (
            (col("cell_y").cast("bigint") + offset_y) * row_stride
            + col("cell_x")
            + offset_x
        )

    dense_cells = materialize(
        assign_grid_cells(exports, cells_per_degree)
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("listings"))
        .filter(col("listings") >= least_listings)
        .withColumn("square", get_cell_id(0, 0))
    )
    neighbour_id = explode(
        array(*[get_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS])
    )
    edges = (
        dense_cells.select("square", neighbour_id)
        .toDF("src", "dst")
        .join(dense_cells.select(col("square").alias("dst")), "dst")
    )
    return (
        add_component_id(dense_cells, "square", edges, "district")
        .groupBy("district")
        .agg(
            *[min_by(name, "square").alias(name) for name in CELL_KEY],
            count("*").alias("squares"),
            F.sum("listings").alias("listings"),
        )
        .drop("district")
    )


def listing_price_map(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Report holiday-let counts and median prices per grid cell (about 1 km across by default)."""
    return build_price_grid(
        read_table(spark, data_dir, "listing_exports"), cells_per_degree
    )


def listing_hotspots(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: int = 200,
    least_listings: int = 5,
) -> DataFrame:
    """Find contiguous districts with a high density of holiday lets."""
    return find_dense_districts(
        read_table(spark, data_dir, "listing_exports"), cells_per_degree, least_listings
    )
