"""Geospatial functions based on a spherical Earth model.

Grids use 3-D Cartesian coordinates in metres rather than degrees, so cell size is uniform
and neither the poles nor the antimeridian need special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, conv, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

_CURVE_STEPS_PER_DEGREE = 2**22


def is_valid_position(lat: Column, lng: Column) -> Column:
    """Return whether the coordinates are in range and are not (0, 0), which portals use for "unknown"."""
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def to_cartesian(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` columns in metres."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_M
    return {
        "x": axis_distance * cos(radians(lng)),
        "y": axis_distance * sin(radians(lng)),
        "z": sin(radians(lat)) * EARTH_RADIUS_M,
    }


def chord_distance_m(a: Column, b: Column) -> Column:
    """Return the Euclidean distance in metres between two structs with ``x``, ``y`` and ``z`` fields."""
    dx, dy, dz = (a[axis] - b[axis] for axis in AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)


def great_circle_distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres between two structs with ``x``, ``y`` and ``z`` fields."""
    return asin(least(chord_distance_m(a, b) / (2 * EARTH_RADIUS_M), lit(1.0))) * (
        2 * EARTH_RADIUS_M
    )


def arc_to_chord(arc_length_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_length_m / (2 * EARTH_RADIUS_M))


def z_order(lat: Column, lng: Column) -> Column:
    """Return the Z-order (Morton) code of a position. Nearby positions tend to sort together."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit next to each one, leaving room to interleave.
        return conv(F.bin(floor(degrees * _CURVE_STEPS_PER_DEGREE)), 4, 10).cast(
            "bigint"
        )

    return spread_bits(lat + 90) * 2 + spread_bits(lng + 180)
