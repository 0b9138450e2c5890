"""Exact geospatial k-nearest-neighbour search, equally efficient in dense and sparse areas.

A grid with cells as wide as the search radius would compare all pairs of points in a city centre.
Instead, points at the same position form one *site* and share a search. Each site first derives an upper
bound on its search radius from the adjacent points on a Z-order curve. It then probes the finest of
several grids whose cells are wide enough to cover that radius.

Distances are rounded to whole metres, so no search radius is below half a metre. Sites in *dense cells*,
where hundreds of them lie within such a radius, are handled by :func:`_search_dense_cells` instead.
"""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tablon.functions.geo import (
    AXES,
    to_cartesian,
    chord_distance_m,
    great_circle_distance_m,
    z_order,
)
from tablon.operators.groups import join_group_values, get_top_k_per_group
from tablon.operators.partitioning import (
    repartition_for_fan_out,
    scale_task_size,
    add_range_partition_id,
)
from tablon.scratch import materialize

# A cell of the finest grid is dense if it has more sites than this.
SITES_PER_CELL = 128

_GRID_STEP = 4
# Widens the search to include every point whose distance rounds to the same metre.
_ROUNDING_MARGIN_M = 0.501


def add_nearest_neighbours(
    points_df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    value_col: str,
    k: int,
    radius_m: int,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Add ``nearest``: up to ``k`` closest other points that have the same ``keys`` and lie within the radius.

    ``points_df`` must have valid ``lat`` and ``lng`` and non-null keys. ``nearest`` is an array of structs
    (``metres``, ``id``, ``value``), ordered by the distance in whole metres and then by id.
    """
    if k < 1 or radius_m < 0:
        raise ValueError("k must be positive and the radius must not be negative")
    site_keys = [*keys, "lat", "lng"]
    # Allow one extra slot for the query point. A site's points beyond this limit always lose the tie-break on id.
    limit = k + 1
    points_df = materialize(points_df)
    candidates_df = points_df.select(
        *site_keys, col(id_col).alias("id"), col(value_col).alias("value")
    )
    candidates_df = get_top_k_per_group(
        candidates_df, site_keys, ["id"], limit, "member_no"
    )
    candidates_df = materialize(
        _add_search_radius(candidates_df, keys, limit, radius_m)
    )

    widths = _compute_grid_widths(radius_m)
    sites_per_cell = scale_task_size(points_df.sparkSession, sites_per_cell)
    sites_df = candidates_df.filter(col("member_no") == 1).withColumn(
        "home", when(col("reach") < 1, _grid_cell(widths[0]))
    )
    dense_cells_df = (
        sites_df.dropna(subset="home")
        .groupBy(*keys, "home")
        .count()
        .filter(col("count") > sites_per_cell)
    )
    result_dfs = []
    if not dense_cells_df.isEmpty():
        dense_sites_df, sites_df = (
            join_group_values(sites_df, dense_cells_df, [*keys, "home"], how)
            for how in ("left_semi", "left_anti")
        )
        result_dfs += _search_dense_cells(
            _get_probe_cells(dense_sites_df, site_keys, widths),
            candidates_df,
            keys,
            limit,
            widths[0],
        )
    result_dfs.append(
        _search_grids(
            _get_probe_cells(sites_df, site_keys, widths), candidates_df, keys, limit
        )
    )

    neighbours = F.filter(
        "nearest",
        lambda neighbour: (neighbour["id"] != col(id_col))
        & (neighbour["metres"] <= radius_m),
    )
    return join_group_values(
        points_df, reduce(DataFrame.union, result_dfs), site_keys
    ).withColumn("nearest", F.slice(neighbours, 1, k))


def _add_search_radius(
    candidates_df: DataFrame, keys: Sequence[str], limit: int, radius_m: int
) -> DataFrame:
    """Add ``position`` and ``reach``, a search radius guaranteed to contain the ``limit`` nearest points.

    Any ``limit`` points give a valid upper bound, so range-partitioning the curve does not affect correctness.
    """
    lat, lng = col("lat"), col("lng")
    curve_window = (
        Window.partitionBy("slice", *keys).orderBy("curve").rowsBetween(-limit, limit)
    )
    distances = sort_array(
        transform("beside", lambda other: _rounded_distance_m(col("position"), other))
    )
    return (
        add_range_partition_id(
            candidates_df.withColumn("curve", z_order(lat, lng)),
            [*keys, "curve"],
            "slice",
        )
        .withColumn("position", _coordinate_struct(to_cartesian(lat, lng)))
        .withColumn("beside", collect_list("position").over(curve_window))
        .withColumn(
            "reach",
            least(get(distances, limit - 1), lit(radius_m)) + _ROUNDING_MARGIN_M,
        )
        .drop("curve", "slice", "beside")
    )


def _compute_grid_widths(radius_m: int) -> list[float]:
    """Return cell widths in ascending order; the last is twice the maximum search radius."""
    max_radius = radius_m + _ROUNDING_MARGIN_M
    steps = int(math.log(max_radius / _ROUNDING_MARGIN_M, _GRID_STEP))
    return [2 * max_radius / _GRID_STEP**step for step in range(steps, -1, -1)]


def _get_probe_cells(
    sites_df: DataFrame, site_keys: Sequence[str], widths: list[float]
) -> DataFrame:
    """Return each ``cell`` (at most eight) that a site's search radius overlaps in the finest grid that is wide enough."""
    search_radius = col("reach")
    width = col("width")
    selected_width = coalesce(
        *[when(search_radius * 2 <= candidate, candidate) for candidate in widths],
        lit(widths[-1])
    )
    probes_df = sites_df.select(
        *site_keys,
        col("position").alias("origin"),
        "reach",
        selected_width.alias("width")
    )
    for axis in AXES:
        centre = col("origin")[axis]
        cell_indices = sequence(
            floor((centre - search_radius) / width),
            floor((centre + search_radius) / width),
        )
        probes_df = probes_df.withColumn(axis, explode(cell_indices))
    return probes_df.withColumn("cell", struct(*AXES))


def _search_grids(
    probes_df: DataFrame, candidates_df: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Find each site's ``nearest`` by computing the distance to every candidate in the cells it probes."""
    site_keys = [*keys, "lat", "lng"]
    probed_widths = lit(
        [width for (width,) in probes_df.select("width").distinct().collect()]
    ).cast("array<double>")
    grid_candidates_df = candidates_df.select(
        *keys, "id", "value", "position", explode(probed_widths).alias("width")
    )
    within_radius_df = (
        probes_df.join(
            grid_candidates_df.withColumn("cell", _grid_cell(col("width"))),
            [*keys, "width", "cell"],
        )
        .filter(chord_distance_m(col("origin"), col("position")) <= col("reach"))
        .select(
            *site_keys,
            _rounded_distance_m(col("origin"), col("position")).alias("metres"),
            "id",
            "value"
        )
    )
    nearest_df = get_top_k_per_group(
        within_radius_df, site_keys, ["metres", "id"], limit, "place"
    )
    return nearest_df.groupBy(*site_keys).agg(
        sort_array(collect_list(struct("metres", "id", "value"))).alias("nearest")
    )


def _search_dense_cells(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    limit: int,
    width: float,
) -> list[DataFrame]:
    """Find ``nearest`` for sites that all probe the grid of the given ``width``, returning one DataFrame per pass.

    In a dense cell most distances tie and the id breaks the tie. Each probed cell is therefore subdivided into boxes, and
    only the first few candidates by id in each are measured. A box is probed in turn if the rest could improve the result.
    """
    site_keys = [*keys, "lat", "lng"]
    probed_cells_df = probes_df.select(*keys, "cell").distinct()
    candidates_df = materialize(
        join_group_values(
            candidates_df.withColumn("cell", _grid_cell(width)),
            probed_cells_df,
            [*keys, "cell"],
            "left_semi",
        )
    )
    result_dfs = []
    for depth in itertools.count(1):
        boxes_df = _build_bounding_boxes(
            candidates_df, keys, limit, width / _GRID_STEP**depth
        )
        site_boxes_df = repartition_for_fan_out(probes_df, *site_keys).join(
            boxes_df, [*keys, "cell"]
        )
        search_state_df = materialize(
            _merge_search_results(
                site_boxes_df, site_keys, limit, is_first_pass=depth == 1
            )
        )
        result_dfs.append(
            search_state_df.filter(array_size("open") == 0).select(
                *site_keys, "nearest"
            )
        )
        probes_df = search_state_df.select(
            *site_keys, "origin", "nearest", explode("open.box").alias("cell")
        )
        if probes_df.isEmpty():
            break
    return result_dfs


def _merge_search_results(
    site_boxes_df: DataFrame, site_keys: Sequence[str], limit: int, is_first_pass: bool
) -> DataFrame:
    """Return each site's ``nearest`` so far and the ``open`` boxes whose remaining candidates could improve it."""
    origin = col("origin")
    low = col("low")
    high = col("high")
    closest_in_box = _coordinate_struct(
        {axis: least(greatest(origin[axis], low[axis]), high[axis]) for axis in AXES}
    )
    lower_bound = struct(
        _rounded_distance_m(origin, closest_in_box).alias("metres"),
        col("next_id").alias("id"),
        "box",
    )

    def to_neighbour(candidate: Column) -> Column:
        metres = _rounded_distance_m(origin, candidate["position"]).alias("metres")
        return struct(
            metres, candidate["id"].alias("id"), candidate["value"].alias("value")
        )

    def could_improve(bound: Column) -> Column:
        farthest = get("nearest", limit - 1)
        is_tied = bound["metres"] == farthest["metres"]
        return (
            farthest.isNull()
            | (bound["metres"] < farthest["metres"])
            | (is_tied & (bound["id"] < farthest["id"]))
        )

    neighbours = flatten(collect_list(transform("first", to_neighbour)))
    if is_first_pass:
        site_boxes_df = site_boxes_df.filter(
            chord_distance_m(origin, closest_in_box) <= col("reach")
        )
    else:
        neighbours = array_union(neighbours, first("nearest"))
    search_state_df = site_boxes_df.groupBy(*site_keys, "origin").agg(
        F.slice(sort_array(neighbours), 1, limit).alias("nearest"),
        collect_list(when(col("next_id").isNotNull(), lower_bound)).alias("open"),
    )
    return search_state_df.withColumn("open", F.filter("open", could_improve))


def _build_bounding_boxes(
    candidates_df: DataFrame, keys: Sequence[str], limit: int, width: float
) -> DataFrame:
    """Return each ``box`` of a grid with its parent ``cell``, bounds, ``first`` candidates by id and ``next_id``."""
    gridded_df = candidates_df.withColumns(
        {"cell": _grid_cell(width * _GRID_STEP), "box": _grid_cell(width)}
    )
    box_keys = [*keys, "cell", "box"]
    position = col("position")
    sorted_by_id = sort_array(collect_list(struct("id", "value", position)))
    top_by_box = get_top_k_per_group(
        gridded_df, box_keys, ["id"], limit + 1, "place"
    ).groupBy(*box_keys)
    bounds_df = gridded_df.groupBy(*box_keys).agg(
        _coordinate_struct({axis: F.min(position[axis]) for axis in AXES}).alias("low"),
        _coordinate_struct({axis: F.max(position[axis]) for axis in AXES}).alias(
            "high"
        ),
    )
    return bounds_df.join(
        top_by_box.agg(
            F.slice(sorted_by_id, 1, limit).alias("first"),
            get(sorted_by_id, limit)["id"].alias("next_id"),
        ),
        box_keys,
    )


def _grid_cell(width: Column | float) -> Column:
    return _coordinate_struct(
        {axis: floor(col("position")[axis] / width) for axis in AXES}
    )


def _coordinate_struct(coordinates: dict[str, Column]) -> Column:
    return struct(*[coordinate.alias(axis) for axis, coordinate in coordinates.items()])


def _rounded_distance_m(a: Column, b: Column) -> Column:
    return floor(great_circle_distance_m(a, b) + 0.5).cast("int")
