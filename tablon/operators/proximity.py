"""Edges between points that are close in position and size, without enumerating every close pair.

Points are grouped into *clusters* (the ``clump`` column): grid cells so small that all points in one are
linked, which takes one edge per point. Two clusters need just one edge if any of their points are linked.
This is checked by testing one sample point from each and comparing their bounding boxes; only boxes for
which both checks are inconclusive are split and tested again. A thousand adverts in one building
therefore produce a thousand edges, not half a million.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
)

from tablon.functions.geo import AXES, to_cartesian, chord_distance_m, arc_to_chord
from tablon.operators.components import connected_components
from tablon.operators.groups import join_group_values
from tablon.operators.partitioning import repartition_for_fan_out, scale_task_size
from tablon.scratch import materialize
from tablon.session import create_empty_df

# Above this many point pairs in unresolved boxes, it is worth computing connected components to prune them.
LARGE_PAIR_COUNT = 2_000_000

_DIMENSIONS = (*AXES, "size")
_SPLIT_FACTOR = 4
_CLUSTERS_PER_BLOCK = 8


def build_proximity_edges(
    points_df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    size_col: str,
    radius_m: float,
    size_tolerance: int,
    pruning_threshold: int = LARGE_PAIR_COUNT,
) -> DataFrame:
    """Build edges (``src``, ``dst``) with the same connected components as the full graph of linked points.

    Two points are linked if their ``keys`` are equal, they lie at most ``radius_m`` apart and their
    integer ``size_col`` differs by at most ``size_tolerance``. Positions must be valid and all columns non-null.
    """
    if radius_m <= 0 or size_tolerance < 0:
        raise ValueError(
            "the radius must be positive and the size gap must not be negative"
        )
    max_chord_m = arc_to_chord(radius_m)
    width = max_chord_m / math.sqrt(3) * 0.999
    size_band = floor(col("size") / (size_tolerance + 1)).alias("band")
    gridded_df = (
        points_df.withColumns(to_cartesian(col("lat"), col("lng")))
        .select(
            col(id_col).alias("id"),
            *keys,
            *AXES,
            col(size_col).cast("bigint").alias("size"),
        )
        .select(
            "id",
            *_DIMENSIONS,
            struct(*keys, size_band, *_grid_cell(width)).alias("cell"),
        )
    )
    clusters_df = materialize(
        gridded_df.groupBy("cell").agg(
            _bounding_box(F.min("id"), F.min("id")).alias("box")
        )
    )
    members_df = join_group_values(
        gridded_df, clusters_df.select("cell", "box.clump"), ["cell"]
    ).drop("cell")

    member_edges_df = members_df.select("id", "clump")
    cluster_edges_df = create_empty_df(points_df.sparkSession, "src bigint, dst bigint")
    pairs_df = _find_nearby_cluster_pairs(clusters_df, keys, max_chord_m, width)
    members_df = members_df.withColumn("parent", col("clump"))
    for depth in itertools.count(1):
        a, b = col("a"), col("b")
        tested_pairs_df = materialize(
            pairs_df.filter(_may_link(a, b, max_chord_m, size_tolerance)).select(
                a["clump"].alias("src"),
                b["clump"].alias("dst"),
                a["id"].alias("parent_a"),
                b["id"].alias("parent_b"),
                (a["points"] * b["points"]).alias("point_pairs"),
                _is_linked(a["sample"], b["sample"], max_chord_m, size_tolerance).alias(
                    "linked"
                ),
            )
        )
        cluster_edges_df = cluster_edges_df.union(
            tested_pairs_df.filter("linked").select("src", "dst")
        )
        unresolved_df = tested_pairs_df.filter(~col("linked")).join(
            cluster_edges_df, ["src", "dst"], "left_anti"
        )
        (unresolved_pair_count,) = unresolved_df.agg(F.sum("point_pairs")).first()
        if unresolved_pair_count is None:
            break
        if unresolved_pair_count > scale_task_size(
            points_df.sparkSession, pruning_threshold
        ):
            unresolved_df = _filter_unconnected_pairs(unresolved_df, cluster_edges_df)
        members_df, pairs_df = _split_boxes(
            members_df, unresolved_df, width / _SPLIT_FACTOR**depth
        )
    return cluster_edges_df.union(member_edges_df)


def _filter_unconnected_pairs(pairs_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Drop pairs whose clusters are already transitively connected, as nearly all are in a dense area."""
    components_df = connected_components(edges_df)
    for endpoint in ("src", "dst"):
        pairs_df = pairs_df.join(
            components_df.toDF(endpoint, f"{endpoint}_component"), endpoint, "left"
        )
    is_connected = (col("src_component") == col("dst_component")).eqNullSafe(True)
    return materialize(pairs_df.filter(~is_connected).select("parent_a", "parent_b"))


def _grid_cell(width: float) -> list[Column]:
    return [floor(col(axis) / width).alias(axis) for axis in AXES]


def _bounding_box(box_id: Column, cluster_id: Column) -> Column:
    """Aggregate a set of points into a struct with their count, bounds and one sample point."""
    return struct(
        box_id.alias("id"),
        cluster_id.alias("clump"),
        count("*").cast("double").alias("points"),
        struct(*[F.min(name).alias(name) for name in _DIMENSIONS]).alias("low"),
        struct(*[F.max(name).alias(name) for name in _DIMENSIONS]).alias("high"),
        struct(*[min_by(name, "id").alias(name) for name in _DIMENSIONS]).alias(
            "sample"
        ),
    )


def _is_linked(a: Column, b: Column, max_chord_m: float, size_tolerance: int) -> Column:
    return (chord_distance_m(a, b) <= max_chord_m) & (
        F.abs(a["size"] - b["size"]) <= size_tolerance
    )


def _may_link(a: Column, b: Column, max_chord_m: float, size_tolerance: int) -> Column:
    """Check whether two boxes are close enough to contain a linked pair. The check is exact for single points."""
    dx, dy, dz, size_diff = (
        greatest(
            a["low"][name] - b["high"][name], b["low"][name] - a["high"][name], lit(0)
        )
        for name in _DIMENSIONS
    )
    return (sqrt(dx * dx + dy * dy + dz * dz) <= max_chord_m) & (
        size_diff <= size_tolerance
    )


def _find_nearby_cluster_pairs(
    clusters_df: DataFrame, keys: Sequence[str], max_chord_m: float, width: float
) -> DataFrame:
    """Return boxes ``a`` and ``b`` for each pair of nearby clusters, found by joining on blocks of a few hundred cells."""
    group_cols = [col("cell")[name].alias(name) for name in (*keys, "band")]
    block_cols = [
        floor(col("cell")[axis] / _CLUSTERS_PER_BLOCK).alias(axis) for axis in AXES
    ]
    block_index_df = clusters_df.select(*group_cols, *block_cols, col("box").alias("b"))

    probes_df = clusters_df.select(
        *group_cols, col("box").alias("a"), explode(lit([0, 1])).alias("bands_up")
    )
    probes_df = probes_df.withColumn("band", col("band") + col("bands_up"))
    for axis in AXES:
        bounds = (
            col(f"a.low.{axis}") - max_chord_m,
            col(f"a.high.{axis}") + max_chord_m,
        )
        first_block, last_block = (
            floor(floor(bound / width) / _CLUSTERS_PER_BLOCK) for bound in bounds
        )
        probes_df = probes_df.withColumn(
            axis, explode(sequence(first_block, last_block))
        )
    is_canonical_pair = (col("bands_up") == 1) | (col("a.id") < col("b.id"))
    return probes_df.join(block_index_df, [*keys, "band", *AXES]).filter(
        is_canonical_pair
    )


def _split_boxes(
    members_df: DataFrame, unresolved_df: DataFrame, width: float
) -> tuple[DataFrame, DataFrame]:
    """Split the boxes of unresolved pairs by size and a finer grid; return their points and the pairs of child boxes."""
    unresolved_boxes_df = unresolved_df.select(
        explode(array("parent_a", "parent_b")).alias("parent")
    )
    points_df = members_df.join(unresolved_boxes_df, "parent", "left_semi")
    points_df = materialize(
        points_df.withColumn("cell", struct("parent", "size", *_grid_cell(width))).drop(
            "parent"
        )
    )
    child_boxes_df = points_df.groupBy("cell").agg(
        _bounding_box(F.min("id"), F.min("clump")).alias("box")
    )

    pairs_df = repartition_for_fan_out(unresolved_df, "parent_a")
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            child_boxes_df.select("cell.parent", "box").toDF(f"parent_{side}", side),
            f"parent_{side}",
        )
    return (
        join_group_values(
            points_df,
            child_boxes_df.select("cell", col("box.id").alias("parent")),
            ["cell"],
        ).drop("cell"),
        pairs_df,
    )
