"""Entity resolution for properties advertised across multiple portals and agencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tablon.functions.geo import is_valid_position
from tablon.functions.text import normalize_name
from tablon.operators.components import add_component_id
from tablon.operators.groups import join_group_values
from tablon.operators.proximity import build_proximity_edges
from tablon.scratch import materialize
from tablon.sources.adverts import current_adverts
from tablon.sources.tables import read_table

MATCH_RADIUS_M = 30
AREA_TOLERANCE_M2 = 2


def group_adverts_by_dwelling(
    sightings: DataFrame,
    radius_m: int = MATCH_RADIUS_M,
    area_gap_m2: int = AREA_TOLERANCE_M2,
) -> DataFrame:
    """Group matching adverts into connected components, one per dwelling.

    Two adverts match if they share a registry reference, or if they have the same unit type and are within
    the area and distance tolerances.
    """
    adverts = materialize(
        current_adverts(
            sightings, "portal", "asset_ref", "unit_type", "area_m2", "lat", "lng"
        )
    )

    registry_refs = adverts.select(
        col("advert_id").alias("src"), normalize_name("asset_ref").alias("asset")
    ).dropna()
    representatives = registry_refs.groupBy("asset").agg(F.min("src").alias("dst"))
    registry_edges = join_group_values(
        registry_refs, representatives, ["asset"]
    ).select("src", "dst")

    geolocated = adverts.filter(
        col("unit_type").isNotNull()
        & (col("area_m2") > 0)
        & is_valid_position(col("lat"), col("lng"))
    )
    proximity_edges = build_proximity_edges(
        geolocated, "advert_id", ["unit_type"], "area_m2", radius_m, area_gap_m2
    )

    edges = registry_edges.union(proximity_edges)
    members = add_component_id(
        adverts.select("advert_id", "portal"), "advert_id", edges, "group_id"
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_adverts"),
        count_distinct("portal").alias("group_portals"),
    )
    return join_group_values(members.drop("portal"), group_stats, ["group_id"])


def same_dwelling_groups(
    spark: SparkSession,
    data_dir: str,
    radius_m: int = MATCH_RADIUS_M,
    area_gap_m2: int = AREA_TOLERANCE_M2,
) -> DataFrame:
    """Group adverts for the same property to avoid double counting."""
    return group_adverts_by_dwelling(
        read_table(spark, data_dir, "property_adverts"), radius_m, area_gap_m2
    )
