"""Exact intersection sizes between sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tablon.operators.partitioning import repartition_for_fan_out

SETS_PER_TILE = 512


def compute_set_overlaps(
    memberships_df: DataFrame,
    set_col: str,
    item_col: str,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return the intersection size ``shared`` for each pair of overlapping sets, with ``first`` < ``second``.

    ``memberships_df`` must hold distinct non-null (set, item) pairs. Items that belong to exactly the same
    sets are counted together and only one representative is joined, so a million items shared by two sets
    produce one pair. Every generated pair appears in the result, and the pairs of an item that belongs to
    very many sets are distributed across tasks in tiles of bounded size.
    """
    # Two order-independent 64-bit hashes identify an item's sets without collecting them.
    set_hashes = [
        bit_xor(xxhash64(lit(seed), set_col)).alias(f"digest_{seed}") for seed in (1, 2)
    ]
    representatives_df = (
        memberships_df.groupBy(item_col)
        .agg(count("*").alias("sets"), *set_hashes)
        .filter(col("sets") > 1)
        .groupBy("sets", "digest_1", "digest_2")
        .agg(F.min(item_col).alias(item_col), count("*").alias("items"))
        .select(item_col, "items", ceil(col("sets") / sets_per_tile).alias("tiles"))
    )
    members_df = memberships_df.join(representatives_df, item_col)
    tile_index = pmod(xxhash64(set_col), col("tiles"))
    all_tile_indices = explode(sequence(lit(0), col("tiles") - 1))
    join_keys = [item_col, "tile_of_first", "tile_of_second"]
    left_df = members_df.select(
        item_col, tile_index, all_tile_indices, set_col, "items"
    ).toDF(*join_keys, "first", "items")
    right_df = members_df.select(item_col, all_tile_indices, tile_index, set_col).toDF(
        *join_keys, "second"
    )
    return (
        repartition_for_fan_out(left_df, *join_keys)
        .join(right_df, join_keys)
        .filter(col("first") < col("second"))
        .groupBy("first", "second")
        .agg(F.sum("items").alias("shared"))
    )
