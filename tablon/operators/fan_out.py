"""A salted many-to-many join that distributes its output across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tablon.operators.partitioning import get_shuffle_partitions
from tablon.scratch import materialize

ROWS_PER_SLICE = 64


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, join_key: str, right_id_col: str
) -> DataFrame:
    """Inner join on ``join_key``, salting keys that have moderate row counts on each side but a huge join output.

    Adaptive execution detects skew by input size, so it misses such keys. Here the right rows of a hot key are
    salted into slices by ``right_id_col``, and its left rows are repartitioned across all tasks and replicated per slice.
    Each row then has a bounded number of matches, so input size does predict output size.
    """
    num_slices = ceil(count("*") / ROWS_PER_SLICE).alias("_slices")
    hot_keys_df = right_df.groupBy(join_key).agg(num_slices).filter(col("_slices") > 1)
    if hot_keys_df.isEmpty():
        return left_df.join(right_df, join_key)
    hot_keys_df = materialize(hot_keys_df)
    salted_right_df = right_df.join(hot_keys_df, join_key).withColumn(
        "_slice", pmod(xxhash64(right_id_col), "_slices")
    )
    hot_left_df = left_df.join(hot_keys_df, join_key).repartition(
        get_shuffle_partitions(left_df.sparkSession)
    )
    replicated_left_df = hot_left_df.withColumn(
        "_slice", explode(sequence(lit(0), col("_slices") - 1))
    )
    hot_joined_df = replicated_left_df.join(
        salted_right_df.hint("shuffle_hash"), [join_key, "_slice", "_slices"]
    ).drop("_slice", "_slices")
    return left_df.join(
        right_df.join(hot_keys_df, join_key, "left_anti"), join_key
    ).unionByName(hot_joined_df)
