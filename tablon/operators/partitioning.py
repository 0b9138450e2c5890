"""Partitioning helpers for cases where Spark's defaults would leave cores idle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

# Scales the limits on how much work an operator does in one task or one row. It does not affect results.
TASK_SIZE_SETTING = "spark.tablon.taskSizeFactor"


def scale_task_size(spark: SparkSession, base_size: int, least: int = 1) -> int:
    """Scale ``base_size`` by the session's task size factor. Scaling down stops at ``least``."""
    return max(
        math.ceil(base_size * float(spark.conf.get(TASK_SIZE_SETTING, "1"))),
        min(least, base_size),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has at most half as many splits. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files to about the shuffle partition count, instead of one task per few files."""
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism)
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, however small the input, ahead of a step that multiplies rows.

    Spark sizes tasks by their input, and would otherwise run the whole fan-out in one task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def add_range_partition_id(
    df: DataFrame, order: Sequence[str], partition_id_col: str
) -> DataFrame:
    """Range-partition by ``order`` into partitions of about equal size, and add each row's partition id.

    A window over that column runs each partition in its own task; hashing the ids would assign several to
    some tasks. Range boundaries are sampled, so the result must be materialized before it is used twice.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        partition_id_col, spark_partition_id()
    )
    return partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), partition_id_col
    )
