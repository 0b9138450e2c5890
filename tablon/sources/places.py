"""Read the list of places to search from a text file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tablon.operators.running import count_preceding, running_in_slices


def read_place_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file with one place per line into ``line_no`` (1-based) and ``line``, keeping blank lines.

    If ``path`` is a folder, line numbers continue across its files in file name order.
    """
    lines = spark.read.text(path).select(
        col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    numbered_lines = running_in_slices(
        lines,
        [],
        ["file_path", "file_block_start", "read_order"],
        position=count_preceding(),
    )
    return numbered_lines.select((col("position") + 1).alias("line_no"), "line")
