"""Pairwise comparison of the rows in each bucket, using size-bounded tasks.

A bucket's queries and targets are hash-partitioned separately, and each pair of a query part and a target part forms
a tile. Most buckets fit in one tile; skewed buckets are spread across the cluster. Row pairs are only materialized
within a tile, as a matrix.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    floor,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tablon.llm.tasks import Columns, map_batches, iter_sorted_groups
from tablon.operators.partitioning import repartition_for_fan_out

CompareFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict[str, np.ndarray]]

_TILES_PER_BATCH = 256


def compare_in_tiles(df: DataFrame, compare: CompareFn, schema: str) -> DataFrame:
    """Call ``compare`` with each tile's rows and the indices of its queries and targets.

    Besides the columns ``compare`` needs, ``df`` must have ``bucket`` and ``node`` (bigint), ``is_query``,
    ``is_target``, and the per-bucket ``query_parts`` and ``target_parts``. Each query is compared with each target in
    its bucket exactly once.
    """
    n_cols = col("target_parts").cast("bigint")
    n_rows = col("query_parts").cast("bigint")
    row_idx, col_idx = (pmod(xxhash64("node"), n_parts) for n_parts in (n_rows, n_cols))
    as_query = when(
        col("is_query"), sequence(row_idx * n_cols, (row_idx + 1) * n_cols - 1)
    ).otherwise(array())
    as_target = when(
        col("is_target"), sequence(col_idx, n_rows * n_cols - 1, n_cols)
    ).otherwise(array())
    tiled = df.withColumn(
        "tile", explode(array_union(as_query, as_target))
    ).withColumns(
        {
            "is_query": col("is_query") & (floor(col("tile") / n_cols) == row_idx),
            "is_target": col("is_target") & (col("tile") % n_cols == col_idx),
        }
    )

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = []
        for _, tile_batches in iter_sorted_groups(batches, ["bucket", "tile"]):
            tile = pa.concat_batches(list(tile_batches))
            queries, targets = (
                np.flatnonzero(tile[flag].to_numpy(False))
                for flag in ("is_query", "is_target")
            )
            if len(queries) and len(targets):
                results.append(compare(tile, queries, targets))
            if len(results) == _TILES_PER_BATCH:
                yield _concatenate(results)
                results = []
        if results:
            yield _concatenate(results)

    repartitioned = repartition_for_fan_out(
        tiled.drop("query_parts", "target_parts"), "bucket", "tile"
    )
    return map_batches(
        repartitioned.sortWithinPartitions("bucket", "tile"), compare_partition, schema
    )


def _concatenate(results: list[dict[str, np.ndarray]]) -> Columns:
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
