"""Group ordered text records into fixed-size batches and serialize each batch as a JSON array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tablon.functions.numbers import floor_div
from tablon.operators.ordered import OrderedGroups
from tablon.operators.running import count_preceding, running_in_slices

BATCH_SIZE = 100


def batch_by_key(
    texts_df: DataFrame, keys: Sequence[str], order_col: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row per batch with its ``keys``, zero-based ``batch_no`` and ``members``.

    ``members`` is a sorted array of (``order_col``, ``text``) structs. Only the last batch for a key can be partial.
    ``order_col`` must be unique and non-null. Rows with null ``text`` are dropped.
    """
    return (
        OrderedGroups.of(texts_df, keys, [order_col])
        .transform(lambda df: df.dropna(subset="text"))
        .with_running(position=count_preceding())
        .transform(
            lambda numbered_df: _collect_batches(numbered_df, keys, order_col, size)
        )
        .rows()
    )


def batch_globally(
    texts_df: DataFrame, order_col: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Like :func:`batch_by_key`, but batch across all rows.

    ``text`` must be non-null. Only ``order_col`` is sorted to assign row positions.
    """
    positions_df = running_in_slices(
        texts_df.select(order_col), [], [order_col], position=count_preceding()
    )
    return _collect_batches(texts_df.join(positions_df, order_col), [], order_col, size)


def to_json_array(json_strings: Column) -> Column:
    """Concatenate an array of JSON strings into one JSON array without parsing or modifying them."""
    return concat(lit("["), array_join(json_strings, ","), lit("]"))


def _collect_batches(
    numbered_df: DataFrame, keys: Sequence[str], order_col: str, size: int
) -> DataFrame:
    if size < 1:
        raise ValueError(f"a batch holds at least one row, not {size}")
    batches = numbered_df.groupBy(
        *keys, floor_div(col("position"), size).alias("batch_no")
    )
    return batches.agg(
        sort_array(collect_list(struct(order_col, "text"))).alias("members")
    )
