"""Per-group row selection and joins that never shuffle a whole group into one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order, max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order, min_by)


def get_top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit before and after the shuffle, so each task emits at most ``k`` rows per key.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= k)


def join_group_values(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise the null-safe keys give
    each side its own shuffle, which adaptive execution needs to split a hot key; with plain
    equality the join would reuse the unsplit partitions of the aggregate that produced ``lookup_df``.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    sort_key = struct(*order) if len(order) > 1 else order[0]
    selected_df = df.groupBy(*keys).agg(agg_func(values, sort_key).alias("_row"))
    return selected_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
