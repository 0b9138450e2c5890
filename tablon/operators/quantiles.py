"""Exact quantiles for groups of any size.

Spark's exact percentile aggregates keep all of a group's distinct values in one buffer. Its approximate sketch
has a bounded size and a bounded rank error, and is exact for small groups. For a larger group the
sketch only brackets each quantile, and a second pass ranks the few values inside the bracket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tablon.operators.groups import join_group_values
from tablon.operators.partitioning import scale_task_size
from tablon.operators.running import running_in_slices, sum_preceding
from tablon.scratch import materialize

# The sketch's relative rank error is at most 1 / accuracy, and zero with fewer than accuracy / 2 values.
SKETCH_ACCURACY = 50_000


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *aggregates: Column,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute, per group, the given ``aggregates`` and a quantile of the non-null values for each named probability.

    A quantile is the smallest value with at least that fraction of the values at or below it, so it is
    never interpolated and the median of an even count is the lower middle value. Values must fit a
    double, as decimals of up to 15 digits do.
    """
    accuracy = scale_task_size(df.sparkSession, accuracy, least=4)
    margin = 4 / accuracy
    sketch_probabilities = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities.values()
        for offset in (-margin, 0, margin)
    ]
    sketch = percentile_approx(value_col, sketch_probabilities, accuracy)
    brackets = [
        struct(
            *[
                sketch[3 * index + position].alias(field)
                for position, field in enumerate(["low", "middle", "high"])
            ]
        )
        for index in range(len(probabilities))
    ]
    groups_df = materialize(
        df.groupBy(*keys).agg(
            *aggregates,
            count(value_col).alias("_values"),
            array(*brackets).alias("_brackets"),
        )
    )

    is_large = col("_values") * 2 >= accuracy
    exact_df = groups_df.filter(~is_large).withColumn("_exact", col("_brackets.middle"))
    large_groups_df = groups_df.filter(is_large)
    if not large_groups_df.isEmpty():
        values_df = join_group_values(
            df.select(*keys, value_col),
            large_groups_df.select(*keys, "_values", "_brackets"),
            keys,
            "inner",
        )
        exact_df = exact_df.union(
            join_group_values(
                large_groups_df,
                _resolve_bracketed_quantiles(
                    values_df, keys, value_col, list(probabilities.values())
                ),
                keys,
            )
        )
    result_df = exact_df.withColumns(
        {name: col("_exact")[index] for index, name in enumerate(probabilities)}
    )
    return result_df.drop("_values", "_brackets", "_exact")


def _resolve_bracketed_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute the array of ``_exact`` quantiles per group. Values below a bracket are clamped to its lower bound."""
    counts_df = (
        values_df.select(
            *keys,
            "_values",
            value_col,
            posexplode("_brackets").alias("_index", "_bracket"),
        )
        .filter(col(value_col) <= col("_bracket.high"))
        .groupBy(
            *keys,
            "_values",
            "_index",
            greatest(value_col, "_bracket.low").alias(value_col),
        )
        .agg(count("*").alias("_equal"))
    )
    ranked_df = running_in_slices(
        counts_df, [*keys, "_index"], [value_col], _below=sum_preceding(col("_equal"))
    )
    cumulative_count = col("_below") + col("_equal")
    quantiles = [
        F.min(
            when(
                (col("_index") == index) & (cumulative_count >= col("_values") * p),
                col(value_col),
            )
        )
        for index, p in enumerate(probabilities)
    ]
    return ranked_df.groupBy(*keys).agg(array(*quantiles).alias("_exact"))
