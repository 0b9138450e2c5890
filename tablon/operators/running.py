"""Running aggregates over ordered rows: cumulative sums, row positions, forward fills and streaks.

A plain window sends a whole group to one task. A group that is too large for that is range-partitioned
by key and order into *slices* of ordinary size, and the window runs within each slice. Only a slice's
last key can continue in the next one, so one summary row per slice is enough to carry state across
partition boundaries. :mod:`tablon.operators.ordered` chooses between the two strategies for each group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from tablon.operators.groups import join_group_values
from tablon.operators.partitioning import add_range_partition_id
from tablon.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed by merging partial states.

    ``state`` is the state of a single row. ``fold`` aggregates states over a window frame, and ``combine``
    merges the states of two adjacent row ranges, either of which may be null. ``result`` computes a row's
    output from the state of all preceding rows.
    """

    state: Column
    fold: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    result: Callable[[Column], Column] = lambda preceding_state: preceding_state


def sum_preceding(count: Column) -> RunningAggregate:
    """Sum ``count`` over the group's preceding rows, giving 0 for its first row."""
    return RunningAggregate(
        count.cast("bigint"),
        lambda state, frame: _zero_if_null(F.sum(state).over(frame)),
        lambda left, right: _zero_if_null(left) + _zero_if_null(right),
    )


def count_preceding() -> RunningAggregate:
    """Count the group's preceding rows, giving each row's zero-based position."""
    return sum_preceding(lit(1))


def last_preceding(value: Column) -> RunningAggregate:
    """Take the last non-null value from the group's preceding rows."""
    return RunningAggregate(
        value,
        lambda state, frame: last(state, ignorenulls=True).over(frame),
        lambda left, right: coalesce(right, left),
    )


def count_consecutive(condition: Column) -> RunningAggregate:
    """Count the consecutive rows that meet ``condition``, ending with the current row.

    The state of a row range is its number of ``rows`` and the one-based position of the last row that breaks the streak.
    """

    def build_state(rows: Column, last_break: Column) -> Column:
        return struct(
            rows.cast("bigint").alias("rows"),
            last_break.cast("bigint").alias("last_break"),
        )

    def fold(state: Column, frame: WindowSpec) -> Column:
        row_count = _zero_if_null(F.sum(state["rows"]).over(frame))
        return build_state(
            row_count, F.max(row_count + state["last_break"]).over(frame)
        )

    def combine(left: Column, right: Column) -> Column:
        offset = _zero_if_null(left["rows"])
        last_break = coalesce(offset + right["last_break"], left["last_break"])
        return build_state(offset + _zero_if_null(right["rows"]), last_break)

    def get_streak_length(preceding_state: Column) -> Column:
        return when(
            condition,
            preceding_state["rows"] - _zero_if_null(preceding_state["last_break"]) + 1,
        ).otherwise(0)

    return RunningAggregate(
        build_state(lit(1), when(~condition, 1)), fold, combine, get_streak_length
    )


def running_in_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **values: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, processing each group in one task. ``order`` must be unique within a group."""
    states_df = _add_local_states(rows, keys, order, values)
    return states_df.select(
        *rows.columns,
        *[agg.result(_local_state(name)).alias(name) for name, agg in values.items()],
    )


def running_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **values: RunningAggregate,
) -> DataFrame:
    """Like :func:`running_in_groups`, but for groups of any size. Without ``keys`` all rows form one group.

    The slices are materialized because their boundaries are sampled. The result is therefore cheap to
    reuse.
    """
    partitioned_df = add_range_partition_id(rows, [*keys, *order], _SLICE_COLUMN)
    states_df = materialize(
        _add_local_states(partitioned_df, [_SLICE_COLUMN, *keys], order, values)
    )
    # Safe to broadcast: one row per slice, so no more rows than shuffle partitions.
    carry_in_df = broadcast(_compute_carry_in_states(states_df, keys, order, values))
    result_cols = [
        agg.result(agg.combine(col(name), _local_state(name))).alias(name)
        for name, agg in values.items()
    ]
    return join_group_values(states_df, carry_in_df, [_SLICE_COLUMN, *keys]).select(
        *rows.columns, *result_cols
    )


def _add_local_states(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, RunningAggregate],
) -> DataFrame:
    """Add each aggregate's state over the preceding rows that have the same ``keys``."""
    frame = _preceding_rows_frame(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumns(
        {f"_local_{name}": agg.fold(agg.state, frame) for name, agg in values.items()}
    )


def _local_state(name: str) -> Column:
    return col(f"_local_{name}")


def _compute_carry_in_states(
    states_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the state accumulated in preceding slices for the first key of each slice."""
    inclusive_states = [
        agg.combine(_local_state(name), agg.state).alias(name)
        for name, agg in values.items()
    ]
    row = struct(*keys, *inclusive_states)
    sort_key = struct(*keys, *order)
    boundaries_df = (
        states_df.groupBy(_SLICE_COLUMN)
        .agg(array(min_by(row, sort_key), max_by(row, sort_key)).alias("_ends"))
        .select(_SLICE_COLUMN, posexplode("_ends").alias("_end", "_row"))
        .select(_SLICE_COLUMN, (col("_end") == 1).alias("_is_last"), "_row.*")
    )
    frame = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy(_SLICE_COLUMN, "_is_last")
    )
    carry_in_states = {
        name: agg.fold(when(col("_is_last"), col(name)), frame)
        for name, agg in values.items()
    }
    return (
        boundaries_df.withColumns(carry_in_states)
        .filter(~col("_is_last"))
        .drop("_is_last")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _zero_if_null(count: Column) -> Column:
    return coalesce(count, lit(0))
