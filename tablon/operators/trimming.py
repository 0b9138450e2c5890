"""Iterative outlier removal with Tukey's fences (1.5 * IQR), repeated until convergence.

Values are first aggregated into one *entry* per distinct value. Trimming only removes entries from the tails, so
the remaining values of a group form a contiguous sorted range, or *span*. Groups with few entries are collected
into an array and trimmed within a single row. The rare larger groups stay distributed and need one pass per iteration.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tablon.operators.groups import join_group_values
from tablon.operators.partitioning import scale_task_size
from tablon.operators.running import running_in_groups, running_in_slices, sum_preceding
from tablon.scratch import materialize

ENTRIES_PER_ROW = 131_072
_QUARTILES = (0.25, 0.75)


def summarize_without_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    entries_per_row: int = ENTRIES_PER_ROW,
) -> DataFrame:
    """Remove outliers per group and summarize the remaining values as ``kept``, ``low``, ``high`` and ``mean``.

    Each iteration removes values more than 1.5 * IQR outside the quartiles of the remaining values.
    ``total`` counts the non-null input values and ``trimmings`` counts the iterations that removed any.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("value"))
        .count()
    )
    is_small = F.count("value") <= scale_task_size(df.sparkSession, entries_per_row)
    group_sizes = counts.groupBy(*keys).agg(
        F.sum("count").alias("total"), is_small.alias("is_small")
    )
    counts = materialize(join_group_values(counts, group_sizes, keys))

    inliers = _trim_in_arrays(
        _entries(counts.filter("is_small"), keys, running_in_groups), keys
    )
    large_groups = counts.filter(~col("is_small"))
    if not large_groups.isEmpty():
        inliers = inliers.unionByName(
            _trim_iteratively(_entries(large_groups, keys, running_in_slices), keys)
        )

    count = col("stop") - col("start")
    return inliers.groupBy(*keys, "total", "trimmings").agg(
        F.sum(count).alias("kept"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (F.sum(col("value") * count).cast("double") / F.sum(count)).alias("mean"),
    )


def _entries(
    counts: DataFrame, keys: Sequence[str], with_running: Callable[..., DataFrame]
) -> DataFrame:
    """Build an entry per distinct value with its zero-based index range ``[start, stop)`` in the sorted group."""
    indexed = with_running(counts, keys, ["value"], start=sum_preceding(col("count")))
    stop = (col("start") + col("count")).alias("stop")
    return indexed.select(*keys, "total", struct("value", "start", stop).alias("entry"))


def _trim_in_arrays(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each group as an array and return the remaining entries, flattened, with ``total`` and ``trimmings``."""

    def compute_quantile(span: Column, probability: float) -> Column:
        return F.filter(
            "sorted", lambda entry: _reaches_quantile(entry, span, probability)
        )[0]["value"]

    def trim(span: Column, _: Column) -> Column:
        quartiles = array(array(*[compute_quantile(span, p) for p in _QUARTILES]))
        filtered = transform(
            quartiles,
            lambda pair: F.filter(
                "sorted", lambda entry: _is_inlier(entry, span, pair)
            ),
        )
        trimmed = transform(
            filtered,
            lambda arr: _narrow_span(
                span, arr[0]["start"], element_at(arr, -1)["stop"]
            ),
        )
        return when(span["settled"], span).otherwise(trimmed[0])

    inliers = F.filter("sorted", lambda entry: _is_within_span(entry, col("span")))
    return (
        entries.groupBy(*keys, "total")
        .agg(sort_array(collect_list("entry")).alias("sorted"))
        # One step per entry guarantees convergence: each trim removes at least one entry and one always remains.
        .withColumn("span", aggregate("sorted", _initial_span(), trim))
        .select(*keys, "total", "span.trimmings", inline(inliers))
    )


def _trim_iteratively(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distributed equivalent of :func:`_trim_in_arrays`. Requires at least one group."""
    entry, span = col("entry"), col("span")
    quartiles = array(
        *[
            F.min(when(_reaches_quantile(entry, span, p), entry["value"]))
            for p in _QUARTILES
        ]
    )
    converged = []
    pending = entries.filter(entry["start"] == 0).select(
        *keys, _initial_span().alias("span")
    )
    while not pending.isEmpty():
        fences = (
            join_group_values(entries, pending, keys, "inner")
            .groupBy(*keys, "span")
            .agg(quartiles.alias("quartiles"))
        )
        spans = materialize(
            join_group_values(entries, fences, keys, "inner")
            .filter(_is_inlier(entry, span, col("quartiles")))
            .groupBy(*keys, "span")
            .agg(
                F.min(entry["start"]).alias("start"), F.max(entry["stop"]).alias("stop")
            )
            .select(*keys, _narrow_span(span, col("start"), col("stop")).alias("span"))
        )
        converged.append(spans.filter(span["settled"]))
        pending = spans.filter(~span["settled"])
    inliers = join_group_values(
        entries, reduce(DataFrame.union, converged), keys
    ).filter(_is_within_span(entry, span))
    return inliers.select(*keys, "total", "span.trimmings", "entry.*")


def _make_span(
    start: Column, stop: Column, trim_count: Column, converged: Column
) -> Column:
    """Build the trimming state: the remaining index range, the trim count and a convergence flag."""
    return struct(
        start.alias("start"),
        stop.alias("stop"),
        trim_count.alias("trimmings"),
        converged.alias("settled"),
    )


def _initial_span() -> Column:
    return _make_span(lit(0).cast("bigint"), col("total"), lit(0), lit(False))


def _narrow_span(span: Column, start: Column, stop: Column) -> Column:
    converged = (start == span["start"]) & (stop == span["stop"])
    return _make_span(
        start, stop, span["trimmings"] + (~converged).cast("int"), converged
    )


def _is_within_span(entry: Column, span: Column) -> Column:
    return (entry["start"] >= span["start"]) & (entry["stop"] <= span["stop"])


def _reaches_quantile(entry: Column, span: Column, probability: float) -> Column:
    return entry["stop"] - span["start"] >= (span["stop"] - span["start"]) * probability


def _is_inlier(entry: Column, span: Column, quartiles: Column) -> Column:
    # Both sides of the 1.5 * IQR check are doubled to keep decimal comparisons exact.
    q1 = quartiles[0]
    q3 = quartiles[1]
    value = entry["value"]
    return _is_within_span(entry, span) & (
        greatest(q1 - value, value - q3) * 2 <= (q3 - q1) * 3
    )
