"""Test running aggregates and batching, with and without hot keys."""

from random import Random

import pytest
from pyspark.sql.functions import col, floor, when

from tablon.operators.batching import batch_by_key
from tablon.operators.ordered import OrderedGroups
from tablon.operators.running import (
    last_preceding,
    count_preceding,
    running_in_groups,
    running_in_slices,
    count_consecutive,
    sum_preceding,
)
from tests.support.rows import collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key -1 and the rest are in groups of two."""
    return spark.range(300_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 3))
    )


@pytest.mark.parametrize("with_running", [running_in_groups, running_in_slices])
def test_running_aggregates_match_python_loop(spark, with_running):
    rng = Random(1)
    # Non-null values are so sparse in the large groups that some slices are entirely null.
    sizes_and_rates = {
        None: (300, 0.01),
        "a": (1, 1.0),
        "b": (40, 0.5),
        "c": (400, 0.005),
        "d": (3, 0.0),
    }
    rows, expected = [], []
    for key, (size, non_null_rate) in sizes_and_rates.items():
        total, last_value, consecutive_nulls = 0, None, 0
        for position in range(size):
            value = rng.randint(-5, 5) if rng.random() < non_null_rate else None
            consecutive_nulls = consecutive_nulls + 1 if value is None else 0
            rows.append((key, position, value))
            expected.append(
                (key, position, value, position, total, last_value, consecutive_nulls)
            )
            total = total + (value or 0)
            last_value = last_value if value is None else value
    rng.shuffle(rows)

    value = col("value")
    result_df = with_running(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        position=count_preceding(),
        total=sum_preceding(value),
        last=last_preceding(value),
        nulls=count_consecutive(value.isNull()),
    )
    assert collect_sorted_tuples(result_df) == expected


def test_isolates_only_hot_keys(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    assert collect_sorted_tuples(groups.hot.groupBy("key").count()) == [(-1, 100_000)]
    assert groups.ordinary.count() == 200_000
    assert OrderedGroups.of(groups.ordinary, ["key"], ["id"]).hot is None


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_rows_are_numbered_across_multiple_tasks(skewed):
    hot_df = (
        OrderedGroups.of(skewed, ["key"], ["id"])
        .with_running(position=count_preceding())
        .hot
    )
    assert hot_df.filter(col("position") * 3 == col("id")).count() == 100_000
    assert len(hot_df.inputFiles()) == 8


def test_batching_preserves_all_rows_without_empty_batches(spark):
    rows = [
        (count, seq * 7, str(seq))
        for count in (1, 99, 100, 101, 200, 250)
        for seq in range(count)
    ]
    batches_df = batch_by_key(
        spark.createDataFrame(rows[::-1], "count int, seq int, text string"),
        ["count"],
        "seq",
    )
    assert collect_sorted_tuples(batches_df, "count", "batch_no", "members.text") == [
        (
            count,
            start // 100,
            [str(seq) for seq in range(start, min(start + 100, count))],
        )
        for count in (1, 99, 100, 101, 200, 250)
        for start in range(0, count, 100)
    ]


def test_rejects_batch_size_below_one(spark):
    with pytest.raises(ValueError, match="at least one row"):
        batch_by_key(
            spark.sql("SELECT 1 AS run, 1 AS seq, '{}' AS text"), ["run"], "seq", size=0
        )
