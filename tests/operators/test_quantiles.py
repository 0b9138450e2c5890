"""Test quantiles and outlier trimming against brute-force results for small and large groups."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import count, lit

from tablon.operators.quantiles import SKETCH_ACCURACY, compute_exact_quantiles
from tablon.operators.trimming import summarize_without_outliers
from tests.support.brute_force import quantile, trim_outliers
from tests.support.rows import collect_sorted_tuples

QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "greatest": 1.0}


def create_prices_df(spark, groups: dict):
    rows = [(key, price) for key, prices in groups.items() for price in [*prices, None]]
    Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "key int, price decimal(12,2)")


@pytest.mark.parametrize("accuracy", [10, 200, SKETCH_ACCURACY])
def test_quantiles_are_exact_at_any_sketch_accuracy(spark, accuracy):
    rng = Random(2)
    groups = {None: [Decimal(rng.choice([1, 2, 2, 3])) for _ in range(2000)]}
    groups |= {
        size: [Decimal(rng.randrange(10**12)) / 100 for _ in range(size)]
        for size in [*range(1, 103), 5000]
    }
    expected = [
        (key, *[quantile(prices, probability) for probability in QUANTILES.values()])
        for key, prices in groups.items()
    ]
    assert (
        collect_sorted_tuples(
            compute_exact_quantiles(
                create_prices_df(spark, groups),
                ["key"],
                "price",
                QUANTILES,
                accuracy=accuracy,
            )
        )
        == expected
    )


def test_quantiles_are_exact_for_largest_single_pass_group(spark):
    size = SKETCH_ACCURACY // 2 - 1
    result_df = compute_exact_quantiles(
        spark.range(size).withColumn("key", lit(1)).repartition(7),
        ["key"],
        "id",
        QUANTILES,
    )
    assert collect_sorted_tuples(result_df) == [
        (
            1,
            *[
                quantile(list(range(size)), probability)
                for probability in QUANTILES.values()
            ],
        )
    ]


def test_all_null_group_keeps_its_aggregates(spark):
    result_df = compute_exact_quantiles(
        create_prices_df(spark, {1: []}),
        ["key"],
        "price",
        {"median": 0.5},
        count("*").alias("rows"),
    )
    assert collect_sorted_tuples(result_df) == [(1, 1, None)]


@pytest.mark.parametrize("entries_per_row", [4, 1000])
def test_outlier_trimming_matches_brute_force(spark, entries_per_row):
    rng = Random(3)
    groups = {
        None: [Decimal(price) for price in (1, 4, 4, 5, 6, 6, 9)],
        0: [Decimal(7)] * 5 + [Decimal(8)],
    }
    groups |= {
        size: [Decimal(int(rng.paretovariate(2) * 10)) for _ in range(size)]
        for size in (1, 2, 5, 30, 200)
    }
    expected = []
    for key, prices in groups.items():
        inliers, trim_rounds = trim_outliers(prices)
        expected.append(
            (
                key,
                len(prices),
                trim_rounds,
                len(inliers),
                min(inliers),
                max(inliers),
                float(sum(inliers)) / len(inliers),
            )
        )
    assert max(row[2] for row in expected) > 2
    assert (
        collect_sorted_tuples(
            summarize_without_outliers(
                create_prices_df(spark, groups), ["key"], "price", entries_per_row
            )
        )
        == expected
    )
