"""Test connected components, set covers, overlaps and the Bloom filter against plain Python sets."""

import itertools
from random import Random

import pytest
from pyspark.sql.functions import col

from tablon.operators.bloom import build_bloom_filter, add_membership_flag
from tablon.operators.components import connected_components
from tablon.operators.cover import find_irredundant_cover
from tablon.operators.overlap import compute_set_overlaps
from tests.support.brute_force import components, is_irredundant_cover
from tests.support.rows import collect_sorted_tuples

SETS = {
    "random": {f"s{i}": set(Random(i).sample(range(60), 1 + i % 9)) for i in range(40)},
    "equal": {f"s{i}": {1, 2} for i in range(12)},
    "ring": {f"s{i}": {i, (i + 1) % 31} for i in range(31)},
}


def create_memberships_df(spark, sets: dict):
    return spark.createDataFrame(
        [(name, item) for name in sets for item in sets[name]], "name string, item int"
    )


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_random_graph(spark, edges_per_task):
    rng = Random(1)
    edges = [
        *itertools.pairwise(rng.sample(range(-1000, 0), 1000)),
        *((leaf, 2**63 - 1) for leaf in range(500)),
        *(rng.sample(range(1000, 2000), 2) for _ in range(500)),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "src bigint, dst bigint"), edges_per_task
    )
    assert collect_sorted_tuples(result_df) == sorted(components(edges).items())


@pytest.mark.parametrize("sets", SETS.values(), ids=SETS)
def test_set_cover_is_complete_and_irredundant(spark, sets):
    cover = [
        name
        for (name,) in collect_sorted_tuples(
            find_irredundant_cover(create_memberships_df(spark, sets), "name", "item")
        )
    ]
    assert is_irredundant_cover(cover, sets)


def test_set_cover_is_independent_of_partitioning(spark):
    memberships_df = create_memberships_df(spark, SETS["random"])
    cover_a, cover_b = (
        collect_sorted_tuples(
            find_irredundant_cover(
                memberships_df.repartition(num_partitions), "name", "item"
            )
        )
        for num_partitions in (1, 5)
    )
    assert cover_a == cover_b


@pytest.mark.parametrize("sets", SETS.values(), ids=SETS)
def test_overlaps_are_exact_across_tiles(spark, sets):
    pairs = itertools.combinations(sorted(sets), 2)
    expected = [
        (first, second, len(shared))
        for first, second in pairs
        if (shared := sets[first] & sets[second])
    ]
    assert (
        collect_sorted_tuples(
            compute_set_overlaps(
                create_memberships_df(spark, sets), "name", "item", sets_per_tile=2
            )
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_bloom_filter(spark.range(20_000), "id", capacity=20_000)
    matched_df = add_membership_flag(spark.range(120_000), "id", bloom, "maybe").filter(
        "maybe"
    )
    counts = dict(collect_sorted_tuples(matched_df.groupBy(col("id") < 20_000).count()))
    assert counts[True] == 20_000
    assert counts[False] < 1000
