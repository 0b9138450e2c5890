"""Irredundant set cover: removing any selected set would leave an item uncovered."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, xxhash64

from tablon.operators.groups import join_group_values
from tablon.scratch import IterationState, materialize

# Preferring large sets keeps the cover small, but a chain of overlapping sets of increasing size would
# resolve only one set per iteration. After this many iterations, sets are ranked by hash alone.
_GREEDY_PASSES = 2


def find_irredundant_cover(
    memberships_df: DataFrame, set_col: str, item_col: str
) -> DataFrame:
    """Return the names of sets that together cover all items, each with an item no other selected set covers.

    ``memberships_df`` must contain distinct, non-null (set, item) pairs. In each iteration, every uncovered
    item picks its top-ranked set, and sets that no item picks are permanently pruned. A set is selected when it
    is the only remaining candidate for some item, which guarantees it is not redundant. Ties are broken by a
    hash of the set name, so the result is deterministic.
    """
    candidates_df = memberships_df.select(set_col, item_col)
    selected_dfs, state = [], IterationState()
    for iteration in itertools.count():
        best_sets_df = _select_best_sets(candidates_df, set_col, item_col, iteration)
        candidates_df = state.store(
            join_group_values(candidates_df, best_sets_df, [set_col], "left_semi")
        )
        essential_sets_df = materialize(
            candidates_df.groupBy(item_col)
            .agg(F.min(set_col).alias(set_col), count("*").alias("sets"))
            .filter(col("sets") == 1)
            .select(set_col)
            .distinct()
        )
        selected_dfs.append(essential_sets_df)
        covered_items_df = (
            join_group_values(candidates_df, essential_sets_df, [set_col], "left_semi")
            .select(item_col)
            .distinct()
        )
        candidates_df = state.store(
            join_group_values(candidates_df, covered_items_df, [item_col], "left_anti")
        )
        if candidates_df.isEmpty():
            break
    return reduce(DataFrame.union, selected_dfs)


def _select_best_sets(
    candidates_df: DataFrame, set_col: str, item_col: str, iteration: int
) -> DataFrame:
    ranking_cols = [xxhash64(lit(iteration), set_col), col(set_col)]
    if iteration < _GREEDY_PASSES:
        candidates_df = join_group_values(
            candidates_df,
            candidates_df.groupBy(set_col).agg(count("*").alias("size")),
            [set_col],
        )
        ranking_cols.insert(0, col("size"))
    best_sets_df = candidates_df.groupBy(item_col).agg(
        max_by(set_col, struct(*ranking_cols)).alias(set_col)
    )
    return best_sets_df.select(set_col).distinct()
