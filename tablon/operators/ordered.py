"""Skew-aware ordered processing of groups of any size.

Ordinary groups use the cheapest plan: one shuffle by key, reused by all steps. The few *hot* groups, which
would cause straggler tasks, are handled separately and distributed across the cluster in every step. Both
paths produce the same rows.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, xxhash64

from tablon.operators.groups import join_group_values
from tablon.operators.partitioning import get_shuffle_partitions
from tablon.operators.running import (
    RunningAggregate,
    running_in_groups,
    running_in_slices,
)

logger = logging.getLogger(__name__)

# A group is hot if its row count exceeds both this session setting and the average rows per shuffle partition.
HOT_KEY_ROWS_SETTING = "spark.tablon.hotGroupRows"
HOT_KEY_ROWS = 10_000

# Group sizes are estimated from a sample in which the smallest hot group has about this many rows.
_SAMPLED_ROWS = 100

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``. Rows of a group that tie on ``order`` must be exact duplicates."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Split ``df`` into ordinary and hot groups. This scans the key columns, so call it before any expensive step."""
        key_hash = xxhash64(*keys)
        hot_key_hashes = _find_hot_keys(df, key_hash)
        if not hot_key_hashes:
            return cls(keys, order, df, None)
        logger.info(
            "spreading %d hot groups of %s", len(hot_key_hashes), ", ".join(keys)
        )
        is_hot = key_hash.isin(hot_key_hashes)
        return cls(keys, order, df.filter(~is_hot), df.filter(is_hot))

    def transform(self, func: Transform) -> "OrderedGroups":
        """Apply a transformation that preserves the keys and never combines rows of different groups."""
        return self._after(func, func)

    def distinct(self) -> "OrderedGroups":
        """Remove duplicate rows."""
        return self._after(
            lambda df: df.repartition(*self.keys).distinct(), lambda df: df.distinct()
        )

    def with_running(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add running aggregates. Rows must already be deduplicated."""
        return self._after(
            lambda df: running_in_groups(df, self.keys, self.order, **aggregates),
            lambda df: running_in_slices(df, self.keys, self.order, **aggregates),
        )

    def with_aggregate(self, name: str, aggregate: Column) -> "OrderedGroups":
        """Add an aggregate over the whole group to each of its rows."""
        return self._after(
            lambda df: df.withColumn(
                name, aggregate.over(Window.partitionBy(*self.keys))
            ),
            lambda df: join_group_values(
                df, df.groupBy(*self.keys).agg(aggregate.alias(name)), self.keys
            ),
        )

    def rows(self) -> DataFrame:
        """Return the rows of all groups as one DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def _after(
        self, ordinary_transform: Transform, hot_transform: Transform
    ) -> "OrderedGroups":
        hot_df = None if self.hot is None else hot_transform(self.hot)
        return replace(self, ordinary=ordinary_transform(self.ordinary), hot=hot_df)


def _find_hot_keys(df: DataFrame, key: Column) -> list[int]:
    """Return the hot values of the non-null ``key`` column. There are always fewer of them than shuffle partitions."""
    hot_key_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(_SAMPLED_ROWS / hot_key_rows, 1.0)
    sample_df = df.select(key.alias("value")).sample(fraction, seed=0)
    key_counts = dict(
        sample_df.rollup("value")
        .count()
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    threshold = max(hot_key_rows * fraction, key_counts.pop(None, 0) / num_partitions)
    return [value for value, count in key_counts.items() if count > threshold]
