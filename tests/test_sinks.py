"""Tests for sink crash recovery and idempotent writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, get, lit, timestamp_micros

from tablon.sinks.parquet_folders import write_partitioned_parquet
from tablon.sinks.run_files import RunFiles, RunLedger
from tablon.sinks.versioned import (
    MAX_LIVE_VERSIONS,
    RUN_BUCKETS,
    VersionedTable,
    open_upsert_table,
    publish,
    read_published,
)
from tests.support.rows import collect_sorted_tuples

LINES_SCHEMA = "run_id bigint, name string, line string"


def test_publish_replaces_table_and_preserves_reader_snapshot(spark, tmp_path):
    snapshot_df = publish(spark.range(2), str(tmp_path), "numbers")
    publish(spark.range(5, 6), str(tmp_path), "numbers")
    assert collect_sorted_tuples(read_published(spark, str(tmp_path), "numbers")) == [
        (5,)
    ]
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path), "numbers")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="staged crash"):
        table.replace(
            spark.range(8).filter(assert_true(col("id") < 7, "staged crash").isNull())
        )
    assert collect_sorted_tuples(table.read()) == [(0,)]
    table.add(spark.range(1, 2), "next")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_add_is_idempotent_per_label(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for label in ("first", "second", "first"):
        table.add(spark.range(1), label)
    assert table.read().count() == 2


def test_rows_are_visible_only_after_commit(spark, tmp_path):
    commit_log = VersionedTable(spark, f"{tmp_path}/record", "id bigint")
    table = VersionedTable(
        spark, f"{tmp_path}/rows", "id bigint", confirmed_by=commit_log
    )
    table.add(spark.range(3), "load")
    assert table.read().count() == 0
    table.add(spark.range(1), "load")
    commit_log.add(spark.range(1), "load")
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_upsert_compaction_preserves_table_contents(spark, tmp_path):
    table = open_upsert_table(spark, str(tmp_path), "id bigint, step int", ["id"])
    for step in range(17):
        table.add(
            spark.range(step % 2, 2, numPartitions=1).withColumn("step", lit(step)),
            f"step{step}",
        )
    assert collect_sorted_tuples(table.read()) == [(0, 16), (1, 16)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert len(table.superseded()) == 16


def test_append_compaction_limits_live_versions_without_rewriting_large_ones(
    spark, tmp_path
):
    commit_log = VersionedTable(spark, f"{tmp_path}/record", "id bigint")
    table = VersionedTable(
        spark, f"{tmp_path}/rows", "id bigint", confirmed_by=commit_log
    )
    for step, row_count in enumerate([100_000] + [1] * 35):
        for target in (table, commit_log):
            target.add(spark.range(row_count, numPartitions=1), f"step{step}")
    live_versions = sorted(
        {Path(file).parent.name for file in table.read().inputFiles()}
    )
    assert table.read().count() == 100_035
    assert len(live_versions) <= MAX_LIVE_VERSIONS
    assert "step0" in live_versions[0]


def test_read_near_prunes_buckets_between_distant_keys(spark, tmp_path):
    table = open_upsert_table(
        spark, str(tmp_path), "run_id bigint", ["run_id"], RUN_BUCKETS
    )
    table.add(spark.range(1000).toDF("run_id"), "history")
    pruned_df = table.read_near(
        spark.createDataFrame([(0,), (999,), (5000,)], "run_id bigint")
    )
    assert len(pruned_df.inputFiles()) == 2
    assert {(0,), (999,)} <= set(collect_sorted_tuples(pruned_df))
    assert table.read_near(pruned_df.limit(0)).count() == 0


def test_runs_are_replaced_atomically_and_only_when_digest_changes(spark, tmp_path):
    ledger = RunLedger(spark, str(tmp_path))
    run_files = RunFiles(ledger, "lines", LINES_SCHEMA, ["run_id", "name"], "text")

    def write_revision(
        digests: list[tuple], lines: list[tuple], should_fail: bool = False
    ):
        with ledger.revise(
            spark.createDataFrame(digests, "run_id bigint, digest bigint")
        ) as revision:
            run_files.write(
                revision.select(spark.createDataFrame(lines, LINES_SCHEMA)), revision
            )
            assert not should_fail

    write_revision(
        [(1, 10), (2, 20), (3, 30)],
        [(1, "x", "a"), (1, "x", "a"), (2, "y", "b"), (3, "z", "c")],
    )
    with pytest.raises(AssertionError):
        write_revision([(1, 11)], [(1, "x", "lost")], should_fail=True)
    write_revision([(1, 10), (2, 21), (3, 31)], [(1, "x", "ignored"), (2, "w", "d")])
    assert collect_sorted_tuples(run_files.read()) == [
        (1, "x", "a"),
        (1, "x", "a"),
        (2, "w", "d"),
    ]


def test_write_partitioned_parquet_matches_spark_writer_and_is_idempotent(
    spark, tmp_path
):
    name_column = get(
        lit(["a/b=c: 5%", "ñ+😀", "", None]), (col("id") % 4).cast("int")
    ).alias("name")
    df = spark.range(25_000, numPartitions=2).select(
        "id",
        name_column,
        (col("id") % 3).alias("run_id"),
        timestamp_micros("id").alias("at"),
    )
    df.write.parquet(f"{tmp_path}/spark", partitionBy=["name", "run_id"])
    for _ in range(2):
        write_partitioned_parquet(df, f"{tmp_path}/tasks", ["name", "run_id"])

    def read_partitions_and_rows(root: Path):
        partition_folders = {
            file.parent.relative_to(root) for file in root.rglob("*.parquet")
        }
        return partition_folders, collect_sorted_tuples(
            spark.read.schema(df.schema).parquet(str(root))
        )

    assert read_partitions_and_rows(tmp_path / "tasks") == read_partitions_and_rows(
        tmp_path / "spark"
    )
