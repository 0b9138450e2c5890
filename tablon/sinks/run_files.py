"""Incremental outputs that rewrite only the runs whose input has changed.

Each write creates a ``revision=...`` folder with the full output of those runs. A ledger then records each run's
revision and input digest, and readers load a run only from its recorded revision. Reruns, interrupted jobs and
late-arriving rows therefore give the same result as a full recompute, and nothing is deleted.
"""

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablon.functions.bitmaps import block_index, bitmap_word_agg
from tablon.functions.utc import UNKNOWN_TIMESTAMP, run_stamp
from tablon.scratch import exists, glob, resolve_hadoop_path
from tablon.session import bulk_file_listing, create_empty_df
from tablon.sinks.parquet_folders import write_partitioned_parquet
from tablon.sinks.versioned import open_upsert_table

RUN_PARTITION_COLUMNS = ("run_id", "name")

# Above this many runs, use a join instead of an IN list, which would bloat every plan and task.
_MAX_LISTED_RUNS = 1000


def add_run_name(df: DataFrame, runs: DataFrame, prefix: str) -> DataFrame:
    """Add a ``name`` column: ``prefix`` followed by the run's start time, or by ``unknown`` if it has none."""
    run_timestamps = runs.select("run_id", run_stamp("started_at").alias("name"))
    name = concat(lit(prefix), coalesce("name", lit(UNKNOWN_TIMESTAMP)))
    return df.join(run_timestamps, "run_id", "left").withColumn("name", name)


def change_suffix(
    spark: SparkSession, folder_pattern: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the part files from Spark's text writer so that their suffix matches their content."""
    file_system = resolve_hadoop_path(spark, folder_pattern)[0]
    make_path = spark._jvm.org.apache.hadoop.fs.Path
    for part_file in glob(spark, f"{folder_pattern}/part-*{old_suffix}"):
        file_system.rename(
            make_path(part_file),
            make_path(part_file.removesuffix(old_suffix) + new_suffix),
        )


def compute_run_digests(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Compute an order-independent ``digest`` of ``columns`` per ``run_id``. Input rows must be distinct."""
    return df.groupBy("run_id").agg(bit_xor(xxhash64(*columns)).alias("digest"))


def build_request_bitmaps(requests: DataFrame) -> DataFrame:
    """Encode each run's request ids as a bitmap of ``block`` and ``word``.

    Rows that share an id are exact duplicates, so the ids alone identify the input.
    """
    return requests.groupBy("run_id", block_index("request_id")).agg(
        bitmap_word_agg("request_id").alias("word")
    )


@dataclass(frozen=True)
class Revision:
    """A single write, identified by ``name``, that replaces the output of ``runs``."""

    name: str
    key: str
    runs: list[int]

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to this revision's runs without a shuffle. The id or range predicate is pushed down to the scan."""
        if len(self.runs) <= _MAX_LISTED_RUNS:
            return df.filter(
                f"{self.key} IN ({', '.join(f'{run}L' for run in self.runs)})"
            )
        non_null_runs = [run for run in self.runs if run is not None]
        runs_df = df.sparkSession.createDataFrame(pa.table({self.key: non_null_runs}))
        in_range_df = df.filter(
            col(self.key).between(min(non_null_runs), max(non_null_runs))
        )
        return in_range_df.join(broadcast(runs_df), self.key, "left_semi").select(
            df.columns
        )


class RunLedger:
    """Tracks each run's current revision in the ``revisions`` table of a job's output folder.

    Runs are identified by the bigint column ``key``. Their ids and folder paths are collected to the driver.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str = "run_id"):
        self.spark = spark
        self.folder = folder
        self.key = key
        self._schema = (
            f"{key} bigint, digest bigint, revision string, runs_in_revision int"
        )
        self._table = open_upsert_table(
            spark, f"{folder}/revisions", self._schema, [key]
        )

    @contextmanager
    def revise(self, digests: DataFrame) -> Iterator[Revision]:
        """Start a revision of the runs whose ``digest`` is new, changed or null, and commit it on successful exit."""
        changed_runs = digests.join(
            self._table.read(), [self.key, "digest"], "left_anti"
        )
        changed_runs = changed_runs.select(
            self.key, col("digest").cast("bigint")
        ).toArrow()
        name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}{secrets.token_hex(2)}"
        yield Revision(name, self.key, changed_runs[self.key].to_pylist())
        if len(changed_runs):
            revision_columns = {
                "revision": lit(name),
                "runs_in_revision": lit(len(changed_runs)),
            }
            self._table.add(
                self.spark.createDataFrame(changed_runs)
                .coalesce(1)
                .withColumns(revision_columns),
                name,
            )

    def live_revisions(self) -> dict[str, list[int] | None]:
        """Map each revision still in use to its current runs, or to ``None`` if all of its runs are current."""
        revisions = (
            self._table.read()
            .groupBy("revision", "runs_in_revision")
            .agg(collect_list(self.key))
        )
        return {
            revision: runs if len(runs) < total_runs else None
            for revision, total_runs, runs in revisions.collect()
        }

    def current_folders(self, name: str, depth: int = 0) -> list[str]:
        """List the folders that together contain exactly the current files of the output ``name``.

        ``depth`` is the number of partition levels between a revision folder and its run folders.
        """
        folders = []
        for revision, runs in self.live_revisions().items():
            if runs:
                folders += glob(
                    self.spark,
                    self._run_folders(
                        name, revision, depth, f"{{{','.join(map(str, runs))}}}"
                    ),
                )
            elif exists(
                self.spark,
                f"{self.folder}/{name}/revision={revision}/{'*' if depth else self.key}=*",
            ):
                folders.append(f"{self.folder}/{name}/revision={revision}")
        return sorted(folders)

    def superseded(self, name: str, depth: int = 0) -> list[str]:
        """List the revision and run folders of output ``name`` that no new reader needs. Call only between writes."""
        live_revisions = self.live_revisions()
        folders = []
        for folder in glob(self.spark, f"{self.folder}/{name}/revision=*"):
            revision = folder.rpartition("=")[2]
            if revision not in live_revisions:
                folders.append(folder)
            elif current_runs := set(live_revisions[revision] or ()):
                run_folders = glob(
                    self.spark, self._run_folders(name, revision, depth, "*")
                )
                folders += [
                    path
                    for path in run_folders
                    if int(path.rpartition("=")[2]) not in current_runs
                ]
        return folders

    def _run_folders(
        self, name: str, revision: str, depth: int, run_pattern: str
    ) -> str:
        return f"{self.folder}/{name}/revision={revision}/{'*/' * depth}{self.key}={run_pattern}"


@dataclass(frozen=True)
class RunFiles:
    """A job's output ``name``, stored as plain files partitioned by the columns in ``folders``.

    The partition columns must include the ledger's key. A large run is split across many tasks and files. If
    ``folders`` is empty, which suits tables and small outputs, all runs in a revision share the same files.
    """

    ledger: RunLedger
    name: str
    schema: str
    folders: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows of all runs, unaffected by later writes."""
        ledger, partial_revisions = self.ledger, {}
        if self.folders:
            paths = ledger.current_folders(self.name, self.folders.index(ledger.key))
        else:
            live_revisions = ledger.live_revisions()
            paths = [
                f"{ledger.folder}/{self.name}/revision={revision}"
                for revision in live_revisions
            ]
            paths = [path for path in paths if exists(ledger.spark, path)]
            partial_revisions = {
                revision: runs for revision, runs in live_revisions.items() if runs
            }
        if not paths:
            return create_empty_df(ledger.spark, self.schema)
        reader = ledger.spark.read.schema(f"{self.schema}, revision string").options(
            **self.options
        )
        with bulk_file_listing(ledger.spark):
            df = reader.load(
                paths, self.file_format, basePath=f"{ledger.folder}/{self.name}"
            )
        current_df = (
            _drop_superseded_rows(df, ledger.key, partial_revisions)
            if partial_revisions
            else df
        )
        return current_df.select(StructType.fromDDL(self.schema).names)

    def write(self, df: DataFrame, revision: Revision) -> None:
        """Write ``df``, which must contain the complete output of the runs in ``revision``."""
        rebalanced_df = df.select(StructType.fromDDL(self.schema).names).hint(
            "rebalance", *self.folders
        )
        file_system, hadoop_path = resolve_hadoop_path(
            self.ledger.spark, self.path_of(revision)
        )
        uri = file_system.makeQualified(hadoop_path).toUri()
        if (
            self.folders
            and self.file_format == "parquet"
            and not self.options
            and uri.getScheme() == "file"
        ):
            write_partitioned_parquet(rebalanced_df, uri.getPath(), list(self.folders))
        else:
            writer = rebalanced_df.write.options(**self.options)
            writer.save(
                self.path_of(revision),
                self.file_format,
                partitionBy=list(self.folders) or None,
            )

    def path_of(self, revision: Revision) -> str:
        """Return the output folder for ``revision``."""
        return f"{self.ledger.folder}/{self.name}/revision={revision.name}"


def _drop_superseded_rows(
    df: DataFrame, key: str, partial_revisions: Mapping[str, list[int]]
) -> DataFrame:
    """Keep only the listed runs of each revision in ``partial_revisions``. Other revisions are kept in full."""
    records = [
        {"revision": revision, key: run, "_current": True}
        for revision, runs in partial_revisions.items()
        for run in runs
    ]
    current_runs_df = broadcast(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(records))
    )
    return df.join(current_runs_df, ["revision", key], "left").filter(
        ~col("revision").isin(*partial_revisions) | col("_current")
    )
