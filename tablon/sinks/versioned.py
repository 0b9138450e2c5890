"""Versioned Parquet tables with atomic commits.

Every write goes to a new ``table_version=...`` folder and is committed by a small numbered manifest in ``_log``.
A job that fails mid-write therefore leaves the table unchanged, and readers always see a consistent snapshot.
Appended versions are compacted as they accumulate, so the number of live folders stays small as history grows.
Nothing is overwritten or deleted; :meth:`VersionedTable.superseded` lists what a retention policy may remove.
Concurrent writers are not supported.
"""

import bisect
import json
import logging
import secrets
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tablon.functions.numbers import floor_div
from tablon.operators.groups import get_latest_per_key
from tablon.scratch import exists, glob, resolve_hadoop_path, resolve_output_folder
from tablon.session import create_empty_df

logger = logging.getLogger(__name__)

VERSION_COLUMN = "table_version"
MAX_LIVE_VERSIONS = 16

_BUCKET, _BUCKETS = "table_bucket", 1024
# Only recent writes are ever retried or still awaiting confirmation.
_MAX_RETAINED_LABELS = 64


class Buckets(NamedTuple):
    """Range bucketing on an integer column, with one subfolder per ``span`` consecutive values.

    Ids that are close in time share a bucket.
    """

    column: str
    span: int

    def number(self) -> Column:
        """Return each row's bucket number. Numbers wrap around, which caps the bucket count for sparse ids."""
        return pmod(floor_div(col(self.column), self.span), lit(_BUCKETS)).alias(
            _BUCKET
        )


RUN_BUCKETS = Buckets("run_id", 32)


@dataclass(frozen=True)
class _TableState:
    """The live ``folders`` with their sizes in bytes and the ``labels`` of recent writes, both oldest first."""

    folders: dict[str, int] = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class VersionedTable:
    """A table consisting of its latest full snapshot and the rows appended since.

    ``merge`` turns appends into merge-on-read upserts: it reduces the rows of any consecutive versions, ordered by
    ``table_version``, to one row per key. The cost of an upsert thus depends on the batch size, not the table size.
    With ``confirmed_by``, a write becomes visible only once that table has a write with the same label, which makes
    writing to both tables atomic. The ``buckets`` column must be part of the key.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    confirmed_by: "VersionedTable | None" = None
    file_format: str = "parquet"
    buckets: Buckets | None = None

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, unaffected by later writes."""
        return self._read(list(self._current()[1].folders))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Like :meth:`read`, but pruned to the buckets that ``df`` maps to. Files in other buckets are not listed."""
        bucket_ids = [
            bucket
            for (bucket,) in df.select(self.buckets.number()).distinct().collect()
        ]
        return self._read(list(self._current()[1].folders), bucket_ids)

    def replace(self, df: DataFrame, label: str = "table") -> None:
        """Replace the contents of the table with ``df``."""
        version, previous_state = self._current()
        self._commit(
            version + 1,
            previous_state,
            self._write(df, f"{version + 1:09d}-{label}"),
            label,
        )

    def add(self, df: DataFrame, label: str) -> None:
        """Append ``df`` unless a recent write used ``label``. With ``merge``, ``df`` must have one row per key."""
        version, previous_state = self._current()
        if label not in previous_state.labels:
            folders = self._compacted(previous_state.folders, version) | self._write(
                df, f"{version + 1:09d}-{label}"
            )
            self._commit(version + 1, previous_state, folders, label)

    def superseded(self) -> list[str]:
        """List the folders that no new reader needs, including those of failed writes. Call only between writes."""
        live_folders = self._current()[1].folders
        return [
            path
            for path in glob(self.spark, f"{self.path}/{VERSION_COLUMN}=*")
            if path.rpartition("/")[2] not in live_folders
        ]

    def _compacted(self, folders: dict[str, int], version: int) -> dict[str, int]:
        """Compact the newest folders into one when ``MAX_LIVE_VERSIONS`` is reached, and return the live folders.

        Compaction starts at the first folder that is no larger than all later ones combined. A row is thus rewritten
        only when its folder at least doubles in size, which keeps write amplification logarithmic.
        """
        names = list(folders)
        sizes = list(folders.values())
        start = next(
            (
                index
                for index, size in enumerate(sizes[:-1])
                if size <= sum(sizes[index + 1 :])
            ),
            None,
        )
        if len(folders) < MAX_LIVE_VERSIONS or start is None:
            return folders
        return dict(zip(names[:start], sizes)) | self._write(
            self._read(names[start:]), f"{version:09d}-compacted", True
        )

    def _read(
        self, folders: list[str], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if bucket_ids is not None:
            bucket_pattern = f"{_BUCKET}={{{','.join(map(str, bucket_ids))}}}"
            paths = [
                bucket_path
                for path in paths
                for bucket_path in glob(self.spark, f"{path}/{bucket_pattern}")
            ]
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(f"{self.schema}, {VERSION_COLUMN} string")
        df = reader.load(paths, self.file_format).drop(_BUCKET)
        if self.merge and len(folders) > 1:
            df = self.merge(df)
        return (
            df.drop(VERSION_COLUMN)
            if self.schema is None
            else df.select(StructType.fromDDL(self.schema).names)
        )

    def _write(
        self, df: DataFrame, version_name: str, rebalance: bool = False
    ) -> dict[str, int]:
        folder = f"{VERSION_COLUMN}={version_name}-{secrets.token_hex(4)}"
        partition_by = list(self.partition_by)
        if self.buckets:
            df = df.select("*", self.buckets.number())
            partition_by = [_BUCKET, *partition_by]
        if self.buckets or rebalance:
            df = df.hint("rebalance", *partition_by)
        df.write.save(
            f"{self.path}/{folder}", self.file_format, partitionBy=partition_by or None
        )
        logger.info("wrote %s/%s", self.path, folder)
        file_system, hadoop_path = resolve_hadoop_path(
            self.spark, f"{self.path}/{folder}"
        )
        return {folder: file_system.getContentSummary(hadoop_path).getLength()}

    def _commit(
        self,
        version: int,
        previous_state: _TableState,
        folders: dict[str, int],
        label: str,
    ) -> None:
        new_state = _TableState(
            folders, [*previous_state.labels, label][-_MAX_RETAINED_LABELS:]
        )
        file_system, temp_path = resolve_hadoop_path(
            self.spark, f"{self._manifest(version)}.{secrets.token_hex(4)}"
        )
        stream = file_system.create(temp_path, False)
        stream.write(
            json.dumps(
                {"before": asdict(previous_state), "after": asdict(new_state)}
            ).encode()
        )
        stream.close()
        manifest_path = resolve_hadoop_path(self.spark, self._manifest(version))[1]
        if file_system.exists(manifest_path) or not file_system.rename(
            temp_path, manifest_path
        ):
            raise RuntimeError(f"another job is writing to {self.path}")

    def _current(self) -> tuple[int, _TableState]:
        """Return the latest manifest version and the committed state. Versions have no gaps, so binary search works."""

        def is_manifest_missing(version: int) -> bool:
            return not exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_manifest_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_manifest_missing
            )
            - 1
        )
        if version == 0:
            return 0, _TableState()
        file_system, manifest_path = resolve_hadoop_path(
            self.spark, self._manifest(version)
        )
        stream = file_system.open(manifest_path)
        try:
            states = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        is_confirmed = (
            self.confirmed_by is None
            or states["after"]["labels"][-1] in self.confirmed_by._current()[1].labels
        )
        return version, _TableState(**states["after" if is_confirmed else "before"])

    def _manifest(self, version: int) -> str:
        return f"{self.path}/_log/{version:09d}.json"


def open_upsert_table(
    spark: SparkSession,
    path: str,
    schema: str,
    key_columns: Sequence[str],
    buckets: Buckets | None = None,
) -> VersionedTable:
    """Open a versioned table that upserts added rows on ``key_columns``."""
    return VersionedTable(
        spark,
        path,
        schema,
        merge=lambda df: get_latest_per_key(df, key_columns, [VERSION_COLUMN]),
        buckets=buckets,
    )


def publish(
    df: DataFrame, output: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table ``name`` in the output folder with ``df`` and return the stored table."""
    spark = df.sparkSession
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/{name}",
        df.schema.toDDL(),
        partition_by,
    )
    table.replace(df)
    return table.read()


def read_published(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest published version of the table ``name`` from a job's output folder."""
    return VersionedTable(
        spark, f"{resolve_output_folder(spark, output)}/{name}"
    ).read()
