"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in the folder configured by ``spark.checkpoint.dir``. Each gets a new, randomly
named subfolder, and these subfolders are the only data that this library deletes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, which may be a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in alphabetical order."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_uri = Path(tempfile.mkdtemp(prefix="tablon-")).as_uri()
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_uri)
    file_system.deleteOnExit(hadoop_path)
    context.setCheckpointDir(temp_uri)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the enclosing scope or the application exits."""
    folder = f"{get_shared_folder(spark)}/tablon-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    scope_folders = _scoped_folders.get()
    if scope_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long-running streams do not accumulate them."""
    scope_folders: list[str] = []
    token = _scoped_folders.set(scope_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            _remove_scratch(spark, folder)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder: ``output`` if provided, otherwise a new scratch folder."""
    return output.rstrip("/") if output else create_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once by writing it to Parquet in the shared folder and reading it back.

    This truncates the lineage and freezes nondeterministic columns. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics, so that estimates do not compound across loop iterations.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


class IterationState:
    """Materialized state for a loop in which each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` like :func:`materialize`, then delete the previously stored data."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        materialized = _write_and_read(rows, self._folder)
        if previous_folder:
            _remove_scratch(rows.sparkSession, previous_folder)
        return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _remove_scratch(spark: SparkSession, scratch_folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(hadoop_path, True)
