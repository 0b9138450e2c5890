"""Helpers for running NumPy code in Spark tasks on size-bounded batches."""

import itertools
import pickle
import threading
import weakref
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablon.llm.arrays import lengths_to_offsets, run_lengths, run_starts
from tablon.scratch import materialize
from tablon.shipping import ship_library

Columns = Mapping[str, np.ndarray | pa.Array | list]
Result = TypeVar("Result")

TEXT_BYTES_PER_BATCH = 2 << 20

_TRIM_COMMAND = "systemTrimNativeHeap"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Jobs may share a session across threads; the last context to exit restores the session's original setting.
_saved_cleanup_settings: weakref.WeakKeyDictionary[SparkSession, list[str]] = (
    weakref.WeakKeyDictionary()
)
_cleanup_lock = threading.Lock()


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    batch_bytes: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to text batches of about ``batch_bytes``."""
    ship_library(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            func(texts[text_slice]) for text_slice in text_slices(texts, batch_bytes)
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(chunk, arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    result = annotate_batch(valid_text())
    return docs.withColumns({name: result[name] for name in spark_schema.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column mappings, filling omitted columns with nulls."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            count = len(next(iter(columns.values())))
            missing = {
                field.name: pa.nulls(count, field.type)
                for field in arrow_schema
                if field.name not in columns
            }
            if count:
                yield pa.RecordBatch.from_pydict({**columns, **missing}, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_bytes: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Apply ``func`` to record batches holding about ``batch_bytes`` of ``text`` each."""

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for text_slice in text_slices(batch["text"], batch_bytes):
                yield from func(batch[text_slice])

    return map_batches(docs, map_slices, schema)


def text_slices(
    texts: pa.Array, batch_bytes: int = TEXT_BYTES_PER_BATCH
) -> list[slice]:
    """Split a batch on row boundaries into slices that exceed ``batch_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(lengths_to_offsets(lengths)[:-1] // batch_bytes).tolist()
    return [slice(*bounds) for bounds in itertools.pairwise([*starts, len(texts)])]


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy have separate allocators and cannot share freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_jvm_memory(spark: SparkSession) -> None:
    """Release the driver JVM's unused native memory to the OS. Does nothing if the JVM lacks the trim command.

    Compiling code for many query plans leaves hundreds of megabytes in the C allocator, which GC cannot reclaim.
    """
    jvm = spark._jvm
    with suppress(Py4JError):
        # Use reflection: the MBeanServer implementation class is not exported, so Py4J cannot resolve the method.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        arguments = spark.sparkContext._gateway.new_array(
            jvm.java.lang.Object, invoke_method.getParameterCount()
        )
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = _TRIM_COMMAND
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple[int, ...], Iterator[pa.RecordBatch]]]:
    """Yield the key and a batch iterator for each group in a partition sorted by the integer ``keys``."""

    def iter_runs() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            starts = run_starts(*key_columns)
            for start, length in zip(starts, run_lengths(starts, len(batch))):
                yield tuple(int(column[start]) for column in key_columns), batch.slice(
                    start, length
                )

    for key, runs in itertools.groupby(iter_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), runs)


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], Result]) -> Result:
    """Fit a small model to a bounded sample on a single executor."""
    schema = to_arrow_schema(sample.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batches = list(batches)
        yield {
            "model": [
                pickle.dumps(
                    fit(
                        pa.Table.from_batches(batches)
                        if batches
                        else schema.empty_table()
                    )
                )
            ]
        }

    row = map_batches(sample.repartition(1), fit_partition, "model binary").first()
    return pickle.loads(row.model) if row else fit(schema.empty_table())


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder, then release the shuffle files and memory used to compute it."""
    with freeing_shuffles(df.sparkSession):
        materialized = materialize(df)
    release_jvm_memory(df.sparkSession)
    return materialized


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup, so each action in the block deletes its shuffle files as soon as it finishes."""
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings[spark].pop()
            )
