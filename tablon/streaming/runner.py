"""Helpers for reading input tables as streams and writing micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablon.scratch import cached, resolve_hadoop_path, scratch_scope
from tablon.sources.tables import SCHEMAS, table_path

# Without a limit, the first micro-batch would be the whole backlog.
BYTES_PER_BATCH = 256 * 2**30

BatchWriter = Callable[[DataFrame, str], None]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    path = table_path(data_dir, name)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).isFile():
        # The file source requires a directory or a glob, so turn a single file's path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.schema(SCHEMAS[name]).options(**rate_limit).parquet(path)


def run_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    output_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run the streaming query, calling ``write_batch(batch, label)`` for each micro-batch.

    A batch replayed after a restart has the same label, which versioned tables use as an idempotency key to
    skip it.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch, f"batch{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stateful_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    output_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Like :func:`run_stream`, but for stateful queries. Each batch is cached so ``write_batch`` can reuse it.

    State is committed as a batch is evaluated, so each batch is fully evaluated even if ``write_batch`` then
    skips it as a replay. Empty batches are not written.
    """

    def evaluate_and_write(batch: DataFrame, label: str) -> None:
        with cached(batch) as cached_batch:
            if cached_batch.count() > 0:
                write_batch(cached_batch, label)

    run_stream(stream, evaluate_and_write, output_dir, interval, output_mode)
