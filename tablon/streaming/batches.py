"""Build delivery batches incrementally from the advert outbox."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, first, inline, lit, when

from tablon.operators.batching import BATCH_SIZE, batch_by_key, to_json_array
from tablon.operators.groups import join_group_values
from tablon.scratch import materialize, resolve_output_folder
from tablon.sinks.versioned import RUN_BUCKETS, VersionedTable, open_upsert_table
from tablon.sources.outbox import select_advert_texts, filter_rows_without_text
from tablon.sources.tables import SCHEMAS
from tablon.streaming.runner import run_stream, read_stream

_BATCH_SCHEMA = (
    "run_id bigint, batch_no int, adverts int, seqs array<bigint>, payload string"
)
_PENDING_SCHEMA = (
    "run_id bigint, batch_no int, members array<struct<seq: bigint, text: string>>"
)


class AdvertBatcher:
    """Batch adverts per run, writing completed batches to ``batches`` and buffering the rest in ``waiting``.

    A batch is committed only once ``waiting`` has been updated under the same label, so each advert is in
    exactly one of the two tables even if the job is interrupted.
    """

    def __init__(self, spark: SparkSession, output_dir: str, size: int = BATCH_SIZE):
        self.size = size
        self.waiting = open_upsert_table(
            spark, f"{output_dir}/waiting", _PENDING_SCHEMA, ["run_id"], RUN_BUCKETS
        )
        self.batches = VersionedTable(
            spark, f"{output_dir}/batches", _BATCH_SCHEMA, confirmed_by=self.waiting
        )
        self.without_text = VersionedTable(
            spark, f"{output_dir}/adverts_without_text", SCHEMAS["advert_outbox"]
        )

    def take(self, outbox: DataFrame, label: str) -> None:
        """Append new outbox rows to the pending adverts and write all full batches."""
        self.without_text.add(filter_rows_without_text(outbox), label)
        incoming = select_advert_texts(outbox)
        pending = self.waiting.read_near(incoming).join(
            incoming.select("run_id").distinct(), "run_id", "left_semi"
        )
        batches = batch_by_key(
            pending.select("run_id", inline("members")).union(incoming),
            ["run_id"],
            "seq",
            self.size,
        )
        batches = materialize(
            join_group_values(
                batches,
                pending.select("run_id", col("batch_no").alias("first_no")),
                ["run_id"],
            )
            .withColumn(
                "batch_no", (col("batch_no") + coalesce("first_no", lit(0))).cast("int")
            )
            .drop("first_no")
        )

        is_full = array_size("members") == self.size
        still_pending = batches.groupBy("run_id").agg(
            F.max(col("batch_no") + is_full.cast("int")).alias("batch_no"),
            first(when(~is_full, col("members")), ignorenulls=True).alias("members"),
        )
        self._commit(batches.filter(is_full), still_pending, label)

    def flush(self) -> None:
        """Write each run's pending adverts as a final partial batch."""
        partial_batches = self.waiting.read().filter(array_size("members") > 0)
        cleared = partial_batches.withColumns(
            {"batch_no": col("batch_no") + 1, "members": F.slice("members", 1, 0)}
        )
        self._commit(partial_batches, cleared, f"flush{uuid.uuid4().hex}")

    def _commit(self, completed: DataFrame, pending: DataFrame, label: str) -> None:
        members = col("members")
        columns = {
            "adverts": array_size(members),
            "seqs": members["seq"],
            "payload": to_json_array(members["text"]),
        }
        self.batches.add(completed.withColumns(columns).drop("members"), label)
        self.waiting.add(pending, label)


def stream_advert_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    batch_size: int = BATCH_SIZE,
    close: bool = True,
) -> DataFrame:
    """Write each run's batches to ``batches`` as they fill, and flush partial batches when the stream ends.

    With ``close=False``, partial batches stay pending until the job is restarted.
    """
    output_dir = resolve_output_folder(spark, output)
    batcher = AdvertBatcher(spark, output_dir, batch_size)
    run_stream(
        read_stream(spark, data_dir, "advert_outbox", files_per_batch),
        batcher.take,
        output_dir,
        interval,
    )
    if close:
        batcher.flush()
    return batcher.batches.read()
