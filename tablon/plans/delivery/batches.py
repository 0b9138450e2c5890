"""Batch adverts into JSON arrays (100 per batch by default) and handle failed deliveries.

This module does not send anything. An external sender records delivery receipts, and a batch counts as
delivered if its latest receipt has status 200.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    least,
    lit,
    max_by,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructType

from tablon.functions.json import mark_numbers, value_text
from tablon.functions.numbers import floor_div, percentage
from tablon.functions.status import is_ok
from tablon.functions.text import to_single_line
from tablon.operators.batching import (
    BATCH_SIZE,
    batch_globally,
    batch_by_key,
    to_json_array,
)
from tablon.operators.documents import parse_json_array
from tablon.operators.groups import join_group_values
from tablon.scratch import cached, materialize, resolve_output_folder
from tablon.sinks.run_files import (
    RUN_PARTITION_COLUMNS,
    RunFiles,
    RunLedger,
    compute_run_digests,
    add_run_name,
)
from tablon.sinks.versioned import VersionedTable, publish
from tablon.sources.adverts import current_adverts
from tablon.sources.outbox import select_advert_texts, filter_rows_without_text
from tablon.sources.results_folder import list_files, read_error_lines
from tablon.sources.tables import read_optional_table, read_table, read_tables

BATCH_KEY = ("run_id", "batch_no")

_LINE_SCHEMA = "run_id bigint, name string, line string"


def get_latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return each batch's number of ``attempts``, with the ``status`` and ``refused`` id count of the latest one."""
    rejected_count = coalesce(
        array_size(array_distinct(array_compact("rejected_ids"))), lit(0)
    )
    attempts = receipts.select(
        "receipt_id", *BATCH_KEY, "sent_at", "status", rejected_count.alias("refused")
    ).distinct()
    latest = max_by(struct("status", "refused"), struct("sent_at", "receipt_id"))
    per_batch = attempts.groupBy(*BATCH_KEY).agg(
        count("*").alias("attempts"), latest.alias("last")
    )
    return per_batch.select(*BATCH_KEY, "attempts", "last.*")


def build_run_batches(
    outbox: DataFrame, receipts: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch each run's adverts in queue order into JSON arrays of ``batch_size``, flagging ``failed`` deliveries."""
    members = col("members")
    batches = batch_by_key(select_advert_texts(outbox), ["run_id"], "seq", batch_size)
    return batches.join(get_latest_receipts(receipts), list(BATCH_KEY), "left").select(
        "run_id",
        col("batch_no").cast("int"),
        array_size(members).alias("adverts"),
        array_min(members["seq"]).alias("first_seq"),
        array_max(members["seq"]).alias("last_seq"),
        to_json_array(members["text"]).alias("payload"),
        "status",
        (~is_ok()).alias("failed"),
    )


def split_batch_lines(lines: DataFrame) -> DataFrame:
    """Explode the JSON arrays in the ``line`` column into one row per ``advert``, with a 1-based ``position``.

    A line that is not a valid array yields a single row at position 0 with ``readable`` set to false.
    ``line`` is retained on those rows and is null on all others.
    """
    line = mark_numbers(col("line"))
    parsed = parse_json_array(lines, line, StructType().add("id", StringType()))
    is_readable = col("elements").isNotNull()
    adverts = zip_with(
        from_json(line, "array<string>"),
        "elements",
        lambda text, fields: struct(
            value_text(text).alias("advert"),
            value_text(fields["id"]).alias("advert_key"),
        ),
    )
    return (
        parsed.select(
            *lines.columns,
            is_readable.alias("readable"),
            when(is_readable, adverts).alias("adverts"),
        )
        .withColumn("line", when(~col("readable"), col("line")))
        .select("*", posexplode_outer("adverts").alias("index", "item"))
        .filter(col("index").isNotNull() | ~col("readable"))
        .select(
            *lines.columns,
            coalesce(col("index") + 1, lit(0)).alias("position"),
            "readable",
            "item.*",
        )
    )


def compute_delivery_rates(
    outbox: DataFrame, receipts: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the count and percentage of each run's adverts that were delivered and not rejected.

    Batch sizes are derived from the run's advert count, which avoids building the batches.
    """
    advert_count = col("adverts")
    queued = (
        select_advert_texts(outbox)
        .dropna(subset="text")
        .groupBy("run_id")
        .agg(count("*").alias("adverts"))
    )
    queued = queued.withColumn(
        "batches", floor_div(advert_count + batch_size - 1, batch_size)
    )
    actual_batch_size = least(
        lit(batch_size), advert_count - col("batch_no").cast("bigint") * batch_size
    )
    rejected_count = least("refused", actual_batch_size)
    outcomes = (
        join_group_values(get_latest_receipts(receipts), queued, ["run_id"], "inner")
        .filter(col("batch_no").between(0, col("batches") - 1))
        .groupBy("run_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            count_if(is_ok()).alias("delivered_batches"),
            F.sum(when(is_ok(), rejected_count)).alias("rejected"),
            F.sum(when(is_ok(), actual_batch_size - rejected_count)).alias("inserted"),
        )
    )
    run_stats = queued.join(outcomes, "run_id", "left").fillna(0, outcomes.columns[1:])
    return run_stats.withColumn("efficiency_pct", percentage("inserted", "adverts"))


def build_catalogue_batches(
    observations: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Serialize all current property adverts into JSON arrays of ``batch_size`` documents, ordered by advert id."""
    document = struct(
        col("advert_id").alias("id"),
        col("unit_type").alias("typeId"),
        array(struct("operation", "price")).alias("transactions"),
        "address",
        col("published_on").cast("string").alias("date"),
        "description",
    )
    adverts = current_adverts(
        observations,
        "unit_type",
        "operation",
        "price",
        "address",
        "published_on",
        "description",
    )
    serialized = adverts.select(
        "advert_id", to_json(document, {"ignoreNullFields": "false"}).alias("text")
    )
    members = col("members")
    return batch_globally(serialized, "advert_id", batch_size).select(
        "batch_no",
        array_size(members).alias("adverts"),
        array_min(members["advert_id"]).alias("first_advert_id"),
        array_max(members["advert_id"]).alias("last_advert_id"),
        to_json_array(members["text"]).alias("payload"),
    )


class ErrorFiles:
    """Per-run text files of failed payloads, with one payload per line and no metadata.

    Lines do not include a batch number, so a sidecar table maps each line's digest to its batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = RunLedger(spark, folder)
        self._lines = RunFiles(
            self._ledger, "failed_batches", _LINE_SCHEMA, RUN_PARTITION_COLUMNS, "text"
        )
        self._numbers = RunFiles(
            self._ledger,
            "failed_batch_numbers",
            "run_id bigint, batch_no int, digest string",
        )

    def keep_failed(self, batches: DataFrame, runs: DataFrame) -> None:
        """Write the failed batches from :func:`build_run_batches` to per-run error files, skipping unchanged runs."""
        line = when(col("failed"), to_single_line("payload"))
        with_run_name = add_run_name(
            batches.select(*BATCH_KEY, line.alias("line")), runs, "jsonError"
        )
        with cached(with_run_name.withColumn("digest", sha2("line", 256))) as lines:
            with self._ledger.revise(
                compute_run_digests(lines, "batch_no", "name", "digest")
            ) as revision:
                if revision.runs:
                    for files in (self._lines, self._numbers):
                        files.write(
                            revision.select(lines).dropna(subset="line"), revision
                        )

    def read(self) -> DataFrame:
        """Return the ``run_id``, ``batch_no`` and ``line`` of every stored batch."""
        lines = (
            self._lines.read()
            .withColumn("digest", sha2("line", 256))
            .dropDuplicates(["run_id", "digest"])
        )
        return lines.join(self._numbers.read(), ["run_id", "digest"], "left").select(
            *BATCH_KEY, "line"
        )


def read_fetcher_error_lines(folder: str, runs: DataFrame) -> DataFrame:
    """Read the fetcher's error files with the same schema as :meth:`ErrorFiles.read`. ``batch_no`` is always null."""
    files = list_files(folder, runs).filter(col("kind") == "jsonError")
    lines = read_error_lines(
        runs.sparkSession, [f"{folder}/{file.path}" for file in files.collect()]
    )
    return lines.join(files, "file_id").select(
        "run_id", lit(None).cast("int").alias("batch_no"), "line"
    )


def deliver_advert_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split each run's queued adverts into batches, and write the undelivered batches to ``failed_batches``.

    Rows with no advert text are written to the ``adverts_without_text`` table.
    """
    folder = resolve_output_folder(spark, output)
    outbox, receipts = read_tables(
        spark, data_dir, "advert_outbox", "delivery_receipts"
    )
    publish(filter_rows_without_text(outbox), folder, "adverts_without_text")
    batches = build_run_batches(outbox, receipts, batch_size)
    ErrorFiles(spark, folder).keep_failed(
        batches, read_table(spark, data_dir, "crawl_runs")
    )
    return batches


def replay_failed_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
    fetcher_folder: str | None = None,
) -> DataFrame:
    """Refresh ``failed_batches``, read its lines back and write their adverts to ``resend``.

    The fetcher's error files under ``fetcher_folder`` are also replayed. Lines that are not valid JSON arrays
    are written unchanged to the ``unreadable_batches`` table.
    """
    folder = resolve_output_folder(spark, output)
    outbox, receipts = read_tables(
        spark, data_dir, "advert_outbox", "delivery_receipts"
    )
    runs = read_optional_table(spark, data_dir, "crawl_runs")
    error_files = ErrorFiles(spark, folder)
    error_files.keep_failed(build_run_batches(outbox, receipts, batch_size), runs)

    delivered_batches = get_latest_receipts(receipts).filter(is_ok())
    lines = error_files.read().join(delivered_batches, list(BATCH_KEY), "left_anti")
    if fetcher_folder:
        lines = lines.union(read_fetcher_error_lines(fetcher_folder, runs))
    with cached(split_batch_lines(lines)) as exploded:
        resend = publish(exploded.filter("readable").drop("line"), folder, "resend")
        unreadable = publish(
            exploded.filter(~col("readable")).drop("advert"),
            folder,
            "unreadable_batches",
        )
    report_columns = [*BATCH_KEY, "position", "readable", "advert_key"]
    return resend.select(report_columns).union(unreadable.select(report_columns))


def delivery_efficiency(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Report the percentage of each run's queued adverts that the receiver accepted."""
    outbox, receipts = read_tables(
        spark, data_dir, "advert_outbox", "delivery_receipts"
    )
    return compute_delivery_rates(outbox, receipts, batch_size)


def advert_json_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Export the full property catalogue to ``advert_batches`` as text files with one JSON array per line."""
    batches = materialize(
        build_catalogue_batches(
            read_table(spark, data_dir, "property_adverts"), batch_size
        )
    )
    export_table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/advert_batches",
        file_format="text",
    )
    export_table.replace(batches.select("payload"))
    return batches
