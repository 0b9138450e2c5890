"""Handle adverts that the receiver rejected within successfully delivered batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_distinct, col, explode, inline
from pyspark.sql.types import StructType

from tablon.functions.json import mark_numbers, value_text
from tablon.functions.status import is_ok
from tablon.operators.batching import BATCH_SIZE, batch_by_key, to_json_array
from tablon.operators.documents import parse_json_object
from tablon.operators.groups import get_latest_per_key
from tablon.plans.delivery.batches import BATCH_KEY
from tablon.scratch import materialize, resolve_output_folder
from tablon.sinks.versioned import publish
from tablon.sources.outbox import select_advert_texts
from tablon.sources.tables import read_tables

_REJECTION_KEY = [*BATCH_KEY, "advert_key"]


def get_rejected_keys(receipts: DataFrame) -> DataFrame:
    """Return each distinct ``advert_key`` rejected in a delivered batch's latest receipt, with its ``receipt_id``."""
    delivered = get_latest_per_key(
        receipts, BATCH_KEY, ["sent_at", "receipt_id"]
    ).filter(is_ok())
    keys = explode(array_distinct(array_compact("rejected_ids")))
    return delivered.select(*BATCH_KEY, "receipt_id", keys.alias("advert_key"))


def find_rejected_adverts(
    outbox: DataFrame, rejections: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the ``seq`` and ``text`` of each queued row whose top-level id was rejected in its own batch.

    Only batches with at least one rejection are parsed.
    """
    batches = batch_by_key(
        select_advert_texts(outbox), ["run_id"], "seq", batch_size
    ).join(rejections, list(BATCH_KEY), "left_semi")
    members = batches.select("run_id", col("batch_no").cast("int"), inline("members"))
    parsed = parse_json_object(
        members, mark_numbers(col("text")), StructType().add("id", "string")
    )
    return (
        parsed.withColumn("advert_key", value_text(col("document.id")))
        .join(rejections, _REJECTION_KEY)
        .select("seq", *BATCH_KEY, "receipt_id", "advert_key", "text")
    )


def resend_refused_adverts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Re-batch the adverts rejected from delivered batches into ``resend_batches``, and return those adverts.

    Rejected ids with no matching advert in their batch are written to ``unmatched_refusals``. Nothing is sent.
    """
    folder = resolve_output_folder(spark, output)
    outbox, receipts = read_tables(
        spark, data_dir, "advert_outbox", "delivery_receipts"
    )
    rejections = materialize(get_rejected_keys(receipts))
    rejected_adverts = materialize(
        find_rejected_adverts(outbox, rejections, batch_size)
    )
    publish(
        rejections.join(rejected_adverts, _REJECTION_KEY, "left_anti"),
        folder,
        "unmatched_refusals",
    )

    batches = batch_by_key(
        rejected_adverts.select("run_id", "seq", "text"), ["run_id"], "seq", batch_size
    ).select(
        "run_id",
        col("batch_no").cast("int").alias("resend_batch_no"),
        col("members.seq").alias("seqs"),
        to_json_array(col("members.text")).alias("payload"),
    )
    assignments = publish(batches, folder, "resend_batches").select(
        explode("seqs").alias("seq"), "resend_batch_no"
    )
    return rejected_adverts.withColumnRenamed("text", "document").join(
        assignments, "seq"
    )
