"""Streaming jobs over advert observations.

All state lives in the output tables. Their merges keep the earliest and latest observations, so they are
idempotent and independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from tablon.operators.groups import get_earliest_per_key
from tablon.plans.customers.retention import match_unrecorded_assets
from tablon.scratch import materialize, resolve_output_folder
from tablon.sinks.versioned import Buckets, VersionedTable
from tablon.sources.adverts import normalize_contacts
from tablon.sources.tables import read_table
from tablon.streaming.runner import run_stream, read_stream

_CURRENT_VALUE_COLUMNS = (
    "portal",
    "operation",
    "unit_type",
    "city",
    "area_m2",
    "price",
)
_CURRENT_SCHEMA = (
    "advert_id bigint, first_seen timestamp, last_seen timestamp, first_price decimal(12,2), portal string, "
    "operation string, unit_type string, city string, area_m2 int, price decimal(12,2)"
)
_ALERT_KEYS = ("customer_id", "advert_id")
_ALERT_BUCKETS = Buckets("advert_id", 2**16)
_ALERT_SCHEMA = "customer_id bigint, advert_id bigint, alerted_at timestamp, sector string, vertical string, price decimal(12,2)"


def merge_advert_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per advert with its first and last seen times, initial price and latest values."""
    return states.groupBy("advert_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        min_by("first_price", "first_seen").alias("first_price"),
        *[max_by(name, "last_seen").alias(name) for name in _CURRENT_VALUE_COLUMNS],
    )


def build_first_alerts(observations: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the earliest observation of an unrecorded asset per customer and advert, matched on ``contact``."""
    # Deduplicate each advert's observations before joining to customers.
    earliest = get_earliest_per_key(
        observations, ["advert_id", "contact", "asset_ref"], ["seen_at"]
    )
    matches = match_unrecorded_assets(earliest, customers).withColumnRenamed(
        "seen_at", "alerted_at"
    )
    return _deduplicate_alerts(
        matches.select(*_ALERT_KEYS, "alerted_at", "sector", "vertical", "price")
    )


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    return get_earliest_per_key(alerts, _ALERT_KEYS, ["alerted_at"])


def stream_current_adverts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``current_adverts``. Late data can update an advert's initial values but never its current ones."""
    output_dir = resolve_output_folder(spark, output)
    adverts = VersionedTable(
        spark,
        f"{output_dir}/current_adverts",
        _CURRENT_SCHEMA,
        merge=merge_advert_states,
    )
    states = read_stream(spark, data_dir, "property_adverts", files_per_batch).select(
        "advert_id",
        col("seen_at").alias("first_seen"),
        col("seen_at").alias("last_seen"),
        col("price").alias("first_price"),
        *_CURRENT_VALUE_COLUMNS,
    )
    run_stream(
        states,
        lambda batch, label: adverts.add(merge_advert_states(batch), label),
        output_dir,
        interval,
    )
    return adverts.read()


def stream_retention_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Add a row to ``alerts`` when a customer is first seen advertising a vehicle or product that is not on record.

    Subsequent observations are ignored. A late-arriving observation with an earlier timestamp updates the alert.
    """
    output_dir = resolve_output_folder(spark, output)
    alerts = VersionedTable(
        spark,
        f"{output_dir}/alerts",
        _ALERT_SCHEMA,
        merge=_deduplicate_alerts,
        buckets=_ALERT_BUCKETS,
    )
    customers = read_table(spark, data_dir, "crm_customers")

    def write_batch(observations: DataFrame, label: str) -> None:
        candidates = materialize(build_first_alerts(observations, customers))
        existing = alerts.read_near(candidates).select(
            *_ALERT_KEYS, col("alerted_at").alias("raised_at")
        )
        joined = candidates.join(existing, list(_ALERT_KEYS), "left")
        is_new_or_earlier = col("raised_at").isNull() | (
            col("alerted_at") < col("raised_at")
        )
        alerts.add(joined.filter(is_new_or_earlier).drop("raised_at"), label)

    columns = ("advert_id", "seen_at", "phone", "asset_ref", "vertical", "price")
    observations = normalize_contacts(
        read_stream(spark, data_dir, "used_adverts", files_per_batch).select(*columns)
    )
    run_stream(observations, write_batch, output_dir, interval)
    return alerts.read()
