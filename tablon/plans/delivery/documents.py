"""Validate queued advert documents against the required keys and allowed values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    forall,
    from_json,
    inline,
    json_object_keys,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tablon.functions.domains import ADVERT_KEYS, OPERATIONS, UNIT_TYPES
from tablon.functions.json import mark_numbers, value_text
from tablon.operators.documents import parse_json_object
from tablon.scratch import cached, resolve_output_folder
from tablon.sinks.versioned import publish
from tablon.sources.outbox import advert_text
from tablon.sources.tables import read_documents

_TRANSACTION_SCHEMA = (
    StructType().add("operation", StringType()).add("price", DoubleType())
)
_DOCUMENT_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("typeId", StringType())
    .add("address", StructType().add("city", StringType()))
    .add("transactions", ArrayType(_TRANSACTION_SCHEMA))
)
_LOADED_COLUMNS = ("advert_key", "unit_type", "city", "buy_price", "rent_price")


def validate_documents(outbox: DataFrame) -> DataFrame:
    """Validate each queued row and set ``verdict`` to ``ok`` or the name of the first failed check.

    Valid rows get the typed advert columns; only invalid rows retain their raw text and bytes.
    """
    document = col("document")
    transactions = col("document.transactions")
    operations_valid = forall(
        transactions, lambda transaction: transaction["operation"].isin(*OPERATIONS)
    )
    checks = {
        "unreadable": document.isNotNull(),
        "missing_keys": array_size(array_except(lit(list(ADVERT_KEYS)), "keys")) == 0,
        "bad_unit_type": document["typeId"].isin(*UNIT_TYPES),
        "bad_operation": (array_size(transactions) > 0) & operations_valid,
    }
    verdict = coalesce(
        *[when(~passed.eqNullSafe(True), name) for name, passed in checks.items()],
        lit("ok"),
    )

    def min_price(operation: str) -> Column:
        return array_min(
            F.filter(
                transactions, lambda transaction: transaction["operation"] == operation
            )["price"]
        )

    values = [
        _extract_text("id"),
        document["typeId"],
        _extract_text("address", "city"),
        *map(min_price, OPERATIONS),
    ]
    is_valid = col("verdict") == "ok"
    return (
        _parse_document_and_keys(outbox, _DOCUMENT_SCHEMA)
        .withColumn("verdict", verdict)
        .select(
            "seq",
            "run_id",
            "verdict",
            *[
                when(is_valid, value).alias(name)
                for name, value in zip(_LOADED_COLUMNS, values)
            ],
            *[
                when(~is_valid, col(name)).alias(name)
                for name in ("advert_json", "advert_bytes")
            ],
        )
    )


def count_missing_keys(outbox: DataFrame) -> DataFrame:
    """Count, per run and required key, the parseable documents where the key is absent and where it is null."""
    schema = StructType([StructField(key, StringType()) for key in ADVERT_KEYS])

    def build_key_stats(key: str) -> Column:
        is_present = array_contains("keys", key)
        return struct(
            lit(key).alias("key_name"),
            count("*").alias("documents"),
            count_if(~is_present).alias("absent"),
            count_if(is_present & col("document")[key].isNull()).alias("null_valued"),
        )

    documents = _parse_document_and_keys(outbox, schema).filter(
        col("document").isNotNull()
    )
    per_run = documents.groupBy("run_id").agg(
        array(*[build_key_stats(key) for key in ADVERT_KEYS]).alias("gaps")
    )
    return per_run.select("run_id", inline("gaps"))


def _extract_text(*path: str) -> Column:
    """Extract a field of ``document`` as a string.

    The document is parsed without number markers so that prices stay numeric. A value that may contain a
    reformatted number is therefore re-parsed with markers.
    """
    value = col(".".join(["document", *path]))
    marked = mark_numbers(advert_text())
    for key in path:
        marked = from_json(marked, f"{key} string")[key]
    return when(value.rlike("[0-9]E|Infinity"), value_text(marked)).otherwise(value)


def _parse_document_and_keys(outbox: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed ``document`` and its top-level ``keys``, both null unless the text is a valid JSON object."""
    parsed = parse_json_object(outbox, advert_text(), schema)
    return parsed.withColumn(
        "keys", when(col("document").isNotNull(), json_object_keys(advert_text()))
    )


def load_advert_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid documents into ``adverts`` and invalid ones into ``quarantine``; return the validation results."""
    folder = resolve_output_folder(spark, output)
    is_valid = col("verdict") == "ok"
    with cached(
        validate_documents(read_documents(spark, data_dir, "advert_outbox"))
    ) as validated:
        adverts = publish(
            validated.filter(is_valid).select("seq", "run_id", *_LOADED_COLUMNS),
            folder,
            "adverts",
        )
        quarantine = publish(
            validated.filter(~is_valid).drop(*_LOADED_COLUMNS), folder, "quarantine"
        )
    results = adverts.withColumn("verdict", lit("ok")).unionByName(
        quarantine, allowMissingColumns=True
    )
    return results.select("seq", "verdict", *_LOADED_COLUMNS)


def advert_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and null required keys in each run's documents."""
    return count_missing_keys(read_documents(spark, data_dir, "advert_outbox"))
