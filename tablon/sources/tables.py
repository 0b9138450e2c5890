"""Input table schemas and readers. Each table is stored as ``NAME.parquet``, either a file or a directory.

Schemas are explicit, so jobs skip schema inference and a stream can start on an empty directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tablon.operators.partitioning import repartition_small_input
from tablon.scratch import exists
from tablon.session import create_empty_df
from tablon.sources.listing_fields import FIELD_NAMES

_REQUEST_SCHEMA = (
    "request_id bigint, run_id bigint, region string, page_no int, item_offset int, status int, "
    "fetched_at timestamp, landed_at timestamp"
)
_LISTING_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in FIELD_NAMES)

SCHEMAS = {
    "places": "line_no bigint, line string",
    "crawl_runs": "run_id bigint, portal string, started_at timestamp, ended_at timestamp",
    "request_log": f"{_REQUEST_SCHEMA}, total_items int, elapsed_ms int",
    "search_responses": f"{_REQUEST_SCHEMA}, body string",
    "renamed_responses": f"{_REQUEST_SCHEMA}, body string",
    "pages": "page_id bigint, url string, html string",
    "listing_exports": f"line_id bigint, run_id bigint, written_at timestamp, {_LISTING_FIELDS_SCHEMA}",
    "advert_outbox": "seq bigint, run_id bigint, queued_at timestamp, advert_json string, advert_bytes binary",
    "delivery_receipts": (
        "receipt_id bigint, run_id bigint, batch_no int, sent_at timestamp, status int, rejected_ids array<string>"
    ),
    "property_adverts": (
        "advert_id bigint, seen_at timestamp, portal string, advertiser_id bigint, advertiser_type string, "
        "phone string, operation string, unit_type string, price decimal(12,2), area_m2 int, rooms int, "
        "bathrooms int, built_year int, features array<string>, address string, neighborhood string, city string, "
        "lat double, lng double, asset_ref string, photos array<string>, description string, published_on date"
    ),
    "used_adverts": (
        "advert_id bigint, seen_at timestamp, portal string, advertiser_id bigint, phone string, vertical string, "
        "category string, brand string, model string, made_year int, mileage_km int, wear string, "
        "price decimal(12,2), view_count int, city string, asset_ref string, published_on date"
    ),
    "crm_customers": (
        "customer_id bigint, sector string, full_name string, phone string, city string, customer_since date, "
        "known_assets array<string>"
    ),
    "tax_declarations": (
        "declaration_id bigint, taxpayer_id bigint, tax_year int, income_kind string, filed_at timestamp, "
        "phone string, amount decimal(12,2)"
    ),
    "reviews": (
        "review_id bigint, establishment_id bigint, kind string, city string, posted_at timestamp, score int, "
        "text string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table without deduplicating it."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist."""
    table_exists = exists(spark, table_path(data_dir, name))
    return (
        read_table(spark, data_dir, name)
        if table_exists
        else create_empty_df(spark, SCHEMAS[name])
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a JSON or HTML table, repartitioning small inputs because parsing costs far more than file size suggests."""
    return repartition_small_input(read_table(spark, data_dir, name))
