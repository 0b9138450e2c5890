"""Helpers for building test tables and comparing results, both represented as lists of dictionaries."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablon.sources.tables import SCHEMAS, table_path

Rows = list[dict]

START = datetime(2024, 5, 1, 9, 30, tzinfo=timezone.utc)


def after_start(**elapsed: float) -> datetime:
    """Return the timestamp at the given offset from :data:`START`."""
    return START + timedelta(**elapsed)


def make_request(request_id: int, **overrides) -> dict:
    """Build a request row, defaulting to a successful request for page ``request_id`` of run 1."""
    page = {
        "run_id": 1,
        "region": "Sol",
        "page_no": request_id,
        "item_offset": 50 * (request_id - 1),
    }
    return {
        "request_id": request_id,
        **page,
        "status": 200,
        "fetched_at": START,
        "landed_at": START,
        **overrides,
    }


def make_response(
    request_id: int, listings: Rows = (), has_next: bool = True, **overrides
) -> dict:
    """Build a row like :func:`make_request`, with a JSON body containing the given listings."""
    section = {"listings": [{"listing": listing} for listing in listings]}
    tab = {"pagination_metadata": {"has_next_page": has_next}, "sections": [section]}
    return (
        make_request(request_id, body=json.dumps({"explore_tabs": [tab]})) | overrides
    )


def create_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Create an Arrow table with an input table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with an input table's schema, using :func:`create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def append_input_rows(data_dir: Path, table_name: str, rows: Rows) -> None:
    """Append a Parquet file to an input table atomically, so running streams never read a partial file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / ".landing"
    pq.write_table(create_arrow_table(table_name, rows), staging_path)
    staging_path.rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def read_input_rows(data_dir: str, table_name: str) -> Rows:
    """Read the rows of an input table without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def rows_of(result: DataFrame) -> Rows:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return result.toArrow().to_pylist()


def collect_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row.values()) for row in rows_of(result.select(*columns or "*"))),
        key=_sort_key,
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: _sort_key(row.values()))
            for rows in (actual, expected)
        )
    ):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in actual_row
            if not _same_value(actual_row[name], expected_row[name])
        ]
        assert not mismatched_columns, f"got {actual_row}, expected {expected_row}"


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(values) -> list:
    """Build a nulls-first sort key. Floats are rounded and compared last so that rounding error does not reorder rows."""
    exact = [None if isinstance(value, float) else value for value in values]
    rounded = [
        float(f"{value:.7g}") if isinstance(value, float) else None for value in values
    ]
    return [(value is not None, value) for value in exact + rounded]
