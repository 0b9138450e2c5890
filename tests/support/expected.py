"""Expected job results, computed from the SQL file next to the job or, if there is none, its brute-force version."""

from pathlib import Path

import duckdb

import tablon
from tablon.jobs import JOBS
from tests.support import brute_force
from tests.support.rows import Rows

SQL_FILES = {path.stem: path for path in Path(tablon.__file__).parent.rglob("*.sql")}
EXACT_JOBS = [name for name in JOBS if name in SQL_FILES or hasattr(brute_force, name)]


def expected_rows(job_name: str, data_dir: str) -> Rows:
    if job_name not in SQL_FILES:
        return getattr(brute_force, job_name)(data_dir)
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return (
            conn.sql(SQL_FILES[job_name].read_text("utf-8"))
            .to_arrow_table()
            .to_pylist()
        )
