"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablon.llm.corpus import SCHEMAS

EDGE_CASE_TEXTS = (None, "", " \t\r\n", "x", "ÀÉ ñ😀\u00a0\x00 İ", "w" * 5000)


def generate_words(rng: Random, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random alphabetic words with a Zipf-like frequency distribution."""
    digits_to_letters = str.maketrans("0123456789", "orinstulmp")
    return [
        f"k{int(vocab_size ** rng.random())}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def corpus_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of a corpus table's leading columns. The remaining columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_corpus_df(
    spark: SparkSession, name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(corpus_table(name, rows)).repartition(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_corpus_df(spark, "documents", enumerate(texts))


def write_corpus_folder(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Tables that are not given are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            corpus_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, lit("mine")))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))
