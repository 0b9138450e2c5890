"""CSV in the Excel dialect: commas, minimal quoting, doubled quotes, and CRLF after each record.

Records are serialized as text here because, when configured for CRLF, Spark's CSV writer also rewrites
line breaks inside cells.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    first,
    lit,
    pmod,
    replace,
    transform,
    when,
)

from tablon.operators.partitioning import get_shuffle_partitions
from tablon.sinks.run_files import change_suffix

RECORD_TERMINATOR = "\r\n"

# Spark reader options for this dialect. Leading and trailing whitespace is preserved.
EXCEL_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "multiLine": "true",
    "lineSep": RECORD_TERMINATOR,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_csv_record(cells: Sequence[Column]) -> Column:
    """Serialize string columns as a CSV record without a terminator. Nulls become empty fields."""

    def quote_if_needed(cell: Column) -> Column:
        needs_quotes = reduce(or_, map(cell.contains, ',"\r\n'))
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(needs_quotes, quoted).otherwise(cell)

    return array_join(transform(array(*cells), quote_if_needed), ",", "")


def write_records(
    records: DataFrame,
    path: str,
    headers: Sequence[str],
    partition_cols: Sequence[str],
    key_cols: Sequence[str],
) -> None:
    """Write the ``record`` column to a new folder, partitioned by ``partition_cols``, with a header in each file.

    Within a partition, records with the same ``portion`` value go to the same file. Each file is sorted and
    deduplicated by ``key_cols``.
    """
    writer = build_file_lines(records, headers, partition_cols, key_cols).write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy(*partition_cols).text(path, lineSep=RECORD_TERMINATOR)
    change_suffix(
        records.sparkSession, f"{path}{'/*' * len(partition_cols)}", ".txt", ".csv"
    )


def build_file_lines(
    records: DataFrame,
    headers: Sequence[str],
    partition_cols: Sequence[str],
    key_cols: Sequence[str],
) -> DataFrame:
    """Build the lines for each :func:`write_records` task. Deduplication reuses the write's shuffle and sort."""
    num_tasks = get_shuffle_partitions(records.sparkSession)
    task_id = pmod(F.hash(*partition_cols, "portion"), lit(num_tasks)).alias("task")
    data_rows = records.select(
        task_id, *partition_cols, lit(1).alias("rank"), *key_cols, "record"
    )
    header_exprs = {
        "rank": lit(0),
        "record": to_csv_record([lit(header) for header in headers]),
    }
    header_rows = (
        data_rows.select("task", *partition_cols).distinct().withColumns(header_exprs)
    )
    lines = header_rows.unionByName(
        data_rows, allowMissingColumns=True
    ).repartitionById(num_tasks, "task")
    sort_cols = [*partition_cols, "task", "rank", *key_cols]
    deduplicated = lines.groupBy(sort_cols).agg(first("record").alias("record"))
    return deduplicated.sortWithinPartitions(sort_cols).select(
        *partition_cols, "record"
    )
