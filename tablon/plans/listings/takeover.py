"""Import the result and error files from the fetcher's own output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    xxhash64,
)

from tablon.plans.delivery.batches import split_batch_lines
from tablon.scratch import cached, materialize, resolve_output_folder
from tablon.sinks.run_files import Revision, RunFiles, RunLedger
from tablon.sources.listing_fields import FIELD_NAMES
from tablon.sources.results_folder import (
    file_pattern,
    list_files,
    read_error_lines,
    read_result_records,
)
from tablon.sources.tables import read_table

_ORIGIN_SCHEMA = "file_id bigint, path string, run_id bigint"
_ADVERT_SCHEMA = f"{_ORIGIN_SCHEMA}, position int, advert_key string, advert string"


class ImportedFolder:
    """The ``listings``, ``adverts`` and ``unreadable`` tables imported from a results folder.

    Each row records its source file and run. A file is reimported, overwriting its rows, only when the file or
    its run assignment changes. Each import is compacted into a few large Parquet files, regardless of the
    number of small source files.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._ledger = RunLedger(spark, output, key="file_id")
        fields_ddl = ", ".join(f"{name} string" for name in FIELD_NAMES)
        self.listings = RunFiles(
            self._ledger, "listings", f"{_ORIGIN_SCHEMA}, {fields_ddl}"
        )
        self.adverts = RunFiles(self._ledger, "adverts", _ADVERT_SCHEMA)
        self.unreadable = RunFiles(
            self._ledger, "unreadable", f"{_ORIGIN_SCHEMA}, line string"
        )
        self._line_counts = RunFiles(
            self._ledger, "line_counts", "file_id bigint, count bigint"
        )

    def take_over(self, folder: str, runs: DataFrame) -> DataFrame:
        """Import new or changed files without modifying ``folder``, and return record counts for all its files."""
        spark = runs.sparkSession
        files = materialize(list_files(folder, runs))
        with self._ledger.revise(
            files.withColumn("digest", xxhash64("digest", "run_id"))
        ) as revision:
            if revision.runs:
                changed_files = revision.select(files)
                if result_paths := _get_paths_to_read(
                    folder, "items", files, changed_files
                ):
                    self.listings.write(
                        read_result_records(spark, result_paths).join(files, "file_id"),
                        revision,
                    )
                if error_paths := _get_paths_to_read(
                    folder, "jsonError", files, changed_files
                ):
                    self._write_batches(
                        read_error_lines(spark, error_paths), files, revision
                    )
        return self._account_for(files)

    def _write_batches(
        self, lines: DataFrame, files: DataFrame, revision: Revision
    ) -> None:
        self._line_counts.write(
            lines.groupBy("file_id").count().join(files, "file_id", "left_semi"),
            revision,
        )
        with cached(split_batch_lines(lines).join(files, "file_id")) as elements:
            self.adverts.write(elements.filter("readable"), revision)
            self.unreadable.write(elements.filter(~col("readable")), revision)

    def _account_for(self, files: DataFrame) -> DataFrame:
        ids = (
            self.listings.read()
            .select("file_id", "id")
            .union(self.adverts.read().select("file_id", "advert_key"))
        )
        loaded_counts = ids.groupBy("file_id").agg(
            count("*").alias("loaded"),
            count_distinct(nullif("id", lit(""))).alias("distinct_ids"),
        )
        unreadable_counts = (
            self.unreadable.read()
            .groupBy("file_id")
            .agg(count("*").alias("unreadable"))
        )
        for counts in (loaded_counts, unreadable_counts, self._line_counts.read()):
            files = files.join(counts, "file_id", "left")
        metrics = ["records", "unreadable", "loaded", "distinct_ids"]
        report = files.withColumn("records", coalesce("count", "loaded")).select(
            "path", "kind", "run_id", *metrics
        )
        return report.fillna(0, metrics)


def _get_paths_to_read(
    folder: str, kind: str, files: DataFrame, changed_files: DataFrame
) -> list[str]:
    """Return the changed paths of the given kind, or a glob if all changed, to avoid Spark's per-path checks."""
    matches_kind = col("kind") == kind
    paths = [
        f"{folder}/{path}"
        for (path,) in changed_files.filter(matches_kind).select("path").collect()
    ]
    return (
        [file_pattern(folder, kind)]
        if paths and len(paths) == files.filter(matches_kind).count()
        else paths
    )


def import_results_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetcher_folder: str | None = None,
) -> DataFrame:
    """Load the fetcher's result and error files into ``listings`` and ``adverts``, and report record counts per file.

    Reads ``results/itemsSTAMP.csv`` and ``results/notfound/jsonErrorSTAMP.csv`` under ``fetcher_folder``, which
    defaults to ``data_dir``. Lines that are not JSON arrays are quarantined unchanged in ``unreadable``.
    """
    imported = ImportedFolder(spark, resolve_output_folder(spark, output))
    return imported.take_over(
        (fetcher_folder or data_dir).rstrip("/"),
        read_table(spark, data_dir, "crawl_runs"),
    )
