"""Load search responses into the typed listings table, either per run or incrementally.

Both loaders write the data first and commit the load last. Rows are visible to readers only after the
commit, so a load that is interrupted at any point can be safely retried.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tablon.operators.increments import filter_new_rows
from tablon.scratch import cached, resolve_output_folder
from tablon.sinks.run_files import RunFiles, RunLedger
from tablon.sinks.versioned import VersionedTable
from tablon.sources.listing_fields import FIELD_NAMES
from tablon.sources.responses import (
    QUARANTINE_SCHEMA,
    parse_distinct_responses,
    element_schema,
    listings_schema,
    select_quarantined_responses,
    extract_typed_listings,
)
from tablon.sources.tables import read_documents


class RunLoader:
    """Loads listings per run. Reloading a run overwrites only that run's rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = RunLedger(spark, folder)
        self._listings = RunFiles(
            self._ledger, "listings", listings_schema(FIELD_NAMES), ["run_id"]
        )
        self._quarantine = RunFiles(self._ledger, "quarantine", QUARANTINE_SCHEMA)

    def load(self, responses: DataFrame) -> None:
        """Overwrite the listings and quarantined rows of every run present in ``responses``."""
        with self._ledger.revise(
            responses.select("run_id", lit(None).alias("digest")).distinct()
        ) as revision:
            with cached(
                parse_distinct_responses(responses, element_schema(FIELD_NAMES))
            ) as parsed:
                self._listings.write(
                    extract_typed_listings(parsed, FIELD_NAMES), revision
                )
                self._quarantine.write(select_quarantined_responses(parsed), revision)

    def listings(self) -> DataFrame:
        """Return the listings from each run's latest load."""
        return self._listings.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined responses from each run's latest load."""
        return self._quarantine.read()


class IncrementalLoader:
    """Loads each response exactly once, appending its listings or quarantining it if the body is unparseable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.processed = VersionedTable(
            spark,
            f"{folder}/processed",
            "request_id bigint, run_id bigint, landed_at timestamp",
        )
        self.listings = VersionedTable(
            spark,
            f"{folder}/listings",
            listings_schema(FIELD_NAMES),
            confirmed_by=self.processed,
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            QUARANTINE_SCHEMA,
            confirmed_by=self.processed,
        )

    def load(self, responses: DataFrame) -> None:
        """Append the listings from unprocessed responses, then mark those responses as processed."""
        new_responses = self.unprocessed(responses)
        if not new_responses.isEmpty():
            self.record(new_responses, self.write_rows(new_responses))

    def unprocessed(self, responses: DataFrame) -> DataFrame:
        """Return the responses that are not marked as processed at the time of the call."""
        return filter_new_rows(responses, self.processed.read(), "request_id")

    def write_rows(self, new_responses: DataFrame) -> str:
        """Stage the rows and return the load ID. Readers cannot see them until :meth:`record` commits the load."""
        load_id = uuid.uuid4().hex
        with cached(
            parse_distinct_responses(new_responses, element_schema(FIELD_NAMES))
        ) as parsed:
            self.listings.add(extract_typed_listings(parsed, FIELD_NAMES), load_id)
            self.quarantine.add(select_quarantined_responses(parsed), load_id)
        return load_id

    def record(self, new_responses: DataFrame, load_id: str) -> None:
        """Commit the load by marking its responses as processed, which makes the staged rows visible."""
        self.processed.add(
            new_responses.select("request_id", "run_id", "landed_at").distinct(),
            load_id,
        )

    def progress(self) -> DataFrame:
        """Return the number of processed responses and loaded listings per run."""
        response_stats = (
            self.processed.read()
            .groupBy("run_id")
            .agg(
                count("*").alias("responses"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )
        listing_stats = (
            self.listings.read()
            .groupBy("run_id")
            .agg(
                count("*").alias("listing_rows"),
                count_distinct("id").alias("distinct_listings"),
            )
        )
        return response_stats.join(listing_stats, "run_id", "left").fillna(
            0, ["listing_rows", "distinct_listings"]
        )


def load_listings_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten all landed responses into the typed listings table, overwriting the affected runs."""
    loader = RunLoader(spark, resolve_output_folder(spark, output))
    loader.load(read_documents(spark, data_dir, "search_responses"))
    return loader.listings()


def load_new_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load newly landed responses into the listings table and report each run's progress."""
    loader = IncrementalLoader(spark, resolve_output_folder(spark, output))
    loader.load(read_documents(spark, data_dir, "search_responses"))
    return loader.progress()
