"""Distributed lookups in sorted hash arrays that are too large to memory-map on a single worker.

Documents are grouped into chunks of bounded size. Each chunk sends its distinct hashes to the shards that store
them and receives an *excerpt*: a subset of the table, in the same format, with only the requested entries. A task
therefore holds one shard or one chunk at a time, and a frequent word is looked up only once per chunk.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct

from tablon.llm.arrays import to_list_array
from tablon.llm.hash_arrays import HashArray, StoredTable, encode_shard
from tablon.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    iter_sorted_groups,
    store,
    valid_text,
)
from tablon.operators.partitioning import repartition_for_fan_out


@dataclass(frozen=True)
class Chunk:
    """A worker-side view of one row returned by :func:`chunk_documents`."""

    row: pa.RecordBatch

    @property
    def texts(self) -> pa.Array:
        return self.row["texts"].flatten()

    @property
    def documents(self) -> pa.StructArray:
        return self.row["documents"].flatten()

    def excerpt_of(self, table: StoredTable) -> HashArray:
        return HashArray.of_one_shard(
            self.row[f"excerpt_{table.name}"][0].as_buffer(), 0, table.fields
        )


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Group documents into one row per ``chunk``, with arrays of their ``texts`` and the original ``documents``."""

    def build_chunk(batch: pa.RecordBatch) -> Iterator[Columns]:
        lengths = np.array([len(batch)])
        yield {
            "texts": to_list_array(batch["text"], lengths),
            "documents": to_list_array(batch["document"], lengths),
        }

    rows = docs.select(valid_text(), struct("*").alias("document"))
    chunks = map_texts(
        rows,
        build_chunk,
        f"texts array<string>, documents array<struct<{docs.schema.toDDL()}>>",
    )
    return store(chunks.withColumn("chunk", monotonically_increasing_id()))


def map_chunks(
    chunks: DataFrame, func: Callable[[Chunk], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk and return the resulting rows."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(Chunk(batch.slice(row, 1)))
            for batch in batches
            for row in range(len(batch))
        )

    return map_batches(chunks, process_chunks, schema)


def attach_table_subsets(
    chunks: DataFrame,
    tables: list[StoredTable],
    get_hashes: Callable[[Chunk, StoredTable], np.ndarray],
) -> DataFrame:
    """Join each chunk with the subset of each table that matches the hashes returned by ``get_hashes``."""
    subsets = [
        store(_build_table_subsets(chunks, table, get_hashes)) for table in tables
    ]
    for subset in subsets:
        chunks = chunks.join(subset, "chunk", "left")
    return chunks


def _build_table_subsets(
    chunks: DataFrame,
    table: StoredTable,
    get_hashes: Callable[[Chunk, StoredTable], np.ndarray],
) -> DataFrame:
    def build_requests(chunk: Chunk) -> Columns:
        hashes = np.unique(get_hashes(chunk, table))
        shards = (hashes >> np.uint64(64 - table.shard_bits)).astype(np.int32)
        return {
            "shard": shards,
            "chunk": pa.repeat(chunk.row["chunk"][0], len(hashes)),
            "hash": hashes.view(np.int64),
        }

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Look up the requested hashes. Each shard's file row has a null ``chunk``, so it sorts before the requests."""
        for _, shard_batches in iter_sorted_groups(batches, ["shard"]):
            shard = None
            for batch in shard_batches:
                shard = shard or HashArray.of_one_shard(
                    batch["content"][0].as_buffer(), table.shard_bits, table.fields
                )
                keys = batch.select(["chunk", "hash"]).drop_null()
                values = shard.lookup(keys["hash"].to_numpy().view(np.uint64))
                hits = np.flatnonzero(values.any(axis=1))
                entries = to_list_array(
                    values[hits].ravel(), np.full(len(hits), table.fields)
                )
                yield {
                    "chunk": keys["chunk"].take(hits),
                    "hash": keys["hash"].take(hits),
                    "entry": entries,
                }

    def encode_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (chunk,), chunk_batches in iter_sorted_groups(batches, ["chunk"]):
            matches = pa.concat_batches(list(chunk_batches))
            hashes, order = np.unique(
                matches["hash"].to_numpy().view(np.uint64), return_index=True
            )
            values = (
                matches["entry"].flatten().to_numpy().reshape(-1, table.fields)[order]
            )
            yield {
                "chunk": [chunk],
                "excerpt": [encode_shard(hashes, values.T, 0, exact=True)],
            }

    requests = map_chunks(
        chunks.drop("documents"), build_requests, "shard int, chunk bigint, hash bigint"
    )
    by_shard = repartition_for_fan_out(
        requests.unionByName(
            table.files(chunks.sparkSession), allowMissingColumns=True
        ),
        "shard",
    )
    schema = "chunk bigint, hash bigint, entry array<bigint>"
    matches = repartition_for_fan_out(
        map_batches(by_shard.sortWithinPartitions("shard", "chunk"), look_up, schema),
        "chunk",
    )
    subsets = map_batches(
        matches.sortWithinPartitions("chunk"),
        encode_subsets,
        "chunk bigint, excerpt binary",
    )
    return subsets.toDF("chunk", f"excerpt_{table.name}")
