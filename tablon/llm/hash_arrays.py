"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays in memory-mapped files.

A table has one file per shard. The top bits of a hash select the shard and the next bits select a bucket, so only a
fingerprint of the remaining bits is stored, and a lookup is a binary search within one or two cache lines. Rows of
counts are highly repetitive, so they are dictionary-encoded. Counts are stored without quantization.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablon.llm.arrays import (
    hash_fields,
    lengths_to_offsets,
    segment_ids,
    run_lengths,
    run_starts,
    argsort_hashes,
)
from tablon.scratch import resolve_hadoop_path

Shard = dict[str, np.ndarray]

_ENTRIES_PER_BUCKET_BITS = 5
_MAX_MAPPED_SHARDS = 8192


def encode_shard(
    hashes: np.ndarray, values: np.ndarray, shard_bits: int, exact: bool = False
) -> bytes:
    """Serialize one shard's sorted, distinct ``hashes`` and their ``values``, of shape (fields, entries).

    Fingerprints are 32 bits, giving a false positive rate of about one in 200 million for missing keys.
    With ``exact``, the full hash is preserved.
    """
    bucket_bits = max(len(hashes).bit_length() - _ENTRIES_PER_BUCKET_BITS, 1)
    buckets, fingerprints = _buckets_and_fingerprints(
        hashes, shard_bits, bucket_bits, np.dtype(np.uint64 if exact else np.uint32)
    )
    order = argsort_hashes(hash_fields(values))
    starts = run_starts(*values.take(order, axis=1))
    row_indices = np.empty(len(hashes), np.min_scalar_type(len(starts)))
    row_indices[order] = segment_ids(run_lengths(starts, len(order)))
    distinct_values = values.take(order[starts], axis=1)
    arrays = {
        "bucket_starts": lengths_to_offsets(
            np.bincount(buckets, minlength=1 << bucket_bits)
        ).astype(np.uint32),
        "fingerprints": fingerprints,
        "rows": row_indices,
        "values": distinct_values.T.astype(
            np.min_scalar_type(distinct_values.max())
        ).ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def write_shards(shards: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as the only file in its ``table=.../shard=...`` partition under a new folder.

    Spark's text writer passes the bytes through unchanged and commits them safely on any file system.
    """
    shards.select("table", "shard", col("content").cast("string")).write.partitionBy(
        "table", "shard"
    ).text(folder)


@dataclass(frozen=True)
class HashArray:
    """A worker-side lookup table. ``shard`` returns a shard's arrays, or an empty dict if the shard has no keys."""

    shard: Callable[[int], Shard]
    shard_bits: int
    fields: int

    @classmethod
    def of_one_shard(
        cls, content: pa.Buffer | None, shard_bits: int, fields: int
    ) -> "HashArray":
        """Build a table from a single shard file. All hashes looked up must belong to that shard."""
        arrays = _decode_shard(content) if content else {}
        return cls(lambda _: arrays, shard_bits, fields)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values for each hash, of shape (hashes, fields), with zeros for missing hashes."""
        order = argsort_hashes(hashes)
        sorted_hashes = hashes[order]
        starts = run_starts(sorted_hashes)
        distinct_hashes = sorted_hashes[starts]
        values = np.zeros((len(distinct_hashes), self.fields), np.int64)
        shard_ids = distinct_hashes >> np.uint64(64 - self.shard_bits)
        shard_starts = run_starts(shard_ids)
        for start, end in zip(shard_starts, [*shard_starts[1:], len(distinct_hashes)]):
            if arrays := self.shard(int(shard_ids[start])):
                hits, row_indices = self._search(distinct_hashes[start:end], arrays)
                values[start + hits] = (
                    arrays["values"].reshape(-1, self.fields).take(row_indices, axis=0)
                )
        inverse_indices = np.empty(len(hashes), np.int64)
        inverse_indices[order] = segment_ids(run_lengths(starts, len(hashes)))
        return values.take(inverse_indices, axis=0)

    def _search(
        self, hashes: np.ndarray, shard: Shard
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search the shard and return the indices of the matching hashes and of their value rows."""
        starts = shard["bucket_starts"]
        fingerprints = shard["fingerprints"]
        buckets, search_keys = _buckets_and_fingerprints(
            hashes,
            self.shard_bits,
            (len(starts) - 1).bit_length() - 1,
            fingerprints.dtype,
        )
        low = starts[buckets].astype(np.int64)
        high = starts[buckets + 1].astype(np.int64) - 1
        is_nonempty = low <= high
        for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probe = np.minimum(low + (1 << power), high)
            low += (probe - low) * (
                fingerprints.take(probe, mode="clip") <= search_keys
            )
        hits = np.flatnonzero(
            is_nonempty & (fingerprints.take(low, mode="clip") == search_keys)
        )
        return hits, shard["rows"][low[hits]]


@dataclass(frozen=True)
class StoredTable:
    """A reference to the table ``name`` written to ``folder`` by :func:`write_shards`."""

    folder: str
    name: str
    shard_bits: int
    fields: int

    def mapper(self, spark: SparkSession) -> Callable[[], HashArray]:
        """Return a function that memory-maps the table on a worker. Spark copies remote folders to each executor."""
        file_system, location = resolve_hadoop_path(spark, self.folder)
        qualified_path = file_system.makeQualified(location)
        if qualified_path.toUri().getScheme() == "file":
            return functools.partial(self._map, qualified_path.toUri().getPath())
        spark.sparkContext.addFile(qualified_path.toString(), recursive=True)
        return functools.partial(self._map, qualified_path.getName())

    def folder_bytes(self, spark: SparkSession) -> int:
        """Return the total size in bytes of all tables in the folder."""
        file_system, location = resolve_hadoop_path(spark, self.folder)
        return file_system.getContentSummary(location).getLength()

    def files(self, spark: SparkSession) -> DataFrame:
        """Read the table's files as rows of ``shard`` and ``content``."""
        return (
            spark.read.format("binaryFile")
            .load(f"{self.folder}/table={self.name}")
            .select("shard", "content")
        )

    def _map(self, worker_path: str) -> HashArray:
        folder = Path(
            worker_path
            if Path(worker_path).is_absolute()
            else SparkFiles.get(worker_path)
        )
        if not folder.is_dir():
            raise FileNotFoundError(f"this worker cannot reach {folder}")

        @functools.lru_cache(maxsize=_MAX_MAPPED_SHARDS)
        def load_shard(shard_id: int) -> Shard:
            for path in folder.glob(f"table={self.name}/shard={shard_id}/part-*"):
                with pa.memory_map(str(path)) as source:
                    return _decode_shard(source)
            return {}

        return HashArray(load_shard, self.shard_bits, self.fields)


def _decode_shard(source: pa.Buffer | pa.NativeFile) -> Shard:
    batch = pa.ipc.open_stream(source).read_next_batch()
    return {name: batch[name].values.to_numpy() for name in batch.column_names}


def _buckets_and_fingerprints(
    hashes: np.ndarray, shard_bits: int, bucket_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    remaining_bits = hashes << np.uint64(shard_bits)
    fingerprints = (remaining_bits << np.uint64(bucket_bits)) >> np.uint64(
        64 - 8 * dtype.itemsize
    )
    return (remaining_bits >> np.uint64(64 - bucket_bits)).view(
        np.int64
    ), fingerprints.astype(dtype)
