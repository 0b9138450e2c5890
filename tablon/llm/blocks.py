"""Block-compressed shuffle for small integer records, one per word of a corpus.

One row per record would take several times the space of the text, so the records of a batch that belong to the same
shard are shuffled as one compressed binary value. Records are the columns of an int64 matrix whose rows are fields.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id

from tablon.llm.arrays import run_lengths, run_starts
from tablon.llm.tasks import Columns, map_batches, iter_sorted_groups
from tablon.operators.partitioning import get_shuffle_partitions

BLOCK_SCHEMA = "shard int, block binary"
RECORDS_PER_SHARD = 1_200_000

_HEADER = struct.Struct("<II?B")


def shard_bits(spark: SparkSession, num_records: int) -> int:
    """Return log2 of a shard count large enough to keep shards small and use every core."""
    return math.ceil(
        math.log2(
            max(
                num_records / RECORDS_PER_SHARD,
                spark.sparkContext.defaultParallelism,
                2,
            )
        )
    )


@dataclass(frozen=True)
class Sharding:
    """Partitions records into ``2 ** bits`` shards by the top bits of the hash returned by ``route``.

    Records compress best when sorted by their first field. A batch is split into at most ``2 ** bits_per_hop``
    blocks to keep blocks large; with more shards than that, records are partitioned over several shuffles.
    """

    bits: int
    route: Callable[[np.ndarray], np.ndarray]
    bits_per_hop: int = 9

    def blocks(self, records: np.ndarray) -> Columns:
        """Partition and compress records into rows of :data:`BLOCK_SCHEMA`."""
        return self._deal(records, min(self.bits, self.bits_per_hop))

    def map_shards(
        self,
        blocks: DataFrame,
        func: Callable[[int, np.ndarray], Iterable[Columns]],
        schema: str,
        combiner: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> DataFrame:
        """Apply ``func`` to the id and records of each non-empty shard.

        ``combiner`` merges duplicates while an oversized shard is read, to limit the memory used by hot keys.
        """

        def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for (shard,), shard_batches in iter_sorted_groups(batches, ["shard"]):
                record_batches = _rebatch_records(shard_batches, 2 * RECORDS_PER_SHARD)
                records = next(record_batches)
                for next_records in record_batches:
                    records = np.hstack(
                        [combiner(records) if combiner else records, next_records]
                    )
                yield from func(shard, records)

        num_partitions = get_shuffle_partitions(blocks.sparkSession)
        for routed_bits in range(self.bits_per_hop, self.bits, self.bits_per_hop):
            salt = pmod(
                spark_partition_id(), lit(max(num_partitions >> routed_bits, 1))
            )
            shuffled = blocks.repartition(
                num_partitions, "shard", salt
            ).sortWithinPartitions("shard")
            blocks = map_batches(
                shuffled,
                partial(self._redeal, min(self.bits, routed_bits + self.bits_per_hop)),
                BLOCK_SCHEMA,
            )
        partitioned = blocks.repartitionById(
            min(num_partitions, 1 << self.bits), "shard"
        ).sortWithinPartitions("shard")
        return map_batches(partitioned, process_shards, schema)

    def _redeal(
        self, bits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for _, shard_batches in iter_sorted_groups(batches, ["shard"]):
            for records in _rebatch_records(shard_batches, RECORDS_PER_SHARD):
                yield self._deal(records, bits)

    def _deal(self, records: np.ndarray, bits: int) -> Columns:
        shards = (self.route(records) >> np.uint64(64 - bits)).astype(
            np.min_scalar_type((1 << bits) - 1)
        )
        order = np.argsort(shards, kind="stable")
        starts = run_starts(shards[order])
        compressor = zstandard.ZstdCompressor(level=1)
        sorted_records = records.take(order, axis=1)
        blocks = [
            _compress_block(part, compressor)
            for part in np.split(sorted_records, starts, axis=1)[1:]
        ]
        return {"shard": shards[order[starts]].astype(np.int32), "block": blocks}


def pack(records: np.ndarray) -> bytes:
    """Compress records into a block. Requires at least one record."""
    return _compress_block(records, zstandard.ZstdCompressor(level=1))


def unpack_block(block: bytes) -> np.ndarray:
    """Decompress a block into its records, preserving their order."""
    return _decompress_block(block, zstandard.ZstdDecompressor())


def _rebatch_records(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    buffer, count = [], 0
    for batch in batches:
        for block in batch["block"].to_pylist():
            buffer.append(_decompress_block(block, decompressor))
            count += buffer[-1].shape[1]
            if count >= batch_size:
                yield _drain_buffer(buffer)
                count = 0
    if buffer:
        yield _drain_buffer(buffer)


def _drain_buffer(buffer: list[np.ndarray]) -> np.ndarray:
    records = np.hstack(buffer)
    buffer.clear()
    return records


def _compress_block(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Run-length encode the first field, with deltas if ascending, then compress each field by byte plane."""
    starts = run_starts(records[0])
    run_values = records[0, starts]
    is_sorted = bool((run_values[1:] > run_values[:-1]).all())
    fields = [
        np.diff(run_values, prepend=0) if is_sorted else run_values,
        run_lengths(starts, records.shape[1]),
        *records[1:],
    ]
    widths = [
        (int(field.view(np.uint64).max()).bit_length() + 7) // 8 for field in fields
    ]
    stream = compressor.compressobj()
    parts = [
        _HEADER.pack(len(starts), records.shape[1], is_sorted, len(widths)),
        bytes(widths),
    ]
    for field, width in zip(fields, widths):
        for plane in field.view(np.uint8).reshape(-1, 8).T[:width]:
            parts += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def _decompress_block(
    block: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    num_runs, num_records, is_sorted, num_fields = _HEADER.unpack_from(block)
    widths = block[_HEADER.size : _HEADER.size + num_fields]
    body = block[_HEADER.size + num_fields :]
    records = np.zeros((len(widths) - 1, num_records), np.int64)
    run_values, lengths = np.zeros((2, num_runs), np.int64)
    planes = np.frombuffer(decompressor.decompressobj().decompress(body), np.uint8)
    for field, width in zip([run_values, lengths, *records[1:]], widths):
        for plane in field.view(np.uint8).reshape(-1, 8).T[:width]:
            plane[:], planes = planes[: len(field)], planes[len(field) :]
    records[0] = np.repeat(np.cumsum(run_values) if is_sorted else run_values, lengths)
    return records
