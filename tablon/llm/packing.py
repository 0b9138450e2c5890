"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
Pieces are hash-partitioned into shards of bounded size, so all shards have a similar length distribution. Spark sorts
each shard by descending length, and a task streams through it, assigning each piece to the fullest sequence it fits.
"""

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tablon.llm.arrays import lengths_to_offsets, segment_ids, segment_positions
from tablon.llm.corpus import unique_column_name
from tablon.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    release_memory,
    iter_sorted_groups,
    store,
    valid_text,
)
from tablon.llm.tokenizing import Vocabulary
from tablon.operators.partitioning import get_shuffle_partitions

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 65_536

_TEXT_BYTES_PER_BATCH = 4 << 20


class OpenSequences:
    """The open sequences of one shard, indexed by remaining capacity.

    Each node of a segment tree stores the largest remaining capacity that any sequence has within the node's range.
    A single root-to-leaf traversal finds the best fit, regardless of the number of sequences.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence, opening a new one if needed. Return the sequence ID and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {self.capacity}"
            )
        if self._most_room[1] >= length:
            free_space = self._tightest(length)
            sequence_id = self._with_room[free_space].pop()
            self._update(free_space)
        else:
            free_space = self.capacity
            sequence_id = self.opened
            self.opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence_id)
            self._update(free_space - length)
        return sequence_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        max_free_space = free_space if self._with_room[free_space] else 0
        while node and tree[node] != max_free_space:
            tree[node] = max_free_space
            max_free_space = max(max_free_space, tree[node ^ 1])
            node //= 2


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id``, and split into pieces every ``sequence_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only ``eos_token_id``. Every input row
    is treated as a document, including duplicates and rows with a null ID. Empty input returns no rows.
    ``tokenizer_file`` is read on the driver.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        # Each task has one core, so the tokenizer must not start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = broadcast_vocab.value.encoder.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(
            encoded.values.to_numpy(), offsets[1:], eos_token_id
        ).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // sequence_length)
        doc_indices = segment_ids(piece_counts)
        piece_indices = segment_positions(piece_counts)
        starts = piece_indices * sequence_length
        lengths = np.minimum(token_counts[doc_indices] - starts, sequence_length)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths * token_ids.itemsize)),
            pa.py_buffer(token_ids),
        ]
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
        }
        release_memory()

    texts_df = docs.select(col("doc_id").cast("bigint"), valid_text())
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(texts_df, tokenize_batch, schema, _TEXT_BYTES_PER_BATCH)


def pack_pieces(
    pieces_df: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling each sequence contiguously from offset 0.

    Requires ``doc_id``, ``piece`` and ``length``; other columns are preserved. Ties in length are broken by
    ``doc_id`` and ``piece``. Sequence IDs are not consecutive.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces_df, "row")
    indexed_df = store(pieces_df.withColumn(row_id_col, monotonically_increasing_id()))
    num_shards = max(math.ceil(indexed_df.count() / pieces_per_shard), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (shard,), shard_batches in iter_sorted_groups(batches, ["shard"]):
            sequences = OpenSequences(sequence_length)
            for batch in shard_batches:
                sequence_ids, offsets = np.array(
                    [sequences.place(length) for length in batch["length"].to_pylist()]
                ).T
                yield {
                    row_id_col: batch[row_id_col],
                    "sequence_id": sequence_ids * num_shards + shard,
                    "offset": offsets,
                }

    shard_expr = pmod(xxhash64(row_id_col), lit(num_shards)).cast("int").alias("shard")
    num_partitions = min(num_shards, get_shuffle_partitions(pieces_df.sparkSession))
    sharded_df = indexed_df.select(
        shard_expr, "length", "doc_id", "piece", row_id_col
    ).repartitionById(num_partitions, "shard")
    sorted_df = sharded_df.sortWithinPartitions(
        "shard", desc("length"), "doc_id", "piece", row_id_col
    )
    assignments_df = map_batches(
        sorted_df,
        pack_partition,
        f"`{row_id_col}` bigint, sequence_id bigint, offset bigint",
    )
    return indexed_df.join(assignments_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for the attention mask."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
