"""Build word shingle sets and prune each to the tokens it shares with at least one other set.

Most shingles occur in only one document. They appear in no intersection, so they need no column in a token-group
matrix, and a set with too many of them cannot be similar to any other. A single shuffle by token finds and drops them.
A token is a 56-bit shingle hash. A set is identified by its size and a 64-bit hash, so exact duplicates map to one set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tablon.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_fields,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    run_lengths,
    run_starts,
    segment_sums,
    argsort_hashes,
)
from tablon.llm.blocks import BLOCK_SCHEMA, Sharding, shard_bits
from tablon.llm.corpus import row_key
from tablon.llm.tasks import Columns, map_texts, store, valid_text
from tablon.llm.words import Words

MAX_FREQUENT_TOKENS = 200_000

_SPARE_BITS = np.uint64(8)
_MIN_BATCH_FREQUENCY = 3
_TEXT_BYTES_PER_BATCH = 4 << 20
_PRESENCE_BITS = 22
# Tokens whose set frequencies differ by more than this factor are unlikely to come from the same passage.
_SIMILAR_FREQUENCY = 4


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts: their ``keys``, ``sizes`` and flattened ``tokens``, sorted within each set."""

    keys: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles. A shorter text with at least one word is one shingle."""
        words = Words.between_spaces(texts)
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        word_hashes = np.insert(
            mix64(words.hashes()), np.repeat(words.offsets[1:], padding), 0
        )
        shingle_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            shingle_hashes = (
                shingle_hashes * GOLDEN_RATIO_64
                + word_hashes[offset : offset + len(shingle_hashes)]
            )
        lengths = words.counts + padding
        counts = np.maximum(lengths - width + 1, 0)
        text_ids = segment_ids(counts)
        tokens = (
            mix64(
                shingle_hashes[
                    lengths_to_offsets(lengths)[text_ids] + segment_positions(counts)
                ]
            )
            >> _SPARE_BITS
        ).view(np.int64)
        for text_tokens in np.split(tokens, lengths_to_offsets(counts)[1:-1]):
            text_tokens.sort()
        unique_indices = run_starts(text_ids, tokens)
        tokens = tokens[unique_indices]
        sizes = np.bincount(text_ids[unique_indices], minlength=len(texts))
        return cls(
            segment_sums(mix64(tokens), lengths_to_offsets(sizes)).view(np.int64),
            sizes,
            tokens,
        )

    def without_copies(self) -> "ShingleSets":
        """Deduplicate the sets by key, keeping the first occurrence."""
        is_first = np.zeros(len(self.keys), bool)
        is_first[np.unique(self.keys, return_index=True)[1]] = True
        return ShingleSets(
            self.keys[is_first],
            self.sizes[is_first],
            self.tokens[np.repeat(is_first, self.sizes)],
        )


def summarize_shingle_sets(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Return each row's ``doc_id``, ``row_key``, ``set_key`` and ``size``, along with the most frequent tokens.

    The frequent tokens are a matrix of at most :data:`MAX_FREQUENT_TOKENS` sorted tokens and a lower bound on the
    number of sets containing each. They are only used for load balancing and do not affect the resulting links.
    """

    def summarize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = ShingleSets.of(batch["text"], width)
        yield {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "set_key": sets.keys,
            "size": sets.sizes,
        }
        tokens, freqs = np.unique(sets.without_copies().tokens, return_counts=True)
        yield {
            "token": tokens[freqs >= _MIN_BATCH_FREQUENCY],
            "holders": freqs[freqs >= _MIN_BATCH_FREQUENCY],
        }

    texts_df = docs.select(
        col("doc_id").cast("bigint"), row_key(docs).alias("row_key"), valid_text()
    )
    schema = "doc_id bigint, row_key string, set_key bigint, size bigint, token bigint, holders bigint"
    summary_df = store(
        map_texts(texts_df, summarize_batch, schema, _TEXT_BYTES_PER_BATCH)
    )
    freqs_df = (
        summary_df.filter(col("token").isNotNull())
        .groupBy("token")
        .agg(F.sum("holders").alias("holders"))
    )
    frequent_tokens = (
        freqs_df.orderBy(desc("holders"), "token")
        .limit(MAX_FREQUENT_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    doc_sets_df = summary_df.filter(col("token").isNull()).drop("token", "holders")
    return doc_sets_df, np.stack(
        [frequent_tokens["token"].to_numpy(), frequent_tokens["holders"].to_numpy()]
    )


def find_shared_tokens(
    docs: DataFrame,
    width: int,
    min_percent: int,
    frequent_tokens: np.ndarray,
    total_size: int,
) -> DataFrame:
    """Return one row per distinct set that shares at least ``min_percent`` of its tokens with other sets.

    Each row has ``set_key``, ``size`` and the shared ``tokens``, rarest first in a globally consistent order. Similar
    sets share one of their first ``leading`` tokens (prefix filtering). ``group`` is the minimum token among those
    about as frequent as the last prefix token: a MinHash that is robust to edits and site boilerplate.
    ``typicality`` is highest for the original among its near-duplicates, since even its rarest token is common.
    """
    bits = shard_bits(docs.sparkSession, total_size)
    token_sharding = Sharding(bits, _posting_partition_key)
    set_sharding = Sharding(bits, lambda records: mix64(records[0]))
    broadcast_freqs = docs.sparkSession.sparkContext.broadcast(frequent_tokens)

    def emit_postings(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = ShingleSets.of(batch["text"], width).without_copies()
        keys = np.repeat(sets.keys, sets.sizes)
        sizes = np.repeat(sets.sizes, sets.sizes)
        yield token_sharding.blocks(
            np.stack(
                [
                    keys,
                    sizes,
                    sets.tokens,
                    _lookup_set_frequencies(sets.tokens, broadcast_freqs.value),
                ]
            )
        )

    def filter_shared_postings(_: int, records: np.ndarray) -> Iterator[Columns]:
        records = _deduplicate_postings(
            records.compress(_compute_set_frequencies(records) > 1, axis=1)
        )
        records[3] = _compute_set_frequencies(records)
        shared_postings = records.compress(records[3] > 1, axis=1)
        yield set_sharding.blocks(
            shared_postings.take(
                argsort_hashes(shared_postings[0].view(np.uint64)), axis=1
            )
        )

    def assemble_sets(_: int, records: np.ndarray) -> Iterator[Columns]:
        records = records.take(argsort_hashes(records[0].view(np.uint64)), axis=1)
        starts = run_starts(records[0])
        (keys, sizes), counts = records[:2, starts], run_lengths(
            starts, records.shape[1]
        )
        prefix_lengths = counts + (-min_percent * sizes // 100) + 1
        tokens, freqs = records[2:].compress(
            np.repeat(prefix_lengths > 0, counts), axis=1
        )
        keys, sizes, counts, prefix_lengths = (
            values[prefix_lengths > 0]
            for values in (keys, sizes, counts, prefix_lengths)
        )
        order = np.lexsort([tokens, freqs, segment_ids(counts)])
        tokens = tokens[order]
        freqs = freqs[order]
        starts = lengths_to_offsets(counts)[:-1]
        pivot_freqs = np.repeat(freqs[starts + prefix_lengths - 1], counts)
        has_similar_freq = (freqs <= _SIMILAR_FREQUENCY * pivot_freqs) & (
            pivot_freqs <= _SIMILAR_FREQUENCY * freqs
        )
        group_keys = np.minimum.reduceat(
            np.where(has_similar_freq, tokens, np.iinfo(np.int64).max), starts
        )
        yield {
            "set_key": keys,
            "size": sizes,
            "leading": prefix_lengths,
            "group": group_keys,
            "typicality": np.where(counts == sizes, freqs[starts], counts / sizes),
            "tokens": to_list_array(tokens, counts),
        }

    postings_df = map_texts(
        docs.select(valid_text()), emit_postings, BLOCK_SCHEMA, _TEXT_BYTES_PER_BATCH
    )
    shared_df = token_sharding.map_shards(
        postings_df, filter_shared_postings, BLOCK_SCHEMA, _deduplicate_postings
    )
    schema = "set_key bigint, size bigint, leading int, group bigint, typicality double, tokens array<bigint>"
    return set_sharding.map_shards(shared_df, assemble_sets, schema)


def argsort_tokens(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``tokens``."""
    return argsort_hashes(tokens.view(np.uint64) << _SPARE_BITS)


def _posting_partition_key(records: np.ndarray) -> np.ndarray:
    """Key postings (set, size, token, frequency) by token, or by set for frequent tokens, which are already counted."""
    return np.where(
        records[3] > 0,
        records[0].view(np.uint64),
        records[2].view(np.uint64) << _SPARE_BITS,
    )


def _lookup_set_frequencies(
    tokens: np.ndarray, frequent_tokens: np.ndarray
) -> np.ndarray:
    """Return each token's precomputed set frequency, or 0. A bitmap prefilter skips most binary searches."""
    bit_mask = (1 << _PRESENCE_BITS) - 1
    bitmap = np.zeros(bit_mask + 1, bool)
    bitmap[frequent_tokens[0] & bit_mask] = True
    candidates = np.flatnonzero(bitmap[tokens & bit_mask])
    positions = np.searchsorted(frequent_tokens[0], tokens[candidates], "right") - 1
    freqs = np.zeros(len(tokens), np.int64)
    freqs[candidates] = frequent_tokens[1, positions] * (
        frequent_tokens[0, positions] == tokens[candidates]
    )
    return freqs


def _compute_set_frequencies(records: np.ndarray) -> np.ndarray:
    """Return each posting's precomputed set frequency, falling back to the number of postings with its token."""
    order = argsort_tokens(records[2])
    counts = run_lengths(run_starts(records[2, order]), len(order))
    freqs = np.empty(len(order), np.int64)
    freqs[order] = np.repeat(counts, counts)
    return np.where(records[3] > 0, records[3], freqs)


def _deduplicate_postings(records: np.ndarray) -> np.ndarray:
    sorted_records = records.take(argsort_hashes(hash_fields(records[:3])), axis=1)
    return sorted_records.take(run_starts(*sorted_records[:3]), axis=1)
