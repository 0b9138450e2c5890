"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Spark counts every n-gram in the corpus without pruning, starting with the highest order. Each distinct n-gram then
contributes to its suffix's continuation count and to its prefix's total and distinct successor counts, so each lower
order takes one more aggregation. Shuffles are pre-aggregated and keyed by the full n-gram, so no word is a hot key.
Counts are stored as sorted hash arrays, which are memory-mapped for scoring without a shuffle. A model that is too
large for one worker produces the same scores through :mod:`tablon.llm.excerpts`.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z, and appending an end token.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, to_json, when
from pyspark.sql.types import StructType

from tablon.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_fields,
    lengths_to_offsets,
    segment_ids,
    run_lengths,
    run_starts,
    segment_sums,
    argsort_hashes,
)
from tablon.llm.blocks import BLOCK_SCHEMA, Sharding, pack, shard_bits, unpack_block
from tablon.llm.excerpts import Chunk, chunk_documents, map_chunks, attach_table_subsets
from tablon.llm.hash_arrays import HashArray, StoredTable, encode_shard, write_shards
from tablon.llm.tasks import (
    Columns,
    annotate,
    freeing_shuffles,
    map_batches,
    map_texts,
    valid_text,
)
from tablon.llm.words import Words
from tablon.scratch import resolve_output_folder, create_scratch_folder, scratch_scope

ORDER = 3
BASELINE_SMOOTHING = 0.1
MAX_MAPPED_BYTES = 16 << 30

_END_HASH = ~GOLDEN_RATIO_64
_START_ID = 1
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Fields stored for a lower-order n-gram: its own count, the total count of its successors (the words that follow it),
# and the number of successors with a count of 1, 2, and 3 or more.
_NUM_FIELDS = 5
_TEXT_BYTES_PER_WORD_RECORD = 24
_COUNT_BATCH_BYTES = 4 << 20
_SHARDS_PER_FILE = 4
_SHARD_FILE_SCHEMA = "table string, shard int, content binary, census array<bigint>"
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: table locations and summary statistics.

    ``counts`` has one table per order, starting at 1. For each order, ``census`` holds the total count, the number of
    distinct n-grams, and the counts-of-counts for 1 to 4.
    """

    vocabulary: StoredTable
    counts: list[StoredTable]
    train_tokens: int
    distinct_tokens: int
    census: list[list[int]]

    def discounts(self, order: int) -> list[float]:
        """Estimate the discounts for counts of 1, 2, and 3 or more, using fixed values if the data is too sparse."""
        counts_of_counts = self.census[order - 1][2:]
        if not all(counts_of_counts):
            return _FALLBACK_DISCOUNTS
        base_discount = counts_of_counts[0] / (
            counts_of_counts[0] + 2 * counts_of_counts[1]
        )
        estimates = [
            count
            - (count + 1)
            * base_discount
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model metadata as JSON to a new folder."""
        spark.range(1, numPartitions=1).select(
            lit(json.dumps(asdict(self)))
        ).write.text(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model from the metadata saved in ``folder``."""
        metadata = json.loads(spark.read.text(folder).first().value)
        vocabulary, *count_tables = (
            StoredTable(**table)
            for table in [metadata.pop("vocabulary"), *metadata.pop("counts")]
        )
        return cls(vocabulary, count_tables, **metadata)


def fit_ngram_model(
    docs: DataFrame,
    order: int = ORDER,
    output: str | None = None,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> NgramModel:
    """Count the n-grams in each full ``text`` and store the tables under ``output`` or in application scratch space.

    A null or empty text is a single end token. Duplicate rows are each counted. Empty input produces a model with
    an empty vocabulary that assigns every text a probability of 1.
    Workers memory-map the vocabulary if its size is at most ``max_mapped_bytes``.
    """
    spark = docs.sparkSession
    texts = docs.select(valid_text())
    path_prefix = f"{resolve_output_folder(spark, output)}/{uuid.uuid4().hex}"
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    vocabulary = StoredTable(
        f"{path_prefix}-vocabulary",
        "words",
        shard_bits(spark, text_bytes // _TEXT_BYTES_PER_WORD_RECORD),
        2,
    )
    train_tokens, distinct_tokens = _write(
        _build_vocabulary(texts, vocabulary.shard_bits), [vocabulary]
    )[0][:2]

    bits_by_order = [vocabulary.shard_bits] + [shard_bits(spark, train_tokens)] * (
        order - 1
    )
    count_tables = [
        StoredTable(
            f"{path_prefix}-counts", str(n), bits, _NUM_FIELDS if n < order else 1
        )
        for n, bits in enumerate(bits_by_order, 1)
    ]
    with scratch_scope(spark):
        levels = [_Level(n, bits_by_order[n - 1]) for n in range(order, 0, -1)]
        count_stats = _write(
            _build_ngram_shards(
                _count_highest_order_ngrams(
                    texts, vocabulary, levels[0], max_mapped_bytes
                ),
                levels,
            ),
            count_tables,
        )
    return NgramModel(
        vocabulary, count_tables, train_tokens, distinct_tokens, count_stats
    )


def score_texts(
    docs: DataFrame, model: NgramModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Add ``score``, the log10 probability of each full text, and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (the number of in-vocabulary tokens), and ``base_score`` (the unigram score
    with additive smoothing). All out-of-vocabulary words are treated as the same unseen word. A null or empty text
    is a single end token. Rows are scored independently, and empty input returns no rows.
    Workers memory-map the model if its size is at most ``max_mapped_bytes``.
    """
    spark = docs.sparkSession
    if (
        model.vocabulary.folder_bytes(spark) + model.counts[0].folder_bytes(spark)
        <= max_mapped_bytes
    ):
        mappers = [table.mapper(spark) for table in (model.vocabulary, *model.counts)]
        return annotate(docs, _MappedScorer(model, mappers), _SCORE_SCHEMA)

    def get_ngram_hashes(chunk: Chunk, table: StoredTable) -> np.ndarray:
        tokens = _TokenBatch(
            chunk.texts, chunk.excerpt_of(model.vocabulary), len(model.counts)
        )
        return tokens.hashes(model.counts.index(table) + 1)

    def score_chunk(chunk: Chunk) -> Columns:
        table_subsets = map(chunk.excerpt_of, (model.vocabulary, *model.counts))
        return {
            "document": chunk.documents,
            **_score_batch(model, chunk.texts, *table_subsets),
        }

    chunks = attach_table_subsets(
        _chunk_with_vocabulary(docs, model.vocabulary), model.counts, get_ngram_hashes
    )
    document = col("document")
    for name in StructType.fromDDL(_SCORE_SCHEMA).names:
        document = document.withField(name, col(name))
    scored = map_chunks(
        chunks, score_chunk, f"document struct<{docs.schema.toDDL()}>, {_SCORE_SCHEMA}"
    )
    return scored.select(document.alias("document")).select("document.*")


def _chunk_with_vocabulary(docs: DataFrame, vocabulary: StoredTable) -> DataFrame:
    return attach_table_subsets(
        chunk_documents(docs),
        [vocabulary],
        lambda chunk, _: _token_hashes(chunk.texts)[0],
    )


def _write(shards: DataFrame, tables: list[StoredTable]) -> list[list[int]]:
    """Write the shards of tables that share a folder, aggregating each table's count statistics in the same pass."""
    observation = Observation()
    sum_exprs = [
        array(
            *(
                F.sum(when(col("table") == table.name, col("census")[i]))
                for i in range(6)
            )
        )
        for table in tables
    ]
    with freeing_shuffles(shards.sparkSession):
        write_shards(
            shards.observe(observation, to_json(array(*sum_exprs)).alias("census")),
            tables[0].folder,
        )
    return [
        [value or 0 for value in count_stats]
        for count_stats in json.loads(observation.get["census"])
    ]


def _shard_file_row(
    table_name: str, shard_id: int, content: bytes, counts: np.ndarray
) -> Columns:
    count_stats = [
        counts.sum(),
        np.count_nonzero(counts),
        *np.bincount(np.minimum(counts, 5), minlength=5)[1:5],
    ]
    return {
        "table": [table_name],
        "shard": [shard_id],
        "content": [content],
        "census": [count_stats],
    }


def _build_vocabulary(texts: DataFrame, bits: int) -> DataFrame:
    """Map each token's hash to its id and count. Frequent tokens get small ids, which makes n-grams compress well."""
    sharding = Sharding(bits, lambda records: records[0].view(np.uint64))

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        hashes = np.sort(_token_hashes(batch["text"])[0])
        starts = run_starts(hashes)
        yield sharding.blocks(
            np.stack([hashes[starts].view(np.int64), run_lengths(starts, len(hashes))])
        )

    def merge(records: np.ndarray) -> np.ndarray:
        return _sum_by_key(records, 1, sharding.route(records))

    def encode(shard_id: int, records: np.ndarray) -> Iterator[Columns]:
        hashes, counts = merge(records)
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(1, len(counts) + 1) << bits | shard_id
        )
        content = encode_shard(
            hashes.view(np.uint64), np.stack([ids, counts]), bits, exact=True
        )
        yield _shard_file_row("words", shard_id, content, counts)

    return sharding.map_shards(
        map_texts(texts, count_batch, BLOCK_SCHEMA, _COUNT_BATCH_BYTES),
        encode,
        _SHARD_FILE_SCHEMA,
        merge,
    )


def _count_highest_order_ngrams(
    texts: DataFrame, vocabulary: StoredTable, level: "_Level", max_mapped_bytes: int
) -> DataFrame:
    def count_batch(batch: pa.Array, vocabulary_lookup: HashArray) -> Columns:
        tokens = _TokenBatch(batch, vocabulary_lookup, level.order)
        return level.blocks(
            np.stack(
                [*tokens.grams(level.order, tokens.places), np.ones_like(tokens.places)]
            )
        )

    if vocabulary.folder_bytes(texts.sparkSession) <= max_mapped_bytes:
        load_vocabulary = vocabulary.mapper(texts.sparkSession)
        return map_texts(
            texts,
            lambda batch: [count_batch(batch["text"], load_vocabulary())],
            BLOCK_SCHEMA,
            _COUNT_BATCH_BYTES,
        )
    chunks = _chunk_with_vocabulary(texts, vocabulary)
    return map_chunks(
        chunks,
        lambda chunk: count_batch(chunk.texts, chunk.excerpt_of(vocabulary)),
        BLOCK_SCHEMA,
    )


def _build_ngram_shards(
    highest_order_blocks: DataFrame, levels: list["_Level"]
) -> DataFrame:
    """Build the shard files for all orders, materializing each order's counts and freeing its shuffle before the next."""
    ngram_counts = levels[0].count(highest_order_blocks)
    shard_files = levels[0].files(ngram_counts)
    for higher_level, lower_level in zip(levels, levels[1:]):
        ngram_counts = lower_level.count(
            higher_level.pass_down(ngram_counts, lower_level)
        )
        shard_files = shard_files.union(lower_level.files(ngram_counts))
    return shard_files


@dataclass(frozen=True)
class _Level:
    """Aggregates the n-grams of one order, represented as records of token ids followed by counts."""

    order: int
    bits: int

    @property
    def _sharding(self) -> Sharding:
        return Sharding(self.bits, self._hashes)

    def blocks(self, records: np.ndarray) -> Columns:
        """Pre-aggregate n-grams and partition them by shard. Sorting by first word keeps the blocks small."""
        sort_key = (records[0].view(np.uint64) << np.uint64(40)) | (
            self._hashes(records) >> np.uint64(24)
        )
        return self._sharding.blocks(_sum_by_key(records, self.order, sort_key))

    def count(self, blocks: DataFrame) -> DataFrame:
        """Aggregate each shard's counts and materialize them as one block, sorted by hash."""

        def aggregate_shard(shard_id: int, records: np.ndarray) -> Iterator[Columns]:
            yield {"shard": [shard_id], "block": [pack(self._merge(records))]}

        spark = blocks.sparkSession
        path = f"{create_scratch_folder(spark)}/counts"
        ngram_counts = self._sharding.map_shards(
            blocks, aggregate_shard, BLOCK_SCHEMA, self._merge
        )
        with freeing_shuffles(spark):
            ngram_counts.write.option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(
                path, compression="none"
            )
        return spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def files(self, ngram_counts: DataFrame) -> DataFrame:
        """Encode each shard's counts as a shard file."""

        def encode(shard_id: int, records: np.ndarray) -> Iterator[Columns]:
            content = encode_shard(
                self._hashes(records), records[self.order :], self.bits
            )
            yield _shard_file_row(
                str(self.order), shard_id, content, records[self.order]
            )

        return _map_shards(ngram_counts, encode, _SHARD_FILE_SCHEMA)

    def pass_down(self, ngram_counts: DataFrame, lower_level: "_Level") -> DataFrame:
        """Derive the blocks of continuation counts and context statistics for the next lower order."""

        def emit_lower_order_blocks(_: int, records: np.ndarray) -> Iterator[Columns]:
            *token_ids, counts = records[: self.order + 1].compress(
                records[self.order] > 0, axis=1
            )
            for as_context in (False, True):
                lower_records = np.zeros(
                    (lower_level.order + _NUM_FIELDS, len(counts)), np.int64
                )
                lower_records[: lower_level.order] = (
                    token_ids[:-1] if as_context else token_ids[1:]
                )
                if as_context:
                    (
                        lower_records[-4],
                        lower_records[-3],
                        lower_records[-2],
                        lower_records[-1],
                    ) = (counts, counts == 1, counts == 2, counts >= 3)
                else:
                    lower_records[lower_level.order] = 1
                yield lower_level.blocks(lower_records)

        return _map_shards(ngram_counts, emit_lower_order_blocks, BLOCK_SCHEMA)

    def _hashes(self, records: np.ndarray) -> np.ndarray:
        return hash_fields(records[: self.order])

    def _merge(self, records: np.ndarray) -> np.ndarray:
        return _sum_by_key(records, self.order, self._hashes(records))


class _TokenBatch:
    """A batch of texts as one ``stream`` of token ids, with each text left-padded with start tokens.

    ``places`` holds the stream positions of the non-padding tokens.
    """

    def __init__(self, texts: pa.Array, vocabulary: HashArray, order: int) -> None:
        hashes, self.lengths = _token_hashes(texts)
        ids, self.counts = vocabulary.lookup(hashes).T
        self.places = np.arange(len(ids)) + (segment_ids(self.lengths) + 1) * (
            order - 1
        )
        self.stream = np.full(len(ids) + len(texts) * (order - 1), _START_ID)
        self.stream[self.places] = ids

    def grams(self, order: int, end_positions: np.ndarray) -> list[np.ndarray]:
        return [
            self.stream.take(end_positions - lag, mode="clip")
            for lag in reversed(range(order))
        ]

    def hashes(self, order: int) -> np.ndarray:
        """Hash the n-gram that ends at each position of the stream."""
        return hash_fields(self.grams(order, np.arange(len(self.stream))))


@dataclass
class _MappedScorer:
    """Scores batches of texts, memory-mapping the model once per task."""

    model: NgramModel
    mappers: list[Callable[[], HashArray]]

    @cached_property
    def _tables(self) -> list[HashArray]:
        return [mapper() for mapper in self.mappers]

    def __call__(self, texts: pa.Array) -> Columns:
        return _score_batch(self.model, texts, *self._tables)


def _score_batch(
    model: NgramModel, texts: pa.Array, vocabulary: HashArray, *count_tables: HashArray
) -> Columns:
    tokens = _TokenBatch(texts, vocabulary, len(count_tables))
    offsets = lengths_to_offsets(tokens.lengths)
    smoothed_total = model.train_tokens + BASELINE_SMOOTHING * (
        model.distinct_tokens + 1
    )
    score = segment_sums(
        np.log10(_interpolate_probabilities(model, tokens, count_tables)), offsets
    )
    return {
        "n_tokens": tokens.lengths,
        "n_known": segment_sums(np.sign(tokens.counts), offsets),
        "base_score": segment_sums(
            np.log10((tokens.counts + BASELINE_SMOOTHING) / smoothed_total), offsets
        ),
        "score": score,
        "perplexity": 10 ** (-score / tokens.lengths),
    }


def _interpolate_probabilities(
    model: NgramModel, tokens: _TokenBatch, count_tables: tuple[HashArray, ...]
) -> np.ndarray:
    """Interpolate upward from the uniform distribution, weighting each lower-order estimate by the backoff mass."""
    probability = np.full(len(tokens.places), 1 / (model.distinct_tokens + 1))
    context_total, num_types, num_singletons, num_doubletons = model.census[0][:4]
    successor_counts = [
        num_singletons,
        num_doubletons,
        num_types - num_singletons - num_doubletons,
    ]
    for order, table in enumerate(count_tables, 1):
        entries = table.lookup(tokens.hashes(order))
        count, discounts = entries[tokens.places, 0], model.discounts(order)
        discounted_count = count - np.array([0, *discounts]).take(count, mode="clip")
        backoff_mass = sum(
            discount * num_successors
            for discount, num_successors in zip(discounts, successor_counts)
        )
        probability = np.where(
            context_total > 0,
            (discounted_count + backoff_mass * probability)
            / np.maximum(context_total, 1),
            probability,
        )
        if order < len(count_tables):
            _, context_total, *successor_counts = entries.take(
                tokens.places - 1, axis=0
            ).T
    return probability


def _map_shards(
    ngram_counts: DataFrame,
    shard_fn: Callable[[int, np.ndarray], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard_id, block in zip(batch["shard"], batch["block"]):
                yield from shard_fn(shard_id.as_py(), unpack_block(block.as_py()))

    return map_batches(ngram_counts, process_batches, schema)


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_spaces(texts)
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), words.counts + 1


def _sum_by_key(
    records: np.ndarray, num_key_fields: int, sort_key: np.ndarray
) -> np.ndarray:
    """Sort by ``sort_key`` and merge each run of equal keys into one record, summing the value fields."""
    sort_indices = argsort_hashes(sort_key)
    keys = records[:num_key_fields].take(sort_indices, axis=1)
    starts = run_starts(*keys)
    merged = np.zeros((len(records), len(starts)), np.int64)
    merged[:num_key_fields] = keys.take(starts, axis=1)
    last_indices = np.append(starts[1:], len(sort_indices))[: len(starts)] - 1
    for total, field in zip(merged[num_key_fields:], records[num_key_fields:]):
        if field.any():
            total[:] = np.diff(np.cumsum(field[sort_indices])[last_indices], prepend=0)
    return merged
