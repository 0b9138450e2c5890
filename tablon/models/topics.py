"""Latent Dirichlet allocation (LDA) by expectation maximization (EM), for documents given as arrays of word IDs.

Given the topics, each document's topic mixture is independent of other documents. Each iteration therefore estimates
mixtures within partitions and aggregates only expected topic-word counts. Documents and mixtures are never shuffled.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tablon.shipping import ship_library

# Updates to a document's topic mixture, from a uniform start: per training iteration, and for final inference.
_STEPS_PER_PASS, _FINAL_STEPS = 10, 40
# Limits the width of a task's topics-by-tokens matrix. A chunk can exceed it by up to one document.
_WORDS_PER_CHUNK = 8192


class TopicModel(NamedTuple):
    """An LDA model: sorted word IDs, expected topic-word counts and the concentration of both Dirichlet priors."""

    vocabulary: np.ndarray
    counts: np.ndarray
    concentration: float


def fit_topics(
    docs_df: DataFrame, topics: int, passes: int, concentration: float, seed: int = 1
) -> TopicModel:
    """Fit an LDA model on ``words``, a column of non-empty integer arrays.

    Every iteration scans ``docs_df``, so materialize it first. ``concentration`` must be greater than 1.
    The result is independent of partitioning.
    """
    if topics < 2:
        raise ValueError(f"a mix takes at least two topics, not {topics}")
    ship_library(docs_df.sparkSession)
    word_counts = (
        docs_df.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .toArrow()
        .sort_by("word")
    )
    init_weights = np.random.default_rng(seed).random((topics, len(word_counts)))
    model = TopicModel(
        word_counts["word"].to_numpy(),
        init_weights / init_weights.sum(axis=0) * word_counts["count"].to_numpy(),
        concentration,
    )
    for _ in range(passes):
        model = model._replace(counts=_compute_expected_counts(docs_df, model))
    return model


def infer_topic_shares(docs_df: DataFrame, model: TopicModel) -> DataFrame:
    """Replace ``words`` with ``shares``, the variational posterior mean of the document's topic mixture.

    Every word must be in the model's vocabulary.
    """
    ship_library(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, counts, concentration = broadcast_model.value
        smoothed_counts = counts + (concentration - 1)
        weights = _exp_digamma(smoothed_counts) / _exp_digamma(
            smoothed_counts.sum(axis=1, keepdims=True)
        )
        for chunk, word_indices, doc_lengths in _iter_chunks(batches, vocabulary):
            mixtures = _estimate_topic_mixtures(
                weights.take(word_indices, axis=1),
                doc_lengths,
                concentration,
                _FINAL_STEPS,
                _exp_digamma,
            )
            shares = pa.FixedSizeListArray.from_arrays(
                (mixtures / mixtures.sum(axis=0)).T.ravel(), len(mixtures)
            )
            yield chunk.append_column(
                "shares", shares.cast(pa.list_(pa.float64()))
            ).drop_columns("words")

    return docs_df.mapInArrow(
        infer_partition,
        docs_df.drop("words")
        .withColumn("shares", lit(None).cast("array<double>"))
        .schema,
    )


def _compute_expected_counts(docs_df: DataFrame, model: TopicModel) -> np.ndarray:
    """Run one EM iteration, summing each token's topic probabilities into expected topic-word counts."""
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    topic_cols = [f"topic_{index}" for index in range(len(model.counts))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, counts, concentration = broadcast_model.value
        smoothed_counts = counts + (concentration - 1)
        partial_counts = np.zeros(counts.shape)
        weights = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        for _, word_indices, doc_lengths in _iter_chunks(batches, vocabulary):
            token_weights = weights.take(word_indices, axis=1)
            token_weights *= _estimate_topic_mixtures(
                token_weights, doc_lengths, concentration - 1, _STEPS_PER_PASS
            ).repeat(doc_lengths, axis=1)
            for topic_counts, responsibilities in zip(
                partial_counts, token_weights / token_weights.sum(axis=0)
            ):
                np.add.at(topic_counts, word_indices, responsibilities)
        seen_indices = np.flatnonzero(partial_counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [seen_indices, *partial_counts.take(seen_indices, axis=1)],
            ["word", *topic_cols],
        )

    schema = ", ".join(["word bigint", *(f"{name} double" for name in topic_cols)])
    totals = (
        docs_df.select("words")
        .mapInArrow(count_partition, schema)
        .groupBy("word")
        .sum(*topic_cols)
        .toArrow()
        .sort_by("word")
    )
    broadcast_model.destroy()
    return np.array([column.to_numpy() for column in totals.columns[1:]])


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of whole documents as (rows, vocabulary indices of their tokens, document lengths)."""
    index_by_word = np.zeros(vocabulary[-1] + 1, np.intp)
    index_by_word[vocabulary] = np.arange(len(vocabulary))
    for batch in batches:
        doc_lengths = pc.list_value_length(batch["words"]).to_numpy().astype(np.intp)
        chunk_starts = np.unique(
            (doc_lengths.cumsum() - doc_lengths) // _WORDS_PER_CHUNK, return_index=True
        )[1].tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            chunk = batch[start:end]
            yield chunk, index_by_word[
                chunk["words"].flatten().to_numpy()
            ], doc_lengths[start:end]


def _estimate_topic_mixtures(
    token_weights: np.ndarray,
    doc_lengths: np.ndarray,
    prior: float,
    num_steps: int,
    weight_fn: Callable = np.asarray,
) -> np.ndarray:
    """Return the prior plus expected token counts, with shape (topics, documents), from (topics, tokens) weights."""
    mixtures = np.ones((len(token_weights), len(doc_lengths)))
    doc_offsets = doc_lengths.cumsum() - doc_lengths
    for _ in range(num_steps):
        topic_weights = weight_fn(mixtures)
        normalizers = np.einsum(
            "tw,tw->w", token_weights, topic_weights.repeat(doc_lengths, axis=1)
        )
        mixtures = prior + topic_weights * np.add.reduceat(
            token_weights / normalizers, doc_offsets, axis=1
        )
    return mixtures


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(values))`` to within 0.1%, using two recurrence steps and the asymptotic series."""
    shifted = values + 1.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / values - 1 / (values + 1))
