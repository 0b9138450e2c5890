"""Toxic span detection with a conditional random field (CRF), and document-level toxicity scoring.

The CRF is trained on word labels (:func:`fit_span_tagger`). When only document labels are available, word labels are
derived by weak supervision: cues are word features that are far more common in toxic documents, and a noisy-OR model
selects those needed to explain the toxic labels. Words that have a cue in a toxic document form its spans.
A logistic regression then maps the CRF marginals to the probability that the whole document is toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    octet_length,
    struct,
    xxhash64,
)

from tablon.llm.arrays import to_list_array, segment_ids, run_starts
from tablon.llm.corpus import text_hash_fraction
from tablon.llm.crf import NUM_FEATURES, SpanTagger, train_tagger, extract_word_features
from tablon.llm.model_files import load_arrays, save_arrays
from tablon.llm.tasks import (
    Columns,
    annotate,
    fit_on_executor,
    map_texts,
    store,
    valid_text,
)
from tablon.llm.words import Words

THRESHOLD = 0.3
SAMPLE_ROWS_PER_LABEL = 10_000
SAMPLE_BYTES = 128 << 20

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MAX_CUE_CANDIDATES = 20_000
_LEAST_CUE_DOCUMENTS = 3
_LEAST_CUE_LIFT = 4.0
_LEAST_CUE_SURPRISE = 5.0
_LEAST_CUE_STRENGTH = 0.05
_MIN_COUNTED_MARGINAL = 0.05
# CRF inference uses about 40 times as much memory as its input text.
_TAGGING_BATCH_BYTES = 256 << 10
# Prior mean of the regression coefficients: a document is rarely toxic unless it contains a toxic word.
_PRIOR_COEFFICIENTS = np.array([-3.0, 3.0, 0.0, 1.0, 0.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF span tagger and the regression coefficients that map its marginals to a document score."""

    tagger: SpanTagger
    coefficients: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        save_arrays(spark, folder, coefficients=self.coefficients, **vars(self.tagger))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a saved model from ``folder``."""
        arrays = load_arrays(spark, folder)
        return cls(coefficients=arrays.pop("coefficients"), tagger=SpanTagger(**arrays))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS_PER_LABEL,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on the full text of at most ``sample_rows`` documents per class (toxic and clean).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either column are ignored, and texts are
    deduplicated. If there are no toxic examples, no text scores as toxic. The sample is downsampled if its total text
    size exceeds ``sample_bytes``.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    class_counts = dict(labels.groupBy("toxic").count().collect())
    toxic, clean = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
        for label in (True, False)
    )
    sampled_docs = docs.select("doc_id", valid_text()).join(
        broadcast(toxic.union(clean).distinct()), "doc_id"
    )
    sample = store(sampled_docs.groupBy("text").agg(F.max("toxic").alias("toxic")))
    total_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 0
    if total_bytes > sample_bytes:
        sample = store(sample.filter(text_hash_fraction() < sample_bytes / total_bytes))
    tagger = fit_span_tagger(spans_from_document_labels(sample))
    return ToxicityModel(tagger, _calibrate(sample, tagger, class_counts))


def fit_span_tagger(sample: DataFrame) -> SpanTagger:
    """Train the CRF on a bounded sample of ``text`` and its toxic ``spans`` (``start``, ``end`` in code points)."""

    def train(table: pa.Table) -> SpanTagger:
        table = table.sort_by("text")
        return train_tagger(
            table["text"].combine_chunks(), table["spans"].combine_chunks()
        )

    valid_spans = F.filter("spans", lambda span: span.start < span.end)
    return fit_on_executor(
        sample.select(valid_text(), valid_spans.alias("spans")), train
    )


def spans_from_document_labels(sample: DataFrame) -> DataFrame:
    """Return ``text`` and inferred ``spans`` for a bounded sample with ``text`` and a boolean ``toxic`` label."""
    cues = _fit_cues(sample, _select_cue_candidates(sample))

    def label_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.without_punctuation(batch["text"])
        in_toxic_doc = np.repeat(batch["toxic"].to_numpy(False), words.counts)
        has_cue = _feature_mask(cues)[extract_word_features(words)].any(axis=0)
        yield {
            "text": batch["text"],
            "spans": _tags_to_spans(words, has_cue & in_toxic_doc),
        }

    return map_texts(sample, label_spans, f"text string, spans {_SPANS_TYPE}")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``, else 0) and ``toxic_spans``.

    Spans are runs of words with a toxicity probability above 0.5, given as end-exclusive code point offsets.
    A null or empty text scores the same as any text with no potentially toxic words. Each row is scored independently,
    using only its full ``text``. Empty input returns no rows.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        words = Words.without_punctuation(texts)
        marginals = bc_model.value.tagger.marginals(words)
        scores = _logistic(
            _calibration_features(words, marginals) @ bc_model.value.coefficients
        )
        predicted = (scores >= threshold).astype(np.int32)
        return {
            "score": scores,
            "predicted": predicted,
            "toxic_spans": _tags_to_spans(words, marginals > 0.5),
        }

    return annotate(
        docs,
        score_batch,
        f"score double, predicted int, toxic_spans {_SPANS_TYPE}",
        _TAGGING_BATCH_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    scored = score_toxicity(
        docs.select(struct("*").alias("row"), "text"), model, threshold
    )
    return scored.filter(col("predicted") == 0).select("row.*")


def _select_cue_candidates(sample: DataFrame) -> np.ndarray:
    """Select the top features overrepresented in toxic documents, ranked by log-likelihood ratio (LLR)."""

    def count_documents(batch: pa.RecordBatch) -> Iterator[Columns]:
        features, doc_idx = _distinct_features(batch["text"])
        starts = run_starts(features)
        is_toxic = batch["toxic"].to_numpy(False)[doc_idx]
        toxic, clean = (
            np.add.reduceat(flags, starts, dtype=np.int64)
            for flags in (is_toxic, ~is_toxic)
        )
        yield {"feature": features[starts], "toxic": toxic, "clean": clean}

    base_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    partial_counts = map_texts(
        sample, count_documents, "feature int, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    llr = sum(
        coalesce(observed * log(observed / ((toxic + clean) * expected_rate)), lit(0.0))
        for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_enriched = (toxic >= _LEAST_CUE_DOCUMENTS) & (
        toxic / base_rate >= _LEAST_CUE_LIFT * clean / (1 - base_rate)
    )
    ranked = counts.filter(is_enriched & (llr >= _LEAST_CUE_SURPRISE)).orderBy(
        llr.desc(), "feature"
    )
    return np.array(
        [row.feature for row in ranked.limit(_MAX_CUE_CANDIDATES).collect()], np.int64
    )


def _fit_cues(sample: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Select cues from ``candidates`` with a noisy-OR model fitted by expectation maximisation.

    A cue's strength is the probability that it alone makes a document toxic. Words that appear in toxic documents
    incidentally, such as those of a heavily duplicated document, are explained away.
    """

    def extract_cues(batch: pa.RecordBatch) -> Iterator[Columns]:
        features, doc_idx = _distinct_features(batch["text"], _feature_mask(candidates))
        cues = to_list_array(
            features[np.argsort(doc_idx, kind="stable")],
            np.bincount(doc_idx, minlength=len(batch)),
        )
        yield {"toxic": batch["toxic"], "cues": cues}

    def fit_noisy_or(table: pa.Table) -> np.ndarray:
        cues = table["cues"].combine_chunks()
        features, cue_idx, doc_freq = np.unique(
            cues.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        doc_idx = segment_ids(cues.value_lengths().to_numpy())
        in_toxic_doc = table["toxic"].to_numpy()[doc_idx]
        cue_idx = cue_idx[in_toxic_doc]
        doc_idx = doc_idx[in_toxic_doc]
        strength = np.full(len(features), 0.1)
        for _ in range(100):
            toxic_probs = -np.expm1(np.bincount(doc_idx, np.log1p(-strength)[cue_idx]))
            strength = (
                strength
                * np.bincount(cue_idx, 1 / toxic_probs[doc_idx], len(features))
                / (doc_freq + 1)
            )
        return features[strength >= _LEAST_CUE_STRENGTH]

    if not len(candidates):
        return candidates
    return fit_on_executor(
        map_texts(sample, extract_cues, "toxic boolean, cues array<int>"), fit_noisy_or
    )


def _distinct_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (feature, text index) pairs as two arrays, sorted by feature."""
    words = Words.without_punctuation(texts)
    features = extract_word_features(words)
    pairs = features << 32 | segment_ids(words.counts)
    pairs = np.sort(
        pairs.ravel() if feature_mask is None else pairs[feature_mask[features]]
    )
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(NUM_FEATURES, bool)
    mask[features] = True
    return mask


def _calibrate(
    sample: DataFrame, tagger: SpanTagger, class_counts: dict[bool, int]
) -> np.ndarray:
    """Fit the logistic regression, reweighting the sample to match the class counts of the full labelled set."""
    bc_tagger = sample.sparkSession.sparkContext.broadcast(tagger)

    def extract_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.without_punctuation(batch["text"])
        yield {
            "toxic": batch["toxic"],
            "evidence": list(
                _calibration_features(words, bc_tagger.value.marginals(words))
            ),
        }

    def fit_regression(table: pa.Table) -> np.ndarray:
        toxic = table["toxic"].to_numpy()
        features = (
            table["evidence"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(_PRIOR_COEFFICIENTS))
        )
        weights = [
            class_counts.get(label, 0) / max(np.count_nonzero(toxic == label), 1)
            for label in (False, True)
        ]
        return _logistic_regression(
            features, toxic, np.where(toxic, weights[1], weights[0])
        )

    examples = map_texts(
        sample,
        extract_features,
        "toxic boolean, evidence array<double>",
        _TAGGING_BATCH_BYTES,
    )
    coefficients = fit_on_executor(examples, fit_regression)
    bc_tagger.unpersist()
    return coefficients


def _calibration_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build per-document features from the maximum marginal, the text length and the expected toxic word count."""
    word_idx = np.flatnonzero(marginals >= _MIN_COUNTED_MARGINAL)
    doc_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
    probs = marginals[word_idx].clip(max=1 - 1e-6)
    max_prob = np.zeros(len(words.counts))
    np.maximum.at(max_prob, doc_idx, probs)
    prob_sum, clean_nll = (
        np.bincount(doc_idx, values, len(max_prob))
        for values in (probs, -np.log1p(-probs))
    )
    return np.column_stack(
        [
            np.ones_like(max_prob),
            max_prob,
            max_prob * np.log1p(words.counts),
            np.log1p(prob_sum),
            np.log1p(clean_nll),
        ]
    )


def _logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with a Gaussian prior, using Newton's method with a bounded step size."""
    coefficients = _PRIOR_COEFFICIENTS.copy()
    precision = 0.3
    for _ in range(100):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (weights * (labels - probs)) - precision * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        neg_hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + precision * np.eye(len(coefficients))
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(np.abs(step).max(), 1)
    return coefficients


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _tags_to_spans(words: Words, is_tagged: np.ndarray) -> pa.ListArray:
    """Merge adjacent tagged words into spans, returning one list of spans per text."""
    word_idx = np.flatnonzero(is_tagged)
    doc_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
    runs = run_starts(doc_idx, word_idx - np.arange(len(word_idx)))
    first = word_idx[runs]
    last = word_idx[np.roll(runs, -1) - 1]
    bounds = words.code_points(
        np.stack([words.starts[first], words.starts[last] + words.lengths[last]])
    )
    spans = pa.StructArray.from_arrays(list(bounds.astype(np.int32)), ["start", "end"])
    return to_list_array(spans, np.bincount(doc_idx[runs], minlength=len(words.counts)))
