"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a +1/-1 codeword. For each bit of the code, a logistic regression on hashed byte n-grams
is trained to separate the +1 languages from the -1 languages (Dietterich and Bakiri, 1995). Prediction selects the
codeword that minimizes the loss over the classifier margins, weighting each classifier by its accuracy on that
language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, get, lit, octet_length

from tablon.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
)
from tablon.llm.corpus import text_hash_fraction
from tablon.llm.model_files import load_arrays, save_arrays
from tablon.llm.tasks import (
    Columns,
    annotate,
    map_batches,
    iter_sorted_groups,
    valid_text,
)
from tablon.llm.words import to_lowercase_bytes

UNDETERMINED = "und"
SAMPLE_BYTES_PER_LANGUAGE = 1_000_000
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_FEATURE_BITS = 18
# Odd hash multiplier for each n-gram length (2, 3 and 4 bytes).
_NGRAM_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_CONTEXT = max(_NGRAM_MULTIPLIERS) - 1
_POSITIONS_PER_BATCH = 1 << 17

_MAX_EXHAUSTIVE_CODE_LENGTH = 31
_WINDOW_BYTES = (8, 256)
_WINDOWS_PER_STEP = 256
_STEPS = (100, 500)
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. ``codes`` and ``trust`` have one row per language and one column per row of ``weights``."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model from ``path``."""
        arrays = load_arrays(spark, path)
        return cls(arrays.pop("languages").tolist(), **arrays)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Compute each classifier's margin over each full text."""
        byte_windows, offsets = _rolling_byte_windows(texts)
        sums = np.zeros((len(self.weights), len(texts)))
        for start in range(0, len(byte_windows), _POSITIONS_PER_BATCH):
            features = _extract_ngram_features(
                byte_windows[start : start + _POSITIONS_PER_BATCH]
            )
            batch_offsets = np.clip(offsets - start, 0, features.shape[1])
            for total, weights in zip(sums, self.weights):
                total += segment_sums(weights.take(features).sum(axis=0), batch_offsets)
        return (sums / np.sqrt(np.diff(offsets))).T

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and normalized likelihood of the nearest codeword for each row of margins."""
        weight = self.trust / self.trust.mean(axis=1, keepdims=True)
        loss = sum(
            np.logaddexp(0, -sign * margins) @ (weight * (self.codes == sign)).T
            for sign in (1, -1)
        )
        return loss.argmin(axis=1), 1 / np.exp(
            loss.min(axis=1, keepdims=True) - loss
        ).sum(axis=1)


def fit_language_model(
    labelled_df: DataFrame, sample_bytes: int = SAMPLE_BYTES_PER_LANGUAGE
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling about ``sample_bytes`` of full, distinct texts per language.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    valid_df = labelled_df.select("lang", valid_text()).filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    hash_fraction = text_hash_fraction()
    stats_df = valid_df.groupBy("lang").agg(
        F.sum(octet_length("text")).alias("size"), F.min(hash_fraction).alias("least")
    )
    stats = sorted(stats_df.limit(MAX_LANGUAGES + 1).collect())
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in stats]
    codes = build_codewords(len(stats))
    num_bits = codes.shape[1]
    weights = np.zeros((num_bits, 1 << _FEATURE_BITS), np.float32)
    accuracies = np.ones(codes.shape)
    if len(languages) < 2:
        return LanguageModel(languages, codes, weights, accuracies)

    def fit_bit_classifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (bit,), bit_batches in iter_sorted_groups(batches, ["bit"]):
            sample = pa.concat_batches(list(bit_batches))
            bit_weights, accuracy = _fit_classifier(
                sample["text"], sample["language"].to_numpy(), codes[:, bit]
            )
            yield {
                "bit": [bit],
                "weights": [bit_weights.tobytes()],
                "accuracy": [accuracy],
            }

    lang_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    rates = lit([max(sample_bytes / row.size, row.least) for row in stats])
    sample_df = (
        valid_df.filter(hash_fraction <= get(rates, lang_id))
        .select(lang_id.alias("language"), "text")
        .distinct()
    )
    per_bit_df = sample_df.withColumn(
        "bit", explode(lit(list(range(num_bits))))
    ).repartitionById(num_bits, "bit")
    sorted_df = per_bit_df.sortWithinPartitions("bit", "language", "text")
    for row in map_batches(
        sorted_df,
        fit_bit_classifiers,
        "bit int, weights binary, accuracy array<double>",
    ).collect():
        weights[row.bit], accuracies[:, row.bit] = (
            np.frombuffer(row.weights, np.float32),
            row.accuracy,
        )
    return LanguageModel(languages, codes, weights, accuracies)


def identify_languages(
    docs: DataFrame, model: LanguageModel, ambiguity_threshold: float = 0.9
) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred``, a ``score`` from 0 to 1 and an ``ambiguous`` flag.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. Rows are classified independently; empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        local_model = broadcast_model.value
        valid_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, _LETTER)
        ).to_numpy()
        if local_model.languages and len(valid_indices):
            lang_ids, scores[valid_indices] = local_model.decode(
                local_model.margins(texts.take(valid_indices))
            )
            predictions[valid_indices] = np.array(local_model.languages, object)[
                lang_ids
            ]
        return {
            "lang_pred": predictions,
            "score": scores,
            "ambiguous": scores < ambiguity_threshold,
        }

    return annotate(
        docs, predict_batch, "lang_pred string, score double, ambiguous boolean"
    )


def build_codewords(num_classes: int) -> np.ndarray:
    """Build one +1/-1 codeword per class: an exhaustive code for few classes, else the best-separated random code."""
    num_splits = max(2 ** (num_classes - 1) - 1, 1)
    if num_splits <= _MAX_EXHAUSTIVE_CODE_LENGTH:
        return 1 - 2 * (
            np.arange(1, num_splits + 1) >> np.arange(num_classes)[:, None] & 1
        )
    rng = np.random.default_rng(0)
    balanced_codes = np.tile(
        1 - 2 * (np.arange(num_classes)[:, None] % 2),
        math.ceil(10 * math.log2(num_classes)),
    )
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T.astype(float))[
            np.triu_indices(num_classes, 1)
        ].max(),
    )


def _rolling_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-byte window ending at each position, with non-letter ASCII zeroed, and the text offsets."""
    data, offsets = to_lowercase_bytes(texts, spaces=_CONTEXT)
    letters = np.pad(
        data * (((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)),
        (_CONTEXT, 0),
    )
    return np.ndarray(len(data), "<u4", letters, strides=1), offsets


def _extract_ngram_features(byte_windows: np.ndarray) -> np.ndarray:
    """Return a row of feature indices per n-gram length. N-grams without letters map to feature 0 (zero weight)."""
    hashes = [
        (byte_windows >> np.uint32(32 - 8 * n)) * np.uint32(multiplier)
        for n, multiplier in _NGRAM_MULTIPLIERS.items()
    ]
    return (np.stack(hashes) >> np.uint32(32 - _FEATURE_BITS)).astype(np.intp)


def _fit_classifier(
    texts: pa.Array, lang_ids: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a binary classifier with AdaGrad on variable-length windows, sampled uniformly across languages.

    ``texts`` must be sorted by language. Returns the weights and the per-language accuracy over the second half of
    training, measured on each window before training on it (progressive validation).
    """
    byte_windows, offsets = _rolling_byte_windows(texts)
    lang_offsets = offsets[np.searchsorted(lang_ids, np.arange(len(signs) + 1))]
    rng = np.random.default_rng(0)
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    squared_grad_sums = np.full(1 << _FEATURE_BITS, 0.1)
    num_correct = np.ones(len(signs))
    num_evaluated = np.full(len(signs), 2.0)
    num_steps = int(np.clip(len(byte_windows) // (32 * _WINDOWS_PER_STEP), *_STEPS))
    for step in range(num_steps):
        sampled_langs = rng.integers(len(signs), size=_WINDOWS_PER_STEP)
        starts = rng.integers(
            lang_offsets[sampled_langs], lang_offsets[sampled_langs + 1]
        )
        target_lengths = np.exp(
            rng.uniform(*np.log(_WINDOW_BYTES), _WINDOWS_PER_STEP)
        ).astype(int)
        lengths = np.minimum(target_lengths, lang_offsets[sampled_langs + 1] - starts)
        window_ids = segment_ids(lengths)
        features = _extract_ngram_features(
            byte_windows[starts[window_ids] + segment_positions(lengths)]
        )
        scale = signs[sampled_langs] / np.sqrt(lengths)
        signed_margins = scale * segment_sums(
            weights.take(features).sum(axis=0), lengths_to_offsets(lengths)
        )
        window_grads = scale * np.exp(-np.logaddexp(0, signed_margins))
        gradient = np.bincount(
            features.ravel(),
            np.tile(window_grads[window_ids], len(features)),
            len(weights),
        )
        active_ids = np.flatnonzero(gradient[1:] != 0) + 1
        squared_grad_sums[active_ids] += gradient[active_ids] ** 2
        weights[active_ids] += (
            _LEARNING_RATE
            * gradient[active_ids]
            / np.sqrt(squared_grad_sums[active_ids])
        )
        if 2 * step >= num_steps:
            num_correct += np.bincount(sampled_langs, signed_margins > 0, len(signs))
            num_evaluated += np.bincount(sampled_langs, minlength=len(signs))
    return weights, num_correct / num_evaluated
