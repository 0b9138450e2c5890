"""A linear-chain conditional random field that tags each word of a text as inside or outside a span.

A word's features are its hash and its 4- to 8-byte prefixes. The forward and backward passes are cumulative products
of 2-by-2 matrices. The product is associative, so a whole batch takes a logarithmic number of vectorized steps.
"""

import itertools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from tablon.llm.arrays import GOLDEN_RATIO_64, mix64, segment_ids
from tablon.llm.tasks import text_slices
from tablon.llm.words import Words

NUM_FEATURES = 1 << 22

_PREFIX_BYTES = range(4, 9)
_TEXT_BYTES_PER_STEP = 64 << 10
_EPOCHS, _STEPS = 20, 1000
_LEARNING_RATE = 1.0
_ERROR_TOLERANCE = 0.01


def extract_word_features(words: Words) -> np.ndarray:
    """Return hashed feature indices, with one row per feature type and one column per word."""
    features = [
        words.hashes(),
        *(
            words.prefixes(length) * GOLDEN_RATIO_64 + np.uint64(length)
            for length in _PREFIX_BYTES
        ),
    ]
    return np.stack(
        [mix64(feature).view(np.int64) & (NUM_FEATURES - 1) for feature in features]
    )


@dataclass
class SpanTagger:
    """A binary CRF tagger whose ``weights`` score the inside tag (1) relative to the outside tag (0).

    ``transitions[previous, current]`` scores adjacent tags. Each text starts from the outside state.
    """

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(NUM_FEATURES, np.float32)
    )
    transitions: np.ndarray = field(
        default_factory=lambda: np.array([[0.0, -5.0], [0.0, -5.0]])
    )

    def __getstate__(self) -> tuple[np.ndarray, ...]:
        """Serialize only non-zero weights. Trained weights are sparse, so this keeps collects and broadcasts small."""
        features = np.flatnonzero(self.weights).astype(np.int32)
        return features, self.weights[features], self.transitions

    def __setstate__(self, state: tuple[np.ndarray, ...]) -> None:
        features, weights, self.transitions = state
        self.weights = np.zeros(NUM_FEATURES, weights.dtype)
        self.weights[features] = weights

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is inside a span, given its whole text."""
        return self._forward_backward(words, extract_word_features(words))[1][1]

    def _forward_backward(
        self, words: Words, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(previous tag | preceding words) and P(tag | all words) for each word."""
        first_words = words.offsets[:-1][words.counts > 0]
        odds = np.exp(
            self.weights.take(features).sum(axis=0, dtype=np.float64).clip(-40, 40)
        )
        potentials = np.exp(self.transitions)[:, :, None] * np.stack(
            [np.ones_like(odds), odds]
        )
        # A matrix with equal rows resets the chain, which keeps the texts of a batch independent.
        potentials[1, :, first_words] = potentials[0, :, first_words]
        forward = _cumulative_products(potentials)[0]
        backward = np.ones_like(forward)
        backward[:, :-1] = _cumulative_products(
            potentials.swapaxes(0, 1)[:, :, :0:-1]
        ).sum(axis=0)[:, ::-1]
        prev_forward = np.roll(forward, 1, axis=1)
        prev_forward[:, first_words] = [[1], [0]]
        unnormalized = forward * backward
        return prev_forward, unnormalized / unnormalized.sum(axis=0)

    def gradient(
        self, words: Words, features: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the log-likelihood of ``tags`` with respect to word scores and ``transitions``."""
        prev_forward, marginal = self._forward_backward(words, features)
        factors = np.exp(self.transitions)
        expected_counts = factors * (
            prev_forward @ (marginal / (factors.T @ prev_forward)).T
        )
        prev_tags = np.roll(tags, 1)
        prev_tags[words.offsets[:-1][words.counts > 0]] = False
        return (
            tags - marginal[1],
            np.bincount(2 * prev_tags + tags, minlength=4).reshape(2, 2)
            - expected_counts,
        )


def train_tagger(texts: pa.Array, spans: pa.ListArray) -> SpanTagger:
    """Maximize the conditional likelihood with AdaGrad. A word is inside if it starts in one of its text's spans."""
    tagger = SpanTagger()
    rng = np.random.default_rng(0)
    weight_sq_grads = np.ones(NUM_FEATURES, np.float32)
    transition_sq_grads = np.full((2, 2), 100.0)
    shuffled = rng.permutation(len(texts))
    batches = [
        shuffled[batch_slice]
        for batch_slice in text_slices(texts.take(shuffled), _TEXT_BYTES_PER_STEP)
    ]
    num_steps = max(min(_EPOCHS * len(batches), _STEPS), len(batches))
    for rows in itertools.islice(itertools.cycle(batches), num_steps):
        words = Words.without_punctuation(texts.take(rows))
        features = extract_word_features(words)
        errors, transition_gradient = tagger.gradient(
            words, features, _spans_to_tags(words, spans.take(rows))
        )
        error_indices = np.flatnonzero(np.abs(errors) > _ERROR_TOLERANCE)
        active_features, inverse = np.unique(
            features[:, error_indices].ravel(), return_inverse=True
        )
        gradient = np.bincount(inverse, np.tile(errors[error_indices], len(features)))
        weight_sq_grads[active_features] += gradient**2
        tagger.weights[active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_features])
        )
        transition_sq_grads += transition_gradient**2
        tagger.transitions += (
            _LEARNING_RATE * transition_gradient / np.sqrt(transition_sq_grads)
        )
    return tagger


def _spans_to_tags(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Tag the words that start in a span. Positions are shifted by each text's byte offset so texts do not overlap."""
    text_ids = segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    offsets = words.text_starts[text_ids]
    sizes = np.diff(words.text_starts)[text_ids]
    positions = words.text_starts[segment_ids(words.counts)] + words.code_points(
        words.starts
    )
    num_opened, num_closed = (
        np.searchsorted(
            np.sort(offsets + spans.flatten().field(side).to_numpy().clip(0, sizes)),
            positions,
            "right",
        )
        for side in ("start", "end")
    )
    return num_opened > num_closed


def _cumulative_products(matrices: np.ndarray) -> np.ndarray:
    """Return the cumulative products of matrices of shape (2, 2, n), each up to a scale factor."""
    count = matrices.shape[2]
    if count < 2:
        return matrices
    products = np.empty(matrices.shape)
    products[:, :, 0] = matrices[:, :, 0]
    products[:, :, 1::2] = pair_products = _cumulative_products(
        _multiply(matrices[:, :, :-1:2], matrices[:, :, 1::2])
    )
    products[:, :, 2::2] = _multiply(
        pair_products[:, :, : (count - 1) // 2], matrices[:, :, 2::2]
    )
    return products


def _multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1]
    product += left[:, 1:] * right[1:]
    product *= 1 / (product[0, 0] + product[1, 1])
    return product
