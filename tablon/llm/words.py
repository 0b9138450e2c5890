"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablon.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    segment_positions,
)

_WORD_BYTES = 8
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_WORD_BYTES + 1)], np.uint64
)


def to_lowercase_bytes(
    texts: pa.Array, spaces: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return one UTF-8 buffer of all texts, each followed by spaces and with A-Z lowercased, and their offsets."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " " * spaces
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    return data + _between(data, ord("A"), ord("Z")) * np.uint8(32), offsets


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into ``data``. Null texts have no words."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, lowercasing A-Z."""
        data, text_starts = to_lowercase_bytes(texts)
        return cls._of_runs(
            data, text_starts, ~((data == 0x20) | _between(data, 0x09, 0x0D))
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Split on whitespace and ASCII, Latin-1 and general punctuation, lowercasing ASCII and Latin-1 letters."""
        data, text_starts = to_lowercase_bytes(texts)
        in_word = (
            _between(data, ord("a"), ord("z"))
            | _between(data, ord("0"), ord("9"))
            | (data >= 0x80)
        )
        # UTF-8 lead bytes: C2 for U+0080 to U+00BF, E2 for U+2000 to U+2FFF, and C3 for U+00C0 to U+00FF.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
                False
            )
        accented = np.flatnonzero(data == 0xC3) + 1
        data[accented[data[accented] < 0x9F]] += 32
        return cls._of_runs(data, text_starts, in_word)

    @classmethod
    def _of_runs(
        cls, data: np.ndarray, text_starts: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        return cls(
            np.pad(data, (0, _WORD_BYTES)), text_starts, starts.copy(), ends - starts
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The word offset of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self._heads) + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_idx = np.flatnonzero(self.lengths > _WORD_BYTES)
        n_tails = (self.lengths[long_idx] - 1) // _WORD_BYTES
        word_idx = np.repeat(long_idx, n_tails)
        offsets = (segment_positions(n_tails) + 1) * _WORD_BYTES
        tails = self._read(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(tails) + offsets.view(np.uint64)),
            lengths_to_offsets(n_tails)[:-1],
        )
        return hashes

    def prefixes(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most 8) of each word, packed into an integer."""
        return self._heads & _PREFIX_BYTE_MASKS[length]

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the containing text."""
        continuations = np.flatnonzero(_between(self.data, 0x80, 0xBF))
        start = self.text_starts[
            np.searchsorted(self.text_starts, positions, "right") - 1
        ]
        return (
            positions
            - start
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, start)
            )
        )

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._read(self.starts, self.lengths)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.data) - _WORD_BYTES + 1, "<u8", self.data, strides=1
        )
        return (
            sliding_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, _WORD_BYTES)]
        )


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low
