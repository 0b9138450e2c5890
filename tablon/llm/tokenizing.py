"""Encode full texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablon.llm.arrays import to_list_array, lengths_to_offsets

_MAX_CACHED_WORDS = 1_500_000
_MAX_CACHED_BYTES = 64 << 20
_MIN_PART_BYTES = 1 << 20
_CHARS_PER_BATCH = 50_000
_PROBE_TEXT = "It's  one\tword,\nor two:\r\nÉté 42 !"


class Encoder:
    """Tokenizer wrapper that returns token ids without adding special tokens.

    If the tokenizer ignores whitespace, texts can be encoded word by word. Each distinct word is then encoded once
    and cached, which is several times faster. Otherwise, texts are encoded whole.
    """

    def __init__(
        self, definition: str, remembered_words: int = _MAX_CACHED_WORDS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        by_text, by_word = (
            self._encode_each(pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._ignores_spaces = by_text.equals(by_word)
        self._remembered_words = remembered_words
        self._known = pa.Table.from_batches([self._entries(pa.array([], pa.string()))])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._ignores_spaces:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._known["word"], value_set=distinct_words)
        cache_hits = matches.drop_null().to_numpy()
        indices = np.full(len(distinct_words), -1)
        indices[cache_hits] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(cache_hits) + np.arange(len(cache_misses))
        new_entries = self._entries(distinct_words.take(cache_misses))
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(matches.is_valid()).chunks, new_entries["ids"]]
        )
        self._remember(new_entries)
        return ids.take(indices)

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"word": words, "ids": self._encode_each(words)})

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Add entries to the word cache, which is chunked to avoid a full copy on each append."""
        chunks = self._known.to_batches()
        if chunks and chunks[-1].nbytes < _MIN_PART_BYTES:
            new_entries = pa.concat_batches([chunks.pop(), new_entries])
        cache = pa.Table.from_batches([*chunks, new_entries])
        while len(cache) > self._remembered_words or cache.nbytes > _MAX_CACHED_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            cache = cache[: len(cache) // 2]
        self._known = cache

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts in small batches, since the tokenizer's output takes about 100 bytes per token."""
        batch_ids = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
            // _CHARS_PER_BATCH
        )
        ids, lengths = [np.zeros(0, np.uint32)], []
        for start, end in itertools.pairwise(
            [*np.unique(batch_ids, return_index=True)[1], len(texts)]
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:end].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths += map(len, id_lists)
            ids.append(np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32))
        return to_list_array(np.concatenate(ids), np.array(lengths, np.int64))


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition for broadcasting.

    A worker retains a broadcast value while its tasks use it, so the encoder's word cache persists across tasks
    and is freed when the worker moves on to other work.
    """

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder, created lazily in the process that uses it."""
        return Encoder(self.definition)
