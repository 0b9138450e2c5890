"""Tests for sequence packing against naive best-fit, and for encoding against the reference tokenizer."""

import gc
import os
import zlib
from collections import Counter
from operator import itemgetter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablon.llm.jobs import pack_documents
from tablon.llm.packing import (
    OpenSequences,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tablon.llm.tasks import map_batches
from tablon.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support.brute_force import group_by
from tests.support.rows import read_input_rows, rows_of


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_texts(texts, name: str = "word_bpe_49k.json") -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_place_selects_best_fit_sequence(case):
    capacity, lengths = case
    sequences = OpenSequences(capacity)
    used_tokens = Counter()
    for length in lengths:
        sequence_id, offset = sequences.place(length)
        assert (
            offset
            == used_tokens[sequence_id]
            == max(
                (n for n in used_tokens.values() if n + length <= capacity), default=0
            )
        )
        used_tokens[sequence_id] += length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = Random(1)
    fragments = [
        "It",
        "'s",
        "e",
        "\u0301",
        "Σ",
        "İ",
        " ",
        "\t",
        "\x0b",
        "\x1c",
        "\u00a0",
        "\r\n",
        "42",
        "!",
        "😀",
    ]
    encoder = Encoder(
        Path(tokenizer_file(name)).read_text("utf-8"), remembered_words=150
    )
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=20)) for _ in range(60)),
        ]
        assert encoder.encode(
            pa.array(["before", *texts])[1:]
        ).to_pylist() == encode_texts(texts, name)


def test_cache_miss_does_not_copy_word_cache():
    texts = [
        " ".join(f"kr{i}" for i in range(start, start + 20_000))
        for start in range(0, 200_000, 20_000)
    ]
    encoder = Encoder(Path(tokenizer_file()).read_text("utf-8"))
    for text in texts:
        encoder.encode(pa.array([text]))
    pool = pa.default_memory_pool()
    partly_cached_texts = ["kr199999 unseen kr0 kr100000 kr0"]
    allocated_before = pool.total_bytes_allocated()
    assert encoder.encode(pa.array(partly_cached_texts)).to_pylist() == encode_texts(
        partly_cached_texts
    )
    assert pool.total_bytes_allocated() - allocated_before < 3 << 20


def test_workers_release_encoders_when_running_other_tasks(spark):
    def count_encoders(batches):
        for _ in batches:
            yield {"encoders": [sum(type(obj) is Encoder for obj in gc.get_objects())]}

    cores = spark.sparkContext.defaultParallelism
    assert (
        tokenize_and_split(
            documents(spark, ["kr ki"] * 100).repartition(cores), tokenizer_file()
        ).count()
        == 100
    )
    counts_df = map_batches(
        spark.range(4 * cores, numPartitions=4 * cores), count_encoders, "encoders int"
    )
    assert {row["encoders"] for row in rows_of(counts_df)} == {0}


def test_packs_every_token_exactly_once_into_nearly_full_sequences(
    spark, sample_dir, tmp_path
):
    samples = map(itemgetter("text"), read_input_rows(sample_dir, "documents"))
    texts = [*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048, "é b " * 40_000, *samples]
    rows = [*enumerate(texts), (None, "no id"), (3, "x"), (3, "x")]
    expected = Counter(
        (doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
        for (doc_id, _), token_ids in zip(rows, encode_texts(text for _, text in rows))
        for start in range(0, len(token_ids) + 1, 2048)
        for piece in [np.array([*token_ids, 0][start : start + 2048], "<u4")]
    )
    packed_rows = rows_of(
        pack_documents(spark, write_corpus_folder(tmp_path, documents=rows))
    )
    assert (
        Counter(
            map(
                itemgetter("doc_id", "piece", "start", "length", "ids_crc32"),
                packed_rows,
            )
        )
        == expected
    )

    sequences = group_by(
        sorted(packed_rows, key=itemgetter("offset")), itemgetter("sequence_id")
    ).values()
    for pieces in sequences:
        end_offsets = np.cumsum([piece["length"] for piece in pieces])
        assert [piece["offset"] for piece in pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= 2048
    assert len(sequences) <= 1.01 * sum(piece["length"] for piece in packed_rows) / 2048


def test_documents_round_trip_through_multi_shard_packing(spark):
    rng = Random(2)
    texts = [" ".join(generate_words(rng, rng.randrange(12))) for _ in range(300)]
    pieces_df = tokenize_and_split(
        add_conflicting_columns(documents(spark, texts), "ids", "length"),
        tokenizer_file(),
        64,
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "shard", "row", "offset"),
        64,
        pieces_per_shard=50,
    )
    assert {(row["shard"], row["row"]) for row in rows_of(packed_df)} == {
        ("mine", "mine")
    }
    tokens_by_doc = {}
    for sequence in rows_of(assemble_sequences(packed_df)):
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) <= 64
        tokens_by_doc |= zip(
            sequence["doc_ids"],
            map(list, np.split(token_ids, np.cumsum(sequence["lengths"]))),
        )
    assert tokens_by_doc == {
        doc_id: [*token_ids, 0] for doc_id, token_ids in enumerate(encode_texts(texts))
    }
