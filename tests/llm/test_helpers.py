"""Tests for the array, task and sharding helpers shared by several operators."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablon.llm.arrays import mix64, argsort_hashes
from tablon.llm.blocks import BLOCK_SCHEMA, Sharding
from tablon.llm.tasks import map_batches, store, text_slices
from tablon.llm.words import Words
from tests.support.rows import collect_sorted_tuples


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbé😀\x00 \t\x0b\x1c\u00a0", max_size=40), min_size=1
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        list(re.finditer(r"[^\x20\x09-\x0d]+", (text or "").replace("A", "a")))
        for text in texts
    ]
    words = Words.between_spaces(pa.array(["before", *texts], pa.string())[1:])
    matches = [match for text_matches in expected for match in text_matches]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(text_matches) for text_matches in expected]
    assert words.code_points(words.starts).tolist() == [
        match.start() for match in matches
    ]
    tokens = [match[0] for match in matches]
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_word_hashes_ignore_punctuation_and_case():
    plain, punctuated = (
        Words.without_punctuation(pa.array([text]))
        for text in ("été ça va", "«ÉTÉ»… Ça—VA!!")
    )
    assert plain.hashes().tolist() == punctuated.hashes().tolist()


def test_argsort_is_exact_when_hashes_differ_only_in_low_bits():
    hashes = np.random.default_rng(1).integers(0, 50, 1000).astype(
        np.uint64
    ) * np.uint64(2**62 + 1)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_slices_cover_batch_without_splitting_texts():
    assert text_slices(pa.array(["aaa", None, "a" * 20, "aa", "a"]), 4) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_store_releases_freed_jvm_native_memory(spark):
    status_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status")
    unsafe = spark._jvm.org.apache.spark.unsafe.Platform

    def read_rss_bytes() -> int:
        return int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1]) << 10

    store(spark.range(3))
    block_size = 100_000
    blocks = [unsafe.allocateMemory(block_size) for _ in range(3000)]
    for block in blocks:
        unsafe.setMemory(block, 1, block_size)
    # Fragment the native heap with live blocks so the allocator cannot trim it automatically.
    live_blocks = set(blocks[::50])
    for block in set(blocks) - live_blocks:
        unsafe.freeMemory(block)

    rss_before = read_rss_bytes()
    stored_df = store(spark.range(3))
    released_bytes = rss_before - read_rss_bytes()
    for block in live_blocks:
        unsafe.freeMemory(block)
    assert released_bytes > len(blocks) * block_size // 2
    assert collect_sorted_tuples(stored_df) == [(0,), (1,), (2,)]


def test_store_succeeds_when_jvm_trim_command_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr("tablon.llm.tasks._TRIM_COMMAND", "unknownCommand")
    assert collect_sorted_tuples(store(spark.range(3))) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("bits_per_hop", [9, 2])
def test_records_are_routed_to_their_shard_unchanged(spark, bits_per_hop):
    sharding = Sharding(5, lambda records: mix64(records[1]), bits_per_hop)

    def build_records(ids):
        return np.stack([-ids // 7, mix64(ids).view(np.int64), ids * 0])

    def build_blocks(batches):
        return (
            sharding.blocks(build_records(batch["id"].to_numpy())) for batch in batches
        )

    def collect_shard(shard, records):
        yield {"shard": [shard], "records": [sorted(records.T.tolist())]}

    blocks_df = map_batches(
        spark.range(3000, numPartitions=3), build_blocks, BLOCK_SCHEMA
    )
    result = sharding.map_shards(
        blocks_df, collect_shard, "shard int, records array<array<bigint>>"
    )
    input_records = build_records(np.arange(3000))
    shard_ids = mix64(input_records[1]) >> np.uint64(59)
    assert collect_sorted_tuples(result) == [
        (shard, sorted(input_records[:, shard_ids == shard].T.tolist()))
        for shard in range(32)
    ]
