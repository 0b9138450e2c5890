"""Test spaced-seed overlap detection against a brute-force comparison of all alignments."""

import itertools
from random import Random

import numpy as np
import pytest

from tablon.llm.decontamination import (
    SEED_MASKS,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_corpus_df,
    generate_words,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support.rows import collect_sorted_tuples

BENCHMARK_ITEM = [f"q{i}" for i in range(20)]


def overlaps(words: list[str], item: list[str]) -> bool:
    match_matrix = np.array(words)[:, None] == np.array(item)
    diagonals = (
        match_matrix.diagonal(offset) for offset in range(1 - len(words), len(item))
    )
    return any(
        np.convolve(diagonal, np.ones(16)).max() >= min(12, len(item))
        for diagonal in diagonals
    )


def test_seed_masks_tolerate_any_four_substitutions():
    mask_offsets = [
        [offset for offset, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS
    ]
    seeds = [
        {start + offset for offset in offsets}
        for offsets in mask_offsets
        for start in range(16 - offsets[-1])
    ]
    assert all(
        any(seed.isdisjoint(mismatches) for seed in seeds)
        for mismatches in itertools.combinations(range(16), 4)
    )


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
@pytest.mark.usefixtures("as_if_huge")
def test_find_overlaps_matches_brute_force(spark, broadcast_rows):
    rng = Random(1)
    items = [generate_words(rng, length, 60) for length in (8, 11, 12, 15, 16, 25, 40)]
    texts = []
    for _ in range(150):
        passage = [
            word if rng.random() > 0.2 else "other"
            for word in rng.choice(items)[rng.randrange(3) :]
        ]
        texts.append(
            generate_words(rng, rng.randrange(20), 60)
            + passage
            + generate_words(rng, rng.randrange(3), 60)
        )
    pairs = itertools.product(enumerate(texts), enumerate(items))
    expected = {
        (doc_id, item_id)
        for (doc_id, words), (item_id, item) in pairs
        if overlaps(words, item)
    }
    benchmark = create_corpus_df(spark, "benchmark", enumerate(map(" ".join, items)))
    actual = find_overlaps(
        documents(spark, map(" ".join, texts)), benchmark, broadcast_rows
    )
    assert 30 < len(expected) < 120
    assert set(collect_sorted_tuples(actual, "doc_id", "item_id")) == expected
    assert not uses_python_udf(actual)


def test_locates_overlap_at_end_of_long_document(spark):
    passage = [
        word.upper() + "!" if i % 5 != 2 else "other"
        for i, word in enumerate(BENCHMARK_ITEM)
    ]
    docs = documents(spark, ["filler " * 100_000 + " | ".join(passage)])
    actual = find_overlaps(
        docs,
        create_corpus_df(
            spark,
            "benchmark",
            [(5, " ".join(BENCHMARK_ITEM)), (4, ", ".join(BENCHMARK_ITEM))],
        ),
    )
    assert collect_sorted_tuples(actual.drop("row_key")) == [
        (0, 4, 100_000, 100_020, 16, 4)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    leaked_text = " ".join(BENCHMARK_ITEM)
    rows = [
        (None, "clean"),
        (None, leaked_text),
        *enumerate(EDGE_CASE_TEXTS),
        (7, "clean"),
        (7, leaked_text),
        (7, leaked_text),
    ]
    docs = add_conflicting_columns(
        create_corpus_df(spark, "documents", rows), "row_key", "words", "item", "seed"
    )
    benchmark = add_conflicting_columns(
        create_corpus_df(
            spark, "benchmark", [(None, leaked_text), *enumerate(EDGE_CASE_TEXTS)]
        ),
        "words",
        "doc_id",
    )
    report = contamination_report(docs, benchmark)
    assert collect_sorted_tuples(report, "doc_id", "contaminated") == [
        (doc_id, text == leaked_text) for doc_id, text in rows
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_tuples(clean_docs, "doc_id", "text") == [
        row for row in rows if row[1] != leaked_text
    ]
