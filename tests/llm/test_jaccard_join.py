"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
from collections import Counter
from random import Random

import pytest

from tablon.llm.jaccard_join import (
    cluster_with_link_counts,
    count_links,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tablon.llm.jobs import near_duplicate_documents
from tests.llm.support import (
    write_corpus_folder,
    documents,
    create_corpus_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support.brute_force import components
from tests.support.rows import read_input_rows, collect_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingle_sets(texts: list[str]) -> list[set]:
    word_lists = [text.encode().lower().split() for text in texts]
    return [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]


def find_similar_pairs(sets: list[set]) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each index pair at or above the 0.75 threshold."""
    return {
        (i, j): overlap / len(left | right)
        for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
    }


def brute_force_components(texts: list[str]) -> list[tuple]:
    sets = shingle_sets(texts)
    component_ids = components(list(find_similar_pairs(sets)))
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in enumerate(sets)
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate small and large clusters near the threshold, a long transitive chain, and texts with shared boilerplate."""
    rng = Random(1)

    def perturb(words: list[str]) -> list[str]:
        return [
            f"{word}{rng.randrange(3)}" if rng.random() < 0.025 else word
            for word in words
        ]

    large_cluster_base = generate_words(rng, 80)
    chain_words = generate_words(rng, 400)
    boilerplate = generate_words(rng, 60)
    small_cluster_bases = [generate_words(rng, rng.randrange(1, 90)) for _ in range(60)]
    word_lists = [
        *(perturb(large_cluster_base) for _ in range(200)),
        *(perturb(rng.choice(small_cluster_bases)) for _ in range(200)),
        *(chain_words[start : start + 50] for start in range(0, 350, 6)),
        *(boilerplate + generate_words(rng, rng.randrange(40)) for _ in range(80)),
        *(
            boilerplate[:20] + perturb(rng.choice(small_cluster_bases))
            for _ in range(80)
        ),
    ]
    rng.shuffle(word_lists)
    return list(map(" ".join, word_lists))


@pytest.mark.parametrize("sets_per_part", [512, 6])
def test_clusters_match_brute_force(spark, sets_per_part):
    texts = generate_near_duplicate_texts()
    result = cluster_near_duplicates(
        documents(spark, texts).repartition(5), sets_per_part=sets_per_part
    )
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force_components(texts)


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    similarities_by_doc = [[] for _ in texts]
    for pair, similarity in find_similar_pairs(shingle_sets(texts)).items():
        for doc_id in pair:
            similarities_by_doc[doc_id].append(similarity)
    result = count_links(documents(spark, texts).repartition(5), sets_per_part=6)
    assert collect_sorted_tuples(result, "doc_id", "n_links", "similarity") == [
        (doc_id, len(similarities), max(similarities, default=None))
        for doc_id, similarities in enumerate(similarities_by_doc)
    ]


def test_cluster_with_link_counts_matches_brute_force(spark):
    texts = generate_near_duplicate_texts()
    link_counts = Counter(itertools.chain(*find_similar_pairs(shingle_sets(texts))))
    result = cluster_with_link_counts(
        documents(spark, texts).repartition(5), sets_per_part=6
    )
    assert collect_sorted_tuples(result, *COLUMNS, "n_links") == [
        (*row, link_counts[row[0]]) for row in brute_force_components(texts)
    ]


def test_job_returns_component_id_and_link_count_per_row(spark, tmp_path):
    # (doc_id, text, expected component_id, expected n_links). The last three rows form a transitive chain.
    rows = [
        (None, "a b", 3, 2),
        (0, None, 0, 0),
        (1, "", 1, 0),
        (3, "another text", 3, 0),
        (3, "A\tb", 3, 2),
        (3, "A\tb", 3, 2),
        (4, "1 2 3 4 5 6 7", 4, 1),
        (5, "1 2 3 4 5 6 7 8", 4, 2),
        (6, "1 2 3 4 5 6 7 8 9", 4, 1),
    ]
    result = near_duplicate_documents(
        spark, write_corpus_folder(tmp_path, documents=[row[:2] for row in rows])
    )
    assert result.columns == [*COLUMNS, "kept", "n_links"]
    assert collect_sorted_tuples(result, "doc_id", "component_id", "n_links") == [
        (row[0], *row[2:]) for row in rows
    ]


def test_link_counts_handle_edge_cases_and_empty_input(spark):
    # (doc_id, text, expected n_links, expected max similarity)
    rows = [
        (None, "a b", 2, 1.0),
        (0, None, 0, None),
        (1, "", 0, None),
        (2, "", 0, None),
        (3, "A\tb", 2, 1.0),
        (3, "A\tb", 2, 1.0),
        (4, "1 2 3 4 5 6 7", 1, 0.75),
        (5, "1 2 3 4 5 6 7 8", 1, 0.75),
        (6, " ".join(f"w{i}" for i in range(100_000)), 0, None),
    ]
    docs = add_conflicting_columns(
        create_corpus_df(spark, "documents", [row[:2] for row in rows]),
        "n_links",
        "copies",
        "size",
    )
    assert collect_sorted_tuples(
        count_links(docs), "doc_id", "n_links", "similarity"
    ) == [(row[0], *row[2:]) for row in rows]
    assert count_links(documents(spark, [])).isEmpty()
    assert cluster_with_link_counts(documents(spark, [])).isEmpty()


def test_sample_data_clusters_match_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_sorted_tuples(
        near_duplicate_documents(spark, sample_dir), *COLUMNS
    ) == brute_force_components(texts)


def test_clustering_and_deduplication_handle_edge_cases(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    # (doc_id, text, expected n_shingles, expected component_id, whether deduplication keeps the row)
    rows = [
        (None, "only mine", 1, None, True),
        (None, "a b", 1, 3, False),
        (0, None, 0, 0, True),
        (1, "", 0, 1, True),
        (2, " \n", 0, 2, True),
        (3, "a b", 1, 3, True),
        (3, "a b", 1, 3, False),
        (4, "A\tB ", 1, 3, False),
        (4, "É b", 1, 4, True),
        (5, "é b", 1, 5, True),
        (6, "1 2 3 4 5 6 7", 3, 6, True),
        (7, "1 2 3 4 5 6 7 8", 4, 6, False),
        (8, "1 2 3 4 5 6", 2, 8, True),
        (9, long_text, 99_996, 9, True),
        (10, long_text + " end", 99_997, 9, False),
    ]
    docs = add_conflicting_columns(
        create_corpus_df(spark, "documents", [row[:2] for row in rows]),
        "row_key",
        "copy",
        "size",
        "kept",
    )
    assert sorted(
        map(str, collect_sorted_tuples(cluster_near_duplicates(docs), *COLUMNS))
    ) == sorted(str((row[0], *row[2:4])) for row in rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "row_key") == [
        (*row[:2], "mine") for row in rows if row[4]
    ]
