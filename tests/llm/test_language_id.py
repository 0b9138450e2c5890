"""Tests for language identification on held-out texts."""

import itertools
import string
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablon.llm.jobs import document_languages
from tablon.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    write_corpus_folder,
    documents,
    create_corpus_df,
    add_conflicting_columns,
)
from tests.support.rows import read_input_rows, rows_of, collect_sorted_tuples


def generate_text(language_seed: int, num_words: int, rng: Random) -> str:
    syllables = Random(language_seed).sample(
        list(map("".join, itertools.product(string.ascii_lowercase, "aeiou"))), 25
    )
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(doc_id % 3, 40, rng), f"l{doc_id % 3}")
        for doc_id in range(90)
    ]
    train_df = create_corpus_df(
        spark,
        "documents",
        [*rows, (90, None, "none"), (91, "12", "digits"), (92, "ba")],
    )
    model_path = f"{tmp_path_factory.mktemp('languages')}/model"
    fit_language_model(train_df).save(spark, model_path)
    return LanguageModel.load(spark, model_path)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    ground_truth = {
        row["doc_id"]: row for row in read_input_rows(sample_dir, "documents")
    }
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in ground_truth
    }
    rows = [
        (doc_id, row["text"], "leak" if is_held_out[doc_id] else row["lang"])
        for doc_id, row in ground_truth.items()
    ]
    result = rows_of(
        document_languages(spark, write_corpus_folder(tmp_path, documents=rows))
    )
    assert {row["doc_id"]: row["held_out"] for row in result} == is_held_out
    assert (
        np.mean(
            [
                row["lang_pred"] == ground_truth[row["doc_id"]]["lang"]
                for row in result
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in result)


@pytest.mark.parametrize("count", [2, 4, 6, 7, 40])
def test_decoding_corrects_bit_errors(count):
    codewords = build_codewords(count)
    min_distance = min(
        np.count_nonzero(left != right)
        for left, right in itertools.combinations(codewords, 2)
    )
    assert min_distance >= codewords.shape[1] / 4
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    assert LanguageModel([], codewords, None, np.ones(codewords.shape)).decode(margins)[
        0
    ].tolist() == list(range(count))


def test_decoding_downweights_unreliable_classifiers_per_language():
    codewords = build_codewords(3)
    margins = np.array([[2.0, 2.1, -5.0]])
    reliability = np.ones(codewords.shape)
    assert LanguageModel([], codewords, None, reliability).decode(margins)[0] == [0]
    reliability[1, 1] = 0.5
    assert LanguageModel([], codewords, None, reliability).decode(margins)[0] == [1]


def test_handles_edge_case_texts(spark, model):
    rng = Random(2)
    mixed_language_text = (
        f"{generate_text(0, 3000, rng)} {generate_text(1, 40_000, rng)}"
    )
    docs = documents(spark, [None, "", "12 ?! 😀", "語", mixed_language_text])
    result = identify_languages(
        add_conflicting_columns(docs.union(docs), "score", "lang_pred"), model
    )
    *undetermined_rows, unseen_row, mixed_row = collect_sorted_tuples(
        result, "doc_id", "lang_pred", "score", "ambiguous"
    )[::2]
    assert model.languages == ["l0", "l1", "l2"]
    assert undetermined_rows == [(doc_id, "und", 0.0, True) for doc_id in range(3)]
    assert unseen_row[1:] == ("l0", pytest.approx(1 / 3), True)
    assert mixed_row[1:] == ("l1", pytest.approx(1), False)


def test_margins_are_independent_of_other_texts_in_batch(model):
    single_margins, batch_margins = (
        model.margins(pa.array(texts)) for texts in (["kuba"], ["mito", "kuba", "lesa"])
    )
    assert single_margins[0] == pytest.approx(batch_margins[1])


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("xx", ("xx", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, lang, expected):
    docs = create_corpus_df(spark, "documents", [(1, "word", lang)])
    assert collect_sorted_tuples(
        identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == [expected]
