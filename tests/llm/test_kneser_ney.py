"""Tests for the Kneser-Ney n-gram model against a pure-Python reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tablon.llm.jobs import document_perplexity
from tablon.llm.kneser_ney import (
    MAX_MAPPED_BYTES,
    NgramModel,
    fit_ngram_model,
    score_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support.rows import assert_same_rows, rows_of, collect_sorted_tuples


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.unigrams = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1.0, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[length]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        next_counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        backoff_mass = sum(discount[min(count, 3)] for count in next_counts.values())
        count = next_counts[ngram[-1]]
        return (
            (count - discount[min(count, 3)] + backoff_mass * lower_order_prob)
            / next_counts.total()
            if next_counts
            else lower_order_prob
        )

    def score(self, text) -> float:
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in Counter(self.grams(text)).items()
        )


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    random_texts = [
        " ".join(generate_words(rng, rng.randrange(40), 700)) for _ in range(150)
    ]
    return [*EDGE_CASE_TEXTS, "Kr KI\tkr " * 30_000, *random_texts]


def test_reference_model_probabilities_sum_to_one(texts):
    reference = ReferenceModel(texts, 3)
    for context in [("start", "start"), (b"kr", b"ki"), (b"never", b"seen")]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.unigrams, "unknown"]
        ) == pytest.approx(1)


def test_job_scores_match_reference_model(spark, texts, tmp_path):
    rows = [*enumerate(texts), (None, "kr new"), (8, texts[8])]
    is_held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    reference = ReferenceModel(
        [text for (_, text), held_out in zip(rows, is_held_out) if not held_out], 3
    )
    train_tokens = reference.unigrams.total()
    expected = []
    for (doc_id, text), held_out in zip(rows, is_held_out):
        counts = np.array([reference.unigrams[token] for token in tokenize(text)])
        base_score = np.log10(
            (counts + 0.1) / (train_tokens + 0.1 * (len(reference.unigrams) + 1))
        ).sum()
        token_stats = {
            "n_tokens": len(counts),
            "n_known": int((counts > 0).sum()),
            "train_tokens": train_tokens,
        }
        expected.append(
            dict(
                doc_id=doc_id,
                held_out=held_out,
                **token_stats,
                base_score=base_score,
                score=reference.score(text),
            )
        )
    result = document_perplexity(spark, write_corpus_folder(tmp_path, documents=rows))
    assert_same_rows(rows_of(result.drop("perplexity")), expected)


@pytest.mark.parametrize(
    ("order", "mapped_bytes"), [(1, MAX_MAPPED_BYTES), (4, MAX_MAPPED_BYTES), (2, 0)]
)
def test_saved_model_matches_reference_with_and_without_memory_mapping(
    spark, texts, tmp_path, order, mapped_bytes
):
    model = fit_ngram_model(
        documents(spark, texts[:100]), order, str(tmp_path), mapped_bytes
    )
    model.save(spark, f"{tmp_path}/description")
    docs = add_conflicting_columns(
        documents(spark, texts), "score", "n_tokens", "chunk"
    )
    scored_df = score_texts(
        docs, NgramModel.load(spark, f"{tmp_path}/description"), mapped_bytes
    )
    assert scored_df.columns == [*docs.columns, "n_known", "base_score", "perplexity"]
    reference = ReferenceModel(texts[:100], order)
    assert [
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(list(map(reference.score, texts)))


def test_model_outperforms_unigram_baseline_on_held_out_samples(spark, sample_dir):
    totals = (
        document_perplexity(spark, sample_dir)
        .filter("held_out")
        .groupBy()
        .sum("score", "base_score")
        .first()
    )
    assert totals[0] > totals[1]


def test_model_fit_on_empty_corpus_assigns_probability_one(spark):
    scored_df = score_texts(
        documents(spark, ["a b", None]), fit_ngram_model(documents(spark, []))
    )
    assert collect_sorted_tuples(scored_df, "n_tokens", "n_known", "score") == [
        (1, 0, 0.0),
        (3, 0, 0.0),
    ]


def test_model_on_non_local_filesystem_is_copied_to_workers(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri()
    )
    docs = documents(spark, ["a b a", "b a"])
    model = fit_ngram_model(docs, 2, "viewfs://models/shared")
    reference = ReferenceModel(["a b a", "b a"], 2)
    assert collect_sorted_tuples(score_texts(docs, model), "doc_id", "score")[0] == (
        0,
        pytest.approx(reference.score("a b a")),
    )
