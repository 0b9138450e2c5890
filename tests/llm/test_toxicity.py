"""Test the CRF against brute-force enumeration and toxicity scores on held-out documents. The insults are synthetic."""

import itertools
import pickle
import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablon.llm.crf import NUM_FEATURES, SpanTagger, extract_word_features
from tablon.llm.jobs import document_toxicity
from tablon.llm.tasks import annotate
from tablon.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_span_tagger,
    fit_toxicity_model,
    score_toxicity,
)
from tablon.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_corpus_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support.rows import read_input_rows, rows_of, collect_sorted_tuples


def tag_sequence_probabilities(tagger: SpanTagger, text: str) -> dict[tuple, float]:
    scores = tagger.weights[
        extract_word_features(Words.without_punctuation(pa.array([text])))
    ].sum(axis=0, dtype=float)
    weights = {
        tags: np.exp(
            scores @ tags
            + sum(tagger.transitions[pair] for pair in itertools.pairwise((0, *tags)))
        )
        for tags in itertools.product((0, 1), repeat=len(scores))
    }
    return {tags: weight / sum(weights.values()) for tags, weight in weights.items()}


@pytest.fixture(scope="module")
def random_tagger():
    rng = np.random.default_rng(1)
    return SpanTagger(
        rng.normal(0, 0.5, NUM_FEATURES).astype(np.float32), rng.normal(size=(2, 2))
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rng = Random(1)
    insults = [
        [rng.choice(["grubnik", "Snörflax!"])] * (doc_id % 5 == 0)
        for doc_id in range(400)
    ]
    texts = [
        " ".join(
            generate_words(rng, 20) + insult + generate_words(rng, rng.randrange(200))
        )
        for insult in insults
    ]
    labels = [(doc_id, None, len(insult)) for doc_id, insult in enumerate(insults)]
    edge_case_labels = [
        labels[0],
        (None, None, 1),
        (1, None, None),
        (400, None, 0),
        (999, None, 1),
    ]
    fitted_model = fit_toxicity_model(
        documents(spark, [*texts, None]),
        create_corpus_df(spark, "labels", labels + edge_case_labels),
    )
    model_dir = f"{tmp_path_factory.mktemp('toxicity')}/model"
    fitted_model.save(spark, model_dir)
    return ToxicityModel.load(spark, model_dir)


def test_marginals_match_brute_force(random_tagger):
    texts = ["a b c d e f g", "", "h", "i j", "", "k l m n o p", ""]
    expected = [
        sum(
            np.array(tags) * p
            for tags, p in tag_sequence_probabilities(random_tagger, text).items()
        )
        for text in texts
    ]
    assert random_tagger.marginals(
        Words.without_punctuation(pa.array(texts))
    ) == pytest.approx(np.hstack(expected))


def test_log_likelihood_gradient_matches_finite_differences(random_tagger):
    tags = (1, 1, 0, 1, 0)
    words = Words.without_punctuation(pa.array(["a b c d e"]))
    gradient = random_tagger.gradient(
        words, extract_word_features(words), np.array(tags, bool)
    )[1]
    for i in range(4):
        perturbed = SpanTagger(
            random_tagger.weights,
            random_tagger.transitions + 1e-6 * np.eye(4)[i].reshape(2, 2),
        )
        slope = (
            np.log(
                tag_sequence_probabilities(perturbed, "a b c d e")[tags]
                / tag_sequence_probabilities(random_tagger, "a b c d e")[tags]
            )
            / 1e-6
        )
        assert gradient.flat[i] == pytest.approx(slope, abs=1e-4)


def test_crf_learns_context_dependent_tags_from_spans(spark):
    rows = [
        ("é you utter turnip now", [(6, 18)]),
        ("é one big turnip soup", []),
        (None, None),
    ] * 2000
    tagger = fit_span_tagger(
        spark.createDataFrame(
            rows, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    marginals = tagger.marginals(
        Words.without_punctuation(pa.array(["you utter turnip", "big turnip soup"]))
    )
    assert (marginals > 0.5).tolist() == [False, True, True, False, False, False]


def test_classifies_held_out_documents(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_input_rows(large_sample_dir, "labels")
    }
    rows = rows_of(document_toxicity(spark, large_sample_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    toxic, predicted = np.array(pairs, bool).T
    assert predicted[toxic].mean() > 0.9
    assert predicted[~toxic].mean() < 0.01


def test_finds_toxic_spans_at_any_offset(spark, model):
    texts = ["😀 kr, SNÖRFLAX grubnik. ki", "kr " * 50_000 + "grubnik ki " * 20]
    short_row, long_row = collect_sorted_tuples(
        score_toxicity(documents(spark, texts), model),
        "doc_id",
        "predicted",
        "toxic_spans",
    )
    assert short_row == (0, 1, [{"start": 6, "end": 22}])
    assert (long_row[1], long_row[2][0], len(long_row[2])) == (
        1,
        {"start": 150_000, "end": 150_007},
        20,
    )


def test_scores_large_batch_with_bounded_memory(spark, model, monkeypatch):
    def annotate_with_peak_memory(docs_df, func, schema, *limits):
        def measure_peak_memory(texts):
            tracemalloc.start()
            columns = func(texts)
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            return {**columns, "peak": [peak_bytes] * len(texts)}

        return annotate(docs_df, measure_peak_memory, f"{schema}, peak bigint", *limits)

    monkeypatch.setattr("tablon.llm.toxicity.annotate", annotate_with_peak_memory)
    docs_df = documents(
        spark, ["kr " * 1000 + "grubnik ki" * (i % 2) for i in range(1000)]
    ).repartition(1)
    _, spans, memory_peaks = zip(
        *collect_sorted_tuples(
            score_toxicity(docs_df, model), "doc_id", "toxic_spans", "peak"
        )
    )
    assert spans == ([], [{"start": 3000, "end": 3007}]) * 500
    assert max(memory_peaks) < model.tagger.weights.nbytes + (32 << 20)


def test_model_pickles_losslessly_and_omits_unused_weights(model, random_tagger):
    for tagger in (model.tagger, random_tagger, SpanTagger()):
        unpickled = pickle.loads(pickle.dumps(tagger))
        np.testing.assert_array_equal(unpickled.weights, tagger.weights, strict=True)
        np.testing.assert_array_equal(
            unpickled.transitions, tagger.transitions, strict=True
        )
    pickled_size = len(pickle.dumps(model))
    assert pickled_size < model.tagger.weights.nbytes // 100


def test_drops_only_toxic_rows(spark, model):
    clean_rows = [(None, "kr ki"), *enumerate(EDGE_CASE_TEXTS), (7, "kr"), (7, "kr")]
    docs_df = create_corpus_df(
        spark, "documents", [*clean_rows, (7, "kr grubnik"), (None, "grubnik")]
    )
    filtered_df = drop_toxic(
        add_conflicting_columns(docs_df, "score", "predicted", "row"), model
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "text", "predicted") == [
        (*row, "mine") for row in clean_rows
    ]


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    docs_df = documents(spark, ["grubnik", None])
    model = fit_toxicity_model(
        docs_df, create_corpus_df(spark, "labels", [(0, None, 0)])
    )
    assert collect_sorted_tuples(
        score_toxicity(docs_df, model), "predicted", "toxic_spans"
    ) == [(0, []), (0, [])]
