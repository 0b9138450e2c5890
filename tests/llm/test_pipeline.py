"""Tests for the end-to-end pipeline and for all jobs on empty tables. The toxic terms and the credential are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import corpus_pipeline
from tablon.llm.corpus import read_corpus
from tablon.llm.jobs import JOBS
from tablon.scratch import materialize
from tests.llm.support import (
    write_corpus_folder,
    generate_words,
    add_conflicting_columns,
)
from tests.support.rows import rows_of


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)

    def generate_text(*suffixes: str) -> str:
        return " ".join([*generate_words(rng, 80), *suffixes])

    original_text = generate_text()
    benchmark_text = generate_text()
    labelled_rows = [
        (doc_id, generate_text(*["grubnik"] * (doc_id % 4 == 0)))
        for doc_id in range(200)
    ]
    rows = [
        *labelled_rows,
        (200, f"{original_text} grubnik"),
        (201, original_text),
        (201, original_text),
        (202, f"{original_text} again"),
        (203, generate_text(benchmark_text)),
        (204, "the password = hunter2hunter2 is set", None, None, 36),
        (205, None),
        (206, ""),
        (207, " ".join(generate_words(rng, 30_000))),
        (None, generate_text()),
    ]
    labels = [(doc_id, None, int(doc_id % 4 == 0)) for doc_id, _ in labelled_rows]
    data_dir = write_corpus_folder(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = add_conflicting_columns(
        read_corpus(spark, data_dir, "documents"), "score", "row", "row_key", "secrets"
    )
    expected_ids = {row[0] for row in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 201, 4), [202], [203], []]
    ):
        result = materialize(stage(spark, docs, data_dir))
        expected_ids -= set(dropped_ids)
        assert result.dtypes == docs.dtypes
        assert {row["doc_id"] for row in rows_of(result)} == expected_ids
        docs = result
    assert docs.count() == len(expected_ids)
    redacted_row = docs.filter("doc_id = 204").first()
    assert (redacted_row.text, redacted_row.n_chars, redacted_row.secrets) == (
        "the password = [SECRET] is set",
        30,
        "mine",
    )
    assert {
        row["doc_id"]
        for row in rows_of(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    } == expected_ids


def test_all_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_corpus_folder(tmp_path)
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(
            pool.map(
                lambda job: rows_of(job(spark, data_dir)),
                [corpus_pipeline.run, *JOBS.values()],
            )
        )
    assert results == [[]] * 11
