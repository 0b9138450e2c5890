"""Tests for secret scanning against a Python regex reference. All credentials here are synthetic."""

import base64
import hashlib
import re
import string
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from tablon.llm.jobs import scan_secrets
from tablon.llm.secret_scan import (
    benjamini_hochberg,
    find_secrets,
    randomness_scores,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    documents,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support.rows import read_input_rows, collect_sorted_tuples

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NON_SECRETS = (
    "AbstractSingletonProxyFactoryBean2",
    "getElementsByTagNameAndAttribute",
    "usr/local/lib/python3/site-packages",
    "the_quick_brown_fox_jumps_over_2_dogs",
    "550e8400-e29b-41d4-a716-446655440000",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Donaudampfschifffahrtsgesellschaft",
    "31415926535897932384626433832795",
    "a1" * 20,
    base64.b64encode(
        b"It was a bright cold day, and nothing at all was hidden in it. " * 9
    ).decode(),
)


def scan_with_regex(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_scan_matches_python_regex_reference(spark, sample_dir, tmp_path):
    rng = Random(1)
    fragments = [
        "token",
        "API_KEY",
        "PassWd'",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "é",
        "\n",
        "AKIA",
        "A1" * 8,
        "0f" * 6,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
        "token=token = abcdefgh",
        "é token=0123456789abcdef01234567 " * 1500,
        *(row["text"] for row in read_input_rows(sample_dir, "documents")),
    ]
    rows = [
        (None, "secret: abcdef"),
        *enumerate(texts),
        (len(texts), "a" * 24),
        (len(texts), "a" * 24),
    ]
    result = scan_secrets(spark, write_corpus_folder(tmp_path, documents=rows))
    columns = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert collect_sorted_tuples(result, *columns) == [
        scan_with_regex(*row) for row in rows
    ]
    assert not uses_python_udf(result)


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, tmp_path):
    text = f"😀 token = '{'0f' * 12}' secret:{''.join(Random(2).choices(BASE62, k=50))} passwd=short"
    report_df = scan_secrets(
        spark, write_corpus_folder(tmp_path, documents=[(1, text)])
    )
    spans = "assign:2:35,hex:11:35,assign:37:94"
    assert collect_sorted_tuples(report_df, "spans", "base_sha256") == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
    ]
    redacted_text = "😀 token = '[SECRET]' secret:[SECRET] passwd=short"
    assert collect_sorted_tuples(redact_secrets(documents(spark, [text])), "text") == [
        (redacted_text,)
    ]


def test_randomness_scores_match_reference_formulas(spark):
    token = "".join(Random(2).choices(BASE62, k=50))
    symbols = np.array([BASE62.index(char) for char in token])
    expected_count = len(symbols) / 62
    chi_squared = (
        (np.bincount(symbols, minlength=62) - expected_count) ** 2 / expected_count
    ).sum()
    standardized = (symbols - 30.5) / np.arange(62).std()
    scores = documents(spark, [token]).select(randomness_scores(col("text"))).first()[0]
    assert scores.uniformity == pytest.approx(
        (chi_squared - 61) / np.sqrt(2 * 61 * 49 / 50)
    )
    assert scores.runs == pytest.approx(
        (np.count_nonzero(np.diff(symbols > 30)) - 24.5) / 3.5
    )
    assert scores.serial == pytest.approx(
        (standardized[1:] * standardized[:-1]).sum() / 7
    )


def test_randomness_checks_detect_random_keys_and_ignore_non_secrets(spark):
    rng = Random(3)
    alphabets = (
        BASE62,
        BASE62 + "+/",
        BASE62 + "-_",
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    )
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(24, 84)
    ]
    secrets_by_text = dict(
        collect_sorted_tuples(
            find_secrets(
                documents(spark, [f"é {token}." for token in (*keys, *NON_SECRETS)])
            ),
            "text",
            "secrets",
        )
    )
    is_detected = [
        secrets_by_text[f"é {key}."]
        == [{"kind": "random", "start": 2, "end": 2 + len(key)}]
        for key in keys
    ]
    assert np.mean(is_detected) > 0.97
    assert [
        token
        for token in NON_SECRETS
        if any(span["kind"] == "random" for span in secrets_by_text[f"é {token}."])
    ] == []


@pytest.mark.parametrize(
    "token",
    [
        "getElementsByTagName2",
        "org/licenses/by-nc-sa/4",
        "".join(Random(6).choices(BASE62, k=30)),
    ],
)
def test_duplicate_tokens_do_not_affect_key_detection(spark, token):
    # These keys are synthetic.
    rng = Random(5)
    keys = ["".join(rng.choices(BASE62, k=length)) for length in (22, 24) * 100]

    def detect_keys(*extra_texts: str) -> set[str]:
        flagged_df = find_secrets(documents(spark, [*keys, *extra_texts])).filter(
            size("secrets") > 0
        )
        return {
            text
            for (text,) in collect_sorted_tuples(
                flagged_df.filter(col("doc_id") < len(keys)), "text"
            )
        }

    baseline = detect_keys(token)
    assert len(baseline) > 150
    assert detect_keys(f"{token} " * 20_000) == baseline
    assert detect_keys(*(f"page {i} {token}" for i in range(3000))) == baseline


def test_many_distinct_identifiers_raise_threshold_only_for_their_length(spark):
    rng = Random(4)
    keys = ["".join(rng.choices(BASE62, k=length)) for length in (22, 40) * 100]

    def count_detections_by_length(num_identifiers: int) -> dict[int, int]:
        identifier_text = " ".join(
            f"getElementsByTagName{i}" for i in range(num_identifiers)
        )
        scanned_df = find_secrets(documents(spark, [*keys, identifier_text]))
        return Counter(
            len(text)
            for (text,) in collect_sorted_tuples(
                scanned_df.filter(size("secrets") > 0), "text"
            )
        )

    baseline = count_detections_by_length(0)
    with_identifiers = count_detections_by_length(20_000)
    assert baseline[22] > 75 and with_identifiers[22] < 10
    assert baseline[40] == with_identifiers[40] > 95


def test_benjamini_hochberg_uses_step_up_procedure():
    # Scores are in units of 1/50 standard deviation: 90 is p = 0.036, 100 is p = 0.023 and 200 is p = 0.00003.
    assert benjamini_hochberg([(90, 8), (100, 1), (0, 1)], 0.05) == 90
    assert benjamini_hochberg([(90, 8), (200, 1), (0, 100)], 0.05) == 200
    assert benjamini_hochberg([(100, 1), (0, 9)], 0.05) is None


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [None, "", "plain", f"😀 token = 'x{'0f' * 12}' or AKIA{'A' * 16}!"]
    redacted_df = redact_secrets(
        add_conflicting_columns(documents(spark, texts), "secrets", "token")
    )
    expected = [None, "", "plain", "😀 token = '[SECRET]' or [SECRET]!"]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "token") == [
        (doc_id, text, "mine") for doc_id, text in enumerate(expected)
    ]
