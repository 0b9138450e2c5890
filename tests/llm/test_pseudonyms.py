"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII here is synthetic."""

import ipaddress
import re
from datetime import date
from operator import itemgetter

import pytest

from tablon.llm.feistel import FeistelCipher
from tablon.llm.jobs import pseudonymous_documents
from tablon.llm.pseudonyms import pseudonymize, restore
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support.rows import read_input_rows, rows_of, collect_sorted_tuples

VALID_PII = {
    "Ana.Muñoz42@mail.example.org": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "078-05-1120": "ssn",
    "12345678Z": "dni",
    "2024-02-29": "date",
    "29/02/2024": "date",
    "192.0.2.17": "ipv4",
    "+1 (555) 555-0142": "phone",
    "555-555-0142": "phone",
    "+34 600 000 001": "phone",
}
NON_PII = (
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "000-05-1120",
    "12345678A",
    "2023-02-29",
    "192.0.2.256",
    "version 1.2.3.4.5",
    "0.4111111111111111",
    "License 2.0, 3 @ 45",
)


def shape(text: str) -> str:
    return "".join(
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in text
    )


@pytest.fixture(scope="module")
def pseudonym_of(spark):
    docs = documents(spark, [f"😀 {value}, end" for value in VALID_PII])
    rows = collect_sorted_tuples(pseudonymize(docs, "key"), "doc_id", "text", "pii")
    assert [row[2] for row in rows] == [
        [{"kind": kind, "start": 2, "end": 2 + len(value)}]
        for value, kind in VALID_PII.items()
    ]
    return {
        value: text.removeprefix("😀 ").removesuffix(", end")
        for value, (_, text, _) in zip(VALID_PII, rows)
    }


@pytest.mark.parametrize("bound", [1, 2, 10, 257, 1000])
def test_feistel_cipher_is_invertible_permutation(bound):
    ciphertexts = [
        FeistelCipher(b"key").permute(value, bound, "t") for value in range(bound)
    ]
    assert sorted(ciphertexts) == list(range(bound))
    assert [
        FeistelCipher(b"key", inverse=True).permute(ciphertext, bound, "t")
        for ciphertext in ciphertexts
    ] == list(range(bound))


def test_permutation_depends_on_key_and_tweak():
    assert (
        len(
            {
                FeistelCipher(key).permute(7, 10**12, tweak)
                for key in (b"one", b"two")
                for tweak in "ab"
            }
        )
        == 4
    )


def test_pseudonyms_change_value_and_preserve_format(pseudonym_of):
    assert all(
        value != pseudonym and shape(value) == shape(pseudonym)
        for value, pseudonym in pseudonym_of.items()
    )


def test_pseudonyms_are_valid(pseudonym_of):
    card = pseudonym_of["4111111111111111"]
    assert (
        sum(map(int, card[1::2] + "".join(str(2 * int(digit)) for digit in card[::2])))
        % 10
        == 0
    )
    iban = pseudonym_of["GB82WEST12345698765432"]
    assert (
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97 == 1
    )
    dni = pseudonym_of["12345678Z"]
    assert "TRWAGMYFPDXBNJZSQVHLCKE"[int(dni[:8]) % 23] == dni[8]
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonym_of["078-05-1120"]
    )
    assert ipaddress.ip_address(pseudonym_of["192.0.2.17"]).version == 4


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonym_of):
    assert (
        pseudonym_of["4111 1111 1111 1111"].replace(" ", "")
        == pseudonym_of["4111111111111111"]
    )
    assert (
        f"{date.fromisoformat(pseudonym_of['2024-02-29']):%d/%m/%Y}"
        == pseudonym_of["29/02/2024"]
    )
    assert re.findall(r"\d", pseudonym_of["+1 (555) 555-0142"])[1:] == re.findall(
        r"\d", pseudonym_of["555-555-0142"]
    )


def test_texts_without_pii_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, *NON_PII]
    result = pseudonymize(
        add_conflicting_columns(documents(spark, texts), "pii"), "key"
    )
    assert collect_sorted_tuples(result, "doc_id", "text", "pii") == [
        (doc_id, text, []) for doc_id, text in enumerate(texts)
    ]


def test_long_duplicated_text_round_trips(spark):
    text = "; ".join([*VALID_PII, *NON_PII] * 300)
    pseudonymized_df = pseudonymize(
        documents(spark, [text]).union(documents(spark, [text])), b"key"
    )
    (first_text,), (second_text,) = collect_sorted_tuples(pseudonymized_df, "text")
    assert first_text == second_text
    assert set(first_text.split("; ")).isdisjoint(VALID_PII)
    assert collect_sorted_tuples(restore(pseudonymized_df, b"key"), "text") == [
        (text,),
        (text,),
    ]


def test_sample_data_round_trips(spark, sample_dir):
    pseudonymized_df = pseudonymous_documents(spark, sample_dir, "key")
    assert {
        span["kind"] for row in rows_of(pseudonymized_df) for span in row["pii"]
    } >= {"card", "email", "phone"}
    originals = sorted(
        map(itemgetter("doc_id", "text"), read_input_rows(sample_dir, "documents"))
    )
    assert (
        collect_sorted_tuples(restore(pseudonymized_df, "key"), "doc_id", "text")
        == originals
    )
