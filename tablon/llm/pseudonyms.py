"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is matched by regex, validated, and mapped to a valid value of the same format by a keyed permutation.
Card numbers still pass the Luhn check, dates remain valid, and text length is preserved. Equal values get the same
pseudonym across documents without a lookup table. Anyone with the key can restore the original values.
"""

import re
import string
from collections.abc import Callable, Iterable
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablon.llm.feistel import FeistelCipher
from tablon.llm.tasks import Columns, annotate

# Check letters for the Spanish national ID (DNI), indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
_ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
_ALPHABET_OF = {
    symbol: alphabet
    for alphabet in _ALPHABETS
    for symbol in alphabet + alphabet.upper()
}
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_SUBSCRIBER_DIGITS = 9


def pseudonymize(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Pseudonymize PII in each full ``text``, and add a ``pii`` column of (``kind``, ``start``, ``end``) spans.

    The kinds are ``email``, ``iban``, ``card``, ``ssn``, ``dni``, ``date`` (ISO or day-first, 1900 to 2099), ``ipv4``
    and ``phone``. Values that fail checksum or date validation are not treated as PII. Offsets are in code points.
    Null and empty texts are unchanged and have no spans. Rows are processed independently; empty input returns no rows.
    """
    return _rewrite(docs, key, inverse=False)


def restore(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key."""
    return _rewrite(docs, key, inverse=True)


def _rewrite(docs: DataFrame, key: str | bytes, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    cipher = FeistelCipher(key.encode() if isinstance(key, str) else key, inverse)

    def rewrite_batch(texts: pa.Array) -> Columns:
        texts = texts.cast(pa.string())
        is_candidate = pc.match_substring_regex(
            texts, _PII_PREFILTER_PATTERN
        ).fill_null(False)
        rewritten = []
        spans = [[] for _ in range(len(texts))]
        for index, text in zip(
            pc.indices_nonzero(is_candidate).to_pylist(),
            texts.filter(is_candidate).to_pylist(),
        ):
            rewritten.append(_rewrite_text(text, cipher, spans[index]))
        return {
            "text": pc.replace_with_mask(
                texts, is_candidate, pa.array(rewritten, pa.string())
            ),
            "pii": spans,
        }

    return annotate(
        docs,
        rewrite_batch,
        "text string, pii array<struct<kind: string, start: int, end: int>>",
    )


def _rewrite_text(
    text: str, cipher: FeistelCipher, spans: list[tuple[str, int, int]]
) -> str:
    def replace_match(match: re.Match) -> str:
        pseudonym = _PII_FORMATS[match.lastgroup][1](match[0], cipher)
        if pseudonym is None:
            return match[0]
        spans.append((match.lastgroup, *match.span()))
        return pseudonym

    return _PII_PATTERN.sub(replace_match, text)


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    address, dot, tld = value.rpartition(".")
    return _permute_characters(address, cipher, "email") + dot + tld


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = "".join(
            str(int(symbol, 36)) for symbol in account.replace(" ", "") + value[:2]
        )
        return f"{98 - int(number) * 100 % 97:02d}"

    if compute_check_digits(value[4:]) != value[2:4]:
        return None
    account = _permute_characters(value[4:], cipher, f"iban {value[:2]}")
    return value[:2] + compute_check_digits(account) + account


def _permute_card(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the first digit, which identifies the card network."""
    digits = _extract_digits(value)
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_characters(digits[1:-1], cipher, f"card {digits[0]}")
    return _replace_digits(value, payload + _luhn_digit(payload))


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    def is_valid(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_extract_digits(value))
    return (
        _replace_digits(value, f"{cipher.permute(number, 10**9, 'ssn', is_valid):09d}")
        if is_valid(number)
        else None
    )


def _permute_dni(value: str, cipher: FeistelCipher) -> str | None:
    if _DNI_LETTERS[int(value[:8]) % 23] != value[-1]:
        return None
    number = _permute_characters(value[:8], cipher, "dni")
    return number + value[8:-1] + _DNI_LETTERS[int(number) % 23]


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    year_first = value[:4].isdigit()
    date_parts = [int(part) for part in re.split("[-/.]", value)]
    try:
        day_index = _DATE_ORDINALS.index(
            date(*(date_parts if year_first else date_parts[::-1])).toordinal()
        )
    except ValueError:
        return None
    permuted_date = date.fromordinal(
        _DATE_ORDINALS[cipher.permute(day_index, len(_DATE_ORDINALS), "date")]
    )
    return _replace_digits(
        value, permuted_date.strftime("%Y%m%d" if year_first else "%d%m%Y")
    )


def _permute_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets, ranges = zip(
        *((int(octet), _OCTETS_BY_DIGITS[len(octet)]) for octet in value.split("."))
    )
    if any(octet not in valid_range for octet, valid_range in zip(octets, ranges)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, ranges, "ipv4")))


def _phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute only the subscriber digits, so a number maps consistently with or without its country code."""
    digits = _extract_digits(value)
    if not _SUBSCRIBER_DIGITS <= len(digits) <= 15:
        return None
    subscriber = _permute_characters(digits[-_SUBSCRIBER_DIGITS:], cipher, "phone")
    return _replace_digits(value, digits[:-_SUBSCRIBER_DIGITS] + subscriber)


def _permute_characters(value: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute digits and letters jointly, preserving each position's class and case. Other characters are unchanged."""
    symbols = [symbol.lower() for symbol in value if symbol in _ALPHABET_OF]
    permuted = iter(
        cipher.permute_symbols(
            symbols, [_ALPHABET_OF[symbol] for symbol in symbols], tweak
        )
    )
    return "".join(
        (
            (next(permuted).upper() if symbol.isupper() else next(permuted))
            if symbol in _ALPHABET_OF
            else symbol
        )
        for symbol in value
    )


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _replace_digits(template: str, digits: Iterable[str]) -> str:
    digits = iter(digits)
    return "".join(next(digits) if symbol.isdigit() else symbol for symbol in template)


def _luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


# Lookarounds that prevent matching part of a decimal number or a longer dotted sequence.
_BEGIN = r"(?<![0-9]\.)"
_END = r"(?![^\W_]|\.[0-9])"
_PII_FORMATS: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,127}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9][A-Z0-9]{3}){1,6}(?: ?[0-9]{1,3})?"
        + _END,
        _permute_iban,
    ),
    "card": (
        _BEGIN
        + r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})"
        + _END,
        _permute_card,
    ),
    "ssn": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END, _permute_ssn),
    "dni": (r"[0-9]{8}-?[A-Z]" + _END, _permute_dni),
    "date": (
        _BEGIN
        + r"(?:[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4})(?![0-9])",
        _permute_date,
    ),
    "ipv4": (_BEGIN + r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}" + _END, _permute_ipv4),
    "phone": (
        r"(?:(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[0-9]{1,3}(?: ?\([0-9]{1,4}\))?(?:[ -]?[0-9]){6,11})" + _END,
        _phone,
    ),
}
_PII_PATTERN = re.compile(
    r"(?<![^\W_])(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_FORMATS.items())
    + ")"
)
# Every PII format contains this pattern, which a DFA-based engine matches much faster than Python runs the full regex.
_PII_PREFILTER_PATTERN = r"[0-9][ .-]?[0-9]|@[A-Za-z0-9-]"
