"""Finding credentials in text, by known shapes and by a battery of randomness tests. Only SQL functions are used.

A key that no pattern knows still looks like noise. Each long token is read in the smallest encoding that fits it,
and three standard scores say how far it is from uniformly random symbols of that encoding: chi-squared for the use
of the alphabet, the runs on either side of the alphabet's middle, and the serial correlation.

Failing to reject randomness proves little for a short token, so the burden of proof is reversed. The length of the
vector of scores stays near 1.6 for noise, but grows with the root of a token's length for words, names and paths.
The null hypothesis is that a token is such ordinary text, and its p-value is the chance that this would score as low.
The Benjamini-Hochberg procedure then runs over the whole corpus in each class of lengths, so that a flood of short
identifiers neither hides long keys nor gets through on their strength. Copies of a token all score the same, so they
are one test: a path in every page's footer weighs no more than a name that occurs once.
"""

import itertools
import string
from collections.abc import Iterable, Mapping
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    hypot,
    instr,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from tablon.functions.binding import let

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_RUN = "[0-9a-f]{24,}"
_LONG_TOKEN = "[A-Za-z0-9+/_-]{20,}"

# The alphabets of hexadecimal, base 32, base 36, base 62 and base 64, smallest first.
_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
)

# How far ordinary text is from noise at least, per root of its length.
_BASELINE_DEVIATION = 0.85
# Beyond this a token is not noise however long it is, as with encoded prose.
_MAX_DEVIATION = 6.0
# Evidence is a standard score, rounded down to a grid so that its distribution over a corpus is a small table.
_STEPS_PER_UNIT, _MOST_STEPS = 50, 500
_MAX_LENGTH_CLASS = 8
_SUMS_PER_BLOCK = 512


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``, the spans (``kind``, ``start``, ``end``) in each whole ``text``, by start and then by kind.

    Positions count code points from 0, and ``end`` is exclusive. The kinds, which may overlap, are ``assign`` (the
    value given to a password, secret, token or API key), ``access`` (an ``AKIA`` key), ``hex`` (24 or more
    hexadecimal digits) and ``random`` (any other token that the battery takes for noise). With ``whole_matches``, an
    ``assign`` span starts at the keyword, not at the value.

    A null or empty text has no spans, and an empty table gives no rows. Repeated rows are each returned, but a token
    counts once towards the thresholds, however often it occurs. No other column is read.
    """
    thresholds = evidence_thresholds(docs, false_discovery_rate)
    text = coalesce("text", lit(""))
    assigned = F.filter(
        _find_matches(text, _ASSIGNMENT, 2),
        lambda match: F.length(match.token) >= _MIN_ASSIGNED_LENGTH,
    )
    noise = F.filter(
        _find_matches(text, _LONG_TOKEN),
        lambda match: _is_random_token(match.token, thresholds),
    )
    by_kind = [
        assigned,
        _find_matches(text, _ACCESS_KEY),
        _find_matches(text, _HEX_RUN),
        noise,
    ]
    spans = sort_array(
        concat(
            *(
                _to_ranked_spans(found, rank, whole_matches)
                for rank, found in enumerate(by_kind)
            )
        )
    )
    return docs.withColumn("secrets", let(spans, _deduplicate_and_label_spans))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace each secret in ``text`` by ``mask``, overlapping ones by a single mask, and add ``secrets``.

    The spans are those of :func:`find_secrets`, in the original text. Null texts stay null.
    """

    def state(kept: Column, done: Column) -> Column:
        return struct(kept.alias("kept"), done.alias("done"))

    def step(so_far: Column, span: Column) -> Column:
        masked = concat(
            so_far.kept,
            substr("text", so_far.done + 1, span.start - so_far.done),
            lit(mask),
        )
        return state(
            when(span.start < so_far.done, so_far.kept).otherwise(masked),
            greatest(so_far.done, span.end),
        )

    def finish(so_far: Column) -> Column:
        return concat(so_far.kept, substr("text", so_far.done + 1))

    redacted = aggregate("secrets", state(lit(""), lit(0)), step, finish)
    found = find_secrets(docs, false_discovery_rate)
    return found.withColumn(
        "text", when(size("secrets") > 0, redacted).otherwise(col("text"))
    )


def evidence_thresholds(docs: DataFrame, false_discovery_rate: float) -> dict[int, int]:
    """For each class of lengths with any discovery, the least evidence that makes one, from all distinct tokens."""
    token = col("token")
    tokens = docs.select(
        explode_outer(regexp_extract_all("text", lit(_LONG_TOKEN), 0)).alias("token")
    )
    histogram = (
        tokens.filter(_is_encoded(token))
        .distinct()
        .groupBy(_length_class(token), _randomness_evidence(token))
        .count()
    )
    thresholds = {
        length_class: benjamini_hochberg(
            [cell[1:] for cell in cells], false_discovery_rate
        )
        for length_class, cells in itertools.groupby(
            sorted(histogram.collect()), lambda cell: cell[0]
        )
    }
    return {
        length_class: least
        for length_class, least in thresholds.items()
        if least is not None
    }


def benjamini_hochberg(histogram: Iterable[tuple[int, int]], rate: float) -> int | None:
    """From the number of tokens with each evidence, the least evidence that is a discovery, if there is any."""
    strongest_first = sorted(histogram, reverse=True)
    tested = sum(count for _, count in strongest_first)
    least, rank = None, 0
    for evidence, count in strongest_first:
        rank += count
        if NormalDist().cdf(-evidence / _STEPS_PER_UNIT) <= rate * rank / tested:
            least = evidence
    return least


def randomness_scores(token: Column) -> Column:
    """The scores ``uniformity``, ``runs`` and ``serial`` of a token. For noise each has mean 0 and variance 1."""
    standard = translate(token, "-_", "+/")
    fitting = coalesce(
        *(when(standard.rlike(f"^[{alphabet}]+$"), alphabet) for alphabet in _ALPHABETS)
    )

    def in_alphabet(alphabet: Column) -> Column:
        symbols = transform(
            split(standard, ""), lambda letter: instr(alphabet, letter) - 1
        )
        return let(
            F.length(alphabet),
            lambda base: let(
                symbols, lambda digits: _run_randomness_tests(digits, base)
            ),
        )

    return let(fitting, in_alphabet)


def _run_randomness_tests(symbols: Column, base: Column) -> Column:
    length, middle = size(symbols), (base - 1) / 2
    pairs = length - 1

    def count_run(run: Column, symbol: Column) -> Column:
        earlier = when(run.symbol == symbol, run.seen).otherwise(0.0)
        return _run_state(symbol, earlier + 1, run.squares + 2 * earlier + 1)

    squared_counts = aggregate(
        sort_array(symbols), _run_state(lit(-1), lit(0.0), lit(0.0)), count_run
    ).squares
    chi_squared = squared_counts * base / length - length

    def scores(products: Column) -> Column:
        crossings = size(F.filter(products, lambda product: product < 0))
        covariance = (
            aggregate(products, lit(0.0), lambda total, product: total + product)
            / pairs
        )
        return struct(
            (
                (chi_squared - (base - 1)) / sqrt(2.0 * (base - 1) * pairs / length)
            ).alias("uniformity"),
            ((crossings - pairs / 2) / sqrt(pairs / 4)).alias("runs"),
            (covariance / ((base * base - 1) / 12) * sqrt(pairs)).alias("serial"),
        )

    neighbours = F.slice(symbols, 1, pairs), F.slice(symbols, 2, pairs)
    return let(
        zip_with(
            *neighbours, lambda one, following: (one - middle) * (following - middle)
        ),
        scores,
    )


def _run_state(symbol: Column, seen: Column, squares: Column) -> Column:
    return struct(symbol.alias("symbol"), seen.alias("seen"), squares.alias("squares"))


def _randomness_evidence(token: Column) -> Column:
    """By how many steps of a standard deviation the token is closer to noise than ordinary text of its length."""

    def steps(deviation: Column) -> Column:
        margin = floor(
            (_BASELINE_DEVIATION * sqrt(F.length(token)) - deviation) * _STEPS_PER_UNIT
        )
        on_grid = F.least(greatest(margin, lit(0)), lit(_MOST_STEPS))
        return when(deviation <= _MAX_DEVIATION, on_grid).otherwise(0)

    return let(
        randomness_scores(token),
        lambda z: steps(hypot(z.uniformity, hypot(z.runs, z.serial))),
    )


def _is_encoded(token: Column) -> Column:
    """Plain numbers and plain words are in no encoding. A key mixes letters with digits, or keeps changing case."""
    changes_of_case = regexp_count(token, lit("[a-z][A-Z]"))
    return token.rlike("[A-Za-z]") & (token.rlike("[0-9]") | (changes_of_case >= 2))


def _length_class(token: Column) -> Column:
    return F.least(floor(log2(F.length(token))), lit(_MAX_LENGTH_CLASS))


def _is_random_token(token: Column, thresholds: Mapping[int, int]) -> Column:
    least = reduce(
        lambda otherwise, entry: when(
            _length_class(token) == entry[0], entry[1]
        ).otherwise(otherwise),
        thresholds.items(),
        lit(_MOST_STEPS + 1),
    )
    return _is_encoded(token) & (_randomness_evidence(token) >= least)


def _find_matches(text: Column, pattern: str, last_group: int = 0) -> Column:
    """``start``, ``end`` and ``token`` of the leftmost matches that do not overlap.

    The token is the match, or the group with which it ends.
    """

    def locate(match: Column, end: Column) -> Column:
        token = regexp_extract(match, pattern, last_group) if last_group else match
        return struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            token.alias("token"),
        )

    def placed(matched: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matched))
        advances = zip_with(
            gaps, matched, lambda gap, match: F.length(gap) + F.length(match)
        )
        located = zip_with(matched, let(advances, _running_sums), locate)
        return when(size(matched) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), placed)


def _running_sums(values: Column) -> Column:
    """Appending to an array copies it, so the sums are built in blocks, which keeps a text full of keys cheap."""

    def sums_of_block(skipped: Column) -> Column:
        before = aggregate(
            F.slice(values, 1, skipped), lit(0), lambda total, value: total + value
        )
        block = F.slice(values, skipped + 1, _SUMS_PER_BLOCK)
        sums = aggregate(block, array(before), _append_sum)
        return F.slice(sums, 2, _SUMS_PER_BLOCK)

    return flatten(
        transform(
            sequence(lit(0), size(values) - 1, lit(_SUMS_PER_BLOCK)), sums_of_block
        )
    )


def _append_sum(sums: Column, value: Column) -> Column:
    return concat(sums, array(element_at(sums, -1) + value))


def _to_ranked_spans(matches: Column, rank: int, whole_matches: bool) -> Column:
    def span(match: Column) -> Column:
        token_start = match.end - F.length(match.token)
        start = (match.start if whole_matches else token_start).alias("start")
        return struct(
            token_start.alias("token_start"),
            lit(rank).alias("rank"),
            start,
            match.end.alias("end"),
        )

    return transform(matches, span)


def _deduplicate_and_label_spans(spans: Column) -> Column:
    """Of spans in the order of their tokens, leave out noise that a pattern has found too; sort and name the rest."""

    def is_new(span: Column, place: Column) -> Column:
        before = get(spans, place - 1)
        is_known = before.token_start.eqNullSafe(span.token_start) & (
            before.end >= span.end
        )
        return (span.rank != SECRET_KINDS.index("random")) | ~is_known

    def start_first(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "rank", "end")))

    def named(span: Column) -> Column:
        kind = get(lit(list(SECRET_KINDS)), span.rank)
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    return transform(sort_array(transform(F.filter(spans, is_new), start_first)), named)
