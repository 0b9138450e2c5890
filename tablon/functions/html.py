"""Element text extraction from stored HTML.

Each page is scanned once in the JVM for the tags named in the selectors. Only the short extracted strings
are sent to Python, which decodes the standard HTML character references.
"""

import html
import re
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_ATTRIBUTE = r"""[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_COMMENT = r"<!--.*?(?:-->|\z)"
_TEXT = rf"(?:[^<]++|{_COMMENT}|<(?![a-z/!?]))*+"
_RAW_TEXT_ELEMENT = "|".join(
    rf"<{tag}{_NAME_END}.*?(?:</{tag}{_NAME_END}|\z)" for tag in ("script", "style")
)


class _SelectorStep(NamedTuple):
    """One step of a selector: ``tag`` or ``tag.class``."""

    name: str
    css_class: str | None = None

    def opened_by(self, tag: Column) -> Column:
        pattern = rf"(?is)\A<{self.name}{_NAME_END}"
        if self.css_class:
            class_re = f"(?-i:{self.css_class})"
            quoted = "|".join(
                rf"{quote}(?:[^{quote}]*\s)?{class_re}[\s{quote}]" for quote in "\"'"
            )
            pattern += rf"(?:[\s/]*+(?!class[\s=/>]){_ATTRIBUTE})*+[\s/]*+class\s*=\s*(?:{quoted}|{class_re}[\s>])"
        return tag.rlike(pattern)

    def closed_by(self, tag: Column) -> Column:
        return tag.rlike(rf"(?i)\A</{self.name}{_NAME_END}")


def extract_tags(page: Column | str, selectors: Iterable[str]) -> Column:
    """Extract the start and end tags named in the selectors, each with the text up to the next tag.

    A selector is ``tag`` or ``tag.class``, optionally preceded by one ancestor of the same form, as in
    ``div.price h3``. Markup inside comments, scripts, styles and attribute values is ignored.
    """
    tag_names = "|".join(
        sorted(
            {step.name for selector in selectors for step in _parse_selector(selector)}
        )
    )
    tag_pattern = rf"</?(?:{tag_names}){_NAME_END}{_TAG_REST}"
    skip_pattern = rf"(?:[^<]++|(?!{tag_pattern})(?:{_COMMENT}|{_RAW_TEXT_ELEMENT}|<[a-z]{_TAG_REST}|<))*+"
    return regexp_extract_all(
        page, lit(rf"(?is)\G{skip_pattern}({tag_pattern}{_TEXT})"), 1
    )


def extract_first_text(tags: Column | str, selector: str) -> Column:
    """Return the text after the first matching start tag in :func:`extract_tags` output, or null if it is empty."""

    @pandas_udf("string")
    def decode_references(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: html.unescape(text) or None, na_action="ignore")

    *ancestors, target = _parse_selector(selector)
    match = (
        _find_first_descendant(tags, ancestors[0], target)
        if ancestors
        else get(F.filter(tags, target.opened_by), 0)
    )
    return decode_references(
        regexp_replace(match, rf"(?is)\A<{_TAG_REST}|{_COMMENT}", "")
    )


def _parse_selector(selector: str) -> list[_SelectorStep]:
    matches = [
        re.fullmatch(r"([A-Za-z][A-Za-z0-9]*)(?:\.([\w-]+))?", part)
        for part in selector.split()
    ]
    if len(matches) not in (1, 2) or not all(matches):
        raise ValueError(f"unsupported selector: {selector!r}")
    return [_SelectorStep(*match.groups()) for match in matches]


def _find_first_descendant(
    tags: Column | str, ancestor: _SelectorStep, target: _SelectorStep
) -> Column:
    """Return the first ``target`` start tag nested inside an ``ancestor`` element."""

    def update_state(state: Column, tag: Column) -> Column:
        in_ancestor = state["depth"] > 0
        is_opening = ancestor.opened_by(tag) | (
            in_ancestor & _SelectorStep(ancestor.name).opened_by(tag)
        )
        depth = state["depth"] + when(is_opening, 1).when(
            in_ancestor & ancestor.closed_by(tag), -1
        ).otherwise(0)
        next_state = struct(
            depth.alias("depth"),
            when(in_ancestor & target.opened_by(tag), tag).alias("found"),
        )
        return when(state["found"].isNull(), next_state).otherwise(state)

    initial_state = struct(
        lit(0).alias("depth"), lit(None).cast("string").alias("found")
    )
    return aggregate(tags, initial_state, update_state)["found"]
