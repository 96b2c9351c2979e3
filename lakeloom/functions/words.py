"""Tokenization and templating. Throughout the library, a word is a maximal run of Unicode letters and digits."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    replace,
)

WORD_CHAR_PATTERN = r"[\p{L}\p{N}]"
WORD_PATTERN = WORD_CHAR_PATTERN + "+"
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def extract_words(text: Column | str) -> Column:
    """Split ``text`` into words, preserving case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lower_case(text: Column | str) -> Column:
    """Lowercase ``text`` without splitting words. Plain ``lower`` maps the dotted capital I to i plus a combining dot."""
    return lower(replace(text, lit("İ"), lit("I")))


def terms(text: Column | str) -> Column:
    """Split ``text`` into lowercase words."""
    return extract_words(lower_case(text))


def has_words(text: Column) -> Column:
    """Return whether ``text`` contains a letter or digit; false for null."""
    return coalesce(text.rlike(WORD_CHAR_PATTERN), lit(False))


def fill_template(template: str, *values: Column) -> Column:
    """Substitute ``values`` verbatim for ``{0}``, ``{1}``, etc. Return null if any referenced value is null."""
    parts = re.split(r"\{(\d+)\}", template)
    return concat(
        *(
            values[int(part)] if index % 2 else lit(part)
            for index, part in enumerate(parts)
        )
    )
