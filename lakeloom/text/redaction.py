"""PII redaction: replace personal data in text with placeholders such as ``[NAME]``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lakeloom.functions.words import (
    SEPARATOR_PATTERN,
    WORD_PATTERN,
    WORD_CHAR_PATTERN,
    extract_words,
)
from lakeloom.plans.sizing import repartition_by_key
from lakeloom.text.lexicon import other_columns, with_weights

# Categories detected by word list lookup. A word that matches both is assigned to the first.
WORD_LIST_CATEGORIES = {
    "ADDRESS": ("street", "city"),
    "NAME": ("first_name", "last_name"),
}

_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_EMAIL_DOMAIN = r"[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"

# Phone formats: international with a country code, national with a leading zero (10-11 digits), and North American.
_PHONE_PATTERNS = (
    r"\+\d(?:[ .-]?\(\d{1,4}\)|[ .-]?\d){6,14}",
    r"0\d{1,4}[ -]\d{3,4}[ -]?\d{3,4}",
    r"(?:[01][ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}",
    r"\d{3}[ .-]\d{4}",
)

# Categories detected by regular expression.
PATTERN_CATEGORIES = {
    "EMAIL": rf"(?<!{_EMAIL_LOCAL_CHAR})(?<!{_EMAIL_LOCAL_CHAR}['’]){_EMAIL_LOCAL_CHAR}++(?:['’]{_EMAIL_LOCAL_CHAR}++)*+@{_EMAIL_DOMAIN}",
    "PHONE": rf"(?<!{WORD_CHAR_PATTERN})(?:{'|'.join(_PHONE_PATTERNS)})(?!{WORD_CHAR_PATTERN})",
}


def redact(
    df: DataFrame,
    text_col: str,
    word_lists: DataFrame,
    categories: Sequence[str] = ("NAME", "ADDRESS"),
) -> DataFrame:
    """Replace ``text_col`` with a ``redacted`` column and add a count per category, such as ``name_count``.

    Rows in ``df`` must be distinct. Word list matches of the same category separated by a single space share one
    placeholder, as do a street and the house number before it. All other characters are preserved.
    """
    unknown = sorted(set(categories) - {*WORD_LIST_CATEGORIES, *PATTERN_CATEGORIES})
    if unknown:
        raise ValueError(
            f"Cannot redact {unknown}; choose from {[*WORD_LIST_CATEGORIES, *PATTERN_CATEGORIES]}."
        )

    result = df.withColumnRenamed(text_col, "redacted")
    for category, pattern in PATTERN_CATEGORIES.items():
        if category in categories:
            result = result.withColumns(
                {
                    _count_column_name(category): coalesce(
                        regexp_count("redacted", lit(pattern)), lit(0)
                    ),
                    "redacted": regexp_replace("redacted", pattern, f"[{category}]"),
                }
            )
    lookup_categories = [
        category for category in WORD_LIST_CATEGORIES if category in categories
    ]
    if lookup_categories:
        result = _replace_runs(
            _with_hits(result, word_lists, lookup_categories), lookup_categories
        )
    return result.select(
        *other_columns(df, text_col), "redacted", *map(_count_column_name, categories)
    )


def _count_column_name(category: str) -> str:
    return f"{category.lower()}_count"


def _with_hits(
    df: DataFrame, word_lists: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Add ``hits``, an array of word list matches (position, category, is_street) sorted by word position."""
    key_cols = other_columns(df, "redacted")
    tokens = repartition_by_key(df, *key_cols).select(
        "*", posexplode_outer(extract_words("redacted")).alias("__position", "__word")
    )
    lists_by_col = {
        f"__in_{name}": name
        for category in categories
        for name in WORD_LIST_CATEGORIES[category]
    }
    tokens = with_weights(tokens, "__word", word_lists, lists_by_col)

    def is_in_any_list(*list_names: str) -> Column:
        return coalesce(*(f"__in_{name}" for name in list_names)).isNotNull()

    hit = struct(
        col("__position").alias("position"),
        coalesce(
            *(
                when(is_in_any_list(*WORD_LIST_CATEGORIES[name]), name)
                for name in categories
            )
        ).alias("category"),
        (is_in_any_list("street") if "ADDRESS" in categories else lit(False)).alias(
            "is_street"
        ),
    )
    # Keep only the matches and each text's first token, which is the only row that carries the full text.
    is_hit = is_in_any_list(*lists_by_col.values())
    is_first_token = expr("coalesce(__position, 0) = 0")
    tokens = tokens.filter(is_hit | is_first_token).select(
        *key_cols,
        when(is_first_token, col("redacted")).alias("__text"),
        when(is_hit, hit).alias("__hit"),
    )
    hits = sort_array(collect_list("__hit")).alias("hits")
    return tokens.groupBy(*key_cols).agg(F.max("__text").alias("redacted"), hits)


def _replace_runs(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Replace each run of consecutive ``hits`` with one placeholder, preserving the text between runs."""

    def get_separator_before(hit: Column) -> Column:
        return get("pieces", 2 * hit.position)

    def with_house_number(hit: Column) -> Column:
        has_house_number = (
            hit.is_street
            & (get_separator_before(hit) == " ")
            & get("pieces", 2 * hit.position - 1).rlike("^[0-9]+$")
        )
        return when(
            has_house_number, array(hit.withField("position", hit.position - 1), hit)
        ).otherwise(array(hit))

    def is_last_hit_at_position(hit: Column, index: Column) -> Column:
        return ~hit.position.eqNullSafe(get("hits", index + 1).position)

    def label_run_start(hit: Column, index: Column) -> Column:
        prev_hit = get("hits", index - 1)
        continues_run = (
            (prev_hit.position == hit.position - 1)
            & (prev_hit.category == hit.category)
            & (get_separator_before(hit) == " ")
        )
        return when(~continues_run.eqNullSafe(True), hit.category)

    def get_unmatched_text(prev_hit_index: Column, last_piece: Column) -> Column:
        first_piece = coalesce(2 * get("hits", prev_hit_index).position + 2, lit(0))
        return array_join(
            transform(sequence(first_piece, last_piece), lambda i: get("pieces", i)), ""
        )

    def build_redacted_segment(hit: Column, index: Column) -> Column:
        return concat(
            get_unmatched_text(index - 1, 2 * hit.position),
            lit("["),
            get("runs", index),
            lit("]"),
        )

    # Pad with periods so the text starts and ends with a separator, which puts word n at index 2n + 1 of `pieces`.
    padded = concat(lit("."), "redacted", lit("."))
    df = df.withColumn(
        "pieces",
        regexp_extract_all(padded, lit(f"{WORD_PATTERN}|{SEPARATOR_PATTERN}"), 0),
    )
    df = df.withColumn("hits", flatten(transform("hits", with_house_number)))
    df = df.withColumn("hits", F.filter("hits", is_last_hit_at_position))
    df = df.withColumn("runs", transform("hits", label_run_start))
    trailing_text = get_unmatched_text(array_size("hits") - 1, array_size("pieces") - 1)
    df = df.withColumn(
        "redacted",
        concat(
            array_join(transform("hits", build_redacted_segment), ""), trailing_text
        ),
    )
    return df.withColumns(
        {
            "redacted": expr("substr(redacted, 2, length(redacted) - 2)"),
            **{
                _count_column_name(name): size("runs")
                - size(array_remove("runs", name))
                for name in categories
            },
        }
    )
