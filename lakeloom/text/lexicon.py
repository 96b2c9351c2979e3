"""Lexicon-based text jobs that require no training.

``word_lists_df`` has the columns list_name, term (one lowercase word) and weight. Each job expects distinct rows,
replaces the text column with its results and passes the other columns through. Texts are exploded into tokens, joined
to the word lists and partially aggregated within each task, so only one row per text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    posexplode_outer,
    when,
)

from lakeloom.functions.words import lower_case, terms, extract_words
from lakeloom.operators.joins import lookup_join


def other_columns(df: DataFrame, text_col: str) -> list[str]:
    return [name for name in df.columns if name != text_col]


def with_weights(
    df: DataFrame,
    word_col: str,
    word_lists_df: DataFrame,
    weight_cols: Mapping[str, str],
) -> DataFrame:
    """Add the word's weight in each list, or null if absent. ``weight_cols`` maps output columns to list names."""
    lexicon_df = word_lists_df.filter(col("list_name").isin(*weight_cols.values()))
    weight_exprs = (
        F.max(when(col("list_name") == list_name, col("weight"))).alias(col_name)
        for col_name, list_name in weight_cols.items()
    )
    return lookup_join(
        df,
        lower_case(word_col),
        lexicon_df.groupBy("term").agg(*weight_exprs),
        "term",
        **{col_name: col_name for col_name in weight_cols},
    )


def score_sentiment(
    df: DataFrame,
    text_col: str,
    word_lists_df: DataFrame,
    sentiment_list: str = "sentiment",
    negation_list: str = "negation",
) -> DataFrame:
    """Compute score, positive_hits, negative_hits and sentiment (``unknown`` for a text with no words).

    Each word found in ``sentiment_list`` contributes its weight, with the sign flipped directly after a negation.
    """
    passthrough_cols = other_columns(df, text_col)
    bigrams = arrays_zip("__words", array_prepend("__words", lit("")))
    tokens_df = df.withColumn("__words", extract_words(text_col)).select(
        *passthrough_cols, inline_outer(bigrams).alias("__word", "__previous")
    )
    tokens_df = with_weights(
        tokens_df, "__word", word_lists_df, {"__weight": sentiment_list}
    )
    # Keep only lexicon matches and the first token, which is needed to detect whether the text has any words.
    tokens_df = tokens_df.filter(
        "__weight IS NOT NULL OR coalesce(__previous, '') = ''"
    )
    tokens_df = with_weights(
        tokens_df, "__previous", word_lists_df, {"__negation": negation_list}
    )

    token_score = expr("if(__negation IS NULL, __weight, -__weight)")
    positive_hits = count_if(token_score > 0)
    negative_hits = count_if(token_score < 0)
    sentiment = (
        when(count("__word") == 0, "unknown")
        .when((positive_hits > 0) & (negative_hits > 0), "mixed")
        .when(positive_hits > 0, "positive")
        .when(negative_hits > 0, "negative")
        .otherwise("neutral")
    )
    return tokens_df.groupBy(*passthrough_cols).agg(
        coalesce(F.sum(token_score), lit(0)).alias("score"),
        positive_hits.alias("positive_hits"),
        negative_hits.alias("negative_hits"),
        sentiment.alias("sentiment"),
    )


def categorize(
    df: DataFrame,
    text_col: str,
    word_lists_df: DataFrame,
    categories: Sequence[str],
    default: str,
) -> DataFrame:
    """Assign the ``category`` with the highest positive ``score``, summing weights over the text's distinct words.

    Ties are broken alphabetically. A text with no positive score gets the ``default`` category and a score of 0.
    """
    passthrough_cols = other_columns(df, text_col)
    weight_cols = {
        f"__list_{index}": category for index, category in enumerate(sorted(categories))
    }
    tokens_df = df.select(
        *passthrough_cols,
        explode_outer(array_distinct(terms(text_col))).alias("__word"),
    )
    tokens_df = with_weights(tokens_df, "__word", word_lists_df, weight_cols)
    scores_df = tokens_df.groupBy(*passthrough_cols).agg(
        *(F.sum(col_name).alias(col_name) for col_name in weight_cols)
    )

    max_score = greatest(lit(0), *weight_cols)
    top_categories = (
        when((max_score > 0) & (col(col_name) == max_score), category)
        for col_name, category in weight_cols.items()
    )
    return scores_df.select(
        *passthrough_cols,
        coalesce(*top_categories, lit(default)).alias("category"),
        max_score.alias("score"),
    )


def extract_fields(
    df: DataFrame, text_col: str, word_lists_df: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    """Extract the first matching word for each field, preserving case. ``fields`` maps output columns to list names."""
    passthrough_cols = other_columns(df, text_col)
    weight_cols = {f"__in_{field}": list_name for field, list_name in fields.items()}
    tokens_df = df.select(
        *passthrough_cols,
        posexplode_outer(extract_words(text_col)).alias("__position", "__word"),
    )
    tokens_df = with_weights(tokens_df, "__word", word_lists_df, weight_cols)
    # Always keep the first token so that texts with no matches still produce a row.
    tokens_df = tokens_df.filter(
        coalesce(*weight_cols).isNotNull() | expr("coalesce(__position, 0) = 0")
    )
    first_matches = (
        min_by("__word", when(isnotnull(col_name), col("__position")))
        for col_name in weight_cols
    )
    return tokens_df.groupBy(*passthrough_cols).agg(
        *(first_match.alias(field) for first_match, field in zip(first_matches, fields))
    )
