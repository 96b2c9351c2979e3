"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last preserve
their input columns, regardless of name. IDs may be missing or duplicated, and every stage accepts an empty table.
``run`` materializes each stage's output to avoid recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lakeloom.llm.corpus import (
    in_fold,
    repartition_if_small,
    read_table,
    generate_temp_column_name,
)
from lakeloom.llm.decontamination import decontaminate
from lakeloom.llm.jaccard_join import drop_similar_documents
from lakeloom.llm.language_id import train_language_model
from lakeloom.llm.line_dedup import dedup_lines
from lakeloom.llm.pieces import encode_pieces, load_piece_model
from lakeloom.llm.steps import stored

# Minimum fraction of a text's character n-grams that must match a known language.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column.

    Documents are classified by their text, even when their own ``lang`` is null. If the model learns no languages,
    all documents containing a letter are kept.
    """
    docs = repartition_if_small(docs)
    model = train_language_model(docs.filter(~in_fold(2, 4)))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified text. Documents with no removed lines are unchanged, even if null or empty.
    """
    temp_names = {
        name: generate_temp_column_name()
        for name in docs.columns
        if name.lower() in ("n_lines", "removed_lines")
    }
    is_changed = size("removed_lines") > 0
    deduped_df = dedup_lines(docs.withColumnsRenamed(temp_names)).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return deduped_df.drop("n_lines", "removed_lines").toDF(*docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words are never clustered."""
    return drop_similar_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and token ``ids`` per row. Every sequence ends with EOS, even for null text."""
    encoded = encode_pieces(docs, load_piece_model())
    return encoded.select("doc_id", size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return token IDs for the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
