"""Queries that run each corpus operator on a full table in a data directory, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, expr, lit, sha2, size

from lakeloom.llm.corpus import in_fold, repartition_if_small, read_table
from lakeloom.llm.decontamination import find_contamination
from lakeloom.llm.exact_dedup import find_exact_duplicates
from lakeloom.llm.jaccard_join import cluster_similar_documents
from lakeloom.llm.language_id import identify_language, train_language_model
from lakeloom.llm.line_dedup import dedup_lines
from lakeloom.llm.pieces import encode_pieces, load_piece_model
from lakeloom.llm.quality import score_quality, train_quality_model
from lakeloom.llm.repeats import remove_repeats
from lakeloom.llm.toxicity import score_toxicity, train_toxicity_model
from lakeloom.llm.warc import build_page_index, read_warc, write_warc
from lakeloom.plans.staging import create_scratch_dir


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", n_removed, "text"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id as the one to keep."""
    return find_exact_duplicates(_read_documents(spark, data_dir), keep="largest")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back and build a page index."""
    warc_dir = create_scratch_dir(spark)
    write_warc(repartition_if_small(read_table(spark, data_dir, "pages")), warc_dir)
    return build_page_index(read_warc(spark, warc_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that repeat in the corpus and summarise the result for each document."""
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality with a model trained on 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.7D) AS predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching benchmark items."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components using an 80% Jaccard threshold on five-word shingles."""
    return cluster_similar_documents(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic with a model trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5D) AS predicted"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its SentencePiece ids and decoded text."""
    return encode_pieces(
        _read_documents(spark, data_dir), load_piece_model(), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
