"""Ready-to-run search queries. Each takes a SparkSession and the raw table directory, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.search import documents, index, ranking, vectors
from lakeloom.search.chunking import split_markdown
from lakeloom.search.embedding import EmbeddingModel
from lakeloom.search.inputs import DOCUMENT_FILES, EMBEDDINGS, SEARCH_QUERIES
from lakeloom.sources.tables import Lakehouse
from lakeloom.text.prompts import LanguageModel
from lakeloom.text.questions import extract_answers

EMBEDDING_DIMENSIONS = 64
DOCUMENT_QUESTIONS = {
    "title": "What is this document called?",
    "author": "Who wrote it?",
}


def _read_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.extract_latest_text(DOCUMENT_FILES.read(spark, data_dir))


def _read_converted_text(
    spark: SparkSession, data_dir: str, extractors: documents.Extractors
) -> DataFrame:
    files = documents.get_latest_uploads(
        DOCUMENT_FILES.read(spark, data_dir), extractors
    )
    return documents.convert_to_markdown(files, extractors)


def _build_indexed_lakehouse(
    spark: SparkSession, data_dir: str, extractors: documents.Extractors | None = None
) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    index.build_search_index(spark, data_dir, lake.root, extractors)
    return lake


def document_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, store and return the raw text of the current text and Markdown files."""
    return Lakehouse.scratch(spark).save(
        index.RAW_TEXT, _read_raw_text(spark, data_dir)
    )


def converted_documents(
    spark: SparkSession, data_dir: str, extractors: documents.Extractors
) -> DataFrame:
    """Convert current files, such as PDF and HTML, to Markdown with ``extractors`` and return the stored result."""
    return Lakehouse.scratch(spark).save(
        index.RAW_TEXT, _read_converted_text(spark, data_dir, extractors)
    )


def document_title_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and author of each current text and Markdown file."""
    return documents.extract_document_fields(_read_raw_text(spark, data_dir))


def converted_titles_and_authors(
    spark: SparkSession, data_dir: str, extractors: documents.Extractors
) -> DataFrame:
    """Extract the title and author of each current file that has an extractor."""
    return documents.extract_document_fields(
        _read_converted_text(spark, data_dir, extractors)
    )


def document_prompt_fields(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel,
    extractors: documents.Extractors | None = None,
) -> DataFrame:
    """Prompt ``model`` for the title and author of each current file that is text or has an extractor."""
    lake = Lakehouse.scratch(spark)
    raw_text = lake.save(
        index.RAW_TEXT,
        documents.extract_latest_text(DOCUMENT_FILES.read(spark, data_dir), extractors),
    )
    return extract_answers(
        lake, raw_text, "relative_path", model, "extracted_layout", DOCUMENT_QUESTIONS
    )


def document_markdown_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the current documents into overlapping chunks, each with its section headers."""
    return split_markdown(_read_raw_text(spark, data_dir))


def document_search_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search index and return the stored chunks."""
    return _build_indexed_lakehouse(spark, data_dir).read(index.CHUNKS)


def search_index_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings: one row per term and chunk, with the counts used for ranking."""
    postings = index.with_chunk_frequency(
        _build_indexed_lakehouse(spark, data_dir).read(index.POSTINGS)
    )
    return postings.select(
        "term",
        "relative_path",
        "chunk_no",
        "term_count",
        "chunk_length",
        "chunk_frequency",
        "language",
    )


def search_index_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads into the index and return its term statistics."""
    lake = Lakehouse.scratch(spark)
    index.maintain_search_index(
        lake, DOCUMENT_FILES.stream(spark, data_dir), data_dir, once=True
    )
    return index.compute_term_statistics(lake.read(index.POSTINGS))


def search_top_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten chunks for each saved query using keyword search."""
    return ranking.keyword_search(
        _build_indexed_lakehouse(spark, data_dir), SEARCH_QUERIES.read(spark, data_dir)
    )


def best_passages(
    spark: SparkSession, data_dir: str, extractors: documents.Extractors
) -> DataFrame:
    """Return the top ten passages per saved query with text and URL. Files with an extractor are also searched."""
    lake = _build_indexed_lakehouse(spark, data_dir, extractors)
    return ranking.with_passages(
        lake, ranking.keyword_search(lake, SEARCH_QUERIES.read(spark, data_dir))
    )


def hybrid_hits(spark: SparkSession, data_dir: str, model: EmbeddingModel) -> DataFrame:
    """Return the top ten chunks for each saved query using hybrid keyword and semantic search."""
    return ranking.hybrid_search(
        _build_indexed_lakehouse(spark, data_dir),
        SEARCH_QUERIES.read(spark, data_dir),
        model,
    )


def search_vector_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of each stored embedding, excluding itself."""
    valid_embeddings = EMBEDDINGS.read(spark, data_dir).filter(
        vectors.is_valid_vector(col("embedding"), EMBEDDING_DIMENSIONS)
    )
    return vectors.approx_knn_self_join(valid_embeddings, "vec_id", "embedding", k=10)
