"""Raw input tables for the search jobs."""

from pyspark.sql.types import ArrayType, FloatType

from lakeloom.sources.inputs import InputTable
from lakeloom.sources.schema import BIGINT, BINARY, STRING, TIMESTAMP, build_schema

# One row per upload; a null file_bytes marks a deleted file.
DOCUMENT_FILES = InputTable(
    "document_files",
    build_schema(relative_path=STRING, last_modified=TIMESTAMP, file_bytes=BINARY),
)
SEARCH_QUERIES = InputTable(
    "search_queries",
    build_schema(query_id=BIGINT, query_text=STRING, language_filter=STRING),
)
EMBEDDINGS = InputTable(
    "embeddings", build_schema(vec_id=BIGINT, embedding=ArrayType(FloatType()))
)
