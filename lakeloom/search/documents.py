"""Extract text from uploaded files. Unreadable files are flagged with a status instead of failing the job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    is_valid_utf8,
    length,
    lit,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

from lakeloom.operators.ordering import first_per_key
from lakeloom.plans.sizing import spread
from lakeloom.sources.schema import STRING, build_schema

TEXT_SUFFIXES = (".md", ".txt")

# Maps each document field to the regex that matches the prefix of its line.
DEFAULT_FIELD_PATTERNS = {"title": "# ", "author": "(?i:author:)"}

# Maps a file suffix to a function that converts the file's bytes to Markdown.
Extractors = Mapping[str, Callable[[bytes], str]]


def has_suffix(suffixes: Iterable[str]) -> Column:
    return reduce(or_, (col("relative_path").endswith(suffix) for suffix in suffixes))


def get_latest_uploads(uploads: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    """Return the latest record, including deletions, for each path that ends in one of ``suffixes``."""
    return first_per_key(
        uploads.where(has_suffix(suffixes)), ["relative_path"], [desc("last_modified")]
    )


def _select_raw_text(files: DataFrame, status: Column, text: Column) -> DataFrame:
    return files.select(
        "relative_path",
        "last_modified",
        length("file_bytes").cast("bigint").alias("size_bytes"),
        status.alias("status"),
        text.alias("extracted_layout"),
    ).withColumn("n_chars", length("extracted_layout").cast("bigint"))


def decode_text(files: DataFrame) -> DataFrame:
    """Decode UTF-8 files, stripping any leading BOM and normalizing CRLF to LF. Deleted files are skipped."""
    content = col("file_bytes").cast("string")
    is_utf8 = is_valid_utf8(content)
    text = replace(regexp_replace(content, r"\A\uFEFF", ""), lit("\r\n"), lit("\n"))
    status = when(is_utf8, "ok").otherwise("undecodable")
    return _select_raw_text(
        files.where("file_bytes IS NOT NULL"), status, when(is_utf8, text)
    )


def _extract_batches(
    extractors: Extractors, batches: Iterator[tuple[pd.Series, pd.Series]]
) -> Iterator[pd.DataFrame]:
    def try_extract(path: str, content: bytes) -> tuple[str, str | None]:
        extractor = next(
            extractor
            for suffix, extractor in extractors.items()
            if path.endswith(suffix)
        )
        try:
            return "ok", extractor(content)
        except Exception as error:
            return f"unreadable: {error}", None

    for paths, contents in batches:
        yield pd.DataFrame(
            map(try_extract, paths, contents), columns=["status", "text"]
        )


def convert_to_markdown(files: DataFrame, extractors: Extractors) -> DataFrame:
    """Convert each file to Markdown using the extractor for its suffix."""

    @pandas_udf(build_schema(status=STRING, text=STRING))
    def extract_udf(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        return _extract_batches(extractors, batches)

    # Mark the UDF non-deterministic so Spark does not push down a later status filter and evaluate the UDF twice.
    result = extract_udf.asNondeterministic()("relative_path", "file_bytes")
    converted = spread(files.where("file_bytes IS NOT NULL")).withColumn(
        "result", result
    )
    return _select_raw_text(converted, col("result.status"), col("result.text"))


def extract_text(files: DataFrame, extractors: Extractors | None = None) -> DataFrame:
    """Extract raw text from ``files`` (one row per path): decode text files and convert those with an extractor."""
    decoded = decode_text(files.where(has_suffix(TEXT_SUFFIXES)))
    if not extractors:
        return decoded
    return decoded.unionByName(
        convert_to_markdown(files.where(has_suffix(extractors)), extractors)
    )


def extract_latest_text(
    uploads: DataFrame, extractors: Extractors | None = None
) -> DataFrame:
    """Extract raw text from the latest version of each file in ``uploads``, excluding deleted files."""
    return extract_text(
        get_latest_uploads(uploads, [*TEXT_SUFFIXES, *(extractors or ())]), extractors
    )


def extract_document_fields(
    raw_text: DataFrame, fields: Mapping[str, str] = DEFAULT_FIELD_PATTERNS
) -> DataFrame:
    """Extract each field from the first line of a file that starts with the field's prefix pattern.

    The value is the trimmed remainder of that line, or null if it is empty or no line matches.
    """
    matches = {
        name: regexp_extract("extracted_layout", rf"(?md)^{prefix}(.*)", 1)
        for name, prefix in fields.items()
    }
    values = (
        nullif(trim(match), lit("")).alias(name) for name, match in matches.items()
    )
    return raw_text.select("relative_path", *values)
