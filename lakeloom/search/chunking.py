"""Split documents into the chunks that are indexed and returned as search hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    last,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
)

CHUNK_SIZE = 2000
CHUNK_OVERLAP = 300
HEADER_LEVELS = (1, 2, 3)

_HEADER_PREFIX_PATTERN = f"#{{1,{len(HEADER_LEVELS)}}} "


def _split_with_overlap(text: Column, size: int, overlap: int) -> Column:
    """Split text into overlapping chunks of up to ``size`` code points, stopping once a chunk reaches the end.

    Each match captures a chunk in a lookahead, then consumes one stride, or the remaining text for the last chunk.
    This takes a single pass, whereas one ``substring`` call per chunk would rescan the text from the start each time.
    """
    return regexp_extract_all(
        text,
        lit(rf"(?s)(?=(.{{1,{size}}}+))(?:.{{1,{size}}}+\z|.{{{size - overlap}}}+)"),
        1,
    )


def split_markdown(
    raw_text: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split each file into sections at its Markdown headers, then into overlapping chunks.

    Returns relative_path, chunk_no, header_1 to header_3 and body. A header applies until the next header of the
    same or a higher level. Window functions are partitioned by file.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            "The overlap must be smaller than the size of a piece, and not negative."
        )
    section_cols = posexplode(
        split("extracted_layout", rf"\n(?={_HEADER_PREFIX_PATTERN})")
    ).alias("section_no", "section")
    sections = raw_text.select("relative_path", section_cols).withColumn(
        "header_line",
        regexp_extract("section", rf"\A{_HEADER_PREFIX_PATTERN}[^\n]*", 0),
    )
    sections = sections.selectExpr(
        "relative_path",
        "section_no",
        "instr(header_line, ' ') - 1 AS level",
        "trim(substr(header_line, instr(header_line, ' '))) AS title",
        r"btrim(substr(section, length(header_line) + 1), ' \t\n') AS text",
    ).withColumn("pieces", _split_with_overlap(col("text"), size, overlap))

    window = (
        Window.partitionBy("relative_path")
        .orderBy("section_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    headers = {}
    for level in HEADER_LEVELS:
        # The struct distinguishes a reset by a higher-level header from no change, which the forward fill skips.
        update = expr(
            f"if(level BETWEEN 1 AND {level}, struct(if(level = {level}, title, NULL) AS title), NULL)"
        )
        headers[f"header_{level}"] = (
            last(update, ignorenulls=True).over(window).getField("title")
        )
    sections = sections.withColumns(
        {**headers, "earlier": F.sum(F.size("pieces")).over(window) - F.size("pieces")}
    )

    chunks = sections.select(
        "relative_path",
        "earlier",
        *headers,
        posexplode("pieces").alias("piece_no", "body"),
    )
    return chunks.select(
        "relative_path",
        expr("int(earlier + piece_no)").alias("chunk_no"),
        *headers,
        "body",
    )


def with_context(
    chunks: DataFrame, base_url: str, language: str = "English"
) -> DataFrame:
    """Prefix each chunk's body with its file path and headers, and add its URL and language.

    Returns relative_path, chunk_no, file_url, chunk and language.
    """
    headers = [
        col("header_1"),
        *(concat(lit(" -> "), f"header_{level}") for level in HEADER_LEVELS[1:]),
    ]
    encoded_path = expr(
        "replace(replace(url_encode(relative_path), '%2F', '/'), '+', '%20')"
    )
    return chunks.select(
        "relative_path",
        "chunk_no",
        concat(lit(base_url.rstrip("/") + "/"), encoded_path).alias("file_url"),
        concat_ws("", "relative_path", lit(":\n"), *headers, "body").alias("chunk"),
        lit(language).alias("language"),
    )
