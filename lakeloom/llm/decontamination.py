"""Detect and remove evaluation benchmark contamination in training documents.

Texts are tokenized into words: A-Z is lowercased, and every non-alphanumeric ASCII character is a delimiter. A window
is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. The benchmark window
hashes are broadcast, so the documents are not shuffled: each task hashes its documents' windows, looks them up, and
verifies each match against the actual words. Falls back to a join if the benchmark is too large to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    least,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from lakeloom.llm.batches import (
    ALPHANUMERIC_MASK,
    TokenizedBatch,
    to_list_array,
    map_texts,
    hash_windows,
)
from lakeloom.llm.corpus import (
    ROW_KEY,
    join_results_by_row_key,
    select_keyed_texts,
    generate_temp_column_name,
    text_or_empty,
)
from lakeloom.llm.exact_dedup import ascii_lower
from lakeloom.llm.steps import stored, workspace

# Memory budget per Python worker for the broadcast windows.
BROADCAST_BYTES = 128 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FILTER_BITS = 23


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in ``docs`` that are covered by a window of a ``benchmark`` item (``item_id``, ``text``).

    Adds ``n_words``, ``hit_words`` (sorted, zero-based word indices) and ``item_ids`` (distinct, as sorted strings).
    Null or empty text in either table has no words. All items that share a window are reported; an item with a null id
    still matches but is omitted from ``item_ids``. Document ids may be null, and either table may have duplicate rows.
    Other columns pass through. An empty benchmark matches nothing, and empty ``docs`` gives an empty result.
    """
    annotated_df, match_col = _with_matches(
        docs, benchmark, window_words, broadcast_bytes
    )
    return annotated_df.withColumns(
        {field: col(match_col)[field] for field in ("n_words", "hit_words", "item_ids")}
    ).drop(match_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, or remove the matched spans from their ``text``.

    The result has the same columns as ``docs``. Uncontaminated rows, including those with null text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}.")
    annotated_df, match_col = _with_matches(
        docs, benchmark, window_words, broadcast_bytes
    )
    hit_words = col(match_col)["hit_words"]
    if remove == "documents":
        return annotated_df.filter(size(hit_words) == 0).drop(match_col)

    def remove_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_remove_words, texts.to_pylist(), hits.to_pylist())), pa.string()
        )

    cleaned_text = arrow_udf(remove_spans, "string")(
        when(size(hit_words) > 0, col("text").cast("binary")), hit_words
    )
    return annotated_df.withColumn("text", coalesce(cleaned_text, "text")).drop(
        match_col
    )


def _remove_words(text: bytes | None, hit_words: list[int]) -> str | None:
    if text is None:
        return None
    hit_indices, parts, offset = set(hit_words), [], 0
    for word_index, word in enumerate(
        re.finditer(_WORD_PATTERN.encode(), text.lower())
    ):
        if word_index in hit_indices:
            if word_index - 1 not in hit_indices:
                parts.append(text[offset : word.start()])
            offset = word.end()
    return b"".join([*parts, text[offset:]]).decode(errors="replace")


def _tokenize_text() -> Column:
    return regexp_extract_all(
        ascii_lower(make_valid_utf8(text_or_empty())), lit(_WORD_PATTERN), 0
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per sliding ``window`` of ``width`` words, with its start index in ``first``."""
    eligible_df = df.filter(col("width").between(1, size("words")))
    windows_df = eligible_df.withColumn(
        "first", explode(sequence(lit(0), size("words") - col("width")))
    )
    return windows_df.withColumn(
        "window", array_join(F.slice("words", col("first") + 1, "width"), " ")
    ).drop("words")


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of ``n_words``, ``hit_words`` and ``item_ids``; return the DataFrame and the column name."""
    items_df = benchmark.select(
        col("item_id").cast("string"), _tokenize_text().alias("words")
    )
    items_df = items_df.withColumn("width", least(size("words"), lit(window_words)))
    with workspace(docs.sparkSession) as materialize:
        windows_df = materialize(
            _explode_windows(items_df).select("window", "width", "item_id").distinct()
        )
        estimated_bytes = windows_df.selectExpr(
            "sum(octet_length(window) + coalesce(octet_length(item_id), 0) + 32)"
        ).first()[0]
        if (estimated_bytes or 0) <= broadcast_bytes:
            match_col = generate_temp_column_name()
            return (
                docs.withColumn(match_col, _match_by_broadcast(windows_df)),
                match_col,
            )
        joined_df, match_col = join_results_by_row_key(
            docs, stored(_match_by_join(docs, windows_df))
        )
    array_fields = [
        coalesce(col(match_col)[field], array()).alias(field)
        for field in ("hit_words", "item_ids")
    ]
    return (
        joined_df.withColumn(
            match_col,
            struct(size(_tokenize_text()).cast("long").alias("n_words"), *array_fields),
        ),
        match_col,
    )


def _match_by_join(docs: DataFrame, windows_df: DataFrame) -> DataFrame:
    widths = [width for (width,) in windows_df.select("width").distinct().collect()]
    tokenized_df = (
        select_keyed_texts(docs)
        .select(*ROW_KEY, _tokenize_text().alias("words"))
        .withColumn("width", explode(lit(widths)))
    )
    matches_df = _explode_windows(tokenized_df).join(windows_df.drop("width"), "window")
    matched_spans = collect_set(sequence("first", col("first") + col("width") - 1))
    return matches_df.groupBy(*ROW_KEY).agg(
        sort_array(array_distinct(flatten(matched_spans))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _hash_benchmark_windows(windows: pa.Array) -> pa.Array:
    words = TokenizedBatch.split(windows, ALPHANUMERIC_MASK)
    word_hashes = words.hashes()
    widths = words.counts()
    hashes = np.zeros(len(windows), np.uint64)
    for width in set(widths.tolist()):
        hashes[widths == width] = hash_windows(word_hashes, width)[
            words.bounds[:-1][widths == width]
        ]
    return pa.array(hashes.view(np.int64))


def _match_by_broadcast(windows_df: DataFrame) -> Column:
    table = windows_df.withColumn(
        "hash", map_texts("window", "long", lambda: _hash_benchmark_windows)
    ).toArrow()
    broadcast_table = windows_df.sparkSession.sparkContext.broadcast(
        table.sort_by("hash").combine_chunks()
    )
    result_schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return map_texts(
        "text", result_schema, lambda: _WindowIndex(broadcast_table.value).scan
    )


class _WindowIndex:
    """Index of benchmark windows sorted by hash, with a prefilter on the low hash bits that rejects most misses."""

    def __init__(self, table: pa.Table):
        self._hashes = table["hash"].to_numpy()
        self._windows = table["window"]
        self._item_ids = table["item_id"]
        self._widths = pc.unique(table["width"]).to_pylist()
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[self._hashes & 2**_FILTER_BITS - 1] = True

    def scan(self, texts: pa.Array) -> pa.Array:
        words = TokenizedBatch.split(pc.ascii_lower(texts), ALPHANUMERIC_MASK)
        text_indices = words.text_numbers()
        is_hit = np.zeros(len(text_indices), bool)
        item_ids = [set() for _ in range(len(texts))]
        for start, width, entry_index in self._lookup(words, text_indices):
            if (
                words.phrase(start, width)
                == self._windows[entry_index].as_py().encode()
            ):
                is_hit[start : start + width] = True
                item_ids[text_indices[start]].add(self._item_ids[entry_index].as_py())
        hits = np.flatnonzero(is_hit)
        word_indices = (hits - words.bounds[text_indices[hits]]).astype(np.int32)
        columns = {
            "n_words": pa.array(words.counts()),
            "hit_words": to_list_array(word_indices, hits.searchsorted(words.bounds)),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _lookup(
        self, words: TokenizedBatch, text_indices: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, width, entry_index)`` for each hash match between a text window and an index entry."""
        word_hashes = words.hashes()
        for width in self._widths:
            hashes = hash_windows(word_hashes, width).view(np.int64)
            starts = np.flatnonzero(self._filter[hashes & 2**_FILTER_BITS - 1])
            starts = starts[text_indices[starts] == text_indices[starts + width - 1]]
            low, high = (
                self._hashes.searchsorted(hashes[starts], side)
                for side in ("left", "right")
            )
            for i in np.flatnonzero(low < high):
                yield from (
                    (starts[i], width, entry_index)
                    for entry_index in range(low[i], high[i])
                )
