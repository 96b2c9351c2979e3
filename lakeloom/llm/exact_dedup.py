"""Sort-based exact deduplication, using only DataFrame functions.

The corpus is range-partitioned on sampled boundaries, each range is sorted by Spark's external sort, and every text is
compared in full with the previous one. The texts are shuffled once. Boundaries include the id, so even duplicates of
one text are spread across ranges; the few runs of duplicates that cross a boundary are merged afterwards.
"""

from __future__ import annotations

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    expr,
    lag,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from lakeloom.llm.corpus import text_or_empty
from lakeloom.llm.steps import stored
from lakeloom.plans.sizing import get_shuffle_partitions

# Range key layout: content prefix, hash of the full content, hash of the id.
_PREFIX_BYTES = 16
_CONTENT_KEY_BYTES = _PREFIX_BYTES + 8
_KEY_BYTES = _CONTENT_KEY_BYTES + 8

# Ranges are hash-partitioned by index, so the load is only balanced with several ranges per task.
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 8
_MAX_RANGES = 2**18


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group rows by ``content`` (the ASCII-lowercased text by default) and choose the id to keep in each group.

    Returns one row per input row, with only ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the content). Null text is treated as an empty string, and texts are compared in full regardless of length.
    Every row counts towards ``group_size``. Rows with the same content and id are kept or dropped together. A null id
    is kept only if its group has no non-null id. Other input columns are ignored, and empty input gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    content = (
        ascii_lower(text_or_empty()) if content is None else coalesce(content, lit(""))
    )
    columns = ["doc_id", content.cast("binary").alias("content")]
    keep_agg = F.min if keep == "smallest" else F.max

    num_ranges = min(_RANGES_PER_TASK * get_shuffle_partitions(docs), _MAX_RANGES)
    sample_df = docs.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(docs.count(), 1)), seed=1
    )
    boundaries = _compute_range_boundaries(sample_df.select(*columns), num_ranges)

    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("content")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    previous_content = lag("content").over(
        Window.partitionBy("range").orderBy("content")
    )
    runs_df = stored(
        _with_range_partition(docs.select(*columns), boundaries)
        .withColumn("opens_run", ~col("content").eqNullSafe(previous_content))
        .withColumn("run", count_if("opens_run").over(cumulative_window))
        .select(
            "doc_id",
            "range",
            "run",
            sha2("content", 256).alias("text_sha256"),
            when(col("opens_run") & col("is_cut"), col("content")).alias("cut_content"),
        )
        .withColumns(
            {
                "run_id": keep_agg("doc_id").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
    )

    # Only runs adjacent to a boundary can be split, so this row count is bounded by the number of ranges.
    content_window = Window.partitionBy("cut_content")
    merged_runs_df = runs_df.dropna(subset="cut_content").select(
        "range",
        "run",
        keep_agg("run_id").over(content_window).alias("whole_id"),
        F.sum("run_size").over(content_window).alias("whole_size"),
    )
    keep_id = coalesce("whole_id", "run_id")
    return runs_df.join(broadcast(merged_runs_df), ["range", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("whole_size", "run_size").alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _build_range_key() -> Column:
    """Build a key that sorts by content prefix. The hashes spread out texts with a common prefix, and duplicates."""

    def hash_to_bytes(column: str) -> Column:
        return unhex(lpad(F.hex(xxhash64(column)), 16, "0"))

    return concat(
        expr(f"rpad(content, {_PREFIX_BYTES})"),
        hash_to_bytes("content"),
        hash_to_bytes("doc_id"),
    )


def _compute_range_boundaries(sample_df: DataFrame, num_ranges: int) -> list[bytes]:
    """Return fewer than ``num_ranges`` boundary keys. They affect only load balancing, not the result."""
    keys = sorted(sample_df.select(_build_range_key()).toArrow().column(0).to_pylist())
    step = len(keys) // num_ranges + 1
    return sorted(set(keys[step::step]))


def _with_range_partition(df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Add ``range``, found by binary search, and ``is_cut``, which flags content that may span multiple ranges."""
    packed_boundaries = lit(b"".join(boundaries))
    key = col("key")

    def get_boundary(index: Column, length: int) -> Column:
        return substring(packed_boundaries, (index - 1) * _KEY_BYTES + 1, lit(length))

    def advance_search(index: Column, step: Column) -> Column:
        can_advance = (index + step <= len(boundaries)) & (
            get_boundary(index + step, _KEY_BYTES) <= key
        )
        return when(can_advance, index + step).otherwise(index)

    def boundary_matches_content(index: Column) -> Column:
        return get_boundary(index, _CONTENT_KEY_BYTES) == substring(
            key, 1, _CONTENT_KEY_BYTES
        )

    steps = lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    df = df.withColumn("key", _build_range_key()).withColumn(
        "range", aggregate(steps, lit(0), advance_search)
    )
    return df.withColumn(
        "is_cut", exists(array("range", col("range") + 1), boundary_matches_content)
    ).drop("key")
