"""Detect and remove long duplicate substrings with a distributed enhanced suffix array.

The suffix array is sparse. Each window of ``min_bytes`` has an anchor (its minimizer): the position of the k-gram with
the lowest hash, so identical windows have their anchor at the same offset. Consecutive windows that share an anchor
form a segment. Only the suffix at the anchor is indexed, with the segment's preceding bytes as its left context.

1. Fingerprint the segments and drop those whose anchor occurs only once, since they cannot contain a repeat.
2. Deduplicate identical segments into one entry with a count, so a passage is indexed once however often it occurs.
3. Sort the suffixes in Spark, with one bucket per anchor.
4. Traverse each bucket's longest common prefix (LCP) interval tree with a stack. Extend the suffixes of each interval
   to the left until they diverge, which yields the maximal repeats and all of their occurrences.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lag,
    last,
    lit,
    lower,
    md5,
    nullif,
    sequence,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakeloom.llm.batches import mix64, split_batches, iter_row_slices, get_utf8_buffers
from lakeloom.llm.corpus import (
    ROW_KEY,
    join_results_by_row_key,
    select_keyed_texts,
    bind_once,
    text_or_empty,
    with_struct_fields,
)
from lakeloom.llm.steps import Materializer, stored, workspace

Span = tuple[int, int]

# A distinct segment is identified by its anchor hash and its content hash.
_SEGMENT_KEY = ["anchor", "variant"]

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCHES_SCHEMA = f"anchor long, variant long, repeats array<struct<start: int, end: int, digest: binary>>, covered {_SPANS_TYPE}"
_BLOCK_BYTES = 2**15


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_bucket_size: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere, in any document.

    Adds ``n_bytes`` (the UTF-8 length of the text), ``removed_spans`` (merged ``start`` and ``end`` offsets) and
    ``kept_bytes``, which is binary because a span may end mid-character. All occurrences are removed, including
    overlapping ones; matches never cross document boundaries. Null, empty and short texts have nothing removed.
    Duplicate rows count as repeats of each other, and null ids are allowed. Other columns pass through, and empty
    input returns an empty result.

    ``max_bucket_size`` limits the number of suffixes a task holds in memory at once; it does not affect the result.
    """
    with workspace(docs.sparkSession) as materialize:
        spans = _map_spans_to_documents(
            *_find_repeats(docs, min_bytes, max_bucket_size, materialize), "covered"
        )
        spans = stored(
            spans.groupBy(*ROW_KEY).agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )
    result_schema = StructType.fromDDL(
        f"n_bytes long, removed_spans {_SPANS_TYPE}, kept_bytes binary"
    )
    result_type = to_arrow_type(result_schema)

    def remove_spans(
        text: bytes, spans: list[dict] | None
    ) -> tuple[int, list[Span], bytes]:
        merged = _merge_spans((span["start"], span["end"]) for span in spans or ())
        gaps = pairwise([(0, 0), *merged, (len(text), len(text))])
        return (
            len(text),
            merged,
            b"".join(text[left[1] : right[0]] for left, right in gaps),
        )

    def remove_spans_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in iter_row_slices(texts):
                yield pa.array(
                    list(
                        map(
                            remove_spans,
                            texts[row_slice].to_pylist(),
                            spans[row_slice].to_pylist(),
                        )
                    ),
                    result_type,
                )

    joined, result_col = join_results_by_row_key(docs, spans)
    return with_struct_fields(
        joined,
        arrow_udf(remove_spans_from_batches, result_schema)(
            text_or_empty().cast("binary"), col(result_col)["spans"]
        ),
    ).drop(result_col)


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 200, max_bucket_size: int = 20_000
) -> DataFrame:
    """Return every occurrence of each repeat of at least ``min_bytes``: ``group_id``, ``doc_id``, ``start``, ``end``.

    A group contains all occurrences of one substring. Repeats found in adjacent segments are chained, so a group
    extends in both directions until its occurrences diverge or it reaches a more frequent repeat, which forms its own
    group. Together, the groups cover the bytes that ``remove_repeats`` removes. Edge cases are handled as in that
    function, except that duplicate rows are listed once and other columns are dropped.
    """
    with workspace(docs.sparkSession) as materialize:
        spans = materialize(
            _map_spans_to_documents(
                *_find_repeats(docs, min_bytes, max_bucket_size, materialize), "repeats"
            )
        )
        # One repeat continues another if they overlap, at the same relative offset, in every occurrence of both.
        occurrence_counts = materialize(
            spans.groupBy("digest").agg(count("*").alias("occurrences"))
        )
        spans = (
            spans.join(occurrence_counts, "digest")
            .groupBy(*spans.columns, "occurrences")
            .agg(count("*").alias("copies"))
        )
        span_window = Window.partitionBy(*ROW_KEY, "occurrences").orderBy(
            "start", "end"
        )
        prev_span = lag(struct("digest", "start", "end")).over(span_window)
        link = struct(
            prev_span["digest"].alias("digest"),
            (col("start") - prev_span["start"]).alias("shift"),
        )
        spans = materialize(
            spans.withColumn("link", when(prev_span["end"] >= col("start"), link))
        )
        links = (
            spans.dropna(subset="link")
            .groupBy("digest", "occurrences", "link")
            .agg(F.sum("copies").alias("uses"))
        )
        continuations = materialize(
            links.where("uses = occurrences").select(
                "digest", lit(True).alias("continues")
            )
        )
        chain_head = last(
            when(col("continues").isNull(), struct("digest", "start")), True
        ).over(span_window)
        chained = spans.join(continuations, "digest", "left").withColumn(
            "opener", chain_head
        )
        groups = chained.groupBy(*ROW_KEY, "opener").agg(F.max("end").alias("end"))
        doc_id = nullif("doc", lit(2**63 - 1)).alias("doc_id")
        return stored(
            groups.select(
                lower(F.hex("opener.digest")).alias("group_id"),
                doc_id,
                "opener.start",
                "end",
            )
        )


def _map_spans_to_documents(
    segments: DataFrame, matches: DataFrame, spans_col: str
) -> DataFrame:
    """Convert the segment-relative spans in ``spans_col`` to document offsets for every occurrence of the segment."""
    spans = segments.join(matches, _SEGMENT_KEY).select(
        *ROW_KEY, col("start").alias("origin"), inline(spans_col)
    )
    return spans.withColumns(
        {name: col("origin") + col(name) for name in ("start", "end")}
    ).drop("origin")


def _find_repeats(
    docs: DataFrame, min_bytes: int, max_bucket_size: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the segments whose anchor recurs, and a ``_MATCHES_SCHEMA`` row per distinct segment with a repeat."""
    texts = select_keyed_texts(docs)
    segments = materialize(_extract_segments(texts, min_bytes))
    repeated_anchors = materialize(
        segments.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    segments = materialize(segments.join(repeated_anchors, "anchor", "left_semi"))

    representative = F.min(struct(*ROW_KEY, "start", "lead", "length")).alias("example")
    distinct_segments = materialize(
        segments.groupBy(_SEGMENT_KEY).agg(count("*").alias("copies"), representative)
    )
    segment_refs = struct(
        *_SEGMENT_KEY, "copies", "example.start", "example.lead", "example.length"
    )
    segment_refs = distinct_segments.groupBy("example.doc", "example.text_hash").agg(
        collect_list(segment_refs).alias("wanted")
    )
    source_texts = texts.join(segment_refs, list(ROW_KEY)).dropDuplicates(list(ROW_KEY))
    entries_expr = bind_once(
        col("text").cast("binary"),
        lambda text: transform(
            "wanted", lambda segment: _build_suffix_entry(text, segment)
        ),
    )
    entries = materialize(source_texts.select(inline(entries_expr)))

    hot_anchors = materialize(
        distinct_segments.groupBy("anchor")
        .count()
        .where(col("count") > max_bucket_size)
        .select("anchor")
    )
    matches = _scan_buckets(entries.join(hot_anchors, "anchor", "left_anti"), min_bytes)
    if not hot_anchors.isEmpty():
        matches = matches.unionByName(
            _scan_oversized_buckets(
                entries.join(hot_anchors, "anchor", "left_semi"), min_bytes, materialize
            )
        )
    return segments, materialize(matches)


def _build_suffix_entry(text: Column, segment: Column) -> Column:
    left_context = substring(text, segment.start + 1, segment.lead).alias("before")
    suffix = substring(
        text, segment.start + segment.lead + 1, segment.length - segment.lead
    ).alias("suffix")
    return struct(
        *(segment[name].alias(name) for name in (*_SEGMENT_KEY, "copies")),
        left_context,
        suffix,
    )


def _extract_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each segment's fingerprints, ``start``, ``length`` and ``lead`` (the anchor's offset in the segment)."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = get_utf8_buffers(batch["text"])
            if len(data) < min_bytes:
                continue
            starts, anchors, hashes = _find_anchor_runs(data, min_bytes)
            ends = np.append(starts[1:] + min_bytes - 1, len(data))
            row_indices = np.searchsorted(offsets, anchors, side="right") - 1
            starts, ends = np.maximum(starts, offsets[row_indices]), np.minimum(
                ends, offsets[row_indices + 1]
            )
            has_window = ends - starts >= min_bytes
            starts, ends, anchors, hashes, row_indices = (
                x[has_window] for x in (starts, ends, anchors, hashes, row_indices)
            )
            view = memoryview(data)
            content_hashes = [
                xxhash.xxh3_64_intdigest(view[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in ROW_KEY},
                    "anchor": hashes.view(np.int64),
                    "variant": np.array(content_hashes, np.uint64).view(np.int64),
                    "start": (starts - offsets[row_indices]).astype(np.int32),
                    "lead": (anchors - starts).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                }
            )

    return texts.mapInArrow(
        segment_batches,
        "doc long, text_hash int, anchor long, variant long, start int, lead int, length int",
    )


def _find_anchor_runs(data: np.ndarray, min_bytes: int) -> list[np.ndarray]:
    """Return the start offset, anchor offset and anchor hash of each run of windows that share an anchor."""
    num_doublings = max(min_bytes // 2, 1).bit_length() - 1
    kgrams_per_window = min_bytes - 2**num_doublings + 1
    hash_constants = mix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    runs, prev_anchor = [], -1
    for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_BYTES):
        hashes = hash_constants[
            data[block_start : block_start + _BLOCK_BYTES + min_bytes - 1]
        ]
        for level in range(num_doublings):
            hashes = (
                hashes[: -(2**level)] ^ hashes[: -(2**level)] >> 29
            ) * hash_constants[level] + hashes[2**level :]
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        minima = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < kgrams_per_window:
            step = min(width, kgrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchors = (minima.view(np.int64) & 2**24 - 1) + block_start
        run_starts = np.flatnonzero(np.diff(anchors, prepend=prev_anchor))
        runs.append(
            (
                run_starts + block_start,
                anchors[run_starts],
                hashes[anchors[run_starts] - block_start],
            )
        )
        prev_anchor = anchors[-1]
    return [np.concatenate(column) for column in zip(*runs)]


def _scan_buckets(entries: DataFrame, min_bytes: int) -> DataFrame:
    matches_type = to_arrow_type(StructType.fromDDL(_MATCHES_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        matches = []
        for anchor, bucket in groupby(rows, itemgetter(0)):
            # Include a duplicated segment twice so that it matches itself.
            _, variants, _, left_contexts, suffixes = zip(
                *(row for row in bucket for _ in range(min(row[2], 2)))
            )
            repeats_by_variant = defaultdict(set)
            for left_len, right_len, indices in find_maximal_repeats(
                left_contexts, suffixes, min_bytes
            ):
                left_context = left_contexts[indices[0]]
                digest = hashlib.md5(
                    left_context[len(left_context) - left_len :]
                    + suffixes[indices[0]][:right_len]
                ).digest()
                for idx in indices:
                    repeats_by_variant[variants[idx]].add(
                        (
                            len(left_contexts[idx]) - left_len,
                            len(left_contexts[idx]) + right_len,
                            digest,
                        )
                    )
            for variant, repeats in repeats_by_variant.items():
                matches.append(
                    (
                        anchor,
                        variant,
                        sorted(repeats),
                        _merge_spans(repeat[:2] for repeat in repeats),
                    )
                )
            if len(matches) >= 10_000:
                yield pa.RecordBatch.from_struct_array(pa.array(matches, matches_type))
                matches = []
        yield pa.RecordBatch.from_struct_array(pa.array(matches, matches_type))

    suffix_array = entries.repartition("anchor").sortWithinPartitions(
        "anchor", "suffix"
    )
    return suffix_array.select(*_SEGMENT_KEY, "copies", "before", "suffix").mapInArrow(
        scan_partition, _MATCHES_SCHEMA
    )


def find_maximal_repeats(
    left_contexts: Sequence[bytes], suffixes: Sequence[bytes], min_bytes: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield ``(left_len, right_len, indices)`` for each maximal repeat around the start of the sorted ``suffixes``."""
    for right_len, start, end in iter_lcp_intervals(suffixes):
        min_left_len, by_context = max(min_bytes - right_len, 0), defaultdict(list)
        for idx in range(start, end):
            if len(left_contexts[idx]) >= min_left_len:
                reversed_context = left_contexts[idx][::-1]
                by_context[reversed_context[:min_left_len]].append(
                    (reversed_context, idx)
                )
        for group in (sorted(group) for group in by_context.values() if len(group) > 1):
            # The common prefix of each interval ends where the left contexts diverge, so the repeat is left-diverse.
            for left_len, low, high in iter_lcp_intervals(
                [reversed_context for reversed_context, _ in group]
            ):
                indices = [idx for _, idx in group[low:high]]
                if (
                    _common_prefix_length(
                        suffixes[min(indices)], suffixes[max(indices)]
                    )
                    == right_len
                ):
                    yield left_len, right_len, indices


def iter_lcp_intervals(strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP intervals of sorted ``strings`` in post-order, as ``(prefix_len, start, end)``."""
    stack: list[tuple[int, int]] = []
    for end, lcp in enumerate(
        [*map(_common_prefix_length, strings, strings[1:]), -1], 1
    ):
        start = end - 1
        while stack and stack[-1][0] > lcp:
            prefix_len, start = stack.pop()
            yield prefix_len, start, end
        if not stack or stack[-1][0] < lcp:
            stack.append((lcp, start))


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    if a == b:
        return length
    return (
        length
        - ((int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])).bit_length() + 7)
        // 8
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _scan_oversized_buckets(
    entries: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Find matches in buckets too large for one task by grouping individual windows by hash across the cluster."""
    windows = (
        entries.select(
            *_SEGMENT_KEY, "copies", concat("before", "suffix").alias("bytes")
        )
        .withColumn("start", explode(sequence(lit(0), F.length("bytes") - min_bytes)))
        .withColumn(
            "digest", unhex(md5(substring("bytes", col("start") + 1, lit(min_bytes))))
        )
        .withColumn("end", col("start") + min_bytes)
    )
    repeated_digests = materialize(
        windows.groupBy("digest").agg(F.sum("copies").alias("total")).where("total > 1")
    )
    matches_by_segment = windows.join(repeated_digests, "digest", "left_semi").groupBy(
        _SEGMENT_KEY
    )
    return matches_by_segment.agg(
        collect_list(struct("start", "end", "digest")).alias("repeats"),
        collect_list(struct("start", "end")).alias("covered"),
    )
