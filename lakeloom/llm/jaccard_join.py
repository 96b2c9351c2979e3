"""Exact Jaccard self-join on word shingles using universe partitioning (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band partitions the universe of shingle hashes into its own number of
segments. Two similar sets differ in at most d shingles. If each segment of a set is allocated 0, 1 or 2 probe steps,
d + 1 in total, then by the pigeonhole principle a similar set either matches exactly in a one-step segment or differs
by at most one shingle in a two-step segment. The inverted index therefore holds each segment's subset and its
one-deletion neighbours, and each set allocates its steps to the shortest posting lists. Candidate pairs are verified
against the actual words.

Identical sets are deduplicated into a single node, identified by their hash. A first pass over the subsets alone prunes
sets with more than d subsets that occur in no other set. In most corpora this removes nearly all sets, and neighbours
are generated only for the rest.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)

from lakeloom.llm.batches import (
    NON_WHITESPACE_MASK,
    TokenizedBatch,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    split_batches,
    iter_row_slices,
    hash_windows,
)
from lakeloom.llm.components import SKETCH_WORDS, link_buckets, resolve_roots
from lakeloom.llm.corpus import (
    ROW_KEY,
    join_results_by_row_key,
    select_keyed_texts,
    row_key_columns,
    generate_temp_column_name,
    text_or_empty,
)
from lakeloom.llm.steps import (
    Materializer,
    run_in_passes,
    assign_pass,
    choose_num_passes,
    stored,
    workspace,
)

# Maximum number of aggregation passes. Shuffled signatures are several times the size of their source texts.
_PASSES = 4


@dataclass(frozen=True)
class SizeBand:
    """A band of sets with ``smallest`` to ``largest`` shingles, whose universe has ``len(salts)`` segments."""

    smallest: int
    largest: int
    salts: np.ndarray

    def partition(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment and each segment's signature (the sum of its salt and its shingle hashes)."""
        segments = ((shingles >> 32) * len(self.salts) >> 32).astype(np.int32)
        signatures = self.salts.copy()
        np.add.at(signatures, segments, shingles)
        return segments, signatures


class ShingleSimilarity:
    """A Jaccard similarity threshold of ``percent`` percent over shingles of ``shingle_words`` words.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer words forms a single shingle.
    """

    def __init__(self, percent: int = 80, shingle_words: int = 5):
        if not 0 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1."
            )
        self.percent = percent
        self.shingle_words = shingle_words
        # Bands are wide enough that any smaller similar set falls in the same band or the one below.
        self._starts, self._bands = [1], {}
        while self._starts[-1] < 2**32:
            self._starts.append(math.ceil(self._starts[-1] * max(1.5, 100 / percent)))

    def max_difference(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference between two similar sets of these sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def bands(self, size: int) -> list[SizeBand]:
        """Return the band of a non-empty set, plus the band below if it can contain a similar set."""
        own_index = bisect.bisect_right(self._starts, size) - 1
        include_lower = 100 * (self._starts[own_index] - 1) >= self.percent * size
        return [
            self._band(index)
            for index in ((own_index, own_index - 1) if include_lower else (own_index,))
        ]

    def _band(self, index: int) -> SizeBand:
        if index not in self._bands:
            smallest = self._starts[index]
            largest = self._starts[index + 1] - 1
            # Use 20% more segments than the pigeonhole bound requires, so a set can skip empty and frequent subsets.
            num_segments = (
                6 * self.max_difference(largest, 100 * largest // self.percent) // 5 + 2
            )
            salts = mix64(
                np.arange(1, num_segments + 1, dtype=np.uint64) + np.uint64(index << 48)
            )
            self._bands[index] = SizeBand(smallest, largest, salts)
        return self._bands[index]

    def _padded(
        self, words: TokenizedBatch, values: np.ndarray
    ) -> tuple[np.ndarray, list[slice]]:
        """Return the per-word ``values`` zero-padded after each text, and each text's slice of shingle offsets."""
        pad_width = self.shingle_words - 1
        counts = words.counts()
        padded = np.zeros(len(values) + pad_width * len(counts), values.dtype)
        padded[np.arange(len(values)) + pad_width * words.text_numbers()] = values
        starts = words.bounds[:-1] + pad_width * np.arange(len(counts))
        ends = starts + np.maximum(counts - pad_width, np.minimum(counts, 1))
        return padded, list(map(slice, starts.tolist(), ends.tolist()))

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        words = TokenizedBatch.split(pc.ascii_lower(texts), NON_WHITESPACE_MASK)
        padded, spans = self._padded(words, words.hashes())
        hashes = hash_windows(padded, self.shingle_words)
        for span in spans:
            shingles = np.sort(hashes[span])
            duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
            yield (
                np.delete(shingles, duplicate_indices)
                if len(duplicate_indices)
                else shingles
            )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Add ``linked``: whether ``text_a`` and ``text_b`` meet the threshold, comparing words rather than hashes."""

        def verify_batch(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
            chunks = (
                pa.concat_arrays([texts_a[row_slice], texts_b[row_slice]])
                for row_slice in iter_row_slices(texts_a, texts_b)
            )
            return pa.array(
                [
                    is_similar
                    for texts in chunks
                    for is_similar in self._compare_halves(texts)
                ],
                pa.bool_(),
            )

        return pairs.withColumn(
            "linked", arrow_udf(verify_batch, "boolean")("text_a", "text_b")
        )

    def _compare_halves(self, texts: pa.Array) -> Iterator[bool]:
        """Compare the two halves of ``texts`` element-wise. Shingles are sequences of dictionary-encoded words."""
        words = TokenizedBatch.split(pc.ascii_lower(texts), NON_WHITESPACE_MASK)
        num_pairs = len(texts) // 2
        padded, spans = self._padded(words, words.codes + 1)
        windows = sliding_window_view(padded, self.shingle_words)
        for a, b in zip(spans[:num_pairs], spans[num_pairs:]):
            shingles = np.concatenate([windows[a], windows[b]]).ravel()
            encoded = to_binary_array(
                shingles, np.arange(0, len(shingles) + 1, self.shingle_words)
            ).dictionary_encode()
            shingle_ids = encoded.indices.to_numpy()
            membership = np.zeros((2, len(encoded.dictionary)), bool)
            membership[0, shingle_ids[: a.stop - a.start]] = membership[
                1, shingle_ids[a.stop - a.start :]
            ] = True
            yield bool(
                100 * np.count_nonzero(membership[0] & membership[1])
                >= self.percent * len(encoded.dictionary)
            )


def cluster_similar_documents(
    docs: DataFrame, similarity: ShingleSimilarity | None = None
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component of similar texts.

    Text that is null or has no words has no shingles and matches nothing. Texts are compared in full regardless of
    length, and the threshold is inclusive. Rows with a null id are clustered normally but never supply the component
    id, so a component with only such rows has a null id. Duplicate rows get the same result. Other columns pass
    through, and empty input gives an empty result.
    """
    joined_df, result_col = join_results_by_row_key(
        docs, _find_connected_components(docs, similarity or ShingleSimilarity())
    )
    output_cols = {
        "n_shingles": col(result_col)["size"],
        "component_id": col(result_col)["first"]["doc_id"],
    }
    return joined_df.withColumns(output_cols).drop(result_col)


def drop_similar_documents(
    docs: DataFrame, similarity: ShingleSimilarity | None = None
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_similar_documents`` component, dropping duplicate rows."""
    components_df = _find_connected_components(docs, similarity or ShingleSimilarity())
    representatives_df = components_df.filter(
        "doc = first.doc AND text_hash = first.text_hash"
    ).select(*ROW_KEY)
    key_aliases = {name: generate_temp_column_name() for name in ROW_KEY}
    row_number_col = generate_temp_column_name()
    keyed_df = docs.withColumns(dict(zip(key_aliases.values(), row_key_columns())))
    retained_df = keyed_df.join(
        representatives_df.withColumnsRenamed(key_aliases),
        list(key_aliases.values()),
        "left_semi",
    )
    retained_df = retained_df.withColumn(
        row_number_col,
        row_number().over(
            Window.partitionBy(*key_aliases.values()).orderBy(*key_aliases.values())
        ),
    )
    return retained_df.filter(col(row_number_col) == 1).drop(
        row_number_col, *key_aliases.values()
    )


def _find_connected_components(
    docs: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return each ``ROW_KEY`` with its shingle set ``size`` and its component's representative row, ``first``."""
    with workspace(docs.sparkSession) as materialize:
        with workspace(docs.sparkSession) as materialize_temp:
            sets_df = materialize_temp(_build_partitioned_sets(docs, similarity))
            candidate_keys_df = materialize(_contenders(sets_df, materialize_temp))
            sets_df = materialize(
                sets_df.filter("is_own").select(*ROW_KEY, "doc_id", "size", "node")
            )
        with workspace(docs.sparkSession) as materialize_temp:
            texts = materialize_temp(
                select_keyed_texts(docs)
                .join(candidate_keys_df, list(ROW_KEY))
                .dropDuplicates(list(ROW_KEY))
            )
            neighbourhoods_df = materialize(
                _build_deletion_neighbourhoods(texts, similarity)
            )
        with workspace(docs.sparkSession) as materialize_temp:
            bucket_members_df = materialize(
                _build_index_and_probes(neighbourhoods_df, materialize_temp)
            )
        candidates_df = neighbourhoods_df.filter("is_first").select(
            "node", "size", "sketch", "text"
        )
        forest = link_buckets(
            bucket_members_df,
            candidates_df,
            similarity.percent,
            similarity.verify,
            materialize,
        )

        row_struct = struct(*ROW_KEY, "doc_id").alias("first")
        doc_nodes_df = sets_df.select(*ROW_KEY, "size", row_struct, "node").distinct()
        resolved_df = materialize(
            resolve_roots(doc_nodes_df.filter("size > 0"), "node", forest)
        )
        representatives_df = materialize(
            resolved_df.groupBy("node").agg(F.min("first").alias("first"))
        )
        return stored(
            resolved_df.drop("first")
            .join(representatives_df, "node")
            .unionByName(doc_nodes_df.filter("size = 0"))
            .drop("node")
        )


def _build_partitioned_sets(
    docs: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return one row per document and band, with its segment signatures (``subsets``) and ``max_difference``."""

    def partition_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, subsets = [], []
            for row_index, shingles in enumerate(similarity.hashed_sets(batch["text"])):
                size = len(shingles)
                node = xxhash.xxh3_64_intdigest(shingles) - 2**63
                for band in similarity.bands(max(size, 1)):
                    is_own_band = size <= band.largest
                    max_match_size = (
                        100 * size // similarity.percent
                        if is_own_band
                        else band.largest
                    )
                    rows.append(
                        (
                            row_index,
                            size,
                            node,
                            is_own_band,
                            similarity.max_difference(size, max_match_size),
                        )
                    )
                    subsets.append(band.partition(shingles)[1] if size else shingles)
            row_indices, *columns = map(pa.array, zip(*rows))
            keys = batch.drop_columns("text").take(row_indices)
            column_names = [
                *keys.schema.names,
                "size",
                "node",
                "is_own",
                "max_difference",
                "subsets",
            ]
            yield pa.record_batch(
                [*keys.columns, *columns, _pack_list_array(subsets, np.int64)],
                column_names,
            )

    schema = (
        "size long, node long, is_own boolean, max_difference long, subsets array<long>"
    )
    keyed_df = docs.select(
        *row_key_columns(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return keyed_df.mapInArrow(
        partition_sets, f"doc long, text_hash int, doc_id long, {schema}"
    )


def _pack_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays).view(dtype),
        lengths_to_offsets([len(array) for array in arrays]),
    )


def _contenders(sets_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one document per candidate set, with ``in_own`` and ``in_lower`` flagging the bands it may match in."""
    # Subsets in a set's lower band use the bitwise complement of its hash as their owner key.
    keyed_sets_df = sets_df.filter("size > 0").withColumn(
        "owner", expr("if(is_own, node, ~node)")
    )
    subsets_df = keyed_sets_df.select("owner", explode("subsets").alias("subset"))
    num_passes = choose_num_passes(sets_df, _PASSES)

    def count_unshared_subsets(pass_index: int) -> DataFrame:
        by_subset = subsets_df.filter(
            assign_pass("subset", num_passes) == pass_index
        ).groupBy("subset")
        unshared_df = by_subset.agg(
            F.min("owner").alias("owner"), F.max("owner").alias("last")
        ).filter("owner = last")
        return unshared_df.groupBy("owner").count()

    unshared_counts_df = (
        run_in_passes(count_unshared_subsets, num_passes, materialize)
        .groupBy("owner")
        .agg(F.sum("count").alias("count"))
    )
    sets_with_counts_df = keyed_sets_df.drop("subsets").join(
        materialize(unshared_counts_df), "owner", "left"
    )
    by_set = sets_with_counts_df.filter("coalesce(count, 0) <= max_difference").groupBy(
        "size", "node"
    )
    return by_set.agg(
        F.min(struct(*ROW_KEY)).alias("row"),
        bool_or("is_own").alias("in_own"),
        bool_or(~col("is_own")).alias("in_lower"),
    ).select("row.*", "size", "node", "in_own", "in_lower")


def _build_deletion_neighbourhoods(
    texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return one row per candidate and band, with its subsets, one-deletion neighbours and skippable step count.

    Only a candidate's first row (``is_first``) includes its text.
    """

    def generate_neighbourhoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = []
            band_flags = zip(batch["in_own"].to_pylist(), batch["in_lower"].to_pylist())
            for row_index, (shingles, in_bands) in enumerate(
                zip(similarity.hashed_sets(batch["text"]), band_flags)
            ):
                size, num_bits = len(shingles), 64 * SKETCH_WORDS
                sketch = np.packbits(
                    np.bincount(
                        (shingles % num_bits).astype(np.int64), minlength=num_bits
                    )
                    % 2
                ).view(np.int64)
                for band in (
                    band
                    for band, is_candidate in zip(similarity.bands(size), in_bands)
                    if is_candidate
                ):
                    segments, subsets = band.partition(shingles)
                    spare_steps = (
                        2 * len(subsets)
                        - similarity.max_difference(size, min(size, band.largest))
                        - 1
                    )
                    neighbours = subsets[segments] - shingles
                    rows.append(
                        (
                            row_index,
                            size <= band.largest,
                            spare_steps,
                            sketch,
                            subsets,
                            neighbours,
                            segments,
                        )
                    )
            row_indices, is_own_band, spare_steps, *hash_columns, segments = zip(*rows)
            source_rows = batch.take(pa.array(row_indices))
            is_first = pa.array(np.diff(row_indices, prepend=-1) > 0)
            yield pa.record_batch(
                {
                    "size": source_rows["size"],
                    "node": source_rows["node"],
                    "is_first": is_first,
                    "text": pc.if_else(is_first, source_rows["text"], None),
                    "is_own": pa.array(is_own_band),
                    "spare_steps": pa.array(spare_steps),
                    **{
                        name: _pack_list_array(arrays, np.int64)
                        for name, arrays in zip(
                            ("sketch", "subsets", "neighbours"), hash_columns
                        )
                    },
                    "segments": _pack_list_array(segments, np.int32),
                }
            )

    scalar_fields = "size long, node long, is_first boolean, text string, is_own boolean, spare_steps long"
    array_fields = "sketch array<long>, subsets array<long>, neighbours array<long>, segments array<int>"
    return texts.mapInArrow(generate_neighbourhoods, f"{scalar_fields}, {array_fields}")


def _build_index_and_probes(
    neighbourhoods_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the probes and the posting lists they read. Each signature has a subset list and a neighbour list."""
    probe_keys = ["node", "is_own"]
    subsets_df = neighbourhoods_df.select(*probe_keys, posexplode("subsets"), lit(True))
    neighbours_df = neighbourhoods_df.select(
        *probe_keys, inline(arrays_zip("segments", "neighbours")), lit(False)
    )
    signatures_df = subsets_df.union(neighbours_df).toDF(
        *probe_keys, "segment", "signature", "is_subset"
    )
    num_passes = choose_num_passes(neighbourhoods_df, _PASSES)

    def select_shared_entries(pass_index: int) -> DataFrame:
        pass_df = signatures_df.filter(
            assign_pass("signature", num_passes) == pass_index
        )
        # A set is indexed only in its own band. Keep signatures shared by two or more sets, at least once as a subset.
        list_lengths_df = pass_df.groupBy("signature").agg(
            expr("count_if(is_own AND is_subset) AS listed_subsets"),
            expr("count_if(is_own AND NOT is_subset) AS listed_neighbours"),
            expr("count(*) > 1 AND bool_or(is_subset) AND bool_or(is_own) AS matters"),
        )
        return pass_df.join(
            materialize(list_lengths_df.filter("matters").drop("matters")), "signature"
        )

    entries_df = run_in_passes(select_shared_entries, num_passes, materialize)
    probes_df = materialize(
        _select_cheapest_probes(
            entries_df, neighbourhoods_df.select(*probe_keys, "spare_steps")
        )
    )
    index_df = entries_df.filter("is_own").selectExpr(
        "node", "if(is_subset, signature, ~signature) AS bucket"
    )
    index_df = index_df.join(
        probes_df.select("bucket").distinct(), "bucket", "left_semi"
    )
    return probes_df.selectExpr("*", "true AS seeks", "false AS listed").unionByName(
        index_df.selectExpr("*", "false AS seeks", "true AS listed")
    )


def _select_cheapest_probes(entries_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Select each set's probes by skipping its most expensive steps. Cost is the length of the posting lists read.

    A segment's first step probes the subset lists with its subset. The second probes the neighbour lists with its
    subset, and the subset lists with its neighbours. The second step is assigned at least the cost of the first, so
    it is always skipped before the first.
    """
    probe_keys = ["node", "is_own"]
    entries_df = entries_df.repartition("node", "is_own")
    segment_costs_df = entries_df.groupBy(*probe_keys, "segment").agg(
        expr("sum(if(is_subset, listed_subsets - int(is_own), 0)) AS first_cost"),
        expr("sum(if(is_subset, listed_neighbours, listed_subsets)) AS second_cost"),
    )
    unpivot_expr = (
        "stack(2, 1, first_cost, 2, greatest(first_cost, second_cost)) AS (step, cost)"
    )
    steps_df = segment_costs_df.join(budgets_df, probe_keys).selectExpr(
        *probe_keys, "segment", "spare_steps", unpivot_expr
    )
    cost_desc_window = Window.partitionBy(probe_keys).orderBy(
        desc("cost"), desc("segment"), desc("step")
    )
    selected_steps_df = (
        steps_df.filter("cost > 0")
        .withColumn("place", row_number().over(cost_desc_window))
        .filter("place > spare_steps")
    )
    bucket_expr = """CASE WHEN step = 1 AND is_subset THEN signature
                     WHEN step = 2 AND is_subset AND listed_neighbours > 0 THEN ~signature
                     WHEN step = 2 AND NOT is_subset AND listed_subsets > 0 THEN signature END AS bucket"""
    return (
        entries_df.join(selected_steps_df, [*probe_keys, "segment"])
        .selectExpr("node", bucket_expr)
        .dropna()
    )
