"""K-nearest-neighbour (k-NN) search by cosine similarity.

Queries have the columns query, tag and vector; items have item, tag and vector. IDs may be of any sortable type.
A tagged query only matches items with the same tag. Results contain query, hit_rank, item and the exact cosine.
Scores are rounded to nine decimal places so floating-point error cannot break ties; the smallest item ID wins.
Tasks multiply bounded blocks of vectors and emit ``k`` rows per query instead of every query-item pair.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    greatest,
    lit,
    pandas_udf,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from lakeloom.operators.ordering import with_global_row_number, top_k_per_key
from lakeloom.plans.sizing import broadcast_if_small, get_shuffle_partitions, spread
from lakeloom.plans.staging import stage_to_parquet
from lakeloom.sources.schema import BIGINT, DOUBLE, INT, build_schema
from lakeloom.sources.tables import Lakehouse

log = logging.getLogger(__name__)

# Number of queries an exact search broadcasts for each full scan of the items.
QUERIES_PER_SCAN = 2048
# Block size that bounds how many queries, and how many items, a task holds in memory per call.
BLOCK_ROWS = 8192

_SCORE_DECIMALS = 9
_QUERIES_PER_MATMUL = 128


@dataclass(frozen=True)
class IvfSearchConfig:
    """Configuration for approximate search with an inverted file (IVF) index.

    Items are grouped into ``cells`` clusters (default: the square root of the item count) using up to ``passes``
    k-means iterations. Each query probes its ``visits`` nearest cells. The number of probes needed depends on the
    data, so by default it is estimated: ``test_queries`` sample queries are run by brute force, and the smallest
    probe count that reaches the target ``recall`` is used.
    """

    cells: int | None = None
    visits: int | None = None
    passes: int = 5
    recall: float = 0.92
    test_queries: int = 256


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector has the expected dimensions, contains only finite values and is non-zero."""
    # Spark orders NaN above all numbers. With no match, array_contains returns null if the array contains a null.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_null = array_contains(vector, lit(math.inf).cast("float")).isNotNull()
    return (
        (array_size(vector) == dimensions)
        & has_no_null
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _normalize_rows(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    )


def _compute_id_tiebreakers(*tables: pa.Table) -> np.ndarray:
    """Return each item's rank by ID, scaled to [0, 1). Equal IDs get the same value."""
    items = (item for table in tables for item in table["item"].to_pylist())
    ids = [tuple(item.values()) if isinstance(item, dict) else item for item in items]
    rank_by_id = {item: rank for rank, item in enumerate(sorted(ids))}
    return np.array([rank_by_id[item] for item in ids]) / len(ids)


def _compute_sort_keys(cosines: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
    """Combine cosine and ID tiebreaker into one sort key. The tiebreaker uses the digits cleared by rounding."""
    return cosines.round(_SCORE_DECIMALS) - tiebreakers * 0.1 ** (_SCORE_DECIMALS + 1)


def _score_query_batches(
    queries: pa.Table, items: pa.Table, tiebreakers: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Score batches of queries against every item in a block. Tag mismatches score negative infinity."""
    query_vectors = _to_unit_vectors(queries["vector"])
    item_vectors = _to_unit_vectors(items["vector"])
    tag_codes = pd.factorize(
        pd.concat([queries["tag"].to_pandas(), items["tag"].to_pandas()])
    )[0]
    query_tags = tag_codes[: len(queries), None]
    item_tags = tag_codes[len(queries) :]
    for start in range(0, len(queries), _QUERIES_PER_MATMUL):
        batch_slice = slice(start, start + _QUERIES_PER_MATMUL)
        scores = _compute_sort_keys(
            query_vectors[batch_slice] @ item_vectors.T, tiebreakers
        )
        if (query_tags[batch_slice] >= 0).any():
            scores[
                (query_tags[batch_slice] >= 0) & (query_tags[batch_slice] != item_tags)
            ] = -np.inf
        yield batch_slice, scores


def _top_k_in_block(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` items for each query within one block."""
    k = min(k, len(items))
    top_indices = np.zeros((len(queries), k), dtype=np.int64)
    cosines = np.zeros((len(queries), k))
    if top_indices.size:
        for batch_slice, scores in _score_query_batches(
            queries, items, _compute_id_tiebreakers(items)
        ):
            top_indices[batch_slice] = np.argpartition(scores, -k, axis=1)[:, -k:]
            cosines[batch_slice] = np.take_along_axis(
                scores, top_indices[batch_slice], axis=1
            ).round(_SCORE_DECIMALS)
    is_match = np.isfinite(cosines)
    query_ids = queries["query"].take(np.nonzero(is_match)[0])
    item_ids = items["item"].take(top_indices[is_match])
    return pa.table({"query": query_ids, "item": item_ids, "cosine": cosines[is_match]})


def _count_higher_ranked_in_block(
    queries: pa.Table, pairs: pa.Table, items: pa.Table
) -> np.ndarray:
    """Count the items in a block that outrank each pair. ``pairs`` must be sorted by ``row``, the query index."""
    tiebreakers = _compute_id_tiebreakers(items, pairs)
    pair_scores = _compute_sort_keys(
        pairs["cosine"].to_numpy(), tiebreakers[len(items) :]
    )
    offsets = np.searchsorted(pairs["row"].to_numpy(), np.arange(len(queries) + 1))
    counts = np.zeros(len(pairs), dtype=np.int64)
    for batch_slice, scores in _score_query_batches(
        queries, items, tiebreakers[: len(items)]
    ):
        for query_index, sorted_scores in enumerate(np.sort(scores), batch_slice.start):
            pair_slice = slice(offsets[query_index], offsets[query_index + 1])
            counts[pair_slice] = len(items) - np.searchsorted(
                sorted_scores, pair_scores[pair_slice], side="right"
            )
    return counts


def _candidate_schema(queries: DataFrame, items: DataFrame) -> StructType:
    return build_schema(
        queries.schema["query"], items.schema["item"], cosine=DOUBLE
    ).toNullable()


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    top_k_df = top_k_per_key(
        candidates, ["query"], [desc("cosine"), "item"], k, "hit_rank"
    )
    return top_k_df.select("query", "hit_rank", "item", "cosine")


def _scan_top_k(
    query_block: pa.Table, items: DataFrame, k: int, schema: StructType
) -> DataFrame:
    broadcast_queries = items.sparkSession.sparkContext.broadcast(query_block)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_block(
                broadcast_queries.value, pa.Table.from_batches([batch]), k
            ).to_batches()

    return _rank_candidates(items.mapInArrow(search_batches, schema), k)


def _rank_pairs(
    pairs: DataFrame, query_block: pa.Table, items: DataFrame, schema: StructType
) -> DataFrame:
    """Rank the given query-item ``pairs`` by counting higher-ranked items in one scan, avoiding a full ranking."""

    @arrow_udf(DOUBLE)
    def cosine_similarity(query_vectors: pa.Array, item_vectors: pa.Array) -> pa.Array:
        return pa.array(
            (_to_unit_vectors(query_vectors) * _to_unit_vectors(item_vectors))
            .sum(axis=1)
            .round(_SCORE_DECIMALS)
        )

    spark = items.sparkSession
    queries = spark.createDataFrame(query_block).withColumnsRenamed(
        {"tag": "wanted", "vector": "asked"}
    )
    joined_df = items.join(broadcast_if_small(pairs), "item").join(
        broadcast(queries), "query"
    )
    scored_df = joined_df.where("nvl(wanted = tag, wanted IS NULL)").withColumn(
        "cosine", cosine_similarity("asked", "vector")
    )
    scored_pairs = scored_df.select(*schema.names).toArrow()
    scored_pairs = scored_pairs.append_column(
        "row", pa.array(_get_query_indices(scored_pairs, query_block), pa.int64())
    ).sort_by("row")
    broadcast_tables = spark.sparkContext.broadcast((query_block, scored_pairs))

    def count_higher_ranked(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_table, hits = broadcast_tables.value
        block_counts = (
            _count_higher_ranked_in_block(
                query_table, hits, pa.Table.from_batches([batch])
            )
            for batch in batches
            if len(hits)
        )
        total_counts = sum(block_counts, np.zeros(len(hits), dtype=np.int64))
        yield from hits.drop_columns("row").append_column(
            "ahead", pa.array(total_counts)
        ).to_batches()

    grouped_counts = items.mapInArrow(
        count_higher_ranked, build_schema(*schema, ahead=BIGINT)
    ).groupBy(*schema.names)
    return grouped_counts.agg(expr("sum(ahead) + 1 AS hit_rank")).select(
        "query", "hit_rank", "item", "cosine"
    )


def _get_query_indices(hits: pa.Table, queries: pa.Table) -> list[int]:
    """Return the row index in ``queries`` of each hit's query."""
    index_by_query = {
        str(query): index for index, query in enumerate(queries["query"].to_pylist())
    }
    return [index_by_query[str(query)] for query in hits["query"].to_pylist()]


def _iter_query_blocks(queries: DataFrame) -> Iterator[pa.Table]:
    """Yield the materialized ``queries`` in blocks of ``QUERIES_PER_SCAN``, or one empty block if there are none."""
    query_count = queries.count()
    if query_count <= QUERIES_PER_SCAN:
        yield queries.toArrow()
        return
    numbered_df = stage_to_parquet(
        with_global_row_number(queries, ["query"], "__number")
    )
    for start in range(1, query_count + 1, QUERIES_PER_SCAN):
        yield numbered_df.where(
            col("__number").between(start, start + QUERIES_PER_SCAN - 1)
        ).drop("__number").toArrow()


def exact_knn(
    queries: DataFrame, items: DataFrame, k: int, also: DataFrame | None = None
) -> DataFrame:
    """Return the exact ``k`` nearest items for each query, scanning the items once per block of queries.

    ``also`` lists a few extra items per query to return with their rank, even if they fall outside the top ``k``.
    Use ``approx_knn`` when the number of queries makes these scans too expensive.
    """
    schema = _candidate_schema(queries, items)
    hits_table = Lakehouse.scratch(items.sparkSession).table("hits")
    for query_block in _iter_query_blocks(stage_to_parquet(queries)):
        hits_df = _scan_top_k(query_block, items, k, schema)
        if also is not None:
            hits_df = hits_df.union(
                _rank_pairs(also, query_block, items, schema).where(col("hit_rank") > k)
            )
        hits_table.append(hits_df)
    return hits_table.read()


def approx_knn(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    config: IvfSearchConfig = IvfSearchConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest items using IVF search (Jégou, Douze and Schmid 2011)."""
    schema = _candidate_schema(queries, items)
    # Ties go to the smallest IDs, so only the first k items with the same tag and vector can be hits.
    hashed_df = items.withColumn("hash", xxhash64("vector"))
    items = stage_to_parquet(
        top_k_per_key(hashed_df, ["hash", "tag", "vector"], ["item"], k, "copy").drop(
            "hash", "copy"
        )
    )
    item_count = items.count()
    if not item_count or queries.isEmpty():
        return exact_knn(queries.limit(0), items.limit(0), k)

    centroids = _train_centroids(
        items, config.cells or math.isqrt(item_count), config.passes
    )
    assigned_items = stage_to_parquet(
        spread(items).withColumn("cell", _find_nearest_cells(items, centroids, 1)[0])
    )
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for cell, size in assigned_items.groupBy("cell").count().collect():
        sizes[cell] = size

    num_probes = config.visits or _estimate_num_probes(
        queries, assigned_items, centroids, k, config
    )
    log.info("Each query visits %d of %d cells.", num_probes, len(centroids))
    assigned_queries = stage_to_parquet(
        spread(queries).withColumn(
            "cells", _find_nearest_cells(queries, centroids, num_probes, sizes, k)
        )
    )
    return _rank_candidates(
        _search_within_cells(
            assigned_queries.withColumn("cell", explode("cells")),
            assigned_items,
            k,
            schema,
        ),
        k,
    )


def _train_centroids(items: DataFrame, num_cells: int, max_iter: int) -> np.ndarray:
    nonzero_df = spread(items.where(exists("vector", lambda value: value != 0)))
    kmeans = KMeans(
        k=max(num_cells, 2),
        distanceMeasure="cosine",
        initMode="random",
        maxIter=max_iter,
        seed=0,
    )
    model = kmeans.fit(nonzero_df.select(array_to_vector("vector").alias("features")))
    return _normalize_rows(np.stack(model.clusterCenters()))


def _sort_cells_by_similarity(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-vectors @ centroids.T, axis=1, kind="stable")


def _find_nearest_cells(
    df: DataFrame,
    centroids: np.ndarray,
    num_probes: int,
    sizes: np.ndarray | None = None,
    min_items: int = 0,
) -> Column:
    """Return each vector's ``num_probes`` nearest cells, plus more if needed to cover ``min_items`` items."""
    broadcast_cells = df.sparkSession.sparkContext.broadcast((centroids, sizes))

    @pandas_udf(ArrayType(INT))
    def select_cells(vectors: pd.Series) -> pd.Series:
        cell_centroids, cell_sizes = broadcast_cells.value
        selected_cells = []
        for start in range(0, len(vectors), _QUERIES_PER_MATMUL):
            vector_batch = np.stack(
                vectors.iloc[start : start + _QUERIES_PER_MATMUL].tolist()
            )
            for ranked_cells in _sort_cells_by_similarity(
                vector_batch, cell_centroids
            ).astype(np.int32):
                min_cells = (
                    np.searchsorted(cell_sizes[ranked_cells].cumsum(), min_items) + 1
                    if min_items
                    else 0
                )
                selected_cells.append(ranked_cells[: max(num_probes, min_cells)].copy())
        return pd.Series(selected_cells)

    return select_cells("vector")


def _estimate_num_probes(
    queries: DataFrame,
    assigned_items: DataFrame,
    centroids: np.ndarray,
    k: int,
    config: IvfSearchConfig,
) -> int:
    """Estimate from a sample of queries how many cells must be probed to reach the target recall."""
    sample = queries.orderBy(xxhash64("query")).limit(config.test_queries).toArrow()
    cells_as_items = assigned_items.select(col("cell").alias("item"), "tag", "vector")
    ground_truth_cells = _scan_top_k(
        sample, cells_as_items, k, _candidate_schema(queries, cells_as_items)
    ).toArrow()
    cell_ranks = np.argsort(
        _sort_cells_by_similarity(_to_unit_vectors(sample["vector"]), centroids), axis=1
    )
    query_indices = _get_query_indices(ground_truth_cells, sample)
    ground_truth_ranks = cell_ranks[
        query_indices, ground_truth_cells["item"].to_pylist()
    ]
    return (
        int(np.quantile(ground_truth_ranks, config.recall, method="higher")) + 1
        if query_indices
        else 1
    )


def _search_within_cells(
    assigned_queries: DataFrame, assigned_items: DataFrame, k: int, schema: StructType
) -> DataFrame:
    """Score each cell's queries against its items. Large cells are split into blocks on both sides."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / BLOCK_ROWS).alias(output_col))

    # Small enough to broadcast: at most one row per cell.
    block_counts = broadcast(
        count_blocks(assigned_queries, "query_blocks").join(
            count_blocks(assigned_items, "item_blocks"), "cell"
        )
    )
    block_keys = ["cell", "query_block", "item_block"]

    def group_by_block(df: DataFrame, side: str, other_side: str):
        df = df.join(block_counts, "cell").selectExpr(
            side,
            "tag",
            "vector",
            "cell",
            f"pmod(xxhash64({side}), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        # Set the partition count explicitly, or AQE would coalesce these small but compute-heavy partitions.
        return df.repartition(get_shuffle_partitions(df), *block_keys).groupBy(
            *block_keys
        )

    cogrouped = group_by_block(assigned_queries, "query", "item").cogroup(
        group_by_block(assigned_items, "item", "query")
    )
    return cogrouped.applyInArrow(
        lambda queries, items: _top_k_in_block(queries, items, k), schema
    )


def approx_knn_self_join(
    df: DataFrame,
    key: str,
    vector: str,
    k: int,
    config: IvfSearchConfig = IvfSearchConfig(),
) -> DataFrame:
    """Find each valid vector's approximate k-NN, excluding itself, as ``key``, hit_rank, neighbour_id and cosine."""
    vectors_df = df.selectExpr(
        f"{key} AS id", "string(NULL) AS tag", f"{vector} AS vector"
    )
    hits_df = approx_knn(
        vectors_df.withColumnRenamed("id", "query"),
        vectors_df.withColumnRenamed("id", "item"),
        k + 1,
        config,
    )
    return _rank_candidates(hits_df.where("query != item").drop("hit_rank"), k).toDF(
        key, "hit_rank", "neighbour_id", "cosine"
    )
