"""Run a batch of search queries against the stored index.

Each query has a query_id, a query_text and a language_filter. A null filter matches any language.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    rint,
    struct,
)

from lakeloom.functions.words import has_words, terms
from lakeloom.operators.joins import join_skewed, with_keys
from lakeloom.operators.ordering import rank_selected_rows, top_k_per_key
from lakeloom.plans.concurrency import run_concurrently
from lakeloom.plans.sizing import broadcast_if_small, repartition_by_key, can_broadcast
from lakeloom.plans.staging import stage_to_parquet
from lakeloom.search.embedding import EmbeddingModel, embed
from lakeloom.search.index import CHUNKS, POSTINGS, chunk_vectors, get_index_stats
from lakeloom.search.vectors import exact_knn
from lakeloom.sources.tables import Lakehouse

_CHUNK_KEY = ("relative_path", "chunk_no")
_HIT_KEY = ("query_id", *_CHUNK_KEY)
_MAX_FILTER_TERMS = 10_000


def _filter_postings_by_terms(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Push a filter on the query terms down to the postings scan. Skip the filter if there are too many terms."""
    term_rows = query_terms.select("term").take(_MAX_FILTER_TERMS + 1)
    if len(term_rows) > _MAX_FILTER_TERMS:
        return postings
    # Terms contain only letters and digits, so they need no escaping.
    return postings.filter(
        "term IN ('{}')".format("', '".join(sorted({row.term for row in term_rows})))
    )


def compute_bm25_scores(
    lake: Lakehouse, queries: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute the BM25 ``score`` (Robertson and Zaragoza 2009) of every chunk that contains a query term."""
    chunk_count, mean_length = get_index_stats(lake)
    term = explode(array_distinct(terms("query_text"))).alias("term")
    query_terms = queries.select("query_id", "language_filter", term)
    postings = _filter_postings_by_terms(lake.read(POSTINGS), query_terms)

    chunk_frequency = count("*")
    idf = log(
        1 + (chunk_count - chunk_frequency + 0.5) / (chunk_frequency + 0.5)
    ).alias("rarity")
    # Materialize this side of the join so that its size is known for the broadcast check.
    weighted_terms = stage_to_parquet(
        query_terms.join(postings.groupBy("term").agg(idf), "term")
    )
    if can_broadcast(weighted_terms):
        # Repartition before the join so each posting is shuffled once rather than once per matching query.
        postings = repartition_by_key(postings, *_CHUNK_KEY)

    matches = join_skewed(postings, weighted_terms, ["term"], "inner").filter(
        "nvl(language_filter = language, true)"
    )
    tf = col("term_count")
    relative_length = col("chunk_length") / lit(mean_length)
    term_score = (
        col("rarity") * (k1 + 1) * tf / (tf + k1 * (1 - b + b * relative_length))
    )
    return matches.groupBy(*_HIT_KEY).agg(F.sum(term_score).alias("score"))


def _score_desc_order() -> list[Column]:
    # Floating-point sums vary slightly with summation order, so round the score to keep tie-breaking deterministic.
    return [-rint(col("score") * 1e9), *map(col, _CHUNK_KEY)]


def _get_top_hits(scores: DataFrame, k: int) -> DataFrame:
    top_hits = top_k_per_key(scores, ["query_id"], _score_desc_order(), k, "hit_rank")
    return top_hits.select("query_id", "hit_rank", *_CHUNK_KEY, "score")


def keyword_search(
    lake: Lakehouse, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top ``k`` chunks per query by BM25, as query_id, hit_rank, the chunk key and score."""
    return _get_top_hits(compute_bm25_scores(lake, queries, k1, b), k)


def semantic_search(
    lake: Lakehouse,
    queries: DataFrame,
    model: EmbeddingModel,
    k: int = 10,
    also: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` chunks per query by embedding similarity, as query_id, hit_rank, the chunk key and cosine.

    ``also`` is a small set of additional hits per query to include in the result, each with its semantic rank.
    """
    item_expr = "struct(relative_path, chunk_no) AS item"
    item_vectors = chunk_vectors(lake, model).selectExpr(
        item_expr, "language AS tag", "vector"
    )
    query_vectors = queries.filter(has_words(col("query_text"))).select(
        col("query_id").alias("query"),
        col("language_filter").alias("tag"),
        embed("query_text", model).alias("vector"),
    )
    extra_pairs = (
        None if also is None else also.selectExpr("query_id AS query", item_expr)
    )
    return exact_knn(query_vectors, item_vectors, k, extra_pairs).selectExpr(
        "query AS query_id", "hit_rank", "item.*", "cosine"
    )


def hybrid_search(
    lake: Lakehouse,
    queries: DataFrame,
    model: EmbeddingModel,
    k: int = 10,
    rrf_k: int = 60,
) -> DataFrame:
    """Return the top ``k`` chunks per query by reciprocal rank fusion (Cormack, Clarke and Büttcher 2009).

    The keyword and semantic rankings each add ``1 / (rrf_k + rank)`` to a chunk's score. A chunk outside the top
    ``rrf_k + 2 * k`` of both rankings scores lower than any chunk in the top ``k`` of either. Only candidates within
    that depth therefore need their rank in the other ranking, and the result equals fusing the full rankings.
    A query's hits do not depend on the other queries in the batch or on the batch size.
    """
    depth = rrf_k + 2 * k

    def run_keyword_search() -> tuple[DataFrame, DataFrame]:
        scores = compute_bm25_scores(lake, queries)
        return scores, stage_to_parquet(_get_top_hits(scores, depth))

    (scores, keyword_hits), _ = run_concurrently(
        lake.spark, [run_keyword_search, partial(chunk_vectors, lake, model)]
    )
    semantic_ranks = semantic_search(lake, queries, model, depth, also=keyword_hits)
    semantic_ranks = semantic_ranks.selectExpr(*_HIT_KEY, "hit_rank AS semantic_rank")
    candidates = stage_to_parquet(
        semantic_ranks.join(keyword_hits.select(*_HIT_KEY), list(_HIT_KEY), "full")
    )
    candidate_scores = with_keys(scores, candidates, _HIT_KEY)
    keyword_ranks = rank_selected_rows(
        scores,
        candidate_scores,
        "query_id",
        struct(*_score_desc_order()),
        2 * depth,
        "keyword_rank",
    )

    rrf_scores = [
        coalesce(1 / (rrf_k + col(rank)), lit(0.0))
        for rank in ("keyword_rank", "semantic_rank")
    ]
    fused = candidates.join(keyword_ranks, list(_HIT_KEY), "left").withColumn(
        "score", rrf_scores[0] + rrf_scores[1]
    )
    top_hits = top_k_per_key(
        fused, ["query_id"], [desc("score"), *_CHUNK_KEY], k, "hit_rank"
    )
    return top_hits.select(
        "query_id", "hit_rank", *_CHUNK_KEY, "score", "keyword_rank", "semantic_rank"
    )


def with_passages(lake: Lakehouse, hits: DataFrame) -> DataFrame:
    """Add the file URL and chunk text to each hit."""
    passages = lake.read(CHUNKS).join(
        broadcast_if_small(stage_to_parquet(hits)), list(_CHUNK_KEY)
    )
    return passages.select(*hits.columns, "file_url", "chunk")
