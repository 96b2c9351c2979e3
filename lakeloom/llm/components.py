"""Distributed union-find, and similarity clustering within buckets without generating all pairs.

Nodes may be of any orderable Spark type. A forest has one (``node``, ``root``) row for every node except the
smallest in its component. Only the DataFrame API is used, and no nodes or edges are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    when,
    xxhash64,
)

from lakeloom.llm.steps import Materializer

# Number of 64-bit words in a set's sketch. Each element of the set flips one bit.
SKETCH_WORDS = 16

# Number of bucket members that one task compares on each side of the tiled join.
_TILE_MEMBERS = 512


def union_find(
    input_edges: DataFrame, materialize: Materializer, forest: DataFrame | None = None
) -> DataFrame:
    """Build a forest from materialized ``input_edges`` (``a``, ``b``), or extend the ``forest`` whose roots they link.

    Each iteration attaches every node to its smallest neighbour, compresses paths, and contracts each tree to its
    root. Two iterations at least halve a component, so the iteration count is logarithmic.
    """
    edges = _orient_edges(input_edges)
    forests = [] if forest is None else [forest]
    while not edges.isEmpty():
        parents = _compress_paths(
            materialize(
                edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
            ),
            materialize,
        )
        edges = materialize(
            _orient_edges(
                resolve_roots(resolve_roots(edges, "a", parents), "b", parents)
            ).distinct()
        )
        forests.append(parents)
    if len(forests) > 1:
        return _compress_paths(reduce(DataFrame.unionByName, forests), materialize)
    return forests[0] if forests else edges.toDF("node", "root")


def resolve_roots(df: DataFrame, node_col: str, forest: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root in ``forest``."""
    joined_df = df.join(
        forest.toDF("_node", "_root"), col(node_col) == col("_node"), "left"
    )
    return joined_df.withColumn(node_col, coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )


def _compress_paths(parents: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace parents with grandparents (pointer jumping) until every node points to a root."""
    while not parents.join(
        parents.select(col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        parents = materialize(resolve_roots(parents, "root", parents))
    return parents


def link_buckets(
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    verify: Callable[[DataFrame], DataFrame],
    materialize: Materializer,
) -> DataFrame:
    """Build a forest connecting sets that share a bucket and have a Jaccard similarity of at least ``percent``.

    ``members`` has ``bucket``, ``node`` and two flags: ``seeks`` (probe side) and ``listed`` (index side). Each probe
    is paired with the smaller indexed sets in its bucket. ``sets`` has the ``size``, ``sketch`` and ``text`` of each
    ``node``. Pairs that pass the size and sketch filters go to ``verify``, which adds a ``linked`` column based on
    ``text_a`` and ``text_b``; the sizes are in ``set_a`` and ``set_b``.

    Pairs that are already connected need no verification, so members are first compared with one pivot per bucket.
    This connects a cluster of near-duplicates with one comparison per member. Buckets with more components than fit
    in one tile get new pivots as long as each round halves their component count. Finally, members outside a bucket's
    largest component are compared by sketch with all of its members, so the result matches an all-pairs comparison.
    """
    members = members.withColumn("root", col("node"))
    forest, tested_pairs = None, []

    def verify_and_merge(candidates: DataFrame) -> DataFrame:
        pairs = _get_untested_pairs(candidates, tested_pairs)
        for side in "ba":
            columns = (
                f"node AS {side}",
                f"struct(size, sketch) AS set_{side}",
                f"text AS text_{side}",
            )
            pairs = pairs.join(sets.selectExpr(*columns), side)
        filtered_pairs = pairs.filter(
            _may_be_similar(col("set_a"), col("set_b"), percent)
        )
        tested_pairs.append(
            materialize(
                verify(filtered_pairs).select("a", "b", "root_a", "root_b", "linked")
            )
        )
        return union_find(
            tested_pairs[-1].filter("linked").selectExpr("root_a AS a", "root_b AS b"),
            materialize,
            forest,
        )

    members = materialize(_with_pivots(members, 0, materialize))
    forest, prev_component_count = (
        verify_and_merge(_generate_pivot_pairs(members)),
        None,
    )
    members = members.filter("has_other_pairs")
    while True:
        members = materialize(
            resolve_roots(
                members.select("bucket", "node", "root", "seeks", "listed"),
                "root",
                forest,
            )
        )
        unresolved_buckets = materialize(_find_unresolved_buckets(members))
        is_oversized = col("components") > _TILE_MEMBERS
        bucket_count, component_count = unresolved_buckets.select(
            count("*"), F.sum(when(is_oversized, col("components")))
        ).first()
        if not bucket_count:
            return forest
        members = materialize(members.join(unresolved_buckets, "bucket"))
        if not component_count or (
            prev_component_count is not None
            and 2 * component_count > prev_component_count
        ):
            return verify_and_merge(
                _generate_minority_pairs(
                    members.join(sets.drop("text"), "node"), percent
                )
            )
        forest = verify_and_merge(
            _generate_pivot_pairs(
                _with_pivots(
                    members.filter(is_oversized), len(tested_pairs), materialize
                )
            )
        )
        prev_component_count = component_count


def _may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Prefilter pairs using the sketches' Hamming distance, a lower bound on the size of the symmetric difference."""
    hamming_distance = sum(
        bit_count(a["sketch"][word].bitwiseXOR(b["sketch"][word]))
        for word in range(SKETCH_WORDS)
    )
    min_difference = greatest(hamming_distance, F.abs(a["size"] - b["size"]))
    return (100 + percent) * min_difference <= (100 - percent) * (a["size"] + b["size"])


def _with_pivots(members: DataFrame, seed: int, materialize: Materializer) -> DataFrame:
    """Add each bucket's pivot. Seed 0 picks the smallest node, which many buckets share; other seeds vary by bucket."""
    sort_key = xxhash64(lit(seed), "bucket", "node") if seed else col("node")
    pivots = members.groupBy("bucket").agg(
        *(
            min_by(name, when(col("listed"), sort_key)).alias(f"leader_{name}")
            for name in ("node", "root")
        ),
        expr("count(*) > 2 AND count_if(listed) > 1 AS has_other_pairs"),
    )
    return members.join(materialize(pivots), "bucket")


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    pivot_expr = "struct(leader_node AS node, leader_root AS root) AS partner"
    return members.filter("seeks AND root != leader_root").selectExpr(
        "struct(node, root) AS seeker", pivot_expr
    )


def _generate_minority_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Generate candidate pairs for members outside their bucket's largest component.

    Buckets are split into tiles and sketches are compared within the join, so tasks emit only plausible pairs.
    """

    def assign_tiles(
        df: DataFrame, alias: str, count_col: str, other_count_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "bucket",
            f"pmod(xxhash64(node), ceil({count_col} / {_TILE_MEMBERS})) AS tile_of_{count_col}",
            f"explode(sequence(0, ceil({other_count_col} / {_TILE_MEMBERS}) - 1)) AS tile_of_{other_count_col}",
            f"struct(node, root, size, sketch, seeks, listed, root = main AS in_main) AS {alias}",
        )

    def can_probe(a: str, b: str) -> Column:
        return expr(
            f"{a}.seeks AND {b}.listed AND if({a}.size = {b}.size, {b}.node < {a}.node, {b}.size < {a}.size)"
        )

    minority_members = assign_tiles(
        members.filter("root != main"), "seeker", "strays", "members"
    )
    pairs = minority_members.join(
        assign_tiles(members, "partner", "members", "strays"),
        ["bucket", "tile_of_strays", "tile_of_members"],
    )
    is_candidate = can_probe("seeker", "partner") | (
        col("partner.in_main") & can_probe("partner", "seeker")
    )
    passes_prefilter = _may_be_similar(col("seeker"), col("partner"), percent)
    return pairs.filter(
        is_candidate & expr("seeker.root != partner.root") & passes_prefilter
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple ``components`` and can still produce candidate pairs.

    ``members`` is the member count, ``main`` the largest component's root, and ``strays`` the member count outside it.
    """
    flag_aggs = [bool_or(flag).alias(flag) for flag in ("seeks", "listed")]
    component_stats = members.groupBy("bucket", "root").agg(
        count("*").alias("size"), *flag_aggs
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        count("*").alias("components"),
        F.sum("size").alias("members"),
        max_by("root", "size").alias("main"),
        (F.sum("size") - F.max("size")).alias("strays"),
        *flag_aggs,
    )
    return bucket_stats.filter("components > 1 AND seeks AND listed").drop(
        "seeks", "listed"
    )


def _get_untested_pairs(
    candidates: DataFrame, tested_pairs: list[DataFrame]
) -> DataFrame:
    pairs = candidates.selectExpr(
        "greatest(seeker.node, partner.node) AS a",
        "least(seeker.node, partner.node) AS b",
        "greatest(seeker.root, partner.root) AS root_a",
        "least(seeker.root, partner.root) AS root_b",
    ).distinct()
    return (
        pairs.join(
            reduce(DataFrame.unionByName, tested_pairs), pairs.columns, "left_anti"
        )
        if tested_pairs
        else pairs
    )
