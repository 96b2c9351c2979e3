import random
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import expr, lit

from lakeloom.llm.components import SKETCH_WORDS, link_buckets, union_find
from lakeloom.llm.steps import stored, workspace
from tests.llm.support import brute_force_components
from tests.support import make_df


def test_union_find_resolves_chains_stars_and_cycles_to_min_node(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = {
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
        (600, 601),
        (601, 600),
    }
    with workspace(spark) as store:
        forest = dict(
            union_find(make_df(spark, "a bigint, b bigint", *edges), store).collect()
        )
    expected = brute_force_components(
        {node for edge in edges for node in edge}, lambda a, b: {(a, b), (b, a)} & edges
    )
    assert forest == {node: root for node, root in expected.items() if node != root}


def test_links_large_bucket_with_few_comparisons_and_no_missed_pairs(spark):
    """Node 0, the first leader, has no matches. Nodes 1 and 2 match only each other, and the rest are identical."""
    nodes = spark.range(600).selectExpr(
        "id AS node", "if(id = 0, 'a', if(id < 3, 'b', 'c')) AS text"
    )
    sets = nodes.withColumns({"size": lit(9), "sketch": lit([0] * SKETCH_WORDS)})
    members = nodes.selectExpr("7 AS bucket", "node", "true AS seeks", "true AS listed")
    comparison_counts = []

    def verify_pairs(pairs):
        comparison_counts.append(pairs.count())
        return pairs.withColumn("linked", expr("text_a = text_b"))

    with workspace(spark) as store:
        forest = dict(link_buckets(members, sets, 80, verify_pairs, store).collect())
    assert forest == {2: 1} | dict.fromkeys(range(4, 600), 3)
    assert sum(comparison_counts) < 6 * 600


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = stored(spark.range(3))
    with workspace(spark) as store:
        files = store(external_df).inputFiles()
    assert files and external_df.count() == 3
    assert not any(Path(urlparse(file).path).exists() for file in files)
