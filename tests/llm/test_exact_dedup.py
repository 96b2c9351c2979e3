import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeloom.llm import exact_dedup
from lakeloom.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import make_documents, random_text
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def crowded(spark):
    """Return a skewed corpus: a third of the rows have the same text, and all texts share a prefix."""
    text_expr = "repeat('Ab', 40) || if(id % 3 = 0, '', string(id % 2000)) AS text"
    return spark.range(9000).selectExpr("id AS doc_id", text_expr)


@pytest.mark.parametrize(("keep", "best"), [("smallest", "min"), ("largest", "max")])
def test_merges_duplicate_groups_across_range_partitions(crowded, keep, best):
    window_clause = "OVER (PARTITION BY text)"
    expected = crowded.selectExpr(
        "doc_id", f"{best}(doc_id) {window_clause}", f"count(*) {window_clause}"
    )
    result = find_exact_duplicates(crowded, keep=keep)
    assert_rows(
        result.select("doc_id", "keep_id", "group_size"),
        *map(tuple, expected.collect()),
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_splits_skewed_group_across_range_partitions(crowded):
    df = crowded.select("doc_id", col("text").cast("binary").alias("content"))
    partitioned_df = exact_dedup._with_range_partition(
        df, exact_dedup._compute_range_boundaries(df.sample(0.1, seed=1), 32)
    )
    assert partitioned_df.groupBy("range").count().agg(F.max("count")).first()[0] < 600


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "ÉA"),
        (4, "Éa"),
        (4, "Éa"),
        (5, "éa"),
        (None, "éA"),
        (None, "x"),
    ]
    rows += [(6, long_text), (7, long_text + " ")]
    result = find_exact_duplicates(make_documents(spark, rows), keep="largest")
    assert_rows(
        result.drop("text_sha256"),
        *[
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 4, 3, False),
            (4, 4, 3, True),
            (4, 4, 3, True),
            (5, 5, 2, True),
        ],
        *[(None, 5, 2, False), (None, None, 1, True), (6, 6, 1, True), (7, 7, 1, True)],
    )
    assert (
        result.where("doc_id = 3").first().text_sha256
        == hashlib.sha256("Éa".encode()).hexdigest()
    )


def test_handles_empty_input_and_rejects_invalid_keep_option(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="first"):
        find_exact_duplicates(make_documents(spark, []), keep="first")
