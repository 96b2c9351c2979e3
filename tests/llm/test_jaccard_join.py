from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from lakeloom.llm import jaccard_join, steps
from lakeloom.llm.jaccard_join import (
    ShingleSimilarity,
    drop_similar_documents,
    cluster_similar_documents,
)
from tests.llm.support import (
    assert_passed_through,
    make_documents,
    apply_random_edits,
    is_similar,
    random_text,
    brute_force_components,
)
from tests.support import assert_rows

LONG_TEXT = random_text("long", 60_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Few words"),
        (5, "few\tWORDS "),
        (5, "few\tWORDS "),
        (None, "few words"),
    ],
    *[
        (None, "no id"),
        (6, LONG_TEXT),
        (7, apply_random_edits(LONG_TEXT, 7, 300)),
        (7, "an id used again"),
    ],
]


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 1)])
def test_components_match_brute_force(spark, percent, width):
    """Cover edited copies on both sides of the threshold, and prefixes that meet it exactly and across size bands."""
    base_texts = [random_text(base, 10 + 13 * base) for base in range(14)]
    texts = [
        apply_random_edits(text, variant, variant * (2 + base) // 14)
        for base, text in enumerate(base_texts)
        for variant in range(9)
    ]
    texts += [
        apply_random_edits(random_text("crowd", 140), variant, 1 + variant % 4)
        for variant in range(150)
    ]
    texts += [
        random_text(size, size * prefix_percent // 100 + width - 1)
        for size in range(10, 400, 10)
        for prefix_percent in (100, percent)
    ]
    texts += [
        random_text(-size, size * prefix_percent // 100 + width - 1)
        for size in (100, 200)
        for prefix_percent in (100, percent - 1)
    ]
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(width)))) for text in texts
    ]
    roots = brute_force_components(
        range(len(texts)),
        lambda a, b: is_similar(shingle_sets[a], shingle_sets[b], percent),
    )
    result = cluster_similar_documents(
        make_documents(spark, enumerate(texts)), ShingleSimilarity(percent, width)
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()
    ]
    assert_rows(result.select("doc_id", "n_shingles", "component_id"), *expected)


def test_multi_pass_join_keeps_all_links_and_deletes_subset_files_before_linking(spark):
    texts = [
        apply_random_edits(random_text(base, 40 + 9 * base), variant, variant)
        for base in range(12)
        for variant in range(5)
    ]
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    roots = brute_force_components(
        range(len(texts)), lambda a, b: is_similar(shingle_sets[a], shingle_sets[b])
    )
    subset_files = []
    original_find_candidates = jaccard_join._contenders
    original_link_buckets = jaccard_join.link_buckets

    def find_candidates_spy(subsets, store):
        subset_files.extend(Path(urlparse(file).path) for file in subsets.inputFiles())
        return original_find_candidates(subsets, store)

    def link_buckets_spy(*args):
        assert subset_files and not any(file.exists() for file in subset_files)
        return original_link_buckets(*args)

    with mock.patch.multiple(
        jaccard_join, _contenders=find_candidates_spy, link_buckets=link_buckets_spy
    ):
        with mock.patch.object(steps, "_PASS_BYTES", 1):
            result = cluster_similar_documents(make_documents(spark, enumerate(texts)))
    assert_rows(result.select("doc_id", "component_id"), *roots.items())


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_probed_bands_cover_all_smaller_matches_with_enough_segments(percent):
    similarity = ShingleSimilarity(percent)
    for size in range(1, 3000):
        bands = similarity.bands(size)
        assert (
            100 * (bands[-1].smallest - 1) < percent * size and size <= bands[0].largest
        )
        assert all(
            len(band.salts) > similarity.max_difference(size, min(size, band.largest))
            for band in bands
        )


def test_handles_edge_case_rows(spark):
    result = cluster_similar_documents(
        make_documents(spark, EDGE_CASE_ROWS).selectExpr(
            "*", "'replaced' AS component_id"
        )
    )
    assert_rows(
        result.selectExpr("doc_id", "least(n_shingles, 2)", "component_id"),
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (5, 1, 4),
            (None, 1, 4),
            (None, 1, None),
        ],
        *[(6, 2, 6), (7, 2, 6), (7, 1, 7)],
    )
    assert_passed_through(result)


def test_keeps_one_row_per_component(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[3]])
    deduplicated = drop_similar_documents(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        *EDGE_CASE_ROWS[:4],
        (None, "no id"),
        (6, LONG_TEXT),
        (7, "an id used again"),
    )


def test_handles_empty_input(spark):
    assert cluster_similar_documents(make_documents(spark, [])).collect() == []
