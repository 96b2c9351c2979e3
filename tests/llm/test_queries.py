"""Test the corpus queries on the sample tables, against reference SQL where possible and otherwise on held-out rows."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeloom.llm import expected_sql, queries
from tests.llm.support import apply_random_edits, random_text
from tests.support import assert_matches_sql, run_sql

EXPECTED = {
    queries.exact_copies: expected_sql.EXACT_DUPLICATES,
    queries.archived_pages: expected_sql.ARCHIVED_PAGES,
    queries.benchmark_overlap: expected_sql.BENCHMARK_OVERLAP,
    queries.similar_documents: expected_sql.SIMILAR_DOCUMENTS,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    long_text = random_text(1, 300)
    texts = [
        None,
        "",
        " \t",
        "Été",
        "éTÉ",
        "ÉTé",
        "a b",
        "A B",
        "a\x0bb",
        long_text,
        long_text.upper(),
        apply_random_edits(long_text, 1, 2),
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "pages": {"page_id": range(len(texts)), "url": texts, "html": texts},
        "benchmark": {
            "item_id": [9, 10, 11, 12, 13],
            "text": [long_text[:90], long_text[:120], "a, b", None, "?"],
        },
    }
    folder = tmp_path_factory.mktemp("odd corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_sql_on_sample_and_edge_case_data(
    spark, data_dir, odd_corpus, query
):
    for folder in (data_dir, odd_corpus):
        assert_matches_sql(query(spark, folder), folder, EXPECTED[query])


@pytest.mark.parametrize(
    ("query", "truth", "fold", "least_accuracy"),
    [
        (queries.document_languages, "lang FROM documents", (2, 4), 0.98),
        (queries.document_quality, "quality FROM labels", (2, 4), 0.9),
        (queries.document_toxicity, "toxic FROM labels", (0, 5), 0.95),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_accuracy_on_held_out_documents(
    spark, data_dir, query, truth, fold, least_accuracy
):
    labels = dict(
        zip(*run_sql(data_dir, f"SELECT doc_id, {truth}").to_pydict().values())
    )
    rows = query(spark, data_dir).withColumnRenamed("lang_pred", "predicted").collect()
    assert len(rows) == len(run_sql(data_dir, "SELECT doc_id FROM documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[1] == fold[0])
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) >= 50 and sum(is_correct) / len(is_correct) >= least_accuracy
