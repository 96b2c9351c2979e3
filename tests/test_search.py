"""Tests for file indexing, index refresh and ranking. All documents, including the corrupt ones, are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakeloom.search import expected_sql, index, queries, ranking, vectors
from lakeloom.search.chunking import split_markdown
from lakeloom.search.embedding import EmbeddingModel
from lakeloom.search.extractors import HTML_EXTRACTOR, html_to_markdown
from lakeloom.search.inputs import DOCUMENT_FILES, EMBEDDINGS, SEARCH_QUERIES
from lakeloom.sources.tables import Lakehouse, Table
from lakeloom.text.prompts import LanguageModel
from tests.odd_tables import UPLOADS
from tests.rows import upload
from tests.support import (
    assert_matches_sql,
    assert_rows,
    row_multiset,
    append_raw_file,
    list_paths_recursive,
    make_df,
    stopped_before_publishing,
)

PAGE = b"<title>Hidden</title><style>p{}</style><h1>Kites</h1><p>Wind &amp;\n <b>string</b>.</p><ul><li>Tail</li></ul>"

# The stub PDF extractor returns the text after the "%PDF " marker and fails if the marker is missing.
EXTRACTORS = {
    **HTML_EXTRACTOR,
    ".pdf": lambda content: content.decode().split("%PDF ")[1],
}


def test_html_to_markdown_preserves_headings_and_reading_order():
    assert html_to_markdown(PAGE) == "# Kites\n\nWind & string.\n\n- Tail"


def test_nested_html_blocks_preserve_heading_and_list_markers():
    page = b"<h1><div>Head</div><div>line</div></h1><ul><li> <p>First</p><p>More</p></li><li></li></ul><p>End</p>"
    assert html_to_markdown(page) == "# Head line\n\n- First\n\nMore\n\nEnd"


def test_language_model_extracts_fields_from_converted_files(spark, tmp_path):
    input_dir = append_raw_file(
        tmp_path,
        DOCUMENT_FILES,
        upload("a.pdf", '%PDF {"title": "Boats"}'),
        upload("b.pdf", "cut"),
    )
    echo_model = LanguageModel(
        "parrot",
        lambda: lambda chats: [chat[0]["content"].split("Text: ")[1] for chat in chats],
    )
    fields_df = queries.document_prompt_fields(spark, input_dir, echo_model, EXTRACTORS)
    assert_rows(fields_df, ("a.pdf", "Boats", None), ("b.pdf", None, None))


def test_chunks_cover_text_of_any_length(spark):
    texts = [(f"{length}.txt", ("a🙂é\nb" * 9)[:length] + "z") for length in range(30)]
    chunks_df = split_markdown(
        make_df(spark, "relative_path string, extracted_layout string", *texts),
        size=7,
        overlap=2,
    )
    rows = sorted(chunks_df.select("relative_path", "chunk_no", "body").collect())
    for path, text in texts:
        bodies = [row.body for row in rows if row.relative_path == path]
        assert bodies == [
            text[start : start + 7] for start in range(0, max(len(text) - 2, 1), 5)
        ]


def test_build_indexes_directory_and_rerun_overwrites_index(spark, lake, tmp_path):
    input_dir = tmp_path / "documents"
    (input_dir / "water sports").mkdir(parents=True)
    contents = {
        "kites.html": PAGE,
        "water sports/boats.pdf": b"%PDF Oars",
        "cut.pdf": b"%PDF-1.4",
        "bad.md": b"\xff",
    }
    for name, content in {**contents, "notes.txt": b"oars and paddles"}.items():
        (input_dir / name).write_bytes(content)

    def reindex_and_get_hit_urls():
        index.build_search_index(
            spark, str(input_dir), lake.root, EXTRACTORS, "https://docs.example.test/"
        )
        hits_df = ranking.keyword_search(
            lake, make_df(spark, SEARCH_QUERIES.schema, (1, "Oars", None))
        )
        return sorted(
            hit.file_url for hit in ranking.with_passages(lake, hits_df).collect()
        )

    assert reindex_and_get_hit_urls() == [
        "https://docs.example.test/notes.txt",
        "https://docs.example.test/water%20sports/boats.pdf",
    ]
    assert_rows(
        lake.read(index.UNREADABLE_FILES).select("relative_path"),
        ("cut.pdf",),
        ("bad.md",),
    )
    (input_dir / "notes.txt").write_bytes(b"only paddles")
    assert len(reindex_and_get_hit_urls()) == 1


@pytest.mark.parametrize("newest_first", [False, True])
def test_incremental_refresh_matches_full_build(spark, lake, tmp_path, newest_first):
    def ingest_batch(rows):
        input_dir = append_raw_file(tmp_path, DOCUMENT_FILES, *rows)
        index.maintain_search_index(
            lake, DOCUMENT_FILES.stream(spark, input_dir), input_dir, once=True
        )

    dates = sorted({row[1] for row in UPLOADS}, reverse=newest_first)
    first_batch, second_batch, third_batch = (
        [row for row in UPLOADS if row[1] == date] for date in dates
    )
    ingest_batch(first_batch)
    with stopped_before_publishing(index.POSTINGS.name):
        ingest_batch(second_batch)
    ingest_batch(third_batch)
    chunks_df = lake.read(index.CHUNKS)
    postings_df = lake.read(index.POSTINGS)
    assert_matches_sql(chunks_df, str(tmp_path), expected_sql.CHUNKS, ["file_url"])
    assert_matches_sql(
        index.compute_term_statistics(postings_df),
        str(tmp_path),
        expected_sql.TERM_STATISTICS,
    )
    assert index.get_index_stats(lake)[0] == chunks_df.count()


def test_directory_sync_matches_full_build_after_interruption(spark, lake, tmp_path):
    input_dir = tmp_path / "my documents"
    rebuilt_lake = Lakehouse(spark, str(tmp_path / "rebuilt"))
    input_dir.mkdir()

    def sync(**contents):
        for name, content in contents.items():
            file = input_dir / name.replace("_", ".")
            file.unlink() if content is None else file.write_bytes(content)
        return dict(
            index.sync_search_index(
                spark, str(input_dir), lake.root, EXTRACTORS
            ).collect()
        )

    sync(a_md=b"oars", b_md=b"sails", c_html=PAGE, d_pdf=b"cut")
    with stopped_before_publishing(index.INDEXED_VERSIONS.name):
        sync(a_md=b"paddles", b_md=None, e_txt=b"here only for a moment")
    statuses = sync(e_txt=None, f_md=b"\xff", d_pdf=b"%PDF whole")
    replaced = dict.fromkeys(["a.md", "d.pdf"], "replaced")
    assert statuses == replaced | {
        "b.md": "removed",
        "c.html": "unchanged",
        "f.md": "added",
    }
    index.build_search_index(spark, str(input_dir), rebuilt_lake.root, EXTRACTORS)
    for spec in (index.RAW_TEXT, index.UNREADABLE_FILES, index.CHUNKS, index.POSTINGS):
        assert row_multiset(lake.read(spec)) == row_multiset(
            rebuilt_lake.read(spec)
        ), spec.name
    assert index.get_index_stats(lake) == index.get_index_stats(rebuilt_lake)
    paths_before = list_paths_recursive(lake.root)
    assert (
        set(sync().values()) == {"unchanged"}
        and list_paths_recursive(lake.root) == paths_before
    )


def test_sync_reads_and_rewrites_only_bucket_of_changed_file(
    spark, lake, tmp_path, monkeypatch
):
    input_dir = tmp_path / "documents"
    input_dir.mkdir()
    for n in range(40):
        (input_dir / f"{n}.md").write_text("sofa")
    index.build_search_index(spark, str(input_dir), lake.root)
    index.chunk_vectors(lake, topic_model())
    table_names = [
        index.RAW_TEXT.name,
        index.CHUNKS.name,
        index.POSTINGS.name,
        "search.vectors.topics",
    ]
    files_before = {name: set(lake.read(name).inputFiles()) for name in table_names}
    original_read = Table.read
    buckets_read = set()

    def read_spy(table, partitions=None):
        if table.spec.name in table_names[:3]:
            buckets_read.update(table.partitions if partitions is None else partitions)
        return original_read(table, partitions)

    (input_dir / "7.md").write_text("a boat")
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", read_spy)
        index.sync_search_index(spark, str(input_dir), lake.root)
        assert index.chunk_vectors(lake, topic_model(must_not_see="sofa")).count() == 40
    assert len(buckets_read) == 1
    for name in table_names:
        changed_files = files_before[name] ^ set(lake.read(name).inputFiles())
        assert {
            int(re.search(r"partition=(\d+)", file)[1]) for file in changed_files
        } == buckets_read, name


def topic_model(must_not_see="\0"):
    def encode(texts):
        if any(must_not_see in text for text in texts):
            raise RuntimeError("embedded again")
        return [["sofa" in text or "couch" in text, "boat" in text] for text in texts]

    return EmbeddingModel("topics", lambda: encode)


def test_only_changed_chunks_are_reembedded(spark, lake, tmp_path):
    uploads = [upload("a.md", "sofa"), upload("b.md", "couch"), upload("c.md", "boat")]
    index.build_search_index(
        spark, append_raw_file(tmp_path, DOCUMENT_FILES, *uploads), lake.root
    )
    index.chunk_vectors(lake, topic_model())
    uploads = [upload("b.md", "boat", "2025-02-02"), upload("c.md", None, "2025-02-02")]
    index.build_search_index(
        spark, append_raw_file(tmp_path, DOCUMENT_FILES, *uploads), lake.root
    )
    vectors_df = index.chunk_vectors(lake, topic_model(must_not_see="sofa"))
    assert dict(vectors_df.select("relative_path", "vector").collect()) == {
        "a.md": [1, 0],
        "b.md": [0, 1],
    }


def test_hybrid_search_finds_semantic_matches_missed_by_keywords(spark, lake, tmp_path):
    uploads = [
        upload("a.md", "a sofa"),
        upload("b.md", "a couch or a boat"),
        upload("c.md", "a boat"),
    ]
    index.build_search_index(
        spark, append_raw_file(tmp_path, DOCUMENT_FILES, *uploads), lake.root
    )
    queries_df = make_df(
        spark,
        SEARCH_QUERIES.schema,
        (1, "sofa", "English"),
        (2, "sofa", "French"),
        (3, None, None),
    )
    hits_df = ranking.hybrid_search(lake, queries_df, topic_model(), k=2)
    assert_rows(
        hits_df, (1, 1, "a.md", 0, 2 / 61, 1, 1), (1, 2, "b.md", 0, 1 / 62, None, 2)
    )


def test_hybrid_search_matches_reciprocal_rank_fusion_of_full_rankings(
    spark, lake, tmp_path
):
    """Check fusion when both rankings have many ties and the top hits of one rank low in the other."""
    texts = [
        f"{'sofa ' * (n % 4)}{'boat ' * (n % 7)}{'kite ' * (n % 11)}."
        for n in range(400)
    ]
    uploads = [upload(f"{n}.md", text) for n, text in enumerate(texts)]
    index.build_search_index(
        spark, append_raw_file(tmp_path, DOCUMENT_FILES, *uploads), lake.root
    )
    query_texts = {1: "kite couch", 2: "sofa boat", 3: "couch"}
    queries_df = make_df(
        spark,
        SEARCH_QUERIES.schema,
        *((query_id, text, None) for query_id, text in query_texts.items()),
    )

    ranks = {}
    full_rankings = ranking.keyword_search(
        lake, queries_df, 400
    ), ranking.semantic_search(lake, queries_df, topic_model(), 400)
    for ranking_idx, hits_df in enumerate(full_rankings):
        for hit in hits_df.collect():
            ranks.setdefault((hit.query_id, hit.relative_path), [None, None])[
                ranking_idx
            ] = hit.hit_rank
    fused_hits = sorted(
        ranks,
        key=lambda hit: (-sum(1 / (60 + rank) for rank in ranks[hit] if rank), hit),
    )
    top_hits = [
        hit
        for query_id in query_texts
        for hit in [hit for hit in fused_hits if hit[0] == query_id][:30]
    ]
    assert max(rank or 0 for hit in top_hits for rank in ranks[hit]) > 120

    hits_df = ranking.hybrid_search(lake, queries_df, topic_model(), k=30)
    actual_df = hits_df.select(
        "query_id", "relative_path", "keyword_rank", "semantic_rank"
    )
    assert_rows(actual_df, *((*hit, *ranks[hit]) for hit in top_hits))
    assert ranking.hybrid_search(
        lake, queries_df.where("query_id = 0"), topic_model()
    ).isEmpty()


def test_search_results_are_independent_of_query_batch_size(spark, lake, tmp_path):
    uploads = [
        upload(
            f"{n}.md", f"{'sofa ' * (n % 4)}{'boat ' * (n % 7)}{'kite ' * (n % 11)}."
        )
        for n in range(150)
    ]
    index.build_search_index(
        spark, append_raw_file(tmp_path, DOCUMENT_FILES, *uploads), lake.root
    )
    target_queries = [(0, "kite couch", None), (9999, "sofa kite", None)]
    filler_queries = [
        (query_id, "couch", None) for query_id in range(1, vectors.QUERIES_PER_SCAN + 2)
    ]
    small_batch_df, large_batch_df = (
        make_df(spark, SEARCH_QUERIES.schema, *rows)
        for rows in (target_queries, target_queries + filler_queries)
    )
    hits_df = ranking.hybrid_search(lake, large_batch_df, topic_model())
    assert row_multiset(hits_df.where("query_id IN (0, 9999)")) == row_multiset(
        ranking.hybrid_search(lake, small_batch_df, topic_model())
    )
    assert hits_df.count() == 10 * large_batch_df.count()


def recall_at_k(spark, data_dir, valid_vectors):
    id_to_idx = {vec_id: idx for idx, vec_id in enumerate(valid_vectors)}
    matrix = np.array(list(valid_vectors.values()), dtype=np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -2)
    k = min(10, len(id_to_idx) - 1)
    hits_pdf = queries.search_vector_neighbours_approx(spark, data_dir).toPandas()
    hits_pdf = hits_pdf.sort_values(
        ["vec_id", "cosine", "neighbour_id"], ascending=[True, False, True]
    )
    assert hits_pdf.hit_rank.tolist() == list(range(1, k + 1)) * len(id_to_idx)
    assert not hits_pdf.duplicated(["vec_id", "neighbour_id"]).any()
    np.testing.assert_allclose(
        hits_pdf.cosine,
        cosines[hits_pdf.vec_id.map(id_to_idx), hits_pdf.neighbour_id.map(id_to_idx)],
        atol=1e-9,
    )
    return (
        hits_pdf.cosine >= np.sort(cosines)[hits_pdf.vec_id.map(id_to_idx), -k] - 1e-9
    ).mean()


def test_approx_knn_meets_recall_threshold(spark, data_dir):
    assert (
        recall_at_k(spark, data_dir, dict(EMBEDDINGS.read(spark, data_dir).collect()))
        >= 0.85
    )


@pytest.mark.parametrize(("distinct", "copies"), [(3, 0), (1, 20), (400, 200)])
def test_approx_knn_handles_small_inputs_duplicates_and_invalid_vectors(
    spark, tmp_path, monkeypatch, distinct, copies
):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 24)
    matrix = np.random.default_rng(5).normal(size=(distinct, 64)).tolist()
    valid_vectors = dict(enumerate(matrix + matrix[:1] * copies))
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [0.0] * 64,
        *([1.0] * 63 + [value] for value in (None, np.nan, np.inf)),
    ]
    input_dir = append_raw_file(
        tmp_path, EMBEDDINGS, *valid_vectors.items(), *enumerate(invalid_vectors, 1000)
    )
    assert recall_at_k(spark, input_dir, valid_vectors) >= 0.85


def test_approx_knn_returns_only_items_with_matching_tag(spark, data_dir):
    tagged_df = EMBEDDINGS.read(spark, data_dir).selectExpr(
        "vec_id", "string(vec_id % 2) AS tag", "embedding AS vector"
    )
    hits_df = vectors.approx_knn(
        *(tagged_df.withColumnRenamed("vec_id", name) for name in ("query", "item")), 3
    )
    summary_df = hits_df.agg(
        F.count("*"),
        expr("count_if(query = item)"),
        expr("every(query % 2 = item % 2)"),
    )
    assert_rows(summary_df, (3 * tagged_df.count(), tagged_df.count(), True))


def test_approx_knn_scan_fraction_decreases_as_clustered_data_grows(
    spark, tmp_path, caplog
):
    rng, scan_fractions = np.random.default_rng(3), []
    for count in (400, 6400):
        matrix = rng.normal(size=(count // 25, 64)).repeat(25, axis=0) + rng.normal(
            0, 0.4, (count, 64)
        )
        valid_vectors = dict(enumerate(matrix.tolist()))
        with caplog.at_level("INFO", vectors.__name__):
            input_dir = append_raw_file(
                tmp_path / str(count), EMBEDDINGS, *valid_vectors.items()
            )
            assert recall_at_k(spark, input_dir, valid_vectors) >= 0.9
        num_probes, num_cells = [
            record.args for record in caplog.records if record.name == vectors.__name__
        ][-1]
        scan_fractions.append(num_probes / num_cells)
    assert scan_fractions[1] <= scan_fractions[0] / 2 <= 0.1
