import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakeloom.llm.pieces import decode_pieces, load_piece_model
from lakeloom.llm.steps import stored
from tests.llm.support import random_text
from tests.support import assert_rows, row_multiset

CLEAN, OTHER, LEAK, FOOTER = (
    random_text(seed, 200) for seed in ("clean", "other", "leak", "footer")
)
ROWS = [
    (1, f"{CLEAN}\n{FOOTER}", "en"),
    (2, f"{OTHER}\n{FOOTER} again", None),
    (3, None, "en"),
    (4, "", "en"),
    (5, "123 456", "en"),
    (6, random_text(6, 50, "жзик"), None),
    (7, f"{CLEAN}\n\n{FOOTER}", "en"),
    (8, OTHER.replace(" ", "\t"), "en"),
    (9, f"{random_text(9, 30_000)} {LEAK[:120]}", "en"),
    (10, random_text(10, 80), "en"),
    (10, random_text(10, 80), "en"),
    (None, random_text(11, 80), "en"),
]


@pytest.fixture
def folder(tmp_path):
    ids, texts, languages = zip(*ROWS)
    conflicting_columns = dict.fromkeys(
        ["score", "n_lines", "component_id", "hit_words", "doc"], ["mine"] * len(ROWS)
    )
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": languages,
        "n_chars": [len(text or "") for text in texts],
    }
    pq.write_table(
        pa.table(columns | conflicting_columns), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAK]}), tmp_path / "benchmark.parquet"
    )
    return tmp_path


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, docs, str(folder)))
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids[name], docs = (
            sorted(
                doc_id
                for (doc_id,) in row_multiset(docs, "doc_id")
                - row_multiset(filtered_df, "doc_id")
            ),
            filtered_df,
        )
    assert dropped_ids == {
        "language_id": [3, 4, 5, 6],
        "line_dedup": [7],
        "jaccard_join": [8, 10],
        "decontamination": [9],
    }
    assert docs.filter(
        "n_chars != length(text) OR n_lines != 'mine' OR score != 'mine'"
    ).isEmpty()
    tokens = corpus_pipeline.tokenize(spark, docs, str(folder))
    expected = [ROWS[0][:2], (2, OTHER), ROWS[-2][:2], ROWS[-1][:2]]
    assert_rows(
        tokens.select("doc_id", decode_pieces("ids", load_piece_model())), *expected
    )


def test_language_filter_keeps_alphabetic_texts_when_no_labels_exist(spark, folder):
    docs = spark.read.parquet(str(folder / "documents.parquet")).filter("lang IS NULL")
    assert corpus_pipeline.keep_known_languages(spark, docs, str(folder)).count() == 2


def test_pipeline_handles_empty_input(spark, folder):
    pq.write_table(
        pq.read_table(folder / "documents.parquet")[:0], folder / "documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(folder))
    assert result.columns == ["doc_id", "n_tokens", "ids"] and result.isEmpty()
