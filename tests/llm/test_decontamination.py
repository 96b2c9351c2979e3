import pytest

from lakeloom.llm.decontamination import (
    BROADCAST_BYTES,
    decontaminate,
    find_contamination,
)
from tests.llm.support import assert_passed_through, make_documents, random_text
from tests.support import assert_rows, make_df, get_physical_plan

BENCHMARK_ITEMS = [
    (10, "One two three four"),
    (9, "two, THREE; four"),
    (9, "two three four"),
    (None, "café au lait"),
]
BENCHMARK_ITEMS += [(3, "solo"), (4, None), (5, "?!")]
ROWS = [
    (1, None),
    (2, ""),
    (3, "Zero one-TWO three four five."),
    (4, "ends with one two"),
    (5, "three. CAFÉ au lait"),
]
ROWS += [
    (None, "Café au lait, solo!"),
    (6, "solo"),
    (6, "solo"),
    (7, random_text("long", 300_000) + " one two three"),
]

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id bigint, text string", *items)


@parametrize_join_strategy
def test_reports_matched_word_positions_and_item_ids(spark, limit):
    docs = make_documents(spark, ROWS).selectExpr("*", "'replaced' AS n_words")
    result = find_contamination(docs, make_benchmark(spark), 3, limit)
    assert_rows(
        result.selectExpr("doc_id", "n_words", "string(hit_words)", "string(item_ids)"),
        *[
            (1, 0, "[]", "[]"),
            (2, 0, "[]", "[]"),
            (3, 6, "[1, 2, 3, 4]", "[10, 9]"),
            (4, 4, "[]", "[]"),
        ],
        *[
            (5, 4, "[]", "[]"),
            (None, 4, "[0, 1, 2, 3]", "[3]"),
            (6, 1, "[0]", "[3]"),
            (6, 1, "[0]", "[3]"),
        ],
        (7, 300_003, "[300000, 300001, 300002]", "[10]"),
    )
    assert_passed_through(result)


@parametrize_join_strategy
def test_removes_contaminated_documents_or_spans(spark, limit):
    docs = make_documents(spark, ROWS[:7])
    docs_removed, spans_removed = (
        decontaminate(docs, make_benchmark(spark), mode, 3, limit)
        for mode in ("documents", "spans")
    )
    assert docs_removed.columns == spans_removed.columns == docs.columns
    clean_rows = [ROWS[0], ROWS[1], ROWS[3], ROWS[4]]
    assert_rows(docs_removed.select("doc_id", "text"), *clean_rows)
    assert_rows(
        spans_removed.select("doc_id", "text"),
        *clean_rows,
        (3, "Zero  five."),
        (None, "!"),
        (6, ""),
    )


def test_documents_are_scanned_once_and_not_shuffled(spark):
    plan = get_physical_plan(
        decontaminate(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"),
            make_benchmark(spark),
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    assert (
        decontaminate(
            make_documents(spark, ROWS[:7]), make_benchmark(spark, [])
        ).count()
        == 7
    )
