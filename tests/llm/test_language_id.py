import numpy as np
import pytest

from lakeloom.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tests.llm.support import assert_passed_through, make_documents, random_text
from tests.support import assert_rows, make_df

# Ten synthetic languages, so that the bitmasks need two bytes. Adjacent languages have overlapping alphabets.
ALPHABETS = {f"l{i}": "abcdefghijklmnopqrsжзи"[2 * i : 2 * i + 4] for i in range(10)}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 150, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    rows += [(1, None, "l0"), (None, "abc", "l0"), (2, random_text(2, 50, "xyz"), None)]
    return train_language_model(
        make_df(spark, "doc_id bigint, text string, lang string", *rows),
        docs_per_language=15,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    texts = [
        random_text("unseen", 12, alphabet).title() for alphabet in ALPHABETS.values()
    ]
    rows = sorted(
        identify_language(make_documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.lang_pred for row in rows] == list(ALPHABETS) and all(
        row.score > 0.8 for row in rows
    )


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = (
        random_text(1, 20_000, ALPHABETS["l1"])
        + " "
        + random_text(2, 60_000, ALPHABETS["l9"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (None, "a"),
        (4, mixed_language_text),
        (5, "日本語"),
        (5, "日本語"),
    ]
    result = identify_language(
        make_documents(spark, rows).selectExpr("*", "'replaced' AS score"), model
    )
    assert_rows(
        result.selectExpr("doc_id", "lang_pred", "score > 0"),
        *[
            (1, "und", False),
            (2, "und", False),
            (3, "und", False),
            (None, "l0", True),
            (4, "l9", True),
        ],
        *[(5, "l0", False)] * 2,
    )
    assert_passed_through(result)


def test_false_positives_from_saturated_filter_do_not_change_prediction(spark, model):
    noise = (np.random.default_rng(0).random(len(model.slots)) < 0.9).astype(np.uint8)
    saturated_model = LanguageModel(
        model.languages, model.slots | np.column_stack([noise, 0 * noise])
    )
    half_known_text = (
        random_text(3, 300, ALPHABETS["l7"]) + " " + random_text(4, 300, "uvwxyz")
    )
    assert saturated_model.false_positive_rates()[0] > 0.8
    assert (
        identify_language(
            make_documents(spark, [(1, half_known_text)]), saturated_model
        )
        .first()
        .lang_pred
        == "l7"
    )


def test_handles_empty_inputs(spark, model):
    assert identify_language(make_documents(spark, []), model).collect() == []
    untrained_model = train_language_model(
        make_df(spark, "doc_id bigint, text string, lang string")
    )
    assert_rows(
        identify_language(make_documents(spark, [(1, "abc")]), untrained_model).select(
            "lang_pred", "score"
        ),
        ("und", 0),
    )
