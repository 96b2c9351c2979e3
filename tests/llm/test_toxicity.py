"""Test toxicity training and scoring. The insults used here are made up."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeloom.llm.toxicity import (
    FuzzyLexicon,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import assert_passed_through, make_documents, random_text
from tests.support import assert_rows, make_df

SEED_TERMS_MODEL = ToxicityModel(terms=("blockwit", "gnashbrain", "oaf"))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@given(
    st.lists(st.text("ab", min_size=1, max_size=11), max_size=12),
    st.lists(st.text("abé", max_size=12), max_size=20),
)
def test_fuzzy_lexicon_matches_brute_force(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [
        *words,
        *(term[1:] for term in terms),
        *(f"é{term[:-1]}" for term in terms),
    ]:
        distances = [(edit_distance(word, term), term) for term in terms]
        matches = [
            candidate
            for candidate in distances
            if candidate[0] <= FuzzyLexicon.allowed_edits(candidate[1])
        ]
        assert lexicon.match(word) == min(matches, default=None)


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "What a BLOCKWIT.",
        "you bl0ckwit",
        "You utter gnasbrein!",
        '"Fine," you oaf, "go."',
    ]
    abusive += ["I said you are an oaf"]
    harmless = [
        'A note read "what an oaf" there.',
        "The word blockwit is old.",
        "> you oaf\nBe kind.",
    ]
    harmless += ["« gnashbrain » dit-il", "An oak, a block and some wit."]
    texts = abusive + harmless
    rows = sorted(
        score_toxicity(
            make_documents(spark, enumerate(texts)), SEED_TERMS_MODEL
        ).collect()
    )
    assert [row.score >= 0.5 for row in rows] == [True] * len(abusive) + [False] * len(
        harmless
    )
    assert [row.toxic_terms for row in rows[1:3]] == [["blockwit"], ["gnashbrain"]]


def test_learns_toxic_terms_without_flagging_similar_benign_words(spark):
    """The first 40 documents duplicate one toxic text; its other words must not be learned as toxic terms."""
    endings = ["snarfle", "grobnik", "snarfle grobnik", *["snaffle"] * 7]
    rows = [
        (doc_id, f"{random_text(doc_id, 40)} {endings[doc_id % 10]}")
        for doc_id in range(40, 600)
    ]
    rows += [
        (doc_id, f"{random_text('copied', 40)} snarfle grobnik") for doc_id in range(40)
    ]
    label_rows = [
        (doc_id, int("snaffle" not in text)) for doc_id, text in rows if doc_id < 500
    ]
    docs = make_documents(spark, rows)
    labels = make_df(
        spark, "doc_id bigint, label int", *label_rows, (500, None), (None, 1)
    )
    model = train_toxicity_model(docs, labels)
    assert (
        {"grobnik", "snarfle"} <= set(model.terms)
        and len(model.terms) <= 4
        and "snaffle" in model.ordinary_words
    )
    held_out_rows = score_toxicity(docs.filter("doc_id >= 500"), model).collect()
    assert all(
        (row.score >= 0.5) == ("snaffle" not in row.text) for row in held_out_rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text("long", 200_000, "xyz") + " oaf"),
        (None, "oaf"),
        (4, "fine"),
        (4, "fine"),
    ]
    result = score_toxicity(
        make_documents(spark, rows).selectExpr("*", "'replaced' AS score"),
        SEED_TERMS_MODEL,
    )
    expected = [(1, False), (2, False), (3, True), (None, True), (4, False), (4, False)]
    assert_rows(result.selectExpr("doc_id", "score >= 0.5"), *expected)
    assert_passed_through(result)


def test_handles_empty_input(spark):
    model = train_toxicity_model(
        make_documents(spark, []), make_df(spark, "doc_id bigint, label int"), ["Oaf"]
    )
    assert model.terms == ("oaf",) and model.weights == pytest.approx(
        SEED_TERMS_MODEL.weights
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []
