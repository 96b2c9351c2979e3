import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm.pieces import (
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from lakeloom.llm.queries import piece_round_trip
from tests.llm.support import assert_passed_through, make_documents, random_text
from tests.support import assert_rows, make_df, run_sql

# Runs of spaces or of a single letter produce tied merge scores, and some exceed the matrix width.
TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        " " * 37,
        "a" * 30,
        "the",
        "ing" * 9,
        "\n",
        "▁",
        "<s>",
        "<0x41>",
        "=" * 25,
        "中文",
        "🙂",
        "\0",
    ]
)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(load_piece_model())


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=8), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoder_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(texts)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == encoder.library.encode(texts)


def test_round_trip_query_matches_reference_tokenizer(spark, data_dir, encoder):
    def build_expected_row(doc_id, text):
        ids = encoder.library.encode(text, add_eos=True)
        texts = " ".join(map(str, ids)), encoder.library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    table = run_sql(data_dir, "SELECT doc_id, text FROM documents").to_pydict()
    assert_rows(
        piece_round_trip(spark, data_dir), *map(build_expected_row, *table.values())
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "  two  spaces "),
        (3, "é"),
        (3, "é"),
        (4, random_text(4, 100_000)),
        (5, "a" * 50_000),
    ]
    docs = make_documents(spark, rows).selectExpr("*", "'replaced' AS ids")
    model = load_piece_model()
    encoded = encode_pieces(docs, model, check_every=1)
    assert_rows(
        encoded.select("doc_id", decode_pieces("ids", model)),
        *((doc_id, text or "") for doc_id, text in rows),
    )
    assert_rows(
        encoded.filter("doc_id < 3").selectExpr("string(ids)"), ("[2]",), ("[2]",)
    )
    assert_rows(
        encode_pieces(docs.filter("doc_id = 1"), model, add_end=False).selectExpr(
            "size(ids)"
        ),
        (0,),
    )
    assert_rows(
        make_df(spark, "ids array<int>", (None,), ([1, 2],)).select(
            decode_pieces("ids", model)
        ),
        ("",),
        ("",),
    )
    assert_passed_through(encoded)


def test_mismatch_with_reference_tokenizer_fails_job(spark, monkeypatch):
    monkeypatch.setattr(PieceEncoder, "_ids_of", lambda self, symbol: [0])
    with pytest.raises(Exception, match="encodes a text differently"):
        encode_pieces(
            make_documents(spark, [(1, "text")]), load_piece_model()
        ).collect()


def test_mismatch_anywhere_in_batch_fails_job(spark, monkeypatch):
    class FaultyEncoder(PieceEncoder):
        def encode(self, texts):
            return super().encode([text.replace("unusual", "other") for text in texts])

    monkeypatch.setattr("lakeloom.llm.pieces.PieceEncoder", FaultyEncoder)
    docs = make_documents(spark, enumerate(["plain", "unusual", "plain"])).coalesce(1)
    with pytest.raises(Exception, match="encodes a text differently"):
        encode_pieces(docs, load_piece_model()).collect()


def test_handles_empty_input(spark):
    assert encode_pieces(make_documents(spark, []), load_piece_model()).collect() == []
