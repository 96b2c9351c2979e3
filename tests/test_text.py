"""Tests for classifier holdout accuracy, redaction and batch prompting. All texts and contact data are synthetic."""

import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col, expr

from lakeloom.text import prompts, queries, questions, support
from lakeloom.text.classifier import train_and_predict
from lakeloom.text.expected_sql import REDACTED_MESSAGES
from lakeloom.text.inputs import SUPPORT_MESSAGES, WORD_LISTS
from lakeloom.text.redaction import redact
from tests.odd_tables import LISTS
from tests.rows import at
from tests.support import (
    assert_matches_sql,
    assert_rows,
    row_multiset,
    append_raw_file,
    make_df,
    run_sql,
    stopped_before_publishing,
)

# SQL fragments selecting the ID, text, timestamp and ground-truth label of each dataset.
REVIEWS = """review_id, review, created_at,
    MAP {1: 'negative', 2: 'negative', 3: 'neutral', 4: 'positive', 5: 'positive'}[stars] FROM product_reviews"""
MESSAGES = "message_id, message, received_at, category_label FROM support_messages"
PRODUCTS = "product_id, description, described_on, outdoor_label FROM product_catalog"


@pytest.fixture
def word_lists(spark):
    entries = (
        (name, *entry) for name, terms in LISTS.items() for entry in terms.items()
    )
    return make_df(spark, WORD_LISTS.schema, *entries)


@pytest.mark.parametrize(
    ("query", "columns", "least_accuracy"),
    [
        (queries.review_sentiment_model, REVIEWS, 0.68),
        (queries.support_message_classifier, MESSAGES, 0.85),
        (queries.product_outdoor_flag, PRODUCTS, 0.8),
    ],
    ids=["reviews", "messages", "products"],
)
def test_classifier_accuracy_on_time_based_holdout(
    spark, data_dir, query, columns, least_accuracy
):
    sql = rf"""SELECT id, label, time < '2026-01-01' AS early, regexp_matches(text, '[\pL\pN]') AS usable
        FROM (SELECT DISTINCT {columns}) texts(id, text, time, label)"""
    expected_by_id = {row["id"]: row for row in run_sql(data_dir, sql).to_pylist()}
    rows = query(spark, data_dir).collect()
    assert sorted(row[0] for row in rows) == sorted(expected_by_id)
    label_matches = []
    for row in rows:
        expected = expected_by_id[row[0]]
        is_labeled_example = expected["usable"] and expected["label"] is not None
        assert row.in_training == bool(is_labeled_example and expected["early"])
        assert (row[-1] in (None, "unknown")) == (not expected["usable"])
        if is_labeled_example and expected["early"] is False:
            label_matches.append(row[-1] == expected["label"])
    assert (
        len(label_matches) >= 50
        and sum(label_matches) / len(label_matches) >= least_accuracy
    )


@pytest.mark.parametrize(
    "may_train", ["true", "label = 'road'", "label = 'room'", "false"]
)
def test_predictions_are_case_insensitive_regardless_of_training_set_size(
    spark, may_train
):
    rows = [
        ("Straße", "road"),
        ("sofa", "room"),
        ("STRASSE", None),
        ("?", "road"),
        (None, "road"),
        ("sofa", "other"),
    ]
    df = make_df(spark, "text string, label string", *rows)
    predictions_df = train_and_predict(
        df, "text", col("label"), ["room", "road"], expr(may_train), "guess"
    )
    predictions = dict(predictions_df.select("text", "guess").collect())
    assert predictions["Straße"] == predictions["STRASSE"] is not None
    assert predictions["?"] is predictions[None] is None


@pytest.mark.parametrize(
    ("categories", "expected"),
    [
        (["NAME"], ("[NAME], 12 Mill, [NAME]@example.test, (555) 010-0199", 2)),
        (["ADDRESS"], ("Ada Quill, [ADDRESS], ada@example.test, (555) 010-0199", 1)),
        (["PHONE", "NAME", "EMAIL"], ("[NAME], 12 Mill, [EMAIL], [PHONE]", 1, 1, 1)),
    ],
)
def test_redacts_only_requested_categories(spark, word_lists, categories, expected):
    df = make_df(
        spark,
        "id int, text string",
        (1, "Ada Quill, 12 Mill, ada@example.test, (555) 010-0199"),
    )
    assert_rows(redact(df, "text", word_lists, categories), (1, *expected))
    with pytest.raises(ValueError, match="PASSPORT"):
        redact(df, "text", word_lists, [*categories, "PASSPORT"])


def test_redaction_matches_reference_sql_for_all_short_token_sequences(spark, tmp_path):
    list_name_by_term = {
        "ada": "first_name",
        "7": "last_name",
        "mill": "street",
        "5": "street",
        "ely": "city",
    }
    fragments = [
        token + separator
        for token in ("Ada", "7", "Mill", "5", "Ely", "12", "")
        for separator in (" ", ".")
    ]
    texts = ("".join(sequence)[:-1] for sequence in product(fragments, repeat=3))
    append_raw_file(
        tmp_path,
        WORD_LISTS,
        *((name, term, 1) for term, name in list_name_by_term.items()),
    )
    messages = (
        (message_id, 1, at("2025-01-01"), text, None)
        for message_id, text in enumerate(texts)
    )
    raw_dir = append_raw_file(tmp_path, SUPPORT_MESSAGES, *messages)
    assert_matches_sql(
        queries.support_message_redaction(spark, raw_dir), raw_dir, REDACTED_MESSAGES
    )


def test_redacts_common_phone_and_email_formats(spark, word_lists):
    phones = ["2125550123", "+12125550123", "1-212-555-0123"]
    phones += ["+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958"]
    expected = {f"Call {phone}.": "Call [PHONE]." for phone in phones}
    expected |= {"o'neil@example.test": "[EMAIL]", "'ada@example.test'": "'[EMAIL]'"}
    expected |= {
        text: text
        for text in (
            "On 2025-01-02, order 123456 cost 1234.50.",
            "01.02.2025",
            "1234567890123456",
        )
    }
    df = make_df(spark, "original string, text string", *zip(expected, expected))
    assert_rows(
        redact(df, "text", word_lists, ["EMAIL", "PHONE"]).select(
            "original", "redacted"
        ),
        *expected.items(),
    )


def test_contact_redaction_masks_all_contacts_and_preserves_other_text(spark, data_dir):
    messages = dict(
        SUPPORT_MESSAGES.read(spark, data_dir).select("message_id", "message").collect()
    )
    rows = queries.support_message_contact_redaction(spark, data_dir).collect()
    assert (
        len(rows) == len(messages)
        and any(row.email_count for row in rows)
        and any(row.phone_count for row in rows)
    )
    for row in rows:
        text, email_count = re.subn(
            r"[\w.+-]+@[\w-]+(\.[\w-]+)+", "[EMAIL]", messages[row.message_id] or ""
        )
        text, phone_count = re.subn(r"\b\d{3}-\d{4}\b", "[PHONE]", text)
        assert (row.redacted or "", row.email_count, row.phone_count) == (
            text,
            email_count,
            phone_count,
        )


def test_messages_are_routed_exactly_once_despite_interruption(
    spark, lake, tmp_path, word_lists
):
    def append_and_route(message_id, text):
        raw_dir = append_raw_file(
            tmp_path, SUPPORT_MESSAGES, (message_id, None, at("2025-01-01"), text, None)
        )
        support.route_messages(
            lake, SUPPORT_MESSAGES.stream(spark, raw_dir), word_lists, once=True
        )

    append_and_route(1, "invoice")
    with stopped_before_publishing(support.ROUTED_MESSAGES.name):
        append_and_route(2, "error")
    append_and_route(3, None)
    routed_df = lake.read(support.ROUTED_MESSAGES).drop("received_at")
    assert_rows(
        routed_df,
        (1, "Billing", 2),
        (2, "Technical Support", 2),
        (3, "General Inquiry", 0),
    )


def reversing_model(name="reverser", fails_on=None, failure=RuntimeError):
    """Return a stub model that echoes each prompt and then responds with the reversed prompt."""

    def generate(chats):
        batch_prompts = [chat[0]["content"] for chat in chats]
        if fails_on in batch_prompts:
            raise failure("the model went away")
        return [f"user: {prompt}\n{prompt[::-1]}" for prompt in batch_prompts]

    return prompts.LanguageModel(
        name, lambda: generate, batch_size=3, echoes_prompt=True
    )


def test_completion_deduplicates_prompts_and_retries_only_failed_requests(spark, lake):
    df = make_df(
        spark,
        "id int, topic string",
        *((n, str(n % 20)) for n in range(50)),
        (50, None),
    )
    completions_df = prompts.run_prompts(
        lake, df, "id", reversing_model(fails_on="Say 3!"), "Say {0}!", "topic"
    )
    assert_rows(
        completions_df.filter("completion IS NULL").select("id"),
        (3,),
        (23,),
        (43,),
        (50,),
    )
    assert_rows(
        prompts.get_failed_requests(lake, "reverser").select("error"),
        ("RuntimeError: the model went away",),
    )
    assert prompts.complete_requests(lake, reversing_model()) == 1
    assert prompts.get_failed_requests(lake, "reverser").isEmpty()
    assert prompts.complete_requests(lake, reversing_model()) == 0
    assert prompts.complete_requests(lake, reversing_model("another")) == 20
    expected = {(n, f"Say {n % 20}!"[::-1]): 1 for n in range(50)} | {(50, None): 1}
    assert (
        row_multiset(
            prompts.get_completions_by_row(lake, "reverser"), "id", "completion"
        )
        == expected
    )


def test_committed_batches_survive_job_crash(spark, lake):
    df = make_df(spark, "id int, topic string", *((n, str(n)) for n in range(20)))
    crashing_model = replace(
        reversing_model(fails_on="Say 3!", failure=SystemExit), requests_per_commit=5
    )
    with pytest.raises(Exception, match="the model went away"):
        prompts.run_prompts(lake, df, "id", crashing_model, "Say {0}!", "topic")
    committed_count = lake.read(prompts.COMPLETIONS).count()
    assert 0 < committed_count < 20
    assert prompts.complete_requests(lake, reversing_model()) == 20 - committed_count


def test_answers_are_typed_and_null_when_unparseable(spark, lake):
    replies = [
        "Yes.",
        " no, never",
        "Not sure",
        '"billing".',
        'Here: {"name": "Ada", "age": 36} Anything else?',
        None,
    ]
    df = make_df(spark, "id int, text string", *enumerate(replies))
    # Stub model that returns the input text embedded in the prompt.
    echo_model = prompts.LanguageModel(
        "parrot",
        lambda: lambda chats: [c[0]["content"].split("Text: ")[1] for c in chats],
    )

    def drop_unanswered(result_df):
        assert result_df.count() == len(replies)
        return result_df.dropna("all", subset=result_df.columns[1:])

    assert_rows(
        drop_unanswered(
            questions.flag_rows(lake, df, "id", echo_model, "Text: {0}", "text")
        ),
        (0, True),
        (1, False),
    )
    assert_rows(
        drop_unanswered(
            questions.classify_rows(
                lake, df, "id", echo_model, "text", ["Billing", "{1}"]
            )
        ),
        (3, "Billing"),
    )
    field_questions = {"name": "Who?", "age": "How old?", "city": "Where?"}
    assert_rows(
        drop_unanswered(
            questions.extract_answers(
                lake, df, "id", echo_model, "text", field_questions
            )
        ),
        (4, "Ada", "36", None),
    )
    typed_df = questions.extract_answers(
        lake,
        df,
        "id",
        echo_model,
        "text",
        field_questions,
        {"name": "date", "age": "int"},
    )
    assert_rows(drop_unanswered(typed_df), (4, None, 36, None))
