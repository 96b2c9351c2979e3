"""Ready-to-run text queries. Each takes a SparkSession and the raw data directory, and returns a DataFrame."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.demand.sales import SALES_REPORTS, get_latest_daily_sales
from lakeloom.functions.times import timestamp_ntz_literal
from lakeloom.functions.values import map_ranges_to_labels
from lakeloom.plans.sizing import spread
from lakeloom.sources.tables import Lakehouse
from lakeloom.text import prompts, support
from lakeloom.text.classifier import train_and_predict
from lakeloom.text.inputs import (
    PRODUCT_CATALOG,
    PRODUCT_REVIEWS,
    SUPPORT_MESSAGES,
    WORD_LISTS,
)
from lakeloom.text.lexicon import extract_fields, score_sentiment
from lakeloom.text.products import product_scorecard
from lakeloom.text.questions import classify_rows, extract_answers, flag_rows
from lakeloom.text.redaction import redact

# Classifiers are trained on texts before this timestamp; later texts are held out for evaluation.
TRAINING_CUTOFF = datetime(2026, 1, 1)

STARS_BY_SENTIMENT = {"neutral": (3, 3), "negative": (1, 2), "positive": (4, 5)}

# LLM prompt template applied to each product description.
OUTDOOR_PROMPT = "Is this product suitable for outdoor use? Product: {0}"

# LLM questions asked about each support message, keyed by output column.
MESSAGE_QUESTIONS = {
    "first_name": "What is the writer's first name?",
    "city": "Which city does the writer mention?",
    "is_question": "Does the writer ask a question, true or false?",
}


def _score_reviews(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    reviews = (
        PRODUCT_REVIEWS.read(spark, data_dir)
        .select("review_id", *extra_cols, "review")
        .distinct()
    )
    return score_sentiment(
        spread(reviews, "review_id"), "review", WORD_LISTS.read(spark, data_dir)
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return SUPPORT_MESSAGES.read(spark, data_dir).select("message_id", "message")


def review_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon-based score and sentiment of each review."""
    return _score_reviews(spark, data_dir)


def product_sentiment_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review sentiment, ratings and units sold for each catalog product."""
    reviews = _score_reviews(spark, data_dir, "product_id", "stars")
    sales = get_latest_daily_sales(SALES_REPORTS.read(spark, data_dir))
    return product_scorecard(PRODUCT_CATALOG.read(spark, data_dir), reviews, sales)


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict review sentiment with a model trained on earlier star ratings; ``unknown`` if a review has no words."""
    reviews = (
        PRODUCT_REVIEWS.read(spark, data_dir)
        .select("review_id", "created_at", "stars", "review")
        .distinct()
    )
    label = map_ranges_to_labels(col("stars"), STARS_BY_SENTIMENT, "unknown")
    is_training = col("created_at") < timestamp_ntz_literal(TRAINING_CUTOFF)
    predictions = train_and_predict(
        reviews, "review", label, list(STARS_BY_SENTIMENT), is_training, "sentiment"
    )
    return predictions.select("review_id", "in_training", "sentiment").fillna(
        "unknown", "sentiment"
    )


def support_message_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each message's category with a model trained on earlier hand-labelled messages."""
    messages = SUPPORT_MESSAGES.read(spark, data_dir)
    is_training = col("received_at") < timestamp_ntz_literal(TRAINING_CUTOFF)
    predictions = train_and_predict(
        messages,
        "message",
        col("category_label"),
        support.CATEGORIES,
        is_training,
        "category",
    )
    return predictions.select("message_id", "in_training", "category")


def product_outdoor_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's outdoor suitability with a model trained on earlier hand-labelled descriptions."""
    products = PRODUCT_CATALOG.read(spark, data_dir)
    is_training = col("described_on") < TRAINING_CUTOFF.date()
    predictions = train_and_predict(
        products,
        "description",
        col("outdoor_label"),
        [False, True],
        is_training,
        "is_outdoor",
    )
    return predictions.select("product_id", "product_name", "in_training", "is_outdoor")


def support_message_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages through keyword-based routing and return the routed messages table."""
    lake = Lakehouse.scratch(spark)
    support.route_messages(
        lake,
        SUPPORT_MESSAGES.stream(spark, data_dir),
        WORD_LISTS.read(spark, data_dir),
        once=True,
    )
    return lake.read(support.ROUTED_MESSAGES)


def support_message_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact names and postal addresses from each message."""
    return redact(
        _read_messages(spark, data_dir),
        "message",
        WORD_LISTS.read(spark, data_dir),
        ["NAME", "ADDRESS"],
    )


def support_message_contact_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact email addresses and phone numbers from each message, leaving names and postal addresses intact."""
    return redact(
        spread(_read_messages(spark, data_dir)),
        "message",
        WORD_LISTS.read(spark, data_dir),
        ["EMAIL", "PHONE"],
    )


def support_message_field_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first name and the first city mentioned in each message."""
    messages = spread(_read_messages(spark, data_dir), "message_id")
    fields = {"name": "first_name", "city": "city"}
    return extract_fields(messages, "message", WORD_LISTS.read(spark, data_dir), fields)


def prompt_batch_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the chat requests for the outdoor-use prompt, one per distinct description."""
    lake = Lakehouse.scratch(spark)
    prompts.prepare_requests(
        lake,
        PRODUCT_CATALOG.read(spark, data_dir),
        "product_id",
        OUTDOOR_PROMPT,
        "description",
    )
    requests = lake.read(prompts.REQUESTS)
    return requests.selectExpr(
        "prompt", "request_json", "uses AS products", "first_key AS first_product_id"
    )


def product_prompt_completions(
    spark: SparkSession, data_dir: str, model: prompts.LanguageModel
) -> DataFrame:
    """Return each product with the completion from ``model`` for the outdoor-use prompt."""
    products = PRODUCT_CATALOG.read(spark, data_dir)
    return prompts.run_prompts(
        Lakehouse.scratch(spark),
        products,
        "product_id",
        model,
        OUTDOOR_PROMPT,
        "description",
    )


def product_prompt_flags(
    spark: SparkSession, data_dir: str, model: prompts.LanguageModel
) -> DataFrame:
    """Use ``model`` to flag whether each product is suitable for outdoor use."""
    products = PRODUCT_CATALOG.read(spark, data_dir)
    return flag_rows(
        Lakehouse.scratch(spark),
        products,
        "product_id",
        model,
        OUTDOOR_PROMPT,
        "description",
    )


def support_prompt_categories(
    spark: SparkSession, data_dir: str, model: prompts.LanguageModel
) -> DataFrame:
    """Use ``model`` to assign each message a support category, zero-shot and without word lists."""
    messages = _read_messages(spark, data_dir)
    return classify_rows(
        Lakehouse.scratch(spark),
        messages,
        "message_id",
        model,
        "message",
        support.CATEGORIES,
    )


def review_prompt_sentiments(
    spark: SparkSession, data_dir: str, model: prompts.LanguageModel
) -> DataFrame:
    """Use ``model`` to classify each review's sentiment; null if the text is missing or the answer is invalid."""
    reviews = (
        PRODUCT_REVIEWS.read(spark, data_dir).select("review_id", "review").distinct()
    )
    predictions = classify_rows(
        Lakehouse.scratch(spark),
        reviews,
        "review_id",
        model,
        "review",
        list(STARS_BY_SENTIMENT),
    )
    return predictions.withColumnRenamed("category", "sentiment")


def support_prompt_fields(
    spark: SparkSession, data_dir: str, model: prompts.LanguageModel
) -> DataFrame:
    """Use ``model`` to extract the answers to ``MESSAGE_QUESTIONS`` from each support message."""
    lake = Lakehouse.scratch(spark)
    messages = _read_messages(spark, data_dir)
    column_types = {"is_question": "boolean"}
    return extract_answers(
        lake, messages, "message_id", model, "message", MESSAGE_QUESTIONS, column_types
    )
