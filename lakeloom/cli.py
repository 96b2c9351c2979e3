"""Command-line entry points for scheduled jobs. Each job is safe to rerun after an interruption."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeloom.customers import history, replica
from lakeloom.customers.inputs import (
    CUSTOMER_CHANGE_LOG,
    CUSTOMER_SNAPSHOTS,
    get_latest_snapshot,
)
from lakeloom.demand import evaluation, features, forecasting
from lakeloom.demand.refresh import maintain_views
from lakeloom.demand.sales import SALES_REPORTS, load_daily_sales
from lakeloom.search import index, ranking
from lakeloom.search.documents import Extractors
from lakeloom.search.extractors import HTML_EXTRACTOR
from lakeloom.search.inputs import DOCUMENT_FILES, SEARCH_QUERIES
from lakeloom.session import build_session
from lakeloom.sources.schema import create_local_dataframe
from lakeloom.sources.tables import Lakehouse, TableNotFound
from lakeloom.streaming.maintenance import repeat
from lakeloom.taxi import gold, streams, warehouse
from lakeloom.taxi.silver import SILVER_TRIPS
from lakeloom.taxi.zones import SILVER_ZONES
from lakeloom.text.inputs import PRODUCT_REVIEWS, SUPPORT_MESSAGES, WORD_LISTS
from lakeloom.text.lexicon import score_sentiment
from lakeloom.text.redaction import WORD_LIST_CATEGORIES, PATTERN_CATEGORIES, redact
from lakeloom.text.support import route_messages

Arguments = argparse.Namespace


def build_warehouse(lake: Lakehouse, args: Arguments) -> None:
    """Load landing files into bronze and silver, and rebuild the star schema with natural keys."""
    warehouse.build_warehouse(lake.spark, args.input, lake.root)


def refresh_warehouse(lake: Lakehouse, args: Arguments) -> None:
    """Load landing files into bronze and silver, and refresh the star schema with sequential surrogate keys."""
    warehouse.load_silver(lake, args.input)
    gold.refresh_gold(lake, lake.read(SILVER_TRIPS), lake.read(SILVER_ZONES))


def check_warehouse(lake: Lakehouse, args: Arguments) -> None:
    """Run the data quality tests on the star schema and exit with an error if any fail."""
    failed_tests = gold.run_gold_tests(lake).filter("status = 'fail'").collect()
    if failed_tests:
        raise SystemExit(
            "\n".join(
                f"{t.model}.{t.column_name}: {t.failures} fail {t.test}"
                for t in failed_tests
            )
        )


def clean_trips(lake: Lakehouse, args: Arguments) -> StreamingQuery | None:
    """Apply bronze loads and deletes to the deduplicated trip table."""
    return streams.follow_bronze(lake, once=not args.follow)


def replicate_customers(lake: Lakehouse, args: Arguments) -> StreamingQuery:
    """Merge new change log rows into the customer replica."""
    replica.seed_replica(
        lake, get_latest_snapshot(CUSTOMER_SNAPSHOTS.read(lake.spark, args.input))
    )
    return replica.replicate(
        lake, CUSTOMER_CHANGE_LOG.stream(lake.spark, args.input), once=not args.follow
    )


def customer_history(lake: Lakehouse, args: Arguments) -> None:
    """Write the customer version history and merge the snapshots into the customer dimension."""
    snapshots = CUSTOMER_SNAPSHOTS.read(lake.spark, args.input)
    history.write_history(
        lake,
        get_latest_snapshot(snapshots),
        CUSTOMER_CHANGE_LOG.read(lake.spark, args.input),
    )
    history.merge_customer_dimension(lake, snapshots)


def build_features(lake: Lakehouse, args: Arguments) -> None:
    """Load the daily sales, publish both feature views and store the training set."""
    features.build_training_set(
        lake, load_daily_sales(lake, SALES_REPORTS.read(lake.spark, args.input))
    )


def refresh_features(lake: Lakehouse, args: Arguments) -> StreamingQuery:
    """Refresh both feature views from new sales reports."""
    return maintain_views(
        lake, SALES_REPORTS.stream(lake.spark, args.input), once=not args.follow
    )


def train_forecaster(lake: Lakehouse, args: Arguments) -> None:
    """Fit the forecaster on the stored training set and register it."""
    forecasting.train(lake, args.model_version)


def compare_forecasters(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Cross-validate the forecasters and register each with its error metric."""
    return evaluation.compare_forecasters(
        lake, lake.read(features.TRAINING_SET), version=args.model_version
    )


def forecast(lake: Lakehouse, args: Arguments) -> None:
    """Forecast demand for every product and store on a given date (default: today in UTC)."""
    forecasting.daily_forecast(
        lake, args.date, since=args.since, version=args.model_version
    )


def route_support(lake: Lakehouse, args: Arguments) -> StreamingQuery:
    """Route new support messages by keyword."""
    messages = SUPPORT_MESSAGES.stream(lake.spark, args.input)
    word_lists = WORD_LISTS.read(lake.spark, args.input)
    return route_messages(lake, messages, word_lists, once=not args.follow)


def redact_messages(lake: Lakehouse, args: Arguments) -> None:
    """Replace PII in support messages with placeholders and store the result."""
    messages = SUPPORT_MESSAGES.read(lake.spark, args.input).select(
        "message_id", "received_at", "message"
    )
    word_lists = WORD_LISTS.read(lake.spark, args.input)
    lake.table("support.redacted_messages").replace(
        redact(messages, "message", word_lists, args.categories)
    )


def score_reviews(lake: Lakehouse, args: Arguments) -> None:
    """Compute and store lexicon-based sentiment for each review."""
    reviews = (
        PRODUCT_REVIEWS.read(lake.spark, args.input)
        .select("review_id", "product_id", "review")
        .distinct()
    )
    word_lists = WORD_LISTS.read(lake.spark, args.input)
    lake.table("reviews.sentiment").replace(
        score_sentiment(reviews, "review", word_lists)
    )


def _build_extractors(args: Arguments) -> Extractors:
    return HTML_EXTRACTOR | ({".pdf": args.pdf_extractor} if args.pdf_extractor else {})


def build_index(lake: Lakehouse, args: Arguments) -> None:
    """Index the text, Markdown and HTML files in a directory, plus PDF files if a PDF extractor is provided."""
    index.build_search_index(lake.spark, args.input, lake.root, _build_extractors(args))


def refresh_index(lake: Lakehouse, args: Arguments) -> DataFrame | StreamingQuery:
    """Sync the search index with a document directory or an uploads table."""
    if DOCUMENT_FILES.exists(lake.spark, args.input):
        uploads = DOCUMENT_FILES.stream(lake.spark, args.input)
        extractors = _build_extractors(args)
        return index.maintain_search_index(
            lake, uploads, args.input, extractors=extractors, once=not args.follow
        )
    sync = partial(
        index.sync_search_index,
        lake.spark,
        args.input,
        lake.root,
        _build_extractors(args),
    )
    return (
        repeat(lake.spark, sync, timedelta(hours=1))
        if args.follow
        else sync().groupBy("outcome").count()
    )


def search(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Show the top ten passages for a query, using keyword search, or hybrid search if given an embedding model."""
    queries = create_local_dataframe(
        lake.spark, [(1, args.text, args.language)], SEARCH_QUERIES.schema
    )
    model = args.embedding
    hits = (
        ranking.hybrid_search(lake, queries, model)
        if model
        else ranking.keyword_search(lake, queries)
    )
    return (
        ranking.with_passages(lake, hits)
        .orderBy("hit_rank")
        .select("hit_rank", "score", "file_url", "chunk")
    )


def rewrite(lake: Lakehouse, args: Arguments) -> None:
    """Rewrite a table to compact small files left by appends. Do not run concurrently with the job that writes it."""
    table = lake.table(args.table)
    table.append(table.read(), replacing=table.partitions)


_OPTIONS = {
    "--input": {
        "required": True,
        "help": "the landing folder, or the folder of raw tables",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep running and take new rows as they come",
    },
    "--model-version": {"default": features.VERSION},
    "--date": {"type": date.fromisoformat},
    "--since": {
        "type": date.fromisoformat,
        "help": "also score the dates from this one on",
    },
    "--categories": {
        "nargs": "+",
        "choices": WORD_LIST_CATEGORIES | PATTERN_CATEGORIES,
        "default": ["NAME", "ADDRESS"],
    },
    "--pdf-extractor": {
        "type": pkgutil.resolve_name,
        "help": "module:name of a function from bytes to Markdown",
    },
    "--embedding": {
        "type": pkgutil.resolve_name,
        "help": "module:name of an EmbeddingModel",
    },
    "--language": {"help": "show only passages in this language"},
    "text": {},
    "table": {"help": "a dotted name, such as silver.trip_data"},
}
_COMMANDS: dict[
    Callable[[Lakehouse, Arguments], DataFrame | StreamingQuery | None], Sequence[str]
] = {
    build_warehouse: ["--input"],
    refresh_warehouse: ["--input"],
    check_warehouse: [],
    clean_trips: ["--follow"],
    replicate_customers: ["--input", "--follow"],
    customer_history: ["--input"],
    build_features: ["--input"],
    refresh_features: ["--input", "--follow"],
    train_forecaster: ["--model-version"],
    compare_forecasters: ["--model-version"],
    forecast: ["--date", "--since", "--model-version"],
    route_support: ["--input", "--follow"],
    redact_messages: ["--input", "--categories"],
    score_reviews: ["--input"],
    build_index: ["--input", "--pdf-extractor"],
    refresh_index: ["--input", "--pdf-extractor", "--follow"],
    search: ["--language", "--embedding", "text"],
    rewrite: ["table"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--lake", required=True, help="the root folder of the stored tables"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"lakeloom {args.job.__name__}"
    )
    try:
        result = args.job(Lakehouse(spark, args.lake), args)
    except TableNotFound as error:
        raise SystemExit(str(error)) from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(truncate=100)
