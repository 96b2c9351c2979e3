"""Keyword-based routing of streaming support messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeloom.plans.sizing import spread
from lakeloom.sources.schema import BIGINT, STRING, TIMESTAMP, build_schema
from lakeloom.sources.tables import Lakehouse, ProgressMarker, TableSpec
from lakeloom.streaming.maintenance import start_maintenance_stream
from lakeloom.text.lexicon import categorize

DEFAULT_CATEGORY = "General Inquiry"
CATEGORIES = ("Billing", "Technical Support", "Account Management", DEFAULT_CATEGORY)

ROUTED_MESSAGES = TableSpec(
    "support.routed_messages",
    build_schema(
        message_id=BIGINT, received_at=TIMESTAMP, category=STRING, score=BIGINT
    ),
)


def route_messages(
    lake: Lakehouse,
    messages: DataFrame,
    word_lists: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    default_category: str = DEFAULT_CATEGORY,
    *,
    once: bool = False,
) -> StreamingQuery:
    """Categorize each streamed message by best keyword match and append it to ``ROUTED_MESSAGES`` exactly once."""
    routed_table = lake.table(ROUTED_MESSAGES)
    routed_table.create()

    def route_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        routed_table.append(
            categorize(
                spread(batch_df), "message", word_lists, categories, default_category
            ),
            mark=mark,
        )

    stream_df = messages.select("message_id", "received_at", "message")
    return start_maintenance_stream(
        routed_table, "support_messages", stream_df, route_batch, once=once
    )
