"""Raw input tables for the text jobs."""

from lakeloom.sources.inputs import InputTable
from lakeloom.sources.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
)

PRODUCT_CATALOG = InputTable(
    "product_catalog",
    build_schema(
        product_id=STRING,
        product_name=STRING,
        category=STRING,
        description=STRING,
        described_on=DATE,
        outdoor_label=BOOLEAN,
    ),
)
PRODUCT_REVIEWS = InputTable(
    "product_reviews",
    build_schema(
        review_id=BIGINT,
        product_id=STRING,
        store_id=STRING,
        customer_id=BIGINT,
        created_at=TIMESTAMP,
        stars=INT,
        review=STRING,
    ),
)
SUPPORT_MESSAGES = InputTable(
    "support_messages",
    build_schema(
        message_id=BIGINT,
        customer_id=BIGINT,
        received_at=TIMESTAMP,
        message=STRING,
        category_label=STRING,
    ),
)
WORD_LISTS = InputTable(
    "word_lists", build_schema(list_name=STRING, term=STRING, weight=INT)
)
