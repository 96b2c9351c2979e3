"""Builders for small test corpora, and brute-force reference implementations to check the operators against."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "text_hash",
    "bucket",
    "node",
    "root",
    "size",
    "line",
    "content",
    "key",
    "range",
    "start",
)


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced or deleted."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["", random_text((seed, position), 1, "qrstuvw")])
    return " ".join(filter(None, words))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding columns that collide with the operators' internal names."""
    docs = make_df(spark, "doc_id bigint, text string", *rows)
    return docs.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def assert_passed_through(result: DataFrame) -> None:
    assert {tuple(row) for row in result.select(*INTERNAL_COLUMN_NAMES).collect()} <= {
        INTERNAL_COLUMN_NAMES
    }


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_similar(a: set, b: set, threshold_percent: int = 80) -> bool:
    return bool(a) and 100 * len(a & b) >= threshold_percent * len(a | b)
