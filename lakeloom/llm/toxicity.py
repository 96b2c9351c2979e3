"""Score toxicity using fuzzy lexicon matching and the context of each match.

The lexicon is learned from labelled documents and can be seeded by the caller. Words are matched by a Levenshtein
automaton intersected with the lexicon's trie. Each match is then classified by its context window: a match inside
quotation marks or near a reporting word counts as a mention, and one near "you" as a direct address. Logistic
regression turns the counts into a score. Its prior weights discount mentions and are updated from the labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    log,
    make_valid_utf8,
    row_number,
    when,
    xxhash64,
)

from lakeloom.llm.batches import (
    ALPHANUMERIC_MASK,
    TokenizedBatch,
    to_list_array,
    map_texts,
    split_batches,
    get_utf8_buffers,
)
from lakeloom.llm.corpus import (
    collect_examples,
    sample_labelled_examples,
    with_struct_fields,
)
from lakeloom.llm.steps import workspace

# Context words indicating that a term is being reported or discussed, or that it is addressed to the reader.
REPORTING_WORDS = (
    "called",
    "calling",
    "insult",
    "quote",
    "quoted",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "wrote",
)
ADDRESSING_WORDS = ("you", "your", "yours", "yourself", "yourselves")

# Model features and their prior weights, which apply in the absence of training labels.
FEATURES = (
    "constant",
    "any_term",
    "terms",
    "misspelled",
    "addressed",
    "mentioned",
    "length",
)
_PRIOR_WEIGHTS = np.array([-3.5, 2.0, 3.0, 3.0, 3.0, 0.5, 0.0])

# Minimum term lengths at which one and two edits are allowed, respectively.
_EDIT_DISTANCE_MIN_LENGTHS = (5, 9)
_MAX_STATES = 100_000

_VOTES_PER_DOCUMENT = 3

_OPENING_QUOTE_PATTERN = re.compile(rb"""(^|[\s(:])["'](?=\S)[^"\n]*$|(^|\n)>[^\n]*$""")
_CLOSING_QUOTE_PATTERN = re.compile(rb"""\S["'](\W|$)""")


class FuzzyLexicon:
    """Match words to lexicon terms, allowing for misspellings.

    Each automaton state holds the trie nodes whose prefix is within the allowed edit distance of the input so far,
    along with their distances. States and transitions are built lazily and cached, so most words cost a few lookups.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._reach = [len(_EDIT_DISTANCE_MIN_LENGTHS)]
        self._terms = {}
        for term in terms:
            node = 0
            for char in term:
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                    self._reach.append(0)
                node = self._children[node][char]
                self._reach[node] = max(self._reach[node], self.allowed_edits(term))
            self._terms[node] = term
        self._states: dict[frozenset, tuple] = {}
        self._start = self._state([(0, 0)])

    @staticmethod
    def allowed_edits(term: str) -> int:
        return sum(len(term) >= min_length for min_length in _EDIT_DISTANCE_MIN_LENGTHS)

    def match(self, word: str) -> tuple[int, str] | None:
        """Return ``(distance, term)`` for the closest term within its edit limit, or None; ties break alphabetically."""
        if len(self._states) > _MAX_STATES:
            self._states = {}
            self._start = self._state([(0, 0)])
        transitions, active_nodes, best_match = self._start
        for char in word:
            if not active_nodes:
                return None
            if char not in transitions:
                transitions[char] = self._state(self._read(active_nodes, char))
            transitions, active_nodes, best_match = transitions[char]
        return best_match

    def _read(self, active_nodes: frozenset, char: str) -> list[tuple[int, int]]:
        """Return the ``(node, edits)`` pairs reached by consuming ``char`` as an insertion, match or substitution."""
        insertions = [(node, edits + 1) for node, edits in active_nodes]
        return insertions + [
            (child, edits + (label != char))
            for node, edits in active_nodes
            for label, child in self._children[node].items()
        ]

    def _state(self, pending: list[tuple[int, int]]) -> tuple:
        """Get or create the state for the ``pending`` nodes and all nodes reachable from them by deletions."""
        distances: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < distances.get(node, self._reach[node] + 1):
                distances[node] = edits
                if edits < self._reach[node]:
                    pending.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        active_nodes = frozenset(distances.items())
        if active_nodes not in self._states:
            candidates = [
                (edits, self._terms[node])
                for node, edits in active_nodes
                if node in self._terms
            ]
            best_match = min(
                (
                    candidate
                    for candidate in candidates
                    if candidate[0] <= self.allowed_edits(candidate[1])
                ),
                default=None,
            )
            self._states[active_nodes] = ({}, active_nodes, best_match)
        return self._states[active_nodes]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier over lowercase, single-word ``terms``; ``ordinary_words`` allowlists benign fuzzy matches."""

    terms: tuple[str, ...]
    ordinary_words: frozenset[str] = frozenset()
    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS.tolist())
    window_words: int = 5
    reporting_words: tuple[str, ...] = REPORTING_WORDS
    addressing_words: tuple[str, ...] = ADDRESSING_WORDS

    def assess(self, text: Column | str) -> Column:
        """Return a struct column of ``score``, ``toxic_terms`` and ``evidence`` (the values of ``FEATURES``)."""

        def build_scorer():
            lexicon = FuzzyLexicon(self.terms)
            return lambda texts: self._assess(texts, lexicon)

        return map_texts(
            text,
            "score double, toxic_terms array<string>, evidence array<double>",
            build_scorer,
            size=2**22,
        )

    def _assess(self, texts: pa.Array, lexicon: FuzzyLexicon) -> pa.Array:
        texts = _normalise(texts)
        tokens = TokenizedBatch.split(texts, ALPHANUMERIC_MASK)
        buffers = get_utf8_buffers(texts)
        vocabulary = (word.decode() for word in tokens.vocabulary)
        row_indices = tokens.text_numbers()
        matches = [
            None if word in self.ordinary_words else lexicon.match(word)
            for word in vocabulary
        ]
        codes_by_feature = {
            feature: [set() for _ in range(len(texts))] for feature in FEATURES[2:-1]
        }
        terms = [set() for _ in range(len(texts))]
        for token_idx in np.flatnonzero(
            np.array([match is not None for match in matches], bool)[tokens.codes]
        ).tolist():
            row_idx = row_indices[token_idx]
            code = tokens.codes[token_idx]
            (edits, term), context_type = matches[code], self._read_window(
                tokens, buffers, row_idx, token_idx
            )
            if context_type is not None:
                codes_by_feature[context_type][row_idx].add(code)
            if context_type != "mentioned":
                terms[row_idx].add(term)
                codes_by_feature["misspelled" if edits else "terms"][row_idx].add(code)
        counts = np.array(
            [
                [len(codes) for codes in codes_by_row]
                for codes_by_row in codes_by_feature.values()
            ]
        )
        log_length = np.log1p(tokens.counts() / 1000)
        features = np.column_stack(
            [np.ones(len(texts)), counts[0] > 0, *np.log1p(counts), log_length]
        )
        columns = {
            "score": pa.array(_predict_probabilities(features, np.array(self.weights))),
            "toxic_terms": pa.array(
                [sorted(row_terms) for row_terms in terms], pa.list_(pa.string())
            ),
            "evidence": to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * len(FEATURES)
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _read_window(
        self,
        tokens: TokenizedBatch,
        buffers: tuple[np.ndarray, np.ndarray],
        row_idx: int,
        token_idx: int,
    ) -> str | None:
        """Classify a match by its context window as ``mentioned``, ``addressed`` (to the reader) or None."""
        (data, offsets), (low, high) = buffers, tokens.bounds[row_idx : row_idx + 2]
        window_start = token_idx - self.window_words
        window_end = token_idx + self.window_words + 1
        match_offset = tokens.starts[token_idx]
        prefix = data[
            (
                tokens.starts[window_start - 1]
                if window_start > low
                else offsets[row_idx]
            ) : match_offset
        ]
        remainder = data[
            match_offset : (
                tokens.starts[window_end] if window_end < high else offsets[row_idx + 1]
            )
        ]
        if _is_quoted(prefix.tobytes(), remainder.tobytes()):
            return "mentioned"
        context_words = {
            tokens.vocabulary[code].decode()
            for code in tokens.codes[
                max(window_start, low) : min(window_end, high)
            ].tolist()
        }
        if not context_words.isdisjoint(self.addressing_words):
            return "addressed"
        return None if context_words.isdisjoint(self.reporting_words) else "mentioned"


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    max_examples: int = 200_000,
    max_terms: int = 10_000,
    max_benign_words: int = 200_000,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``), adding up to ``max_terms`` learned terms to ``seed_terms``.

    Uses at most ``max_examples`` labelled documents and ignores null labels. The model also allowlists up to
    ``max_benign_words`` words that resemble a term but are not misspellings of it. With no labels, the model contains
    only the seed terms and the prior weights.
    """
    with workspace(docs.sparkSession) as materialize:
        examples = materialize(
            sample_labelled_examples(docs, labels, max_examples).withColumn(
                "text", make_valid_utf8("text")
            )
        )
        label_count_exprs = (
            expr("sum(label) AS toxic"),
            expr("sum(1 - label) AS clean"),
        )
        word_counts = materialize(
            _tokenize_examples(examples)
            .groupBy("word")
            .agg(*label_count_exprs)
            .filter("toxic + clean > 1")
        )
        learned_terms = (
            _select_predictive_words(examples, word_counts)
            .orderBy(desc("strength"), "word")
            .limit(max_terms)
        )
        terms = tuple(
            sorted(
                {
                    *(term.lower() for term in seed_terms),
                    *(row.word for row in learned_terms.collect()),
                }
            )
        )
        model = ToxicityModel(
            terms, _find_benign_fuzzy_matches(word_counts, terms, max_benign_words)
        )
        training_data = collect_examples(
            examples, model.assess("text")["evidence"], len(FEATURES)
        )
    return replace(model, weights=tuple(_fit_weights(*training_data).tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``toxic_terms`` (sorted, excluding terms that are only mentioned) and ``evidence``.

    Scoring uses the full text and no other column, so ids may be null and identical texts get identical scores. Null
    and empty texts score as texts with no matches. Other columns pass through, and empty input returns an empty result.
    """
    return with_struct_fields(docs, model.assess("text"))


def _normalise(texts: pa.Array) -> pa.Array:
    """Lowercase texts, convert double quotation marks to ASCII and replace other non-ASCII punctuation with spaces."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"«\pZ?|\pZ?»|[“”„]", '"')
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")


def _is_quoted(prefix: bytes, remainder: bytes) -> bool:
    """Return whether the match at the start of ``remainder`` is in a blockquote line or inside quotation marks."""
    opening_quote = _OPENING_QUOTE_PATTERN.search(prefix + remainder[:1])
    if opening_quote is None or opening_quote[2] is not None:
        return opening_quote is not None
    return (
        not _CLOSING_QUOTE_PATTERN.search(opening_quote[0])
        and _CLOSING_QUOTE_PATTERN.search(remainder) is not None
    )


def _tokenize_examples(examples: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = TokenizedBatch.split(_normalise(batch["text"]), ALPHANUMERIC_MASK)
            row_word_pairs = pc.unique(
                tokens.text_numbers() << 32 | tokens.codes
            ).to_numpy()
            words = pa.array(tokens.vocabulary, pa.string()).take(
                row_word_pairs & 2**32 - 1
            )
            yield batch.drop_columns("text").take(row_word_pairs >> 32).append_column(
                "word", words
            )

    rows = examples.select(col("doc_id").cast("long"), "label", "text")
    return rows.mapInArrow(tokenize_batches, "doc_id long, label int, word string")


def _select_predictive_words(examples: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return the words most predictive of toxicity, with their ``strength``.

    Strength is the log-likelihood ratio of a word's toxic rate against the base rate across all words. In a large
    vocabulary some words score highly by chance, and duplicates of a toxic document inflate all of its rare words. To
    correct for this, each toxic document votes for its top few words, and documents with identical votes count once.
    A term must rank first in at least two documents, or receive a vote and, after this deduplication, still exceed the
    maximum strength expected by chance for the vocabulary size.
    """
    summary_exprs = (
        "count(*)",
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(toxic + clean), 0) + 2)",
    )
    vocab_size, base_rate = word_counts.selectExpr(*summary_exprs).first()
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean + 0.1)
    is_high_precision = precision > (1 + base_rate) / 2
    strength = toxic * log(precision / base_rate) + clean * log(
        (1 - precision) / (1 - base_rate)
    )

    candidates = word_counts.filter(is_high_precision).select(
        "word", "clean", strength.alias("strength")
    )
    doc_candidates = _tokenize_examples(examples.filter("label = 1")).join(
        candidates, "word"
    )
    doc_window = Window.partitionBy("doc_id")
    doc_candidates = doc_candidates.withColumn(
        "rank", row_number().over(doc_window.orderBy(desc("strength"), "word"))
    )
    is_vote = col("rank") <= _VOTES_PER_DOCUMENT
    doc_candidates = doc_candidates.withColumn(
        "ballot", bit_xor(when(is_vote, xxhash64("word"))).over(doc_window)
    )
    vote_stats = doc_candidates.groupBy("word", "clean", "strength").agg(
        count_if(col("rank") == 1).alias("firsts"),
        bool_or(is_vote).alias("has_vote"),
        count_distinct("ballot").alias("toxic"),
    )
    return vote_stats.filter(
        (col("firsts") >= 2)
        | (col("has_vote") & is_high_precision & (strength > math.log(vocab_size + 1)))
    )


def _find_benign_fuzzy_matches(
    word_counts: DataFrame, terms: tuple[str, ...], max_words: int
) -> frozenset[str]:
    """Return the most frequent words that are inexact matches for a term but occur mostly in clean documents."""

    def build_matcher():
        lexicon = FuzzyLexicon(terms)
        return lambda words: pa.array(
            [(lexicon.match(word) or (0,))[0] > 0 for word in words.to_pylist()],
            pa.bool_(),
        )

    benign_matches = word_counts.filter("clean > greatest(toxic, 1)").filter(
        map_texts("word", "boolean", build_matcher)
    )
    top_matches = benign_matches.orderBy(desc("clean"), "word").limit(max_words)
    return frozenset(row.word for row in top_matches.collect())


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, with a unit-variance Gaussian prior around ``_PRIOR_WEIGHTS``."""
    weights = _PRIOR_WEIGHTS.copy()
    for _ in range(100):
        probabilities = _predict_probabilities(features, weights)
        gradient = features.T @ (probabilities - labels) + weights - _PRIOR_WEIGHTS
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
