"""Document quality scoring with random-indexing word vectors and a small MLP.

Random indexing (Kanerva, Kristofersson and Holst, 2000) assigns every word a fixed, sparse random index vector. A
word's vector is the sum of its neighbours' index vectors over the whole corpus, so words used in similar contexts get
similar vectors. This takes one pass, with partial sums merged across tasks. Each document is pooled into the mean and
standard deviation of its word vectors, which a two-layer network with temperature scaling maps to a probability.

Case and punctuation are preserved because they are strong quality signals. Every word in the corpus has its own vector,
keyed by a 64-bit hash. The vectors are materialised as a table because a large vocabulary would not fit in one process:
the most frequent words are broadcast, and the rest are joined to the texts that contain them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from lakeloom.llm.batches import (
    NON_WHITESPACE_MASK,
    TokenizedBatch,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    split_batches,
    iter_row_slices,
    get_utf8_buffers,
)
from lakeloom.llm.corpus import (
    collect_examples,
    sample_labelled_examples,
    generate_temp_column_name,
    text_or_empty,
)
from lakeloom.llm.steps import (
    Materializer,
    run_in_passes,
    assign_pass,
    choose_num_passes,
    stored,
    workspace,
)

_DIMENSIONS = 48
_NONZEROS = 4
_INT8_SUM_LIMIT = 2
_GATHER_BATCH_BYTES = 2**23
_NUM_FEATURES = 2 * _DIMENSIONS + 2
_POOLING_BATCH_SIZE = 2**14

# Maximum passes for aggregating and joining vectors, whose shuffle data is several times the size of the texts.
_SUMMING_PASSES = 3
_POOLING_PASSES = 5

# The two halves of the 128-bit text hash, used as the join key between texts and their results.
_DIGEST_COLUMNS = ["high", "low"]

_HIDDEN_UNITS = 48
_TRAINING_STEPS = 4000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the inputs and hidden activations (each with a bias column) and the logits."""
        ones = np.ones((len(features), 1))
        # Clip so that one feature far outside the training range cannot dominate the others.
        inputs = np.hstack([((features - self.centre) / self.scale).clip(-5, 5), ones])
        activations = np.hstack([np.maximum(inputs @ self.hidden, 0), ones])
        return inputs, activations, activations @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[2] / self.temperature)


@dataclass(frozen=True)
class WordVectors:
    """A ``table`` of (``word``, ``count``, ``sums``) rows, with frequent words and their sums broadcast as ``at_hand``.

    Executors keep each broadcast on disk, so all jobs reuse this one, and its sums stay packed.
    """

    table: DataFrame
    at_hand: Broadcast[tuple[pd.Index, pa.Array]]

    @property
    def vectors(self) -> np.ndarray:
        """The normalised vectors of the broadcast words."""
        return _unpack_unit_vectors(self.at_hand.value[1])

    def pooled(
        self,
        docs: DataFrame,
        result_type: str,
        postprocess: Callable[[np.ndarray], pa.Array],
        num_passes: int = 1,
    ) -> tuple[DataFrame, Column]:
        """Pool each text's word vectors and apply ``postprocess`` to the resulting features.

        Returns ``docs`` with temporary columns added, and the column that holds the result. Each pass processes a
        subset of the texts and materialises only their results, not the joined vectors.
        """
        broadcast_vectors = self.at_hand

        def extract_rare_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frequent_words, _ = broadcast_vectors.value
            for batch in split_batches(batches):
                words = TokenizedBatch.split(batch["text"], NON_WHITESPACE_MASK)
                hashes = _hash_vocabulary(words)
                rare_positions = np.flatnonzero(
                    (frequent_words.get_indexer(hashes) < 0).take(words.codes)
                )
                text_word_pairs = pd.unique(
                    words.text_numbers()[rare_positions] << 32
                    | words.codes[rare_positions]
                )
                yield batch.select(_DIGEST_COLUMNS).take(
                    text_word_pairs >> 32
                ).append_column("word", pa.array(hashes[text_word_pairs % 2**32]))

        def pool(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            frequent_words, sums = broadcast_vectors.value
            for texts, entries in batches:
                for row_slice in iter_row_slices(texts):
                    words = TokenizedBatch.split(texts[row_slice], NON_WHITESPACE_MASK)
                    rare_entries = entries[row_slice].flatten()
                    hashes = pd.Index(_hash_vocabulary(words))
                    batch_vectors = np.zeros((len(hashes), _DIMENSIONS), np.float32)
                    rows = frequent_words.get_indexer(hashes)
                    batch_vectors[rows >= 0] = _unpack_unit_vectors(
                        sums.take(rows[rows >= 0])
                    )
                    codes = hashes.get_indexer(rare_entries.field("word").to_numpy())
                    batch_vectors[codes[codes >= 0]] = _unpack_unit_vectors(
                        rare_entries.field("sums")
                    )[codes >= 0]
                    yield postprocess(_pool_word_vectors(words, batch_vectors))

        text = text_or_empty()
        join_keys = [generate_temp_column_name() for _ in _DIGEST_COLUMNS]
        result_col = generate_temp_column_name()
        digest = xxhash64(text), xxhash64(octet_length(text), text)
        texts = docs.select(*digest, make_valid_utf8(text)).toDF(
            *_DIGEST_COLUMNS, "text"
        )

        def run_pass(pass_index: int) -> DataFrame:
            # Both branches reuse this scan and shuffle, and duplicate texts look up their words only once.
            unique_texts = texts.where(
                assign_pass("high", num_passes) == pass_index
            ).dropDuplicates(_DIGEST_COLUMNS)
            rare_vectors = unique_texts.mapInArrow(
                extract_rare_words, "high long, low long, word long"
            ).join(self.table, "word")
            vectors_by_text = rare_vectors.groupBy(_DIGEST_COLUMNS).agg(
                collect_list(struct("word", "sums")).alias("entries")
            )
            joined = unique_texts.join(
                vectors_by_text.hint("merge"), _DIGEST_COLUMNS, "left"
            )
            return joined.select(
                *_DIGEST_COLUMNS, arrow_udf(pool, result_type)("text", "entries")
            ).toDF(*join_keys, result_col)

        keyed_docs = docs.withColumns(dict(zip(join_keys, digest)))
        return keyed_docs.join(
            run_in_passes(run_pass, num_passes, stored), join_keys, "left"
        ), col(result_col)


@dataclass(frozen=True)
class QualityModel:
    word_vectors: WordVectors
    network: MLPClassifier


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the network on ``labels`` (``doc_id``, ``label``: 1 if good).

    The network is trained on the driver, using the pooled vectors of at most ``max_examples`` labelled documents. Null
    labels are ignored. With no labels, every text scores 0.5.
    """
    vectors = learn_word_vectors(docs)

    def to_feature_lists(features: np.ndarray) -> pa.Array:
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * _NUM_FEATURES
        )

    labelled = sample_labelled_examples(docs, labels, max_examples)
    # Scale the pass count so each pass handles about as many texts as when scoring the full corpus.
    labelled_fraction = labelled.count() / max(docs.count(), 1)
    num_passes = max(
        round(labelled_fraction * choose_num_passes(docs, _POOLING_PASSES)), 1
    )
    examples = collect_examples(
        *vectors.pooled(labelled, "array<float>", to_feature_lists, num_passes),
        _NUM_FEATURES,
    )
    return QualityModel(vectors, fit_network(*examples, seed))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the whole text is of good quality.

    A null or empty text is scored as having no words. Only the text is read, so ids may be null and identical texts
    get the same score. Out-of-vocabulary words get a zero vector. Other columns pass through, and empty input
    produces an empty result.
    """
    vectors = model.word_vectors
    network = model.network
    num_passes = choose_num_passes(docs, _POOLING_PASSES)
    joined, score = vectors.pooled(
        docs,
        "double",
        lambda features: pa.array(network.probabilities(features)),
        num_passes,
    )
    return joined.withColumn("score", score).drop(
        *set(joined.columns) - set(docs.columns)
    )


def learn_word_vectors(docs: DataFrame, words_at_hand: int = 2**18) -> WordVectors:
    """Learn a unit vector for each word, or a zero vector for a word with no neighbours.

    The ``words_at_hand`` most frequent words are broadcast to avoid joining them. This does not affect the results.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _GATHER_BATCH_BYTES):
            words = TokenizedBatch.split(batch["text"], NON_WHITESPACE_MASK)
            hashes = _hash_vocabulary(words)
            codes = words.codes.astype(np.int64)
            random_bits = mix64(
                hashes.view(np.uint64) + np.arange(_NONZEROS, dtype=np.uint64)[:, None]
            )
            dimensions = (random_bits % _DIMENSIONS).astype(np.int8)
            signs = np.where(random_bits >> 63, 1, -1).astype(np.int32)
            sums = np.zeros(len(hashes) * _DIMENSIONS, np.int32)
            is_same_text = np.diff(words.text_numbers()) == 0
            left = codes[:-1][is_same_text]
            right = codes[1:][is_same_text]
            for row_offset, neighbour in (
                (left * _DIMENSIONS, right),
                (right * _DIMENSIONS, left),
            ):
                for dimension, sign in zip(dimensions, signs):
                    np.add.at(
                        sums,
                        row_offset + dimension.take(neighbour),
                        sign.take(neighbour),
                    )
            yield from _pack_word_vectors(
                hashes, np.bincount(codes), sums.reshape(-1, _DIMENSIONS)
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Rows for a batch's last word may continue in the next batch, so carry its totals over.
        carry = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty((0, _DIMENSIONS), np.int64),
        )
        for batch in filter(len, batches):
            current = (
                batch["word"].to_numpy(),
                batch["count"].to_numpy(),
                _unpack_sums(batch["sums"]),
            )
            hashes, counts, sums = map(np.concatenate, zip(carry, current))
            hashes, starts = np.unique(hashes, return_index=True)
            totals = (
                hashes,
                np.add.reduceat(counts, starts),
                np.add.reduceat(sums, starts),
            )
            yield from _pack_word_vectors(*(total[:-1] for total in totals))
            carry = [total[-1:] for total in totals]
        yield from _pack_word_vectors(*carry)

    spark = docs.sparkSession
    schema = "word long, count long, sums binary"
    num_passes = choose_num_passes(docs, _SUMMING_PASSES)
    texts = docs.select(
        xxhash64(text_or_empty()).alias("key"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )

    def aggregate_through_pass(pass_index: int, materialize: Materializer) -> DataFrame:
        """Merge this pass's sums with those of earlier passes, then delete the earlier intermediate table."""
        partial_sums = (
            texts.where(assign_pass("key", num_passes) == pass_index)
            .drop("key")
            .mapInArrow(compute_partial_sums, schema)
        )
        with workspace(spark) as materialize_temp:
            partial_sums = (
                partial_sums.union(
                    aggregate_through_pass(pass_index - 1, materialize_temp)
                )
                if pass_index
                else partial_sums
            )
            return materialize(
                partial_sums.repartition("word")
                .sortWithinPartitions("word")
                .mapInArrow(merge_partial_sums, schema)
            )

    table = aggregate_through_pass(num_passes - 1, stored)
    frequent_words = _select_most_frequent_words(table, words_at_hand).toArrow()
    vector_lookup = (
        pd.Index(frequent_words["word"].to_numpy()),
        frequent_words["sums"].combine_chunks(),
    )
    return WordVectors(table, spark.sparkContext.broadcast(vector_lookup))


def fit_network(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> MLPClassifier:
    """Fit the weights with Adam on 80% of the rows and calibrate the temperature on the rest (Guo et al., 2017)."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    weights = [
        rng.normal(0, num_features**-0.5, (num_features + 1, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS + 1),
    ]
    if not len(labels):
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), *weights)
    network = MLPClassifier(
        features.mean(axis=0), features.std(axis=0) + 1e-3, *weights
    )
    is_calibration = np.arange(len(labels)) % 5 == 4
    train_indices = np.flatnonzero(~is_calibration)
    first_moments = [np.zeros_like(layer) for layer in weights]
    second_moments = [np.zeros_like(layer) for layer in weights]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.choice(train_indices, _BATCH_ROWS)
        inputs, activations, logits = network.layers(features[batch_indices])
        errors = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        gradients = [
            inputs.T @ (np.outer(errors, network.output) * (activations > 0))[:, :-1],
            activations.T @ errors,
        ]
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * layer
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return replace(
        network,
        temperature=fit_temperature(
            network.layers(features[is_calibration])[2], labels[is_calibration]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Labels are smoothed as in Platt (1999), since perfectly classified data would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _hash_vocabulary(words: TokenizedBatch) -> np.ndarray:
    return (
        replace(words, codes=np.arange(len(words.vocabulary))).hashes().view(np.int64)
    )


def _select_most_frequent_words(table: DataFrame, max_words: int) -> DataFrame:
    """Return the top ``max_words`` words, prefiltering by count because one task merges all partitions' candidates."""
    min_count, cumulative_words = 0, 0
    for min_count, num_words in sorted(
        table.groupBy("count").agg(count("*")).collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words >= max_words:
            break
    return (
        table.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )


def _pack_word_vectors(
    hashes: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield word table batches with the sums packed in one of three encodings, distinguished by byte length.

    Most words are rare and have small, mostly zero sums. These use a sparse encoding, with one byte holding the index
    and value of each nonzero element. Other sums are dense: int8 if every element fits, otherwise int64.
    """
    max_abs = np.abs(sums).max(axis=1)
    nonzero_counts = np.count_nonzero(sums, axis=1)
    is_sparse = (max_abs <= _INT8_SUM_LIMIT) & (nonzero_counts < _DIMENSIONS)
    fits_int8 = max_abs < 128
    for mask, storage_dtype in (
        (is_sparse, np.int8),
        (fits_int8 & ~is_sparse, np.int8),
        (~fits_int8, np.int64),
    ):
        if mask.any():
            data = sums[mask].astype(storage_dtype).ravel()
            offsets = np.arange(mask.sum() + 1) * _DIMENSIONS
            if mask is is_sparse:
                indices = np.flatnonzero(data != 0)
                offsets = lengths_to_offsets(nonzero_counts[mask])
                data = (data[indices] + _INT8_SUM_LIMIT).view(
                    np.uint8
                ) * _DIMENSIONS + (indices % _DIMENSIONS).astype(np.uint8)
            packed_sums = to_binary_array(data, offsets).cast(pa.binary())
            yield pa.record_batch(
                {"word": hashes[mask], "count": counts[mask], "sums": packed_sums}
            )


def _unpack_sums(packed_sums: pa.Array, dtype: type = np.int64) -> np.ndarray:
    sums = np.zeros((len(packed_sums), _DIMENSIONS), dtype)
    lengths = np.diff(get_utf8_buffers(packed_sums)[1])
    for mask, storage_dtype in (
        (lengths == _DIMENSIONS, np.int8),
        (lengths > _DIMENSIONS, np.int64),
    ):
        if mask.any():
            sums[mask] = (
                get_utf8_buffers(packed_sums.filter(mask))[0]
                .view(storage_dtype)
                .reshape(-1, _DIMENSIONS)
            )
    is_sparse = lengths < _DIMENSIONS
    if is_sparse.any():
        shifted_values, indices = np.divmod(
            get_utf8_buffers(packed_sums.filter(is_sparse))[0], _DIMENSIONS
        )
        sums[np.repeat(np.flatnonzero(is_sparse), lengths[is_sparse]), indices] = (
            shifted_values.view(np.int8) - _INT8_SUM_LIMIT
        )
    return sums


def _unpack_unit_vectors(packed_sums: pa.Array) -> np.ndarray:
    sums = _unpack_sums(packed_sums, np.float32)
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return sums


def _pool_word_vectors(words: TokenizedBatch, word_vectors: np.ndarray) -> np.ndarray:
    """Return per-text features: vector mean and standard deviation, mean adjacent-word cosine, and log word count."""
    lengths = words.counts()[:, None]
    sums, square_sums = np.zeros((2, len(lengths), _DIMENSIONS))
    cosine_sums = np.zeros((len(lengths), 1))
    for i, (text_start, text_end) in enumerate(pairwise(words.bounds.tolist())):
        for start in range(text_start, text_end, _POOLING_BATCH_SIZE):
            with_lookahead = word_vectors.take(
                words.codes[start : min(start + _POOLING_BATCH_SIZE + 1, text_end)],
                axis=0,
            )
            vectors = with_lookahead[:_POOLING_BATCH_SIZE]
            sums[i] += vectors.sum(axis=0)
            square_sums[i] += np.einsum("ij,ij->j", vectors, vectors)
            cosine_sums[i] += np.einsum(
                "ij,ij->", with_lookahead[:-1], with_lookahead[1:]
            )
    counts = np.maximum(lengths, 1)
    std_devs = np.sqrt(np.maximum(square_sums / counts - (sums / counts) ** 2, 0))
    return np.hstack(
        [sums / counts, std_devs, cosine_sums / counts, np.log1p(lengths)]
    ).astype(np.float32)
