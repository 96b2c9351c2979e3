"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are stored
together, with one bit per language in every slot, so ANDing an n-gram's slots gives a bitmask of the languages that
contain it. Summing a language's bit over a text gives its hit count. Fuller filters have higher false positive rates,
so the expected false positives are subtracted before the languages are compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    make_valid_utf8,
    shiftright,
)

from lakeloom.llm.batches import (
    to_code_points,
    map_texts,
    lengths_to_offsets,
    split_batches,
    hash_windows,
)
from lakeloom.llm.corpus import in_sample, text_or_empty, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (3, 5)
_SLOT_BITS = 19
_NUM_HASHES = 2
_SPACE = ord(" ")

# An n-gram is added to a language's filter only if its frequency meets both an absolute threshold and one relative to
# its highest frequency in any language. The first keeps filters sparse; the second excludes quotes from other languages.
_MIN_FREQUENCY = 2e-6
_MIN_RELATIVE_FREQUENCY = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Per-language Bloom filters. ``slots`` has one row of bytes per slot, where bit i represents ``languages[i]``."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the estimated false positive rate of each language's Bloom filter."""
        fill_ratios = [
            np.mean(self.slots[:, bit // 8] >> bit % 8 & 1)
            for bit in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _NUM_HASHES

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``; see ``identify_language``."""
        letter_mask = _build_letter_mask()
        fp_rates = self.false_positive_rates()

        def predict_batch(texts: pa.Array) -> pa.Array:
            hits, totals = self._count_hits(texts, letter_mask)
            scores = (
                (hits / np.maximum(totals, 1)[:, None] - fp_rates)
                / np.maximum(1 - fp_rates, 1e-9)
            ).clip(0, 1)
            # The last column represents UNDETERMINED. argmax selects it only if the model has no languages.
            scores = np.column_stack([scores, np.zeros(len(texts))])
            best_indices = np.where(
                totals > 0, scores.argmax(axis=1), len(self.languages)
            )
            predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
            return pa.StructArray.from_arrays(
                [predictions, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
            )

        return map_texts(
            text, "lang_pred string, score double", lambda: predict_batch, size=2**17
        )

    def _count_hits(
        self, texts: pa.Array, letter_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hit count per language and its total n-gram count."""
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros(len(texts))
        for hashes, has_letter, offsets in _hash_ngrams(texts, letter_mask):
            language_masks = np.bitwise_and.reduce(
                [
                    self.slots.take(indices, axis=0)
                    for indices in _get_slot_indices(hashes)
                ]
            )
            language_masks *= has_letter[:, None]
            totals += np.add.reduceat(has_letter, offsets, dtype=np.int32)
            for bit in range(len(self.languages)):
                hits[:, bit] += np.add.reduceat(
                    language_masks[:, bit // 8] >> bit % 8 & 1, offsets, dtype=np.int32
                )
        return hits, totals


def train_language_model(
    docs: DataFrame, docs_per_language: int = 10_000
) -> LanguageModel:
    """Train the Bloom filters on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than ``docs_per_language`` documents are downsampled to roughly that many by hashing
    ``doc_id``. Only the fixed-size filters are collected to the driver.
    """
    labelled_df = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    doc_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"Cannot learn more than {MAX_LANGUAGES} languages.")
    languages = tuple(lang for lang, _ in doc_counts)
    slots = np.zeros((2**_SLOT_BITS, len(languages) // 8 + 1), np.uint8)
    if languages:
        language_bit = (array_position(lit(list(languages)), col("lang")) - 1).cast(
            "int"
        )
        sample_fraction = get(
            lit([docs_per_language / count for _, count in doc_counts]), language_bit
        )
        text = make_valid_utf8(text_or_empty()).alias("text")
        training_df = labelled_df.filter(in_sample(sample_fraction)).select(
            language_bit.alias("bit"), text
        )
        slot_table = _build_filter_slots(_select_frequent_ngrams(training_df)).toArrow()
        slots[slot_table["slot"].to_numpy(), slot_table["byte"].to_numpy()] = (
            slot_table["bits"].to_numpy()
        )
    return LanguageModel(languages, slots)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction (0 to 1) of the text's n-grams that match the predicted language.

    Prediction uses the full text and no other column, so null ids and duplicate rows are allowed. Text that is null or
    has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties are broken by most
    training documents, then by name. Other columns pass through, and empty input gives an empty result.
    """
    return with_struct_fields(docs, model.identify("text"))


def _build_letter_mask() -> np.ndarray:
    """Return a mask of which code points are letters, ending one code point past the last letter."""
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    return is_letter[: np.flatnonzero(is_letter)[-1] + 2]


def _hash_ngrams(
    texts: pa.Array, letter_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the n-gram hashes, a mask of those containing a letter, and the text offsets.

    Letters are lowercased, other characters become spaces, and texts are padded so that no n-gram spans two texts.
    """
    padding = " " * max(_NGRAM_ORDERS)
    padded_texts = [f"{padding}{text.lower()}{padding}" for text in texts.to_pylist()]
    code_points = to_code_points("".join(padded_texts))
    is_letter = letter_mask.take(code_points, mode="clip")
    code_points = np.where(is_letter, code_points, _SPACE).astype(np.uint64)
    offsets = lengths_to_offsets([len(text) for text in padded_texts])[:-1]
    for order in _NGRAM_ORDERS:
        num_ngrams = len(code_points) - order + 1
        has_letter = np.logical_or.reduce(
            [is_letter[shift : shift + num_ngrams] for shift in range(order)]
        )
        yield hash_windows(code_points, order), has_letter, offsets


def _get_slot_indices(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        hashes.view(np.int64) >> probe * _SLOT_BITS & 2**_SLOT_BITS - 1
        for probe in range(_NUM_HASHES)
    ]


def _select_frequent_ngrams(training_df: DataFrame) -> DataFrame:
    letter_mask = _build_letter_mask()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**21):
            for bit in pc.unique(batch["bit"]):
                texts = batch["text"].filter(pc.equal(batch["bit"], bit))
                for hashes, has_letter, _ in _hash_ngrams(texts, letter_mask):
                    ngrams, counts = np.unique(
                        hashes[has_letter].view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "bit": pa.repeat(bit, len(ngrams)),
                            "ngram": ngrams,
                            "uses": counts,
                        }
                    )

    counts_df = training_df.mapInArrow(count_ngrams, "bit int, ngram long, uses long")
    counts_df = counts_df.groupBy("bit", "ngram").agg(F.sum("uses").alias("uses"))
    totals_df = counts_df.groupBy("bit").agg(F.sum("uses").alias("total"))
    frequent_df = counts_df.join(broadcast(totals_df), "bit").withColumn(
        "frequency", col("uses") / col("total")
    )
    frequent_df = frequent_df.filter(col("frequency") >= _MIN_FREQUENCY)
    frequent_df = frequent_df.withColumn(
        "highest", F.max("frequency").over(Window.partitionBy("ngram"))
    )
    return frequent_df.filter(
        col("frequency") >= _MIN_RELATIVE_FREQUENCY * col("highest")
    )


def _build_filter_slots(ngrams_df: DataFrame) -> DataFrame:
    slot_indices = [
        shiftright("ngram", probe * _SLOT_BITS).bitwiseAND(2**_SLOT_BITS - 1)
        for probe in range(_NUM_HASHES)
    ]
    slots_df = ngrams_df.withColumn(
        "slot", explode(array(*slot_indices).cast("array<int>"))
    )
    by_byte = slots_df.groupBy("slot", shiftright("bit", 3).cast("byte").alias("byte"))
    return by_byte.agg(expr("smallint(bit_or(shiftleft(1, bit % 8)))").alias("bits"))
