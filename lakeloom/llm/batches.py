"""Vectorized text processing in Python workers, on Arrow batch slices small enough to fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 2**20


def build_word_byte_mask(*separators: Iterable[int]) -> np.ndarray:
    """Build a 256-entry lookup table that is true for every byte not in ``separators``."""
    return ~np.isin(np.arange(256), [byte for group in separators for byte in group])


NON_WHITESPACE_MASK = build_word_byte_mask(b" \t\n\v\f\r")

# Matches digits, a-z and all non-ASCII bytes. Assumes lowercased text.
ALPHANUMERIC_MASK = build_word_byte_mask(
    range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80)
)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and zero-based offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array with elements delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_row_slices(*columns: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices, each covering about ``size`` bytes across the given text columns."""
    starts = np.flatnonzero(
        np.diff(
            sum(get_utf8_buffers(texts)[1][:-1] for texts in columns) // size,
            prepend=-1,
        )
    ).tolist()
    return map(slice, starts, [*starts[1:], len(columns[0])])


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``size`` bytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"], size=size)
    )


def map_texts(
    text: Column | str,
    return_type: str,
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    size: int = SLICE_BYTES,
) -> Column:
    """Transform a text column in slices, treating null as empty. ``transform_factory`` is called once per task."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            yield from (
                transform(texts[row_slice])
                for row_slice in iter_row_slices(texts, size=size)
            )

    text = col(text) if isinstance(text, str) else text
    return arrow_udf(transform_batches, return_type)(
        coalesce(make_valid_utf8(text), lit(""))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


@dataclass(frozen=True)
class TokenizedBatch:
    """Flattened, dictionary-encoded tokens for a batch of texts. Text i spans ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_byte_mask: np.ndarray) -> TokenizedBatch:
        """Tokenize into maximal runs of bytes in ``word_byte_mask``. ``starts`` are offsets into the batch's bytes."""
        data, offsets = get_utf8_buffers(texts)
        is_word_byte = word_byte_mask[data]
        continues_token = np.concatenate(
            [[False], is_word_byte[:-1] & is_word_byte[1:], [False]]
        )[: len(data) + 1]
        continues_token[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_token[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_token[1:]) + 1
        tokens = to_binary_array(
            data[is_word_byte], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        vocabulary = tokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            vocabulary,
            tokens.indices.to_numpy(),
            np.searchsorted(starts, offsets),
            starts,
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )[self.codes]

    def phrase(self, start: int, length: int) -> bytes:
        return b" ".join(
            self.vocabulary[code]
            for code in self.codes[start : start + length].tolist()
        )
