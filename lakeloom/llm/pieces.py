"""SentencePiece encoding and decoding for BPE models with byte fallback.

Encoding starts from single characters. A priority queue holds the adjacent pairs that form a piece, ordered by piece
score and then by position. The best pair is merged and the new adjacent pairs are enqueued until no merges remain.

A merge cannot span two characters that are never adjacent in the vocabulary. Texts are split at these boundaries into
units (mostly words), and each distinct unit is encoded only once per batch. The ``sentencepiece`` library handles
model loading, normalisation and decoding, and is the reference used to validate each text's encoding.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lakeloom.llm.batches import (
    to_binary_array,
    to_code_points,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from lakeloom.llm.corpus import with_struct_fields

_NO_PIECE = -1

# Units up to this many characters use vectorised merging, one per matrix row; longer units each use a heap.
_MATRIX_WIDTH = 48


class PieceEncoder:
    """BPE encoder that merges by piece score. An out-of-vocabulary character has symbol ``vocab size + code point``."""

    def __init__(self, model: bytes):
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._size = vocab_size = processor.get_piece_size()
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("The model has no byte fallback.")
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        pieces = {
            processor.id_to_piece(i): i
            for i in range(vocab_size)
            if not any(check(i) for check in reserved_checks)
        }
        alphabet = sorted({char for piece in pieces for char in piece})
        symbols = {char: vocab_size + ord(char) for char in alphabet} | pieces
        self._merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs, self._merged = pd.Index(self._merges), np.array(
            [*self._merges.values(), _NO_PIECE]
        )
        self._scores = np.array([*map(processor.get_score, range(vocab_size)), -np.inf])

        # Character ids start at 1 and follow alphabet order; 0 represents any character outside the alphabet.
        self._numbers = np.zeros(ord(alphabet[-1]) + 2, np.int32)
        self._numbers[[*map(ord, alphabet)]] = np.arange(len(alphabet)) + 1
        self._symbols = np.array([_NO_PIECE, *(symbols[char] for char in alphabet)])
        self._adjacent = np.zeros((len(alphabet) + 1,) * 2, bool)
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            self._adjacent[self._numbers[ord(left)], self._numbers[ord(right)]] = True

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        normalised = self.library.normalize(texts)
        code_points = to_code_points("".join(normalised))
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        char_ids = self._numbers.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.take(
            char_ids[:-1] * len(self._adjacent) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        units = to_binary_array(code_points, boundaries).dictionary_encode()
        ids = self._encode_units(units.dictionary).take(units.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_units(self, units: pa.Array) -> pa.ListArray:
        _, offsets, data = units.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(units) + 1) // 4
        code_points = np.frombuffer(data or b"", np.uint32, offsets[-1]).astype(
            np.int64
        )
        symbols = self._symbols[self._numbers.take(code_points, mode="clip")]
        symbols = np.where(symbols == _NO_PIECE, self._size + code_points, symbols)

        # Merged symbols are written at the start of each unit's slice; the remainder is padded with _NO_PIECE.
        merged = self._merge_short_units(symbols, offsets)
        for unit in np.flatnonzero(np.diff(offsets) > _MATRIX_WIDTH):
            result = self._merge_long_unit(
                symbols[offsets[unit] : offsets[unit + 1]].tolist()
            )
            merged[offsets[unit] : offsets[unit] + len(result)] = result
        is_symbol = merged != _NO_PIECE
        codes, unique_symbols = pd.factorize(merged[is_symbol])
        ids = pa.array(
            [self._ids_of(symbol) for symbol in unique_symbols.tolist()],
            pa.list_(pa.int32()),
        ).take(codes)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[lengths_to_offsets(is_symbol)[offsets]]
        )

    def _ids_of(self, symbol: int) -> list[int]:
        return (
            [symbol]
            if symbol < self._size
            else [self._byte_ids[byte] for byte in chr(symbol - self._size).encode()]
        )

    def _merge_short_units(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Merge units as matrix rows, longest first. Each merge moves a row to the next, narrower matrix."""
        result = np.full(len(symbols), _NO_PIECE)
        lengths = np.diff(offsets)
        starts = np.empty(0, np.int64)
        rows = np.empty((0, _MATRIX_WIDTH), np.int64)
        for width in range(_MATRIX_WIDTH, 0, -1):
            columns = np.arange(width)
            new_starts = offsets[:-1][lengths == width]
            starts = np.concatenate([starts, new_starts])
            rows = np.vstack([rows, symbols[new_starts[:, None] + columns]])
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            candidates = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            done = (candidates == _NO_PIECE).all(axis=1)
            result[starts[done, None] + columns] = rows[done]
            if width > 1:
                starts = starts[~done]
                rows = rows[~done]
                candidates = candidates[~done]
                best = self._scores[candidates].argmax(axis=1)[:, None]
                rows = np.where(
                    columns[:-1] < best,
                    rows[:, :-1],
                    np.where(columns[:-1] == best, candidates, rows[:, 1:]),
                )
        return result

    def _merge_long_unit(self, symbols: list[int]) -> list[int]:
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[float, int, int]] = []

        def get_merged_piece(left: int) -> int:
            if left < 0 or next_pos[left] == len(symbols):
                return _NO_PIECE
            return self._merges.get(
                symbols[left] << 32 | symbols[next_pos[left]], _NO_PIECE
            )

        def push_candidate(left: int) -> None:
            if (piece := get_merged_piece(left)) != _NO_PIECE:
                heapq.heappush(heap, (-self._scores.item(piece), left, piece))

        for position in range(len(symbols)):
            push_candidate(position)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if get_merged_piece(left) == piece:
                symbols[left], symbols[next_pos[left]] = piece, _NO_PIECE
                next_pos[left] = next_pos[next_pos[left]]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != _NO_PIECE]


def load_piece_model(
    name: str = "piece_bpe_32k.model", model_dir: str | None = None
) -> bytes:
    """Read a model file from ``model_dir`` (default: ``$TOKENIZER_DIR``). The file is only needed on the driver."""
    return Path(model_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    add_end: bool = True,
    with_decoded: bool = False,
    check_every: int = 1,
) -> DataFrame:
    """Add ``ids``: the full text encoded with the serialised ``model``, followed by the EOS id if ``add_end`` is set.

    ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass. Every encoding is validated
    against the ``sentencepiece`` library, and a mismatch fails the job. With ``check_every`` above 1, only the first
    text of each batch and every ``check_every``-th text after it are validated.

    A null or empty text yields only the EOS id. Score ties are broken by merging the leftmost pair first. Only the
    text is read, so null document ids and duplicate rows are allowed. Other columns pass through, and empty input
    produces an empty result.
    """

    def create_batch_encoder():
        encoder = PieceEncoder(model)

        def encode_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            ids, offsets = encoder.encode(texts)
            for i in range(0, len(texts), check_every):
                if ids[offsets[i] : offsets[i + 1]].tolist() != encoder.library.encode(
                    texts[i]
                ):
                    raise ValueError(
                        "The library encodes a text differently. Is the model of the merge type?"
                    )
            if add_end:
                ids = np.insert(ids, offsets[1:], encoder.library.eos_id())
                offsets = offsets + np.arange(len(offsets))
            fields = {"ids": to_list_array(ids, offsets)}
            if with_decoded:
                fields["decoded"] = _decode(encoder.library, fields["ids"])
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        return encode_batch

    result_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return with_struct_fields(
        docs, map_texts("text", result_schema, create_batch_encoder, size=2**21)
    )


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """Decode an array of token ids to text. BOS and EOS ids are skipped, and a null array yields an empty string."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return (_decode(processor, batch) for batch in batches)

    return arrow_udf(decode, "string")(ids)


def _decode(
    processor: sentencepiece.SentencePieceProcessor, ids: pa.ListArray
) -> pa.Array:
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [
            processor.decode(values[start:end].tolist()) or ""
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
