"""Vectorized tokenization over UTF-8 bytes, and hashing of tokens and shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripstrata.llm.arrays import lengths_to_offsets, hash_rows, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
SHINGLE_WORDS = 5

_SEPARATES, _JOINS, _STANDS_ALONE = range(3)


@dataclass(frozen=True)
class TextBytes:
    """A batch of texts stored as one contiguous byte buffer, with each text's offsets in ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def code_points(
        self, row_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the buffer to code point offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.bounds[row_indices]
        return (
            byte_offsets
            - text_starts
            - np.searchsorted(continuations, byte_offsets)
            + np.searchsorted(continuations, text_starts)
        )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch of texts: ``codes`` into a ``vocabulary``, and byte ranges in ``source``."""

    source: TextBytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def tokenize(
    texts: pa.Array, separators: bytes = WHITE_SPACE, singles: bytes = b""
) -> Tokens:
    """Split texts on the ASCII ``separators``. Each ASCII character in ``singles`` becomes a separate token."""
    source = TextBytes.of(texts)
    class_table = bytes(
        _SEPARATES if b in separators else _STANDS_ALONE if b in singles else _JOINS
        for b in range(256)
    )
    byte_classes = np.frombuffer(source.data.tobytes().translate(class_table), np.uint8)
    in_token = byte_classes != _SEPARATES
    is_word_byte = byte_classes == _JOINS
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    is_boundary[source.bounds] = True
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    ends = np.flatnonzero(in_token & is_boundary[1:]) + 1
    encoded = build_string_array(
        source.data[in_token], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, source.bounds)
    return Tokens(
        source, bounds, starts, ends, encoded.indices.to_numpy(), encoded.dictionary
    )


def tokenize_words(texts: pa.Array) -> Tokens:
    """Lower-case ASCII letters and split on ASCII whitespace."""
    return tokenize(pc.ascii_lower(texts))


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_shingles(
    words: Tokens, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles, in order, and each text's offsets into them.

    A text with fewer than ``size`` words yields one shingle of all its words, and a text with no words yields none.
    """
    lengths = np.diff(words.bounds)
    text_starts = words.bounds[:-1] + np.arange(len(lengths)) * size
    padded = np.zeros(words.bounds[-1] + (len(lengths) + 1) * size, np.uint64)
    padded[concat_ranges(text_starts, lengths)] = words.hashes()
    hashes = hash_rows(
        padded[shift : len(padded) - size + shift] for shift in range(size)
    )
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return hashes[concat_ranges(text_starts, counts)], lengths_to_offsets(counts)
