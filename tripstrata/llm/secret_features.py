"""Feature extraction for the secret tagger: token shape, neighbouring tokens and document-level features."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripstrata.llm.arrays import change_mask, hash_rows, parent_indices, row_sums
from tripstrata.llm.tokens import TextBytes, Tokens, hash_strings, tokenize

FEATURE_BITS = 18

# Punctuation that occurs in keys does not split a token; any other punctuation character is a separate token.
KEY_PUNCTUATION = "+-/_"
OTHER_PUNCTUATION = "".join(sorted(set(string.punctuation) - set(KEY_PUNCTUATION)))

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "-",
    "_",
    OTHER_PUNCTUATION,
)
LENGTH_BUCKETS = (2, 4, 6, 8, 12, 16, 20, 28, 40, 64)

# For each token attribute, the offsets from the current token at which it is used as a feature.
CONTEXT_OFFSETS = {
    "shape": (-2, -1, 0, 1, 2),
    "mixing": (0,),
    "prefix": (0,),
    "ending": (-4, -3, -2, -1, 1),
}

_CLASS_BITS = np.array(
    [
        next(
            (
                1 << bit
                for bit, chars in enumerate(CHARACTER_CLASSES)
                if chr(b) in chars
            ),
            128,
        )
        for b in range(256)
    ],
    np.uint8,
)


def tokenize_for_tagging(texts: pa.Array) -> Tokens:
    return tokenize(texts, singles=OTHER_PUNCTUATION.encode())


def extract_features(tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature template, yield the hashed feature ids and each token's index into them."""
    for template_id, (values, codes) in enumerate(_extract_attributes(tokens)):
        hashes = hash_rows([np.full(len(values), template_id), values])
        yield (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), codes


def _extract_attributes(tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vocab_features = _compute_vocabulary_features(tokens.vocabulary)
    row_indices = parent_indices(tokens.bounds)
    # Pad between texts so that context windows never include tokens from another text.
    pad_width = max(
        abs(offset) for offsets in CONTEXT_OFFSETS.values() for offset in offsets
    )
    positions = np.arange(len(row_indices)) + (row_indices + 1) * pad_width
    padded = np.full(
        len(row_indices) + (len(tokens.bounds) + 1) * pad_width, len(tokens.vocabulary)
    )
    padded[positions] = tokens.codes
    for name, offsets in CONTEXT_OFFSETS.items():
        for offset in offsets:
            yield np.append(vocab_features[name], np.uint64(0)), padded[
                positions + offset
            ]

    is_adjacent = np.zeros(len(row_indices) + 1, np.int64)
    is_adjacent[1:-1] = tokens.starts[1:] == tokens.ends[:-1]
    is_adjacent[tokens.bounds] = 0
    yield np.arange(4), 2 * is_adjacent[:-1] + is_adjacent[1:]

    # Document length and punctuation density; the latter distinguishes code and config files from prose.
    lengths = np.diff(tokens.bounds)
    yield np.log2(lengths + 1).astype(np.int64) // 2, row_indices
    yield 5 * row_sums(is_adjacent[:-1], tokens.bounds) // (lengths + 1), row_indices


def _compute_vocabulary_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    words = TextBytes.of(vocabulary)
    char_classes = _CLASS_BITS[words.data]
    lengths = np.diff(words.bounds)
    length_bucket = np.searchsorted(LENGTH_BUCKETS, lengths, "right")
    class_changed = change_mask(char_classes)
    class_changed[words.bounds[:-1]] = False
    return {
        "shape": hash_rows(
            [np.bitwise_or.reduceat(char_classes, words.bounds[:-1]), length_bucket]
        ),
        "mixing": hash_rows(
            [8 * row_sums(class_changed, words.bounds) // lengths, length_bucket]
        ),
        "prefix": hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, 3)),
        "ending": hash_strings(pc.utf8_slice_codeunits(pc.ascii_lower(vocabulary), -3)),
    }
