"""Encode and decode text with a SentencePiece unigram or BPE model. No shuffle is required.

Token ids match those of the ``sentencepiece`` package, which is used here only to load the model file and apply its
normalization rules. Segmentation is done by the streaming search in :mod:`tripstrata.llm.viterbi`.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tripstrata.llm.arrays import lengths_to_offsets, to_list_array
from tripstrata.llm.tokens import TextBytes, build_string_array
from tripstrata.llm.viterbi import MergeViterbi, UnigramViterbi
from tripstrata.llm.workers import map_texts, ship_package

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Size limit for each worker's LRU cache of token ids by word, measured in bytes of word text.
MAX_CACHE_BYTES = 4 * 1024 * 1024

Piece = ModelProto.SentencePiece


class PieceTokenizer:
    """SentencePiece tokenizer. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model file is read once on the driver and shipped to the executors with the job.
    """

    def __init__(self, model_path: str | Path | None = None):
        self._model = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        _get_codec(self._model)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` (whether decoding restores the text).

        Encoding is lossy if normalization changes the text or the text contains U+2581, the SentencePiece space
        marker. Null or empty texts have no ids, and duplicate rows get the same ids.
        """
        return map_texts(
            documents, self._encode, "ids array<int>, n_tokens long, lossless boolean"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each (``doc_id``, ``ids``) row to ``doc_id`` and ``text``.

        A null list decodes to an empty string, control ids are skipped, and null or out-of-vocabulary ids decode to
        the model's unknown token. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        ship_package(encoded.sparkSession)

        def decode_batch(ids: pa.Array) -> pa.Array:
            return _get_codec(self._model).decode(ids)

        return encoded.select(
            "doc_id", F.arrow_udf(decode_batch, "string")("ids").alias("text")
        )

    def _encode(self, texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(self._model)
        ids = codec.encode(texts)
        return [ids, ids.value_lengths(), pc.equal(codec.decode(ids), texts)]


class _Codec:
    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        segmenters = {
            TrainerSpec.UNIGRAM: UnigramViterbi,
            TrainerSpec.BPE: MergeViterbi,
        }
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        self._unknown = proto.trainer_spec.unk_id
        has_special = any(
            p.type in (Piece.USER_DEFINED, Piece.UNUSED) for p in proto.pieces
        )
        if (
            trainer.model_type not in segmenters
            or has_special
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and byte-pair models with leading spaces and no special pieces can be used"
            )
        self._normalise = SentencePieceProcessor(model_proto=model).normalize
        self._ids = {
            p.piece: i for i, p in enumerate(proto.pieces) if p.type == Piece.NORMAL
        }
        self._search = segmenters[trainer.model_type](
            {p: proto.pieces[i].score for p, i in self._ids.items()}
        )
        self._words_are_apart = not any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in self._ids
        )
        # Without byte fallback, a run of unknown characters maps to a single id and must not be split.
        self._unjoined = _build_split_table(self._ids) & trainer.byte_fallback
        surfaces = [_piece_to_bytes(p, trainer.unk_surface) for p in proto.pieces]
        self._byte_ids = {
            surfaces[i][0]: i
            for i, p in enumerate(proto.pieces)
            if p.type == Piece.BYTE
        }
        # A second copy of the vocabulary omits the leading space that the encoder adds to a text's first piece.
        strip_space = normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
        stripped = [
            surfaces[i][strip_space and p.piece.startswith(SPACE_MARKER) :]
            for i, p in enumerate(proto.pieces)
        ]
        self._surfaces = pa.array(surfaces + stripped)
        self._is_visible = np.array(list(map(bool, surfaces)))
        self._remembered = self._searched(pa.array([], pa.large_string()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into *words* at boundaries that no piece can span, and segment each distinct word once."""
        text = TextBytes.of(
            pa.array(map(self._normalise, texts.to_pylist()), pa.large_string())
        )
        is_boundary = np.ones(len(text.data) + 1, bool)
        is_boundary[1:-1] = self._unjoined[text.data[:-1], text.data[1:]]
        is_boundary[_find_word_starts(text.data)] |= self._words_are_apart
        is_boundary[text.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_string_array(text.data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, text.bounds)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        ids = np.where((ids >= 0) & (ids < len(self._is_visible)), ids, self._unknown)
        visible = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible[np.searchsorted(visible, bounds[:-1])]
        ids[first_visible[first_visible < bounds[1:]]] += len(self._is_visible)
        texts = pc.binary_join(to_list_array(self._surfaces.take(ids), bounds), b"")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words and move those words to the front of the LRU cache."""
        positions = pc.index_in(self._remembered["word"], words)
        is_miss = np.ones(len(words), bool)
        is_miss[hits := positions.drop_null().to_numpy()] = False
        requested = [
            self._remembered.filter(positions.is_valid()),
            self._searched(words.filter(is_miss)),
        ]
        cache = pa.concat_batches(
            [*requested, self._remembered.filter(positions.is_null())]
        )
        self._remembered = cache[
            : np.searchsorted(TextBytes.of(cache["word"]).bounds[1:], MAX_CACHE_BYTES)
        ]
        return cache["ids"].take(np.argsort(np.append(hits, np.flatnonzero(is_miss))))

    def _searched(self, words: pa.Array) -> pa.RecordBatch:
        ids = pa.array(map(self._ids_of, words.to_pylist()), pa.list_(pa.int32()))
        return pa.record_batch({"word": words, "ids": ids})

    def _ids_of(self, word: str) -> list[int]:
        ids, unk_id = [], self._unknown
        for piece in self._search.segment(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif not ids or ids[-1] != unk_id:
                ids.append(unk_id)
        return ids


def _piece_to_bytes(piece: Piece, unk_surface: str) -> bytes:
    if piece.type == Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    if piece.type == Piece.UNKNOWN:
        return unk_surface.encode()
    return (
        b""
        if piece.type == Piece.CONTROL
        else piece.piece.replace(SPACE_MARKER, " ").encode()
    )


@lru_cache(2)
def _get_codec(model: bytes) -> _Codec:
    """Return the model's codec, cached per worker so that it and its word cache are reused across tasks."""
    return _Codec(model)


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a byte-pair table, true where the second byte starts a character and no piece contains the pair."""
    can_split = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of space markers in normalized UTF-8 bytes."""
    marker = SPACE_MARKER.encode()
    spaces = np.flatnonzero(data[: len(data) - len(marker) + 1] == marker[0])
    for i in range(1, len(marker)):
        spaces = spaces[data[spaces + i] == marker[i]]
    return spaces[np.diff(spaces, prepend=-2 * len(marker)) != len(marker)]
