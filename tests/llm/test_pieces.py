from __future__ import annotations

import os
import random
from itertools import count, cycle, islice
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus_df, random_text
from tripstrata.llm.pieces import DEFAULT_MODEL, SPACE_MARKER, PieceTokenizer
from tripstrata.llm.viterbi import MergeViterbi, UnigramViterbi
from tripstrata.sources.literals import create_small_dataframe

TEXT_FRAGMENTS = [
    *" \n\ta-=0éж梦\U0001f9ff",
    "  ",
    " " * 17,
    "aa",
    "the",
    "ing",
    "<s>",
    SPACE_MARKER,
]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, "".join(random.Random(doc_id).choices(TEXT_FRAGMENTS, k=doc_id % 60)))
        for doc_id in range(400)
    ),
    (400, random_text(1, 2_000).replace(" ", "")),
    (401, "def main():\n\treturn {'Internationalisation': 3.14159}  # naïve"),
]


@pytest.fixture(scope="module")
def byte_pair_model() -> ModelProto:
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


@pytest.fixture(scope="module")
def unigram_model(byte_pair_model) -> ModelProto:
    """Reuse the BPE vocabulary without byte fallback, with synthetic scores that sum exactly in float32."""
    model = ModelProto.FromString(byte_pair_model.SerializeToString())
    rng = random.Random(0)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.randint(8, 48) / 4
    return model


@pytest.mark.parametrize("kind", ["byte_pair_model", "unigram_model"])
def test_encode_and_decode_match_sentencepiece(spark, tmp_path, request, kind):
    (path := tmp_path / "pieces.model").write_bytes(
        request.getfixturevalue(kind).SerializeToString()
    )
    tokenizer = PieceTokenizer(path)
    reference = SentencePieceProcessor(model_file=str(path))
    expected = [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text in ROWS
    ]
    encoded_df = tokenizer.encode(make_corpus_df(spark, ROWS))
    assert_same_rows(
        encoded_df,
        [
            (doc_id, ids, len(ids), reference.decode(ids) == text)
            for doc_id, ids, text in expected
        ],
    )
    assert_same_rows(
        tokenizer.decode(encoded_df),
        [(doc_id, reference.decode(ids)) for doc_id, ids, _ in expected],
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    rows = [(1, None), (2, [1, 272, 2]), (3, [272, None, 99_999, -1]), (4, [3 + 0xFF])]
    decoded_df = PieceTokenizer().decode(
        create_small_dataframe(spark, rows, "doc_id long, ids array<int>")
    )
    assert_same_rows(
        decoded_df,
        [(1, ""), (2, "the"), (3, "the" + " ⁇ " * 3), (4, "\N{REPLACEMENT CHARACTER}")],
    )


@pytest.mark.parametrize("search", [UnigramViterbi, MergeViterbi])
def test_segments_infinite_stream_with_bounded_lookahead(search):
    chars_read = count()
    stream = (char for char, _ in zip(cycle("abcab"), chars_read))
    pieces = list(
        islice(
            search({"a": -9, "b": -9, "c": -9, "ab": -1, "abc": -2}).segment(stream),
            10_000,
        )
    )
    assert pieces == ["abc", "ab"] * 5_000
    assert next(chars_read) - len("".join(pieces)) <= 3 * len("abc")


def test_segmentation_is_deferred_while_later_input_can_change_best_path():
    segmenter = UnigramViterbi(
        {"a": -9, "b": -9, "ab": -1, "ba": -1, "c": -50, "bc": -1, "ac": -1}
    )
    assert list(segmenter.segment("ab" * 40 + "c")) == ["a", *["ba"] * 39, "bc"]
    assert list(segmenter.segment("ab" * 40 + "ac")) == [*["ab"] * 40, "ac"]


def test_rejects_unsupported_model_type(tmp_path, byte_pair_model):
    model = ModelProto.FromString(byte_pair_model.SerializeToString())
    model.trainer_spec.model_type = TrainerSpec.WORD
    (path := tmp_path / "words.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="unigram and byte-pair"):
        PieceTokenizer(path)
