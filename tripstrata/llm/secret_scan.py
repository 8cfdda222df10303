"""Detect credentials in text with three regex rules, plus a conditional random field (CRF) for what they miss.

The CRF is trained on a bounded sample of the corpus. Labels come from rule matches, synthetic secrets of other
types injected into the sample, and any user-annotated spans. Scanning does not require a shuffle.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    hash_rows,
    to_list_array,
    parent_indices,
)
from tripstrata.llm.corpus import IdSet, select_texts
from tripstrata.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf
from tripstrata.llm.secret_examples import inject_secrets
from tripstrata.llm.secret_features import (
    FEATURE_BITS,
    extract_features,
    tokenize_for_tagging,
)
from tripstrata.llm.spans import replace_spans
from tripstrata.llm.tokens import Tokens
from tripstrata.llm.workers import apply_text_udf, ship_package, sanitized_text

MAX_EXAMPLES = 1_000
SEQUENCES_PER_EXAMPLE = 6
SEQUENCE_TOKENS = 20

RULES = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        re.I | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{14,})"),
    "hex": re.compile(r"([0-9a-f]{16,})"),
}
MIN_VALUE_LENGTH = 12
TAGGER_KIND = "tagged"
SPAN_KINDS = [*RULES, TAGGER_KIND]
SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector combining the regex rules with a fitted tagger, which is None if there was no training data."""

    tagger: ChainCrf | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        annotated: DataFrame | None = None,
        max_examples: int = MAX_EXAMPLES,
        windows_per_example: int = SEQUENCES_PER_EXAMPLE,
    ) -> SecretScanner:
        """Train on up to ``max_examples`` rows each from ``documents`` and ``annotated``, sampled by hash.

        ``annotated`` has a ``text`` column and a ``spans`` column with the (``start``, ``end``) of each secret.

        Each example yields up to ``windows_per_example`` windows of ``SEQUENCE_TOKENS`` tokens. Up to half surround
        secrets, sampled by hash from the whole text, and the rest surround its longest words. Annotated secrets are
        not sampled: each gets a window, even if that exceeds the limit.
        """
        if windows_per_example < 2:
            raise ValueError(
                "an example needs at least two windows, for a secret and for another word"
            )
        ship_package(documents.sparkSession)
        texts = select_texts(documents)
        sample = IdSet(
            texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_examples)
        ).among(texts)
        examples = sample.groupBy("doc_id").agg(F.max(sanitized_text()).alias("text"))
        examples = examples.select(
            "text",
            F.lit(None).cast("array<struct<start: int, end: int>>").alias("spans"),
        )
        if annotated is not None:
            spans = F.expr(
                "coalesce(transform(spans, span -> struct(span.start, span.end)), array())"
            )
            annotated_sample = annotated.orderBy(F.xxhash64("text")).limit(max_examples)
            examples = examples.union(annotated_sample.select(sanitized_text(), spans))
        build_sequences = partial(
            _build_training_sequences, windows=windows_per_example
        )
        sequences = examples.mapInArrow(
            build_sequences, "key long, features array<int>, tags array<int>"
        ).toArrow()
        if not len(sequences):
            return cls(None)
        features, tags = (
            flatten_list_array(column.combine_chunks())[0]
            for column in sequences.sort_by("key").columns[1:]
        )
        shape = len(sequences), SEQUENCE_TOKENS
        return cls(
            ChainCrf.fit(
                features.reshape(*shape, -1), tags.reshape(shape), 1 << FEATURE_BITS
            )
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and detected ``spans`` of (``kind``, ``start``, ``end``).

        Spans are sorted by start, then by kind in ``SPAN_KINDS`` order. Offsets are in code points, end-exclusive.
        A rule span covers the full regex match, and tagger spans are added unless a rule span contains them. Null
        or empty texts have no spans, and duplicate rows get identical spans.
        """
        return documents.select(
            "doc_id",
            apply_text_udf(documents.sparkSession, self._scan, SPANS_SCHEMA)[
                "spans"
            ].alias("spans"),
        )

    def redact(
        self, documents: DataFrame, replacement: str = "[redacted]"
    ) -> DataFrame:
        """Return each row's ``doc_id`` and ``text``, with all detected secrets replaced."""
        scanned = documents.select(
            "doc_id",
            "text",
            apply_text_udf(documents.sparkSession, self._scan, SPANS_SCHEMA).alias(
                "found"
            ),
        )
        return scanned.select(
            "doc_id",
            replace_spans(F.col("text"), F.col("found.spans"), replacement).alias(
                "text"
            ),
        )

    def _scan(self, texts: pa.Array) -> list[list[list[Span]]]:
        spans_by_row = [
            [Span(kind, *match.span()) for kind, match in _find_rule_matches(text)]
            for text in texts.to_pylist()
        ]
        for row, start, end in self._tagged(texts) if self.tagger else ():
            spans_by_row[row].append(Span(TAGGER_KIND, start, end))
        return [[_drop_redundant_spans(spans) for spans in spans_by_row]]

    def _tagged(self, texts: pa.Array) -> list[list[int]]:
        tokens = tokenize_for_tagging(texts)
        weights = self.tagger.weights
        scores = sum(
            weights.take(features, axis=0).take(codes, axis=0)
            for features, codes in extract_features(tokens)
        )
        tags = np.append(self.tagger.decode(scores, tokens.bounds), OUTSIDE)
        first_tokens = np.flatnonzero(tags == BEGIN)
        last_tokens = np.flatnonzero((tags[:-1] != OUTSIDE) & (tags[1:] != INSIDE))
        row_indices = np.searchsorted(tokens.bounds, first_tokens, "right") - 1
        offsets = tokens.source.code_points(
            row_indices,
            np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]]),
        )
        return np.column_stack([row_indices, *offsets]).tolist()


def _find_rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, rule in RULES.items():
        yield from (
            (kind, match)
            for match in rule.finditer(text)
            if len(match[1]) >= MIN_VALUE_LENGTH
        )


def _drop_redundant_spans(spans: list[Span]) -> list[Span]:
    result, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, SPAN_KINDS.index(span.kind))
    ):
        if span.kind != TAGGER_KIND or span.end > max_end:
            result.append(span)
            max_end = max(max_end, span.end)
    return result


def _build_labelled_example(
    text: str, spans: list[dict] | None
) -> tuple[str, list[tuple[int, int]]]:
    if spans is not None:
        return text, [(span["start"], span["end"]) for span in spans]
    text, injected_spans = inject_secrets(text, random.Random(text))
    return text, injected_spans + [
        match.span(1) for _, match in _find_rule_matches(text)
    ]


def _spans_to_tags(tokens: Tokens, spans: list[tuple[int, int]]) -> np.ndarray:
    """Assign BIO tags to one text's tokens based on the spans they overlap. Overlapping spans are merged."""
    starts, ends = tokens.source.code_points(
        parent_indices(tokens.bounds), np.stack([tokens.starts, tokens.ends])
    )
    tags = np.full(len(starts), OUTSIDE, np.int32)
    for start, end in spans:
        span_tags = tags[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
        ]
        span_tags[:1], span_tags[1:] = np.maximum(span_tags[:1], BEGIN), INSIDE
    return tags


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch], windows: int
) -> Iterator[pa.RecordBatch]:
    """Yield training sequences from the token windows around each example's secrets and longest words."""
    for example in (row for batch in batches for row in batch.to_pylist()):
        text, spans = _build_labelled_example(**example)
        tokens = tokenize_for_tagging(pa.array([text]))
        tags = _spans_to_tags(tokens, spans)
        num_tokens = len(tokens.codes)
        if not num_tokens:
            continue
        word_starts = np.flatnonzero(
            np.append(True, tokens.starts[1:] != tokens.ends[:-1])
        )
        longest_words = word_starts[
            np.argsort(
                -np.diff(tokens.starts[word_starts], append=tokens.ends[-1]),
                kind="stable",
            )
        ]
        secret_starts = np.flatnonzero(tags == BEGIN)
        sampled = secret_starts[
            np.argsort(hash_rows([tokens.hashes()[secret_starts], secret_starts]))[
                : windows // 2
            ]
        ]
        anchors = np.append(
            sampled if example["spans"] is None else secret_starts,
            longest_words[: windows - len(sampled)],
        )
        indices = (
            anchors[:, None] + np.arange(SEQUENCE_TOKENS) - SEQUENCE_TOKENS // 4
        ) % num_tokens
        features = np.stack(
            [values[codes[indices]] for values, codes in extract_features(tokens)],
            axis=2,
        ).reshape(len(indices), -1)
        window_tags = tags[indices]
        window_tags[:, 0] = np.minimum(window_tags[:, 0], BEGIN)
        columns = [
            to_list_array(
                matrix.ravel(), lengths_to_offsets([matrix.shape[1]] * len(indices))
            )
            for matrix in (features, window_tags)
        ]
        yield pa.record_batch(
            [hash_rows(features.T).view(np.int64), *columns],
            ["key", "features", "tags"],
        )
