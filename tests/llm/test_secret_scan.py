"""Tests for secret scanning and redaction. All credentials are synthetic."""

from __future__ import annotations

import random
import re
import string
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus_df, random_text
from tripstrata.llm import crf
from tripstrata.llm.arrays import lengths_to_offsets
from tripstrata.llm.secret_scan import TAGGER_KIND, SecretScanner
from tripstrata.sources.literals import create_small_dataframe

TEXT_FRAGMENTS = [
    *'= "é.',
    ": ",
    "PassWord",
    "api_key",
    "APIKEY",
    "toKen",
    "secret",
    "AKIA",
    "0A1B2C3",
    "deadbeef",
]


def plain_rule_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def make_random_crf(seed: int) -> crf.ChainCrf:
    transitions = np.random.default_rng(seed).normal(size=(3, 3))
    transitions[crf.OUTSIDE, crf.INSIDE] = crf.FORBIDDEN_SCORE
    return crf.ChainCrf(np.zeros((1, 3)), transitions)


def path_score(model, emissions, tags) -> float:
    padded_tags = [crf.OUTSIDE, *tags, crf.OUTSIDE]
    return (
        emissions[np.arange(len(tags)), list(tags)].sum()
        + model.transitions[padded_tags[:-1], padded_tags[1:]].sum()
    )


@pytest.fixture(scope="module")
def scanner(spark):
    pin_examples = [
        (f"{random_text(n, 9)} pin ", f"{1000 + 37 * n}", f" {random_text(-n, 20)}")
        for n in range(100)
    ]
    annotated_rows = [
        ("".join(parts), [{"start": len(parts[0]), "end": len(parts[0]) + 4}])
        for parts in pin_examples
    ]
    return SecretScanner.fit(
        make_corpus_df(
            spark,
            [
                *((doc_id, random_text(doc_id, 80)) for doc_id in range(700)),
                *EDGE_CASE_ROWS,
            ],
        ),
        create_small_dataframe(
            spark,
            annotated_rows,
            "text string, spans array<struct<start: int, end: int>>",
        ),
    )


def test_crf_decode_matches_brute_force():
    for seed in range(60):
        model, rng, offsets = (
            make_random_crf(seed),
            np.random.default_rng(seed),
            lengths_to_offsets([5, 0, 1, 4]),
        )
        emissions = rng.normal(size=(offsets[-1], 3)) * rng.choice(
            [1, 10], (offsets[-1], 3)
        )
        sequences = np.split(emissions, offsets[1:-1])
        best_paths = [
            max(
                product(crf.TAGS, repeat=len(seq)),
                key=lambda tags: path_score(model, seq, tags),
            )
            for seq in sequences
        ]
        assert model.decode(emissions, offsets).tolist() == [
            tag for path in best_paths for tag in path
        ]


def test_crf_gradients_equal_expected_minus_observed_counts():
    model = make_random_crf(0)
    emissions = np.random.default_rng(1).normal(size=(4, 3))
    true_tags = (0, 1, 2, 0)
    weights = {
        path: np.exp(path_score(model, emissions, path))
        for path in product(crf.TAGS, repeat=4)
    }
    emission_grad = np.zeros((4, 3))
    transition_grad = np.zeros((3, 3))
    for path, weight in weights.items():
        residual = weight / sum(weights.values()) - (path == true_tags)
        emission_grad[range(4), path] += residual
        np.add.at(transition_grad, ([0, *path], [*path, 0]), residual)
    gradients = model.gradients(emissions[None], np.array([true_tags]))
    assert np.allclose(gradients[0][0], emission_grad) and np.allclose(
        gradients[1], transition_grad
    )


def test_rule_spans_match_reference_regexes(spark, scanner):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=60)))
            for n in range(400)
        ),
    ]
    results = scanner.scan(make_corpus_df(spark, rows)).collect()
    rule_spans = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != TAGGER_KIND])
        for row in results
    ]
    assert {span[0] for _, spans in rule_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_same_rows(
        rule_spans, [(doc_id, plain_rule_spans(text or "")) for doc_id, text in rows]
    )


def test_tagger_detects_unseen_secrets_not_covered_by_rules(spark, scanner):
    rng, texts, expected = random.Random(1), [], set()
    for doc_id in range(200):
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        variants = [
            ("Bearer ", key),
            ("", f"zq_{key}"),
            ("PWD: ", key[:11]),
            ("pin ", str(7000 + doc_id)),
        ]
        prefix, secret = variants[doc_id % len(variants)]
        left_context = f"{random_text(9000 + doc_id, 30)} {prefix}"
        texts.append(f"{left_context}{secret} {random_text(-9000 - doc_id, 30)}")
        expected.add((doc_id, len(left_context), len(left_context) + len(secret)))
    benign_text = "see https://example.org/docs/index on 2024-03-01, ask jo.17@example.org at 10.0.0.12"
    benign_text += " about HttpRequestBuilder"
    texts += [
        f"{random_text(seed, 100)} {benign_text} the password is unknown"
        for seed in range(5000, 5200)
    ]
    rows = scanner.scan(make_corpus_df(spark, list(enumerate(texts)))).collect()
    detected = {
        (row.doc_id, span.start, span.end) for row in rows for span in row.spans
    }
    assert len(detected & expected) >= 0.95 * len(expected) and len(
        detected - expected
    ) <= 0.02 * len(expected)


def test_overlapping_spans_are_redacted_once(spark):
    rows = [(1, f"é token = {'ab12' * 5}, then {'0f' * 8}"), (2, None), (3, "nothing")]
    redacted_df = SecretScanner(None).redact(make_corpus_df(spark, rows), "*")
    assert_same_rows(redacted_df, [(1, "é *, then *"), (2, None), (3, "nothing")])


@pytest.fixture
def training_tags(monkeypatch):
    """Provide a function that fits a scanner and returns the training window tags passed to the CRF."""
    monkeypatch.setattr(crf.ChainCrf, "fit", lambda features, tags, size: tags)
    return lambda *dfs, **options: SecretScanner.fit(*dfs, **options).tagger


def test_training_includes_every_annotated_secret(spark, training_tags):
    text = " ".join(f"{random_text(i, 40)} pin {1000 + i}" for i in range(30))
    spans = [
        {"start": match.start(), "end": match.end()}
        for match in re.finditer(r"\d{4}", text)
    ]
    annotated_df = create_small_dataframe(
        spark, [(text, spans)], "text string, spans array<struct<start: int, end: int>>"
    )
    assert (
        training_tags(make_corpus_df(spark, []), annotated_df) == crf.BEGIN
    ).sum() >= 30


def test_training_windows_match_requested_count_and_cover_later_secrets(
    spark, training_tags
):
    early_secret = f"token = {'x' * 12}"
    late_secret = f"token = {'.'.join('abcdefghijklmnopqrst')}"
    secrets = [*[early_secret] * 10, *[late_secret] * 90]
    text = " ".join(
        [
            *["w" * 99] * 40,
            *(f"{random_text(n, 30)} {secret}" for n, secret in enumerate(secrets)),
        ]
    )
    documents_df = make_corpus_df(spark, [(1, text)])
    assert len(training_tags(documents_df)) == 6
    tags = training_tags(documents_df, windows_per_example=20)
    assert len(tags) == 20 and ((tags == crf.INSIDE).sum(axis=1) >= 14).sum() >= 5
