"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import random
import re

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus_df, random_text
from tripstrata.llm.personal_data import PersonalDataFinder
from tripstrata.sources.literals import create_small_dataframe

TEXT_FRAGMENTS = [
    *"a@.+- (1\U0001f600\x01",
    "b.c",
    "00",
    "25",
    "256",
    ".7.8",
    "4111 1111 1111 1111",
]


def plain_rule_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in (
            re.finditer(pattern, text) if kind != "email" or "@" in text else ()
        )
        if is_valid(match[0])
    ]


def find_learned_entities(spark, texts, **options) -> set[tuple[str, str]]:
    rows = (
        PersonalDataFinder(**options)
        .find(make_corpus_df(spark, list(enumerate(texts))))
        .collect()
    )
    return {
        (s.kind, texts[row.doc_id][s.start : s.end])
        for row in rows
        for s in row.spans
        if not s.by_rule
    }


def test_rule_spans_match_reference_regexes(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=80)))
            for n in range(400)
        ),
    ]
    rows += [
        (400, "1 " * 30_000),
        (401, "a@b" + ".c" * 30_000),
        (402, "é a@b.c 1.2.3.4" * 2_000),
        (403, "a@b.c_d@e.f"),
    ]
    results = PersonalDataFinder().find(make_corpus_df(spark, rows)).collect()
    rule_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.by_rule])
        for row in results
    ]
    assert {span[0] for _, spans in rule_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert_same_rows(
        rule_spans, [(doc_id, plain_rule_spans(text or "")) for doc_id, text in rows]
    )


def test_bootstrapping_learns_new_entities_and_contexts_from_seeds(
    spark, any_size_limits
):
    phrases = [f"ring us on +44 20 7946 0{i:03}" for i in range(200)]
    phrases += [
        f"{prefix} (020) 7946-1{i:03}"
        for i in range(20)
        for prefix in ("ring us on", "my mobile:")
    ]
    phrases += [f"write to user{i}@example.com" for i in range(20)] + [
        "write to jo [at] example [dot] org"
    ]
    phrases += ["my mobile: 07700 900123", "elsewhere 07700 900123"]
    phrases += [f"order number AB-{i:05}" for i in range(30)] + [
        "order number 10.0.0.1"
    ] * 50
    entities = find_learned_entities(
        spark,
        [
            f"{random_text(n, 10)} {phrase}, word{n % 3}x"
            for n, phrase in enumerate(phrases)
        ],
    )
    expected_phones = {("phone", f"(020) 7946-1{i:03}") for i in range(20)} | {
        ("phone", "07700 900123")
    }
    assert entities == expected_phones | {("email", "jo [at] example [dot] org")}


def test_custom_seeds_define_new_entity_type(spark):
    seeds_df = create_small_dataframe(
        spark,
        [(f"PT{i:05}", "patient") for i in range(12)],
        "value string, kind string",
    )
    texts = [f"admitted patient PT{i:05}" for i in range(14)] + ["in room RM00012"]
    assert find_learned_entities(spark, texts, seeds=seeds_df) == {
        ("patient", f"PT{i:05}") for i in range(14)
    }


def test_redacts_each_row_independently(spark):
    rows = [
        (1, "\U0001f600 a@b.cd, +1 10.20.30.40!"),
        (1, "none"),
        (None, "1.2.3.4"),
        (None, "1.2.3.4"),
        (2, None),
    ]
    redacted_df = PersonalDataFinder().redact(make_corpus_df(spark, rows), "*")
    assert_same_rows(
        redacted_df,
        [(1, "\U0001f600 *, *!"), (1, "none"), (None, "*"), (None, "*"), (2, None)],
    )
