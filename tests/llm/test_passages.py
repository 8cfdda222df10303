from __future__ import annotations

from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.effort import count_function_calls
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    jaccard,
    random_text,
    shingle_set,
    split_words,
)
from tripstrata.llm.arrays import lengths_to_offsets, hash_rows
from tripstrata.llm.blocks import FAN_OUT
from tripstrata.llm.compact_windows import band_signatures, compact_windows
from tripstrata.llm.passages import REPEAT_SCHEMA, PassageFinder
from tripstrata.llm.tokens import hash_shingles, tokenize_words
from tripstrata.llm.workers import arrow_schema
from tripstrata.session import overriding


def embed_passage(seed: int, passage: str) -> str:
    return f"{random_text(seed, 20 + seed % 90)} \U0001f600{seed} {passage} end{seed} {random_text(-seed - 9000, seed % 70)}"


def make_lsh_false_positives(passage: str) -> list[str]:
    """Return one text per LSH band that collides with a 50-word passage but is below the similarity threshold."""

    def band_signature(text: str, band: int) -> int:
        return band_signatures(
            *hash_shingles(tokenize_words(pa.array([text]))), 46, band, 3
        ).value[0]

    candidates = (replace_random_words(passage, seed, 3) for seed in count())
    candidates = (
        text
        for text in candidates
        if jaccard(shingle_set(text), shingle_set(passage)) < 0.6
    )
    return [
        next(
            text
            for text in candidates
            if band_signature(text, band) == band_signature(passage, band)
        )
        for band in range(4)
    ]


@pytest.mark.parametrize("distinct_tokens", [3, 10_000])
def test_each_long_subsequence_maps_to_exactly_one_window_with_its_min_hash(
    distinct_tokens,
):
    offsets = lengths_to_offsets([40, 0, 5, 6, 70])
    hashes = hash_rows(
        [np.random.default_rng(0).integers(distinct_tokens, size=offsets[-1])]
    )
    left, centre, right = compact_windows(hashes, offsets, 6)
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + 6, doc_end + 1):
                window_mask = (
                    (left <= start)
                    & (start <= centre)
                    & (centre < end)
                    & (end <= right)
                )
                assert hashes[centre[window_mask]].tolist() == [hashes[start:end].min()]


def test_subsequence_signatures_are_position_independent():
    tokens = hash_rows(
        [
            np.concatenate(
                [
                    np.arange(100),
                    np.arange(500, 513),
                    np.arange(30, 60),
                    np.arange(600, 607),
                ]
            )
        ]
    )
    signatures = band_signatures(
        tokens, lengths_to_offsets([100, 50]), width=10, band=0, hashes=3
    )
    signature_by_start = {
        start: value
        for value, first, last in zip(*signatures, strict=True)
        for start in range(first, last + 1)
    }
    assert sorted(signature_by_start) == [*range(91), *range(100, 141)]
    assert [signature_by_start[start] for start in range(30, 51)] == [
        signature_by_start[start] for start in range(113, 134)
    ]


def test_find_repeats_returns_exact_offsets_and_earliest_source(spark):
    passages = {
        doc_id: random_text(5000 + doc_id % 20, 50 + doc_id % 20 * 3)
        for doc_id in range(80)
    }
    texts = {
        doc_id: embed_passage(doc_id, passage) for doc_id, passage in passages.items()
    }
    short_passage_rows = [
        (100 + i, embed_passage(100 + i, random_text(6000, 40))) for i in range(10)
    ]
    ignored_rows = [
        (200, f"{random_text(7000, 80)} " * 3),
        (201, "again and " * 5_000),
        (None, texts[0]),
    ]
    rows = [
        *texts.items(),
        *short_passage_rows,
        *ignored_rows,
        (79, texts[79]),
        *EDGE_CASE_ROWS,
    ]
    repeats_df = PassageFinder().find_repeats(make_corpus_df(spark, rows))

    def get_span(doc_id):
        return texts[doc_id].index(passages[doc_id]), texts[doc_id].index(
            passages[doc_id]
        ) + len(passages[doc_id])

    expected = [
        (n, *get_span(n), 50 + n % 20 * 3, *get_span(n), n % 20, *get_span(n % 20), 1.0)
        for n in range(20, 80)
    ]
    assert_same_rows(repeats_df, expected)


def test_finds_near_duplicate_passages_without_false_positives(spark):
    texts = {
        doc_id: embed_passage(doc_id, random_text(5000 + doc_id, 150))
        for doc_id in range(60)
    }
    texts |= {
        100
        + n: embed_passage(
            100 + n,
            replace_random_words(random_text(5000 + n, 150), n, 2 if n < 40 else 60),
        )
        for n in range(60)
    }
    texts[300] = (
        f"{random_text(5000, 150)} {random_text(1234, 300)} {random_text(5001, 150)}".replace(
            " ", "\n "
        ).replace(
            "k", "K"
        )
    )
    repeats = (
        PassageFinder()
        .find_repeats(make_corpus_df(spark, list(texts.items())))
        .collect()
    )
    expected_pairs = {(100 + i, i) for i in range(40)} | {(300, 0), (300, 1)}
    assert {(row.doc_id, row.source_doc_id) for row in repeats} == expected_pairs
    for row in repeats:
        passage = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_doc_id][row.source_start : row.source_end]
        assert row.n_words == len(split_words(passage)) >= 50
        assert (
            row.similarity == jaccard(shingle_set(passage), shingle_set(source)) >= 0.8
        )


def test_remove_repeats_keeps_only_first_occurrence(spark):
    passage = random_text(1, 60)
    rows = [
        (1, f"first {passage}"),
        (2, f"é {passage} between {random_text(2, 70)} {passage} last"),
        (3, passage),
        (4, None),
    ]
    with overriding(spark, {FAN_OUT.name: "2"}):
        deduplicated_df = PassageFinder().remove_repeats(make_corpus_df(spark, rows))
    assert_same_rows(
        deduplicated_df,
        [rows[0], (2, f"é  between {random_text(2, 70)}  last"), (3, ""), (4, None)],
    )


def test_finds_repeat_despite_earlier_collisions_in_every_band(spark, any_size_limits):
    texts, expected = {}, []
    for base_id in range(0, 50, 10):
        passage = random_text(8000 + base_id, 50)
        texts |= dict(enumerate(make_lsh_false_positives(passage), start=base_id))
        texts |= {
            doc_id: embed_passage(doc_id, passage)
            for doc_id in range(100 + base_id, 103 + base_id)
        }
        for doc_id in (101 + base_id, 102 + base_id):
            expected.append(
                (
                    doc_id,
                    start := texts[doc_id].index(passage),
                    start + len(passage),
                    100 + base_id,
                )
            )
    repeats_df = PassageFinder().find_repeats(
        make_corpus_df(spark, list(texts.items()))
    )
    assert_same_rows(
        repeats_df.filter("doc_id >= 100").select(
            "doc_id", "start", "end", "source_doc_id"
        ),
        expected,
    )


def test_near_duplicates_with_shared_boilerplate_match_brute_force(
    spark, any_size_limits
):
    boilerplate = random_text(1, 40)
    texts = {
        doc_id: f"{boilerplate} own{doc_id} {random_text(100 + doc_id, 9)}"
        for doc_id in range(200)
    }
    for doc_id in range(120, 200):
        words = texts[doc_id].split()
        texts[1000 + doc_id] = " ".join([*words[:-3], "changed", *words[-2:]])
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    pairs = [
        (doc_id, source_id, jaccard(shingles[doc_id], shingles[source_id]))
        for source_id, doc_id in combinations(sorted(shingles), 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.8]
    repeats_df = PassageFinder().find_repeats(
        make_corpus_df(spark, list(texts.items()))
    )
    assert len(expected) == 80
    assert_same_rows(
        repeats_df.select("doc_id", "source_doc_id", "similarity"), expected
    )


def test_verification_makes_fewer_function_calls_than_candidates(spark):
    sources = [random_text(seed, 60) for seed in range(4_000)]
    passages = [f"before {source} after" for source in sources]
    numeric_columns = dict.fromkeys(
        ["doc_id", "offset", "source_doc_id", "source_offset"], np.arange(len(sources))
    )
    candidates = pa.record_batch(
        {**numeric_columns, "passage": passages, "source": sources}
    )
    output_batches = []
    verified = PassageFinder()._verify(arrow_schema(REPEAT_SCHEMA), [candidates])
    assert (
        count_function_calls(lambda: output_batches.extend(verified))
        < len(candidates)
        == sum(map(len, output_batches))
    )


def test_search_retry_does_not_rescan_full_corpus(spark):
    passage = random_text(8000, 50)
    rows_read = spark.sparkContext.accumulator(0)
    texts = [
        *make_lsh_false_positives(passage),
        embed_passage(1, passage),
        embed_passage(2, passage),
        *(random_text(seed, 80) for seed in range(20)),
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = make_corpus_df(spark, list(enumerate(texts)))
    repeats_df = PassageFinder().find_repeats(
        documents_df.mapInArrow(count_rows, documents_df.schema)
    )
    assert_same_rows(
        repeats_df.filter("doc_id >= 4").select("doc_id", "source_doc_id"), [(5, 4)]
    )
    # The first pass scans for duplicate IDs, size, chunks (twice) and sources; one more scan selects the rows to retry.
    assert rows_read.value <= 6 * len(texts)


def test_texts_sharing_a_doc_id_are_hashed_once_and_keep_their_offsets(spark):
    texts_hashed = spark.sparkContext.accumulator(0)

    class CountingPassageFinder(PassageFinder):
        def observe(self, ids, texts):
            texts_hashed.add(len(texts))
            return super().observe(ids, texts)

    passage = random_text(1, 60)
    rows = [
        (0, passage),
        *((1 + i % 2, f"{'é' * 1_000 * i}x {passage}") for i in range(30)),
    ]
    repeats_df = (
        CountingPassageFinder()
        .find_repeats(make_corpus_df(spark, rows))
        .select("doc_id", "start", "source_doc_id")
    )
    assert_same_rows(
        repeats_df, [(doc_id, text.index(passage), 0) for doc_id, text in rows[1:]]
    )
    assert texts_hashed.value == len(rows)
