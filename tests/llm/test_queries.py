from __future__ import annotations

import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import test_personal_data, test_secret_scan
from tests.llm.test_toxicity import make_toxic_text
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    random_text,
    split_words,
)
from tripstrata.crosscheck import statement
from tripstrata.llm import queries
from tripstrata.operators.materialize import materialize

QUERY_NAMES = [
    name
    for name, member in vars(queries).items()
    if getattr(member, "__module__", "") == queries.__name__
]


def read_column_by_key(
    data_dir: str, table: str, key_column: str, value_column: str
) -> dict:
    return {
        row[key_column]: row[value_column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def no_texts_dir(tmp_path_factory, small_dir) -> str:
    data_dir = tmp_path_factory.mktemp("no_texts")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "pages.parquet",
        "benchmark.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(small_dir, name)).empty_table(), data_dir / name
        )
    return str(data_dir)


@pytest.mark.parametrize("name", ["exact_copies", "near_copy_components"])
def test_query_matches_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), statement("llm", name), sample_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERY_NAMES if not name.startswith("_")]
)
def test_query_returns_no_rows_for_empty_tables(spark, no_texts_dir, name):
    assert getattr(queries, name)(spark, no_texts_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "plain", "kinds"),
    [
        (
            queries.secret_spans,
            test_secret_scan.plain_rule_spans,
            ["assign", "access", "hex"],
        ),
        (
            queries.personal_data_spans,
            test_personal_data.plain_rule_spans,
            ["email", "ip", "card", "phone"],
        ),
    ],
)
def test_span_summaries_match_reference_rules(spark, sample_dir, query, plain, kinds):
    texts = read_column_by_key(sample_dir, "documents", "doc_id", "text")
    results = query(spark, sample_dir).collect()
    assert len(results) == len(texts)
    docs_with_extra_spans = 0
    for row in results:
        spans = plain(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span[0] == kind for span in spans) for kind in kinds
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        docs_with_extra_spans += row.spans != ",".join(formatted_spans)
    assert docs_with_extra_spans <= 0.005 * len(texts)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_benchmark_leaks_detects_all_verbatim_matches(spark, sample_dir):
    texts = read_column_by_key(sample_dir, "documents", "doc_id", "text")
    items = read_column_by_key(sample_dir, "benchmark", "item_id", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    leaks = set(
        queries.benchmark_leaks(spark, sample_dir)
        .selectExpr("doc_id", "explode(item_ids)")
        .collect()
    )
    assert (
        exact_matches
        and exact_matches <= leaks
        and len(leaks) <= 1.2 * len(exact_matches)
    )


def test_repeated_passages_detects_all_documents_repeating_an_earlier_50_gram(
    spark, sample_dir
):
    first_doc_by_ngram, expected_ids = {}, set()
    for doc_id, text in sorted(
        read_column_by_key(sample_dir, "documents", "doc_id", "text").items()
    ):
        words = split_words(text)
        ngram_hashes = {hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)}
        if {
            first_doc_by_ngram.setdefault(ngram_hash, doc_id)
            for ngram_hash in ngram_hashes
        } - {doc_id}:
            expected_ids.add(doc_id)
    actual_ids = {
        row.doc_id for row in queries.repeated_passages(spark, sample_dir).collect()
    }
    assert (
        expected_ids
        and expected_ids <= actual_ids
        and len(actual_ids) <= 1.2 * len(expected_ids)
    )


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path):
    toxic = [(doc_id, make_toxic_text(doc_id, 50)) for doc_id in range(40)]
    exact_duplicates = [
        (40, random_text(150, 100).replace("k", "K")),
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[4],
        EDGE_CASE_ROWS[7],
    ]
    near_duplicates = [(900, replace_random_words(random_text(151, 100), 0, 1))]
    contaminated = [(41, f"{random_text(41, 80)} {random_text(42, 20)}")]
    rows = [
        *toxic,
        exact_duplicates[0],
        *near_duplicates,
        *contaminated,
        *((n, random_text(n, 100)) for n in range(100, 200)),
        *EDGE_CASE_ROWS,
    ]
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": [1] * 40 + [0] * 160}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(42, 20)]}),
        tmp_path / "benchmark.parquet",
    )
    documents_df = make_corpus_df(spark, rows)
    for (_, stage), dropped_rows in zip(
        corpus_pipeline.STAGES[:-1],
        [toxic, exact_duplicates, near_duplicates, contaminated],
        strict=True,
    ):
        documents_df = materialize(stage(spark, documents_df, str(tmp_path))).rows
        for row in dropped_rows:
            rows.remove(row)
        assert_same_rows(documents_df, make_corpus_df(spark, rows))
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, str(tmp_path))
    assert_same_rows(
        encoded_df.select("doc_id", "lossless"), [(doc_id, True) for doc_id, _ in rows]
    )


def test_pipeline_runs_on_empty_tables(spark, no_texts_dir):
    assert corpus_pipeline.run_pipeline(spark, no_texts_dir).collect() == []
