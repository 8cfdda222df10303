from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.texts import LOWER_ASCII, EDGE_CASE_ROWS, make_corpus_df
from tripstrata.llm import exact_dedup

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, "The Hot Text" if doc_id % 2 else "the hot TEXT")
        for doc_id in range(300)
    ),
    (300, "École"),
    (301, "école"),
    (302, "éCOLE"),
    (303, "the  hot text"),
    (303, "another text under the same id"),
    (304, "Another text under the same id"),
    (None, "twice without an id"),
    (None, "twice without an id"),
]


def group_ids_by_text(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER_ASCII)].append(doc_id)
    return groups


def max_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def expected_dedup_rows():
    return [
        (
            doc_id,
            max_id(ids),
            len(ids),
            doc_id == max_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_ids_by_text(ROWS).items()
        for doc_id in ids
    ]


def test_maps_each_row_to_its_canonical_id(spark, any_size_limits):
    assert_same_rows(
        exact_dedup.find_exact_duplicates(make_corpus_df(spark, ROWS, 7), salts=3),
        expected_dedup_rows(),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda content: F.unhex((F.length(content) % 2).cast("string")),
    )
    result_df = exact_dedup.find_exact_duplicates(make_corpus_df(spark, ROWS)).drop(
        "text_sha256"
    )
    assert_same_rows(result_df, [row[:-1] for row in expected_dedup_rows()])


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = make_corpus_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    ids_by_text = group_ids_by_text(deduped_df.select("doc_id", "text").collect())
    assert ids_by_text == {
        text: [max_id(ids)] for text, ids in group_ids_by_text(ROWS).items()
    }
