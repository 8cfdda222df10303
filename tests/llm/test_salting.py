from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.texts import make_corpus_df, random_text
from tripstrata.llm.passages import PassageFinder, _with_sources
from tripstrata.llm.salting import join_salted, with_group_aggregates
from tripstrata.operators.materialize import materialize
from tripstrata.session import overriding
from tripstrata.sources.literals import create_small_dataframe


@pytest.fixture
def fixed_partitions(spark):
    """Use 16 shuffle partitions and disable AQE so they are not coalesced or split."""
    with overriding(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def max_partition_fraction(df: DataFrame) -> float:
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    edge_cases = [(1, 5), (1, None), (2, 7), (3, 8), (None, 9)]
    skewed_df = create_small_dataframe(
        spark, [*((1, i) for i in range(40)), *edge_cases], "key long, id long"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(1, "a"), (2, "b"), (2, "c"), (4, "d"), (None, "e")],
        "key long, value string",
    )
    assert_same_rows(
        join_salted(skewed_df, lookup_df, "key", "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_spread_across_partitions(spark, fixed_partitions):
    skewed_df = spark.range(2_000).selectExpr("id div 1990 AS key", "id")
    lookup_df = spark.range(2).toDF("key")
    assert max_partition_fraction(join_salted(skewed_df, lookup_df, "key", "id")) < 0.35
    assert (
        max_partition_fraction(
            with_group_aggregates(skewed_df, "key", "id", "size > 1", size=F.count("*"))
        )
        < 0.35
    )


def test_duplicate_passage_verification_is_spread_across_partitions(
    spark, fixed_partitions
):
    documents_df = make_corpus_df(
        spark, [(doc_id, random_text(1, 60)) for doc_id in range(400)]
    ).select("doc_id", "text")
    pairs_df = _with_sources(
        materialize(PassageFinder().take(documents_df)).rows, documents_df
    )
    assert_same_rows(
        pairs_df.select("doc_id", "source_doc_id"),
        [(doc_id, 0) for doc_id in range(1, 400)],
    )
    assert max_partition_fraction(pairs_df) < 0.35
