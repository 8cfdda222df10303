"""Skew-resistant exact deduplication. Uses only DataFrame functions.

Texts are duplicates if they are identical after ASCII lowercasing. Duplicates are aggregated in three stages: per
task, per salted digest, and across salts. Every stage groups by the full content as well as its digest, so a hash
collision never merges different texts. A text with a billion copies is emitted once per task and reaches the final
stage once per salt. A text with a unique digest needs no comparison and is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.corpus import (
    IdSet,
    ascii_lower,
    materialize_with_cleanup,
    select_texts,
)

NUM_SALTS = 64


def find_exact_duplicates(documents: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    The largest id in each duplicate group is kept, with null ids ranked lowest. Null texts are treated as empty.
    Identical rows each count towards ``group_size`` and get the same result. Empty input gives an empty result.
    """
    digests = _materialize_digests(documents)
    candidate_ids = _find_duplicate_ids(digests)
    partials = _partial_aggregate(candidate_ids.among(documents), salts)
    groups = _final_aggregate(partials).withColumn("salt", F.explode("salts"))
    duplicates = partials.join(groups, ["digest", "salt", "content"]).select(
        F.inline("members"), "keep_id", "group_size", "digest"
    )
    singletons = candidate_ids.apart_from(digests).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    return duplicates.unionByName(singletons).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Ties go to the row whose JSON sorts first."""
    candidate_ids = _find_duplicate_ids(_materialize_digests(documents))
    candidates = candidate_ids.among(documents)
    groups = _final_aggregate(_partial_aggregate(candidates, salts)).select(
        "keep_id", F.col("content").alias("winning")
    )
    deduped = (
        candidates.select(
            "doc_id", _normalised_text().alias("content"), F.struct("*").alias("row")
        )
        .join(groups, F.expr("doc_id <=> keep_id AND content = winning"), "left_semi")
        .groupBy("doc_id", "content")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return candidate_ids.apart_from(documents).union(deduped.select("row.*"))


def _normalised_text() -> Column:
    return ascii_lower(F.coalesce("text", F.lit("")))


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _with_digest(documents: DataFrame) -> DataFrame:
    normalised = select_texts(documents).select(
        "doc_id", _normalised_text().alias("content")
    )
    return normalised.withColumn("digest", _digest(F.col("content")))


def _materialize_digests(documents: DataFrame) -> DataFrame:
    return materialize_with_cleanup(_with_digest(documents).drop("content")).rows


def _find_duplicate_ids(digests: DataFrame) -> IdSet:
    """Return the ids of rows with a non-unique digest. Subtracting the unique rows avoids a join on a hot key."""
    digest_counts = digests.groupBy("digest").agg(
        F.max("doc_id").alias("doc_id"), F.count("*").alias("rows")
    )
    return IdSet(
        digests.select("doc_id").exceptAll(
            digest_counts.filter("rows = 1").select("doc_id")
        )
    )


def _partial_aggregate(documents: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per task and content. The ``members`` array is bounded by the task's row count."""
    return materialize_with_cleanup(
        _with_digest(documents)
        .withColumn("task", F.spark_partition_id())
        .groupBy("digest", "task", "content")
        .agg(
            F.collect_list(F.struct("doc_id")).alias("members"),
            F.max("doc_id").alias("local_id"),
        )
        .withColumn("salt", F.col("task") % salts)
    ).rows


def _final_aggregate(partials: DataFrame) -> DataFrame:
    """Aggregate to one row per content, with the id to keep, the group size and the salts it occurs in."""
    salted = partials.groupBy("digest", "salt", "content").agg(
        F.max("local_id").alias("salt_id"), F.sum(F.size("members")).alias("copies")
    )
    return salted.groupBy("digest", "content").agg(
        F.max("salt_id").alias("keep_id"),
        F.sum("copies").alias("group_size"),
        F.collect_list("salt").alias("salts"),
    )
