"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

import math
import string
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.joins import as_lookup
from tripstrata.operators.materialize import Materialized, materialize
from tripstrata.session import overriding


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so that other columns cannot collide with intermediate ones."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a holdout fold from the CRC32 of ``doc_id`` as a string. A null id is treated as the empty string."""
    return F.crc32(F.concat_ws("", "doc_id")) % num_folds


def required_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the number of partitions needed to stay within ``partition_size``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / partition_size)
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one terminator byte per text."""
    return (
        texts.agg(F.sum(F.octet_length("text") + F.lit(1).cast("long"))).first()[0] or 0
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted when a job ends instead of at a later garbage collection."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_with_cleanup(rows: DataFrame, **aggregates: Column) -> Materialized:
    """Materialize a DataFrame to shared storage and delete its upstream shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, **aggregates)


def run_for_side_effects(rows: DataFrame) -> None:
    """Run a job whose tasks write their own files, then delete its shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.format("noop").mode("append").save()


class IdSet:
    """A set of ``doc_id`` values, including null, for filtering documents.

    The ids are materialized once. If their measured size is small enough they are broadcast, so no text is shuffled.
    """

    def __init__(self, rows: DataFrame):
        self._ids = as_lookup(rows.select("doc_id").distinct())

    def among(self, documents: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return self._join(documents, "left_semi")

    def apart_from(self, documents: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return self._join(documents, "left_anti")

    def _join(self, documents: DataFrame, how: str) -> DataFrame:
        return documents.join(
            self._ids, documents["doc_id"].eqNullSafe(self._ids["doc_id"]), how
        )
