"""Corpus pipeline: filter toxic documents, remove exact and near duplicates, decontaminate, then tokenize.

Each stage takes the session, the previous stage's output, and the input table directory, which contains
``labels`` and ``benchmark``. Every stage except the last preserves its input schema.
Null texts are treated as empty, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.llm import exact_dedup, jaccard_join
from tripstrata.llm.corpus import assign_fold
from tripstrata.llm.decontamination import Decontaminator
from tripstrata.llm.pieces import PieceTokenizer
from tripstrata.llm.toxicity import ToxicityModel
from tripstrata.operators.materialize import IterationState
from tripstrata.sources.inputs import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below 0.5. One of five label folds is held out; with no labels, nothing is dropped."""
    labels = read_table(spark, sf_dir, "labels").filter(assign_fold(5) != 0)
    return ToxicityModel.fit(docs, labels).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id, even if that row is itself duplicated."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, plus rows with no words or a null id."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, verified by a round-trip decode."""
    return PieceTokenizer().encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = state.store(stage(spark, docs, sf_dir)).rows
    return docs
