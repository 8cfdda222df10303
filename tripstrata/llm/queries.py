"""Queries that run each text operator with its production parameters on a full table from an input directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm import exact_dedup, personal_data, secret_scan, warc
from tripstrata.llm.corpus import assign_fold
from tripstrata.llm.decontamination import Decontaminator
from tripstrata.llm.jaccard_join import JaccardJoin
from tripstrata.llm.language_model import LanguageModel
from tripstrata.llm.passages import PassageFinder
from tripstrata.llm.pieces import PieceTokenizer
from tripstrata.llm.spans import format_spans
from tripstrata.llm.toxicity import ToxicityModel
from tripstrata.sources.inputs import read_table, read_tables
from tripstrata.sources.scratch import new_scratch_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of four of five folds."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = assign_fold(5) == 0
    scores = ToxicityModel.fit(documents, labels.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its connected component of near duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold(7) == 2
    model = LanguageModel.fit(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read back each record's metadata."""
    archive = warc.WarcArchive(spark, new_scratch_path(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains, either verbatim or with substituted values."""
    documents, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    return Decontaminator(benchmark).verdicts(documents)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words that are duplicated from an earlier document, with their sources."""
    return PassageFinder().find_repeats(read_table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether the round trip is lossless."""
    return PieceTokenizer().encode(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a checksum of the rule matches."""
    documents = read_table(spark, data_dir, "documents")
    detections = secret_scan.SecretScanner.fit(documents).scan(documents)
    return _summarize_spans(
        detections,
        secret_scan.RULES,
        lambda span: span["kind"] != secret_scan.TAGGER_KIND,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical copy of its text and the number of exact copies."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the rule matches."""
    detections = personal_data.PersonalDataFinder().find(
        read_table(spark, data_dir, "documents")
    )
    return _summarize_spans(
        detections, personal_data.RULES, lambda span: span["by_rule"]
    )


def _summarize_spans(
    detections: DataFrame,
    kinds: Iterable[str],
    is_rule_match: Callable[[Column], Column],
) -> DataFrame:
    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("by_rule", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    checksum = F.sha2(format_spans(F.col("by_rule")), 256).alias("base_sha256")
    return detections.withColumn("by_rule", F.filter("spans", is_rule_match)).select(
        "doc_id",
        *map(count_matches, kinds),
        checksum,
        format_spans(F.col("spans")).alias("spans"),
    )
