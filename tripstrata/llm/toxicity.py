"""Toxicity classification with two Kneser-Ney language models, one for toxic texts and one for ordinary texts.

Both models back off from bigrams to words to stems, and both use the same continuation counts. They differ only in
each n-gram's *share*: the fraction of its count assigned to the toxic model. An n-gram gets its own share only if
the labels provide significant evidence for it. A rare bigram falls back to the share of its word, a rare word to
that of its stem, and a rare stem to that of the corpus, which avoids overfitting to rare words.

A text's per-word log-likelihood margin is computed over the whole text and over its most toxic passage, since a few
insults are diluted in the mean of a long text. Logistic regression maps the two margins to a probability.
"""

from __future__ import annotations

import json
import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.arrays import group_by_key, hash_rows, parent_indices, row_sums
from tripstrata.llm.corpus import (
    required_partitions,
    materialize_with_cleanup,
    select_texts,
)
from tripstrata.llm.hash_table import METADATA_FILE, HashTable
from tripstrata.llm.tokens import WHITE_SPACE, Tokens, hash_strings, tokenize
from tripstrata.llm.workers import (
    apply_text_udf,
    chunk_slices,
    ship_package,
    sanitized_text,
)
from tripstrata.operators.joins import as_lookup, union_by_name
from tripstrata.operators.materialize import Materialized
from tripstrata.sources.scratch import new_scratch_path
from tripstrata.sources.storage import Folder

MAX_EXAMPLES_PER_CLASS = 4_000
DISCOUNT = 0.75
STEM_LENGTH = 4
PASSAGE_WORDS = 16
RIDGE_PENALTY = 1e-3
KEYS_PER_SHARD = 1_000_000

# A loose upper bound on the expected number of n-grams per backoff level that get their own share by chance.
MAX_FALSE_DISCOVERIES = 10

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
CLASSES = ("toxic", "ordinary")
LIKELIHOODS_SCHEMA = "n_words long, toxic_log_likelihood double, ordinary_log_likelihood double, passage_margin double"

_OCCURRENCE_FIELDS = (
    "is_toxic stem word context pair earlier pair_texts word_texts stem_texts".split()
)


@dataclass(frozen=True)
class ToxicityModel:
    """The n-gram tables of both language models, their normalizers, and the logistic regression weights.

    The first two fields of every table are an n-gram's count and share. ``*_norms`` hold, per class, the total count
    and the number of distinct n-grams, both weighted by the class's share. The word table also holds these
    normalizers for the bigrams that start with each word.
    """

    stems: HashTable
    words: HashTable
    pairs: HashTable
    stem_norms: list[float]
    word_norms: list[float]
    corpus_share: float
    weights: tuple[float, float, float] = (-math.inf, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES_PER_CLASS,
        path: str | None = None,
    ) -> ToxicityModel:
        """Train on (``doc_id``, ``toxic``) labels, using at most ``max_examples`` documents per class.

        Examples are sampled by a hash of their id. Null ids and labels are ignored, and a document with multiple
        labels is toxic if any of them is. If either class has no examples, every text scores 0. The model is saved
        to ``path``, or by default to a new folder in the shared scratch directory.
        """
        spark = documents.sparkSession
        ship_package(spark)
        folder = Folder(spark, path or new_scratch_path(spark, "toxicity"))
        examples, class_counts = _sample_examples(documents, labels, max_examples)
        model = cls(*_fit_ngram_tables(examples, folder))
        if all(class_counts):
            model = model._calibrated(examples, class_counts)
        folder.create_text(METADATA_FILE, json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model that was saved or copied to ``path``."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(METADATA_FILE))
        tables = {
            name: HashTable.load(spark, folder, metadata[name])
            for name in ("stems", "words", "pairs")
        }
        return cls(**metadata | tables | {"weights": tuple(metadata["weights"])})

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1), ``predicted`` and the ``LIKELIHOODS_SCHEMA`` columns.

        The score depends only on the text, which is never truncated. A text with no words has margins of 0, and
        duplicate rows get identical scores.
        """
        likelihoods_df = documents.select(
            "doc_id", self._likelihoods(documents).alias("compared")
        )
        score = self._probability(F.col("compared"))
        predicted = (score >= 0.5).cast("int")
        return likelihoods_df.select(
            "doc_id", score.alias("score"), predicted.alias("predicted"), "compared.*"
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Return the rows with a toxicity score below 0.5."""
        return documents.filter(self._probability(self._likelihoods(documents)) < 0.5)

    def _calibrated(
        self, examples: DataFrame, class_counts: tuple[int, int]
    ) -> ToxicityModel:
        """Fit the logistic regression, weighting examples to match the class distribution before sampling."""
        margins = examples.select(
            "is_toxic",
            *_margins(
                apply_text_udf(examples.sparkSession, self._compare, LIKELIHOODS_SCHEMA)
            ),
        )
        is_toxic, *features = (
            column.to_numpy() for column in margins.toArrow().columns
        )
        sample_weight = np.where(
            is_toxic,
            class_counts[0] / is_toxic.sum(),
            class_counts[1] / (~is_toxic).sum(),
        )
        return replace(
            self,
            weights=_fit_logistic(
                features, is_toxic, sample_weight / sample_weight.mean()
            ),
        )

    def _likelihoods(self, documents: DataFrame) -> Column:
        return apply_text_udf(documents.sparkSession, self._compare, LIKELIHOODS_SCHEMA)

    def _probability(self, likelihoods: Column) -> Column:
        (bias, text_weight, passage_weight), (text_margin, passage_margin) = (
            self.weights,
            _margins(likelihoods),
        )
        return 1 / (
            1
            + F.exp(
                -(bias + text_weight * text_margin + passage_weight * passage_margin)
            )
        )

    def _compare(self, texts: pa.Array) -> list[np.ndarray]:
        tokens, word_keys, stem_keys = _tokenize_and_hash(texts)
        stems = self.stems.get(stem_keys)
        words = self.words.get(word_keys)
        keys = word_keys[tokens.codes]
        contexts = _previous(keys, tokens.bounds)
        bigrams = self.pairs.get(hash_rows([contexts, keys]))
        # Out-of-vocabulary stems share a count of one. A stem's mass is spread over its words plus one unknown word.
        stem_shares = np.where(stems[0], stems[1], self.corpus_share)
        mass_per_word = np.maximum(stems[0], 1) / (stems[0] + 1)
        log_probs = []
        for class_index, label in enumerate(CLASSES):
            norm_slice = slice(2 * class_index, 2 * class_index + 2)
            stem_total = self.stem_norms[norm_slice][0] + _class_share(
                label, self.corpus_share
            )
            word_probs = _interpolate(
                label,
                words,
                self.word_norms[norm_slice],
                _class_share(label, stem_shares) * mass_per_word / stem_total,
            )
            context_norms = [
                _previous(field[tokens.codes], tokens.bounds)
                for field in words[2:][norm_slice]
            ]
            log_probs.append(
                np.log(
                    _interpolate(
                        label, bigrams, context_norms, word_probs[tokens.codes]
                    )
                )
            )
        lengths = np.diff(tokens.bounds)
        means = [
            row_sums(class_log_probs, tokens.bounds) / np.maximum(lengths, 1)
            for class_log_probs in log_probs
        ]
        return [
            lengths,
            *means,
            _max_passage_margin(log_probs[0] - log_probs[1], tokens.bounds),
        ]


def _class_share(
    label: str, share: np.ndarray | Column | float
) -> np.ndarray | Column | float:
    return share if label == "toxic" else 1 - share


def _interpolate(
    label: str, entries: np.ndarray, norms: list, backoff: np.ndarray
) -> np.ndarray:
    """Apply one Kneser-Ney step for a class: its share of the discounted count plus the weighted backoff."""
    (count, share), (total, types) = entries[:2], norms
    mass = (
        np.maximum(count - DISCOUNT, 0) * _class_share(label, share)
        + DISCOUNT * types * backoff
    )
    return np.divide(mass, total, out=backoff.copy(), where=np.greater(total, 0))


def _max_passage_margin(margins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's maximum mean margin over a sliding window of ``PASSAGE_WORDS``, zero-padded at the end."""
    prefix_sums = np.concatenate([[0], np.cumsum(margins)])
    row_indices = parent_indices(bounds)
    ends = np.minimum(np.arange(len(margins)) + PASSAGE_WORDS, bounds[1:][row_indices])
    max_margins = np.zeros(len(bounds) - 1)
    np.maximum.at(
        max_margins, row_indices, (prefix_sums[ends] - prefix_sums[:-1]) / PASSAGE_WORDS
    )
    return max_margins.round(9)


def _margins(likelihoods: Column) -> tuple[Column, Column]:
    """Return the whole-text margin, shrunk towards 0 for short texts, and the margin of the most toxic passage."""
    text_margin = (
        likelihoods["toxic_log_likelihood"] - likelihoods["ordinary_log_likelihood"]
    )
    num_words = likelihoods["n_words"]
    return (
        text_margin * num_words / (num_words + PASSAGE_WORDS),
        likelihoods["passage_margin"],
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the tokens, plus the hashes of each vocabulary entry's normalized word and stem."""
    tokens = tokenize(texts, SEPARATORS)
    words = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[\pP\pC\pZ]", ""
    )
    return (
        tokens,
        hash_strings(words),
        hash_strings(pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)),
    )


def _previous(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one token within each text, using 0 for the first token."""
    shifted = np.roll(values, 1)
    shifted[bounds[bounds < len(values)]] = 0
    return shifted


def _sample_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, tuple[int, int]]:
    """Return a materialized (``is_toxic``, ``text``) sample and the per-class document counts before sampling."""
    texts = select_texts(documents)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
        .dropna()
    )
    labelled = materialize_with_cleanup(
        doc_labels.join(texts, "doc_id", "left_semi"), toxic=F.count_if("is_toxic")
    )
    hash_ordered = labelled.rows.orderBy(F.xxhash64("doc_id"), "doc_id")
    sampled_labels = union_by_name(
        hash_ordered.filter(F.col("is_toxic") == value).limit(limit)
        for value in (True, False)
    )
    # Deduplicate by doc_id so that the sample stays within the limit.
    examples = (
        texts.join(as_lookup(sampled_labels), "doc_id")
        .groupBy("doc_id", "is_toxic")
        .agg(F.max("text").alias("text"))
    )
    return materialize_with_cleanup(examples.drop("doc_id")).rows, (
        labelled["toxic"],
        labelled.count - labelled["toxic"],
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield distinct trigrams per class, with their contributions to bigram, word and stem document frequencies."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        tokens, word_keys, stem_keys = _tokenize_and_hash(chunk["text"])
        row_indices, word, stem = (
            parent_indices(tokens.bounds),
            word_keys[tokens.codes],
            stem_keys[tokens.codes],
        )
        context = _previous(word, tokens.bounds)
        bigram, prev_context = hash_rows([context, word]), _previous(
            context, tokens.bounds
        )
        is_toxic = chunk["is_toxic"].to_numpy(zero_copy_only=False)[row_indices]
        order, starts = group_by_key(hash_rows([is_toxic, prev_context, bigram]))
        columns = [
            field[order[starts]]
            for field in (is_toxic, stem, word, context, bigram, prev_context)
        ]
        for ngram in (bigram, word, stem):
            ngram_order, ngram_starts = group_by_key(hash_rows([row_indices, ngram]))
            columns.append(
                np.add.reduceat(
                    np.bincount(ngram_order[ngram_starts], minlength=len(row_indices))[
                        order
                    ],
                    starts,
                )
            )
        yield pa.record_batch(
            [column.astype(np.int64) for column in columns], _OCCURRENCE_FIELDS
        )


def _fit_ngram_tables(
    examples: DataFrame, folder: Folder
) -> tuple[HashTable, HashTable, HashTable, list[float], list[float], float]:
    """Count bigrams, words and stems, estimate their shares starting from the stems, and write the three tables."""
    bigrams, words, stems = _count(examples)
    totals = stems.rows.agg(*(F.sum(label) for label in CLASSES)).first()
    corpus_share = ((totals[0] or 0) + 1) / (sum(filter(None, totals)) + 2)

    stems_df = stems.rows.withColumn(
        "share", _estimate_toxic_share(F.lit(corpus_share), stems.count)
    )
    words_df = words.rows.join(
        as_lookup(stems_df.selectExpr("stem", "share AS inherited")), "stem"
    )
    words_df = words_df.withColumn(
        "share", _estimate_toxic_share(F.col("inherited"), words.count)
    )
    bigrams_df = bigrams.rows.join(
        as_lookup(words_df.selectExpr("word", "share AS inherited")), "word"
    )
    bigrams_df = bigrams_df.withColumn(
        "share", _estimate_toxic_share(F.col("inherited"), bigrams.count)
    )

    context_norms = bigrams_df.groupBy(F.col("context").alias("word")).agg(
        *_normalizer_aggregates()
    )
    tables = [
        (stems_df.select("stem", "count", "share"), stems),
        (
            words_df.select("word", "count", "share")
            .join(context_norms, "word", "left")
            .fillna(0.0),
            words,
        ),
        (bigrams_df.select("pair", "count", "share"), bigrams),
    ]
    with bigrams, words, stems:
        norms = [
            [value or 0.0 for value in df.agg(*_normalizer_aggregates()).first()]
            for df in (stems_df, words_df)
        ]
        return (
            *(
                _write_hash_table(df, materialized.count, folder)
                for df, materialized in tables
            ),
            *norms,
            corpus_share,
        )


def _count(examples: DataFrame) -> tuple[Materialized, Materialized, Materialized]:
    """Return materialized bigrams, words and stems, each with its continuation ``count`` and per-class evidence.

    Evidence is the minimum of an n-gram's document frequency and its number of distinct contexts, so that neither
    duplicate texts nor repetition within a text can inflate it.
    """
    schema = ", ".join(f"{name} long" for name in _OCCURRENCE_FIELDS)
    occurrences = examples.select(
        "is_toxic", sanitized_text().alias("text")
    ).mapInArrow(_count_ngrams, schema)
    indicators = {"toxic": F.col("is_toxic"), "ordinary": 1 - F.col("is_toxic")}

    def sum_by_class(*metrics: str) -> list[Column]:
        return [
            F.sum(f"{label}_{metric}").alias(f"{label}_{metric}")
            for metric in metrics
            for label in CLASSES
        ]

    def roll_up(
        df: DataFrame, keys: list[str], metric: str, *extra_metrics: str
    ) -> DataFrame:
        evidence = [
            F.least(F.sum(f"{label}_{metric}"), F.sum(f"{label}_seen")).alias(label)
            for label in CLASSES
        ]
        return df.groupBy(*keys).agg(
            F.count("*").alias("count"), *evidence, *sum_by_class(*extra_metrics)
        )

    keys = ["pair", "context", "word", "stem"]
    metrics = ("pair_texts", "word_texts", "stem_texts")
    trigrams = (
        occurrences.repartition("pair")
        .groupBy(*keys, "earlier")
        .agg(
            *(F.max(indicators[label]).alias(f"{label}_seen") for label in CLASSES),
            *(
                F.sum(indicators[label] * F.col(metric)).alias(f"{label}_{metric}")
                for metric in metrics
                for label in CLASSES
            ),
        )
    )
    bigrams = materialize_with_cleanup(roll_up(trigrams, keys, *metrics))
    seen_columns = {f"{label}_seen": F.least(label, F.lit(1)) for label in CLASSES}
    words = materialize_with_cleanup(
        roll_up(bigrams.rows.withColumns(seen_columns), keys[2:], *metrics[1:])
    )
    seen_columns = {f"{label}_seen": F.col(label) for label in CLASSES}
    return (
        bigrams,
        words,
        materialize_with_cleanup(
            roll_up(words.rows.withColumns(seen_columns), keys[3:], *metrics[2:])
        ),
    )


def _estimate_toxic_share(prior: Column, num_ngrams: int) -> Column:
    """Return an n-gram's own share if it passes a likelihood-ratio test adjusted for multiple tests, else ``prior``."""
    toxic, ordinary = map(F.col, CLASSES)
    posterior = (toxic + prior) / (toxic + ordinary + 1)
    log_ratio = toxic * F.log(posterior / prior) + ordinary * F.log(
        (1 - posterior) / (1 - prior)
    )
    return F.when(
        log_ratio > math.log(1 + num_ngrams / MAX_FALSE_DISCOVERIES), posterior
    ).otherwise(prior)


def _normalizer_aggregates() -> list[Column]:
    shares = {label: _class_share(label, F.col("share")) for label in CLASSES}
    metrics = {"total": F.col("count"), "types": 1}
    return [
        F.sum(shares[label] * value).alias(f"{label}_{metric}")
        for label in CLASSES
        for metric, value in metrics.items()
    ]


def _write_hash_table(df: DataFrame, num_rows: int, folder: Folder) -> HashTable:
    key_column = df.columns[0]
    table = HashTable(
        folder / f"{key_column}s-{uuid.uuid4().hex}",
        required_partitions(df.sparkSession, num_rows, KEYS_PER_SHARD),
    )
    table.write(df.withColumnRenamed(key_column, "key"))
    return table


def _fit_logistic(
    features: list[np.ndarray], labels: np.ndarray, sample_weight: np.ndarray
) -> tuple[float, ...]:
    """Fit an L2-regularized logistic regression with Newton's method, and return the bias and weights."""
    design = np.column_stack([np.ones(len(labels)), *features])
    coefficients = np.zeros(design.shape[1])
    penalty = RIDGE_PENALTY * np.eye(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = (
            design.T @ (sample_weight * (probs - labels)) + penalty @ coefficients
        )
        hessian = (design.T * (sample_weight * probs * (1 - probs))) @ design + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return tuple(coefficients.round(6).tolist())
