"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

All training n-grams are counted, with no pruning. Spark aggregates the highest-order n-grams, and each shard then
emits their prefixes and suffixes to the next lower order, so one chain of shuffles builds every order without a join.
Tasks pre-aggregate their counts and shard by the hash of the full n-gram, so frequent words do not create hot keys.

Each order has a table of n-gram counts and successor statistics. The highest order stores raw counts; lower orders
store continuation counts (distinct preceding words). Workers memory-map the tables and interpolate at scoring time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm import blocks
from tripstrata.llm.arrays import lengths_to_offsets, hash_rows, concat_ranges, row_sums
from tripstrata.llm.blocks import Exchange
from tripstrata.llm.corpus import (
    required_partitions,
    run_for_side_effects,
    total_text_bytes,
    select_texts,
)
from tripstrata.llm.hash_table import METADATA_FILE, HashTable
from tripstrata.llm.tokens import hash_strings, tokenize_words
from tripstrata.llm.workers import (
    apply_text_udf,
    chunk_slices,
    ship_package,
    sanitized_text,
)
from tripstrata.sources.scratch import new_scratch_path
from tripstrata.sources.storage import Folder

NGRAM_ORDER = 3
TEXT_BYTES_PER_SHARD = 8 * 1024 * 1024
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Id 0 is reserved for out-of-vocabulary words.
START_ID, FIRST_WORD_ID = 1, 2

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = pa.array([""], pa.large_string())

# Fields per n-gram: its count, the total count of its one-word extensions, and the number of extensions with
# counts of 1, 2 and 3+.
NGRAM_FIELDS = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``ngrams`` and ``discounts`` have one entry per order; ``root`` holds empty-context statistics."""

    vocabulary: HashTable
    ngrams: list[HashTable]
    discounts: list[list[float]]
    root: list[int]
    train_tokens: int

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = NGRAM_ORDER, path: str | None = None
    ) -> LanguageModel:
        """Fit a model on all texts and save it to ``path``, or to a new folder in the shared scratch directory.

        Tokens are words, with A to Z lowercased, plus one end token per text. A null or empty text contributes only
        the end token, and rows are not deduplicated. A model fitted on no texts assigns probability 1 to every text.
        """
        spark = documents.sparkSession
        texts = select_texts(documents)
        ship_package(spark)
        folder = Folder(spark, path or new_scratch_path(spark, "language-model"))
        run_id = uuid.uuid4().hex
        num_shards = required_partitions(
            spark, total_text_bytes(texts), TEXT_BYTES_PER_SHARD
        )
        vocabulary = HashTable(folder / f"words-{run_id}", num_shards)
        ngrams = [
            HashTable(folder / f"{n}-grams-{run_id}", num_shards, tail_bits=16)
            for n in range(1, order + 1)
        ]
        exchange = Exchange.over(spark, num_shards)

        word_counts = _map_to_count_blocks(
            texts, partial(_count_words, exchange, vocabulary)
        )
        run_for_side_effects(
            exchange.per_bin(word_counts, partial(_store_words, vocabulary))
        )
        vocabulary.distribute(spark)

        ngram_counts = _map_to_count_blocks(
            texts, partial(_count_highest_order_ngrams, exchange, vocabulary, ngrams)
        )
        for n in range(order, 0, -1):
            ngram_counts = exchange.per_bin(
                ngram_counts, partial(_store_ngrams, exchange, ngrams, n)
            )
        run_for_side_effects(ngram_counts)
        for table in ngrams:
            table.distribute(spark)

        word_stats, *ngram_stats = _counts_of_counts(spark, [vocabulary, *ngrams])
        total, n1, n2, *n3_plus = ngram_stats[0]
        discounts = [_estimate_discounts(*stats[1:5]) for stats in ngram_stats]
        model = cls(
            vocabulary,
            ngrams,
            discounts,
            [total, n1, n2, sum(n3_plus)],
            train_tokens=word_stats[0],
        )
        folder.create_text(METADATA_FILE, json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model that was saved or copied to ``path``."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(METADATA_FILE))
        vocabulary = HashTable.load(spark, folder, metadata.pop("vocabulary"))
        ngrams = [
            HashTable.load(spark, folder, table) for table in metadata.pop("ngrams")
        ]
        return cls(vocabulary, ngrams, **metadata)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``SCORE_SCHEMA`` columns and ``perplexity`` for each row, without a shuffle.

        ``score`` is the log10 probability of the full text, with all out-of-vocabulary words mapped to one token.
        ``base_score`` is the same measure under a baseline unigram model with add-one smoothing.
        """
        scores = documents.select(
            "doc_id",
            apply_text_udf(documents.sparkSession, self._score, SCORE_SCHEMA).alias(
                "scores"
            ),
        )
        return scores.select("doc_id", "scores.*").withColumn(
            "perplexity", F.expr("pow(10, -score / n_tokens)")
        )

    def _score(self, texts: pa.Array) -> list[np.ndarray]:
        order = len(self.ngrams)
        vocab_size = sum(self.root[1:]) + 1
        (counts, word_ids), codes, positions, offsets = _encode_tokens(
            self.vocabulary, texts, order
        )
        ids = word_ids[codes]
        probs, context = (
            np.full(len(positions), 1 / vocab_size),
            np.array(self.root, float)[:, None],
        )
        for n, (table, discounts) in enumerate(
            zip(self.ngrams, self.discounts, strict=True), start=1
        ):
            if n == 1:
                stats = table.get(hash_rows([word_ids])).T.take(codes, axis=0).T
            else:
                stats = table.get(
                    hash_rows(
                        ids[shift : len(ids) - n + 1 + shift] for shift in range(n)
                    )
                )
            count = stats[0][positions - n + 1]
            total = context[0]
            discounted_count = (
                count - np.array([0, *discounts])[np.minimum(count, 3).astype(np.intp)]
            )
            backoff_mass = sum(
                discount * num_types
                for discount, num_types in zip(discounts, context[1:], strict=True)
            )
            np.divide(
                discounted_count + backoff_mass * probs,
                total,
                out=probs,
                where=total > 0,
            )
            if n < order:
                context = [field[positions - n] for field in stats[1:]]
        train_counts = counts[codes[positions]]
        base_probs = (train_counts + 1) / (self.train_tokens + vocab_size)
        sums = [
            row_sums(values, offsets)
            for values in (train_counts > 0, np.log10(base_probs), np.log10(probs))
        ]
        return [np.diff(offsets), *sums]


def _map_to_count_blocks(
    texts: DataFrame, count_fn: Callable[[pa.Array], pa.RecordBatch]
) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_fn(batch[0][chunk])
            for batch in batches
            for chunk in chunk_slices(batch[0])
        )

    return texts.select(sanitized_text()).mapInArrow(count_batches, blocks.BLOCK_DDL)


def _count_words(
    exchange: Exchange, vocabulary: HashTable, texts: pa.Array
) -> pa.RecordBatch:
    words = tokenize_words(texts)
    keys = hash_strings(pa.concat_arrays([words.vocabulary, END_TOKEN]))
    counts = np.append(np.bincount(words.codes), len(texts))
    return exchange.send(vocabulary.shard_of(keys), blocks.make_records(keys, counts))


def _store_words(
    vocabulary: HashTable, shard: int, rows: pa.Table
) -> list[pa.RecordBatch]:
    """Write a vocabulary shard with ids assigned by frequency. Small ids for frequent words shrink n-gram shuffles."""
    keys, counts = blocks.sum_by_key(blocks.unpack_blocks(rows, 2), 1)
    ranked = np.lexsort([keys, ~counts])
    ids = FIRST_WORD_ID + shard + vocabulary.shards * np.arange(len(keys))
    vocabulary.write_shard(
        shard, keys[ranked], blocks.make_records(counts[ranked], ids)
    )
    return []


def _encode_tokens(
    vocabulary: HashTable, texts: pa.Array, order: int
) -> tuple[np.ndarray, ...]:
    """Tokenize and dictionary-encode the texts, left-padding each with start tokens.

    Returns the training counts and ids of the distinct tokens, the padded sequence as indices into them, the positions
    of the non-padding tokens, and each text's offsets into those positions.
    """
    words = tokenize_words(texts)
    counts, ids = vocabulary.get(
        hash_strings(pa.concat_arrays([words.vocabulary, END_TOKEN]))
    )
    lengths = np.diff(words.bounds) + 1
    padded_offsets = lengths_to_offsets(lengths + order - 1)
    positions = concat_ranges(padded_offsets[:-1] + order - 1, lengths)
    codes = np.full(padded_offsets[-1], len(ids))
    codes[positions] = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return (
        blocks.make_records(np.append(counts, 0), np.append(ids, START_ID)),
        codes,
        positions,
        lengths_to_offsets(lengths),
    )


def _count_highest_order_ngrams(
    exchange: Exchange, vocabulary: HashTable, ngrams: list[HashTable], texts: pa.Array
) -> pa.RecordBatch:
    order = len(ngrams)
    (_, word_ids), codes, positions, _ = _encode_tokens(vocabulary, texts, order)
    ids = word_ids[codes]
    occurrences = blocks.make_records(
        *(ids[positions + shift] for shift in range(1 - order, 1)), 1
    )
    return _send_ngram_counts(exchange, ngrams, order, occurrences)


def _send_ngram_counts(
    exchange: Exchange, ngrams: list[HashTable], n: int, records: np.ndarray
) -> pa.RecordBatch:
    aggregated = blocks.sum_by_key(records, n)
    return exchange.send(ngrams[n - 1].shard_of(hash_rows(aggregated[:n])), aggregated)


def _store_ngrams(
    exchange: Exchange, ngrams: list[HashTable], n: int, shard: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Write one shard of order ``n``, then emit continuation counts and successor statistics for order ``n - 1``."""
    num_fields = 1 if n == len(ngrams) else NGRAM_FIELDS
    word_ids, values = np.split(
        blocks.sum_by_key(blocks.unpack_blocks(rows, n + num_fields), n), [n]
    )
    ngrams[n - 1].write_shard(shard, hash_rows(word_ids), values)
    if n > 1:
        # A sequence of start tokens only occurs as a context, never as an n-gram, so it has no count.
        word_ids = word_ids[:, values[0] > 0]
        count = values[0][values[0] > 0]
        send_to_lower_order = partial(_send_ngram_counts, exchange, ngrams, n - 1)
        yield send_to_lower_order(blocks.make_records(*word_ids[1:], 1, 0, 0, 0, 0))
        yield send_to_lower_order(
            blocks.make_records(
                *word_ids[:-1], 0, count, count == 1, count == 2, count > 2
            )
        )


def _counts_of_counts(spark: SparkSession, tables: list[HashTable]) -> list[list[int]]:
    """Return each table's total count and its number of entries with counts of 1, 2, 3, 4 and 5+."""
    columns = ["table", "total", "one", "two", "three", "four", "more"]

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch[0].to_pylist()):
            for table_idx, table in enumerate(tables):
                counts = table.values_in(shard, field=0).astype(np.int64)
                values = [
                    table_idx,
                    counts.sum(),
                    *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                ]
                yield pa.record_batch([[int(value)] for value in values], columns)

    stats = spark.range(tables[0].shards).mapInArrow(
        summarize_shards, ", ".join(f"{name} long" for name in columns)
    )
    return [
        list(row[1:])
        for row in sorted(stats.groupBy("table").sum(*columns[1:]).collect())
    ]


def _estimate_discounts(*histogram: int) -> list[float]:
    """Estimate the three discounts for one order from the number of n-grams with counts of 1 to 4."""
    if not all(histogram):
        return FALLBACK_DISCOUNTS
    ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = [
        count - (count + 1) * ratio * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    ]
    return [
        value if value > 0 else fallback
        for value, fallback in zip(discounts, FALLBACK_DISCOUNTS, strict=True)
    ]
