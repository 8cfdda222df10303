from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus_df, random_text, split_words
from tripstrata.llm.blocks import FAN_OUT, make_records
from tripstrata.llm.hash_table import HashTable
from tripstrata.llm.language_model import FALLBACK_DISCOUNTS, LanguageModel
from tripstrata.session import overriding

START, END = "<start of text>", "<end of text>"
TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, random_text(int(doc_id**0.8), 60)) for doc_id in range(150)),
]
UNSEEN_ROWS = [
    (1000 + i, f"{random_text(1000 + i, 40)} never seen {random_text(3, 9)}")
    for i in range(5)
]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(
            token for text in texts for token in [*split_words(text), END]
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: [0, *self.estimate(Counter(counts.values()))]
            for n, counts in self.counts.items()
        }
        self.total = defaultdict(int)
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(n):
        if not all(n[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        return [
            value if value > 0 else fallback
            for value, fallback in zip(estimates, FALLBACK_DISCOUNTS, strict=True)
        ]

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *split_words(text), END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        total = self.total[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def describe(self, text):
        counts = [self.tokens[ngram[-1]] for ngram in self.grams(text)]
        total = self.tokens.total() + len(self.tokens) + 1
        unigram_score = math.fsum(math.log10((count + 1) / total) for count in counts)
        score = math.fsum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, FAN_OUT.default), (3, FAN_OUT.default), (4, 2)]
)
def test_scores_match_reference_kneser_ney(spark, order, fan_out):
    with overriding(spark, {FAN_OUT.name: str(fan_out)}):
        model = LanguageModel.fit(make_corpus_df(spark, TRAINING_ROWS), order)
    reference = ReferenceKneserNey([text for _, text in TRAINING_ROWS], order)
    assert (
        model.train_tokens == reference.tokens.total()
        and model.discounts[-1] != FALLBACK_DISCOUNTS
    )
    rows = TRAINING_ROWS + UNSEEN_ROWS
    assert_same_rows(
        model.score(make_corpus_df(spark, rows)),
        [(doc_id, *reference.describe(text)) for doc_id, text in rows],
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey([text for _, text in TRAINING_ROWS], 3)
    for context in [
        (START, START),
        tuple(random_text(3, 2).split()),
        ("never", "ka"),
        ("never", "seen"),
    ]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.tokens, "unknown"]
        ) == pytest.approx(1)


def test_loaded_model_gives_lower_perplexity_to_training_word_order(spark, tmp_path):
    LanguageModel.fit(
        make_corpus_df(
            spark, [(1, "the cat sat on the mat"), (2, "the dog sat on the rug")]
        ),
        path=str(tmp_path),
    )
    rows = [(1, "The dog sat on the mat"), (2, "mat the on sat dog the")]
    scores_df = LanguageModel.load(spark, tmp_path).score(make_corpus_df(spark, rows))
    perplexity = dict(scores_df.select("doc_id", "perplexity").collect())
    assert 3 * perplexity[1] < perplexity[2]


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scores_df = LanguageModel.fit(make_corpus_df(spark, [])).score(
        make_corpus_df(spark, [(1, "two words"), (2, None)])
    )
    assert_same_rows(scores_df, [(1, 3, 0, 0.0, 0.0, 1.0), (2, 1, 0, 0.0, 0.0, 1.0)])


def test_unigram_lookups_are_deduplicated(spark, monkeypatch):
    model = LanguageModel.fit(make_corpus_df(spark, [(1, "the cat sat")]))
    lookups = Counter()
    original_get = HashTable.get
    monkeypatch.setattr(
        HashTable,
        "get",
        lambda table, keys: lookups.update({table: len(keys)})
        or original_get(table, keys),
    )
    n_tokens, n_known, *_ = model._score(pa.array(["the dog sat " * 1_000]))
    assert (n_tokens.tolist(), n_known.tolist()) == ([3_001], [2_001])
    assert lookups[model.ngrams[0]] == len([START, "the", "dog", "sat", END])


@pytest.mark.parametrize("crowding", [0, 25])
def test_large_shard_returns_counts_for_uniform_and_skewed_keys(tmp_path, crowding):
    rng = np.random.default_rng(0)
    table = HashTable(str(tmp_path), shards=1)
    shifts = rng.integers(0, crowding + 1, 50_000, np.uint64)
    keys = np.unique(rng.integers(0, 2**64, len(shifts), np.uint64) >> shifts)
    counts = rng.choice([0, 1, 1, 1, 2, 900], len(keys))
    table.write_shard(0, keys[counts > 0], make_records(counts[counts > 0]))
    assert table.get(keys[::-1])[0].tolist() == counts[::-1].tolist()
    assert table.values_in(0, field=0).tolist() == counts[counts > 0].tolist()
