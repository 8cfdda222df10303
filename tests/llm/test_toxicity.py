from __future__ import annotations

import math
import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus_df, random_text
from tripstrata.llm.toxicity import ToxicityModel
from tripstrata.sources.literals import create_small_dataframe

# Nonsense words used in place of real insults.
INSULTS = ["grolk", "zwimp", "fnarx", "quozz"]
DUPLICATED_TEXT = f"{random_text(7, 60)} grolk harmless curiosity zwimp"


def make_toxic_text(seed: int, num_words: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = random_text(seed, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(num_words), rng.choice(insults))
    return " ".join(words)


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus whose toxic texts contain insults or the bigram "wug blick".

    The individual words of the bigram are just as common in non-toxic texts.
    """
    toxic = [make_toxic_text(n, 80) for n in range(60)] + [
        make_toxic_text(n, 80, ["wug blick"]) for n in range(60, 100)
    ]
    hard_negatives = [
        make_toxic_text(n, 80, ["wug"]) + " " + make_toxic_text(-n, 5, ["blick"])
        for n in range(100, 220)
    ]
    non_toxic = hard_negatives + [random_text(n, 80) for n in range(220, 400)]
    texts = [*toxic, *[DUPLICATED_TEXT] * 40, *non_toxic]
    labels = [(doc_id, int(doc_id < 140)) for doc_id in range(len(texts))] + [
        (None, 1),
        (200, None),
        (0, 0),
        (9999, 1),
    ]
    return ToxicityModel.fit(
        make_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        make_labels_df(spark, labels),
    )


def predict_labels(spark, model, texts) -> list[int]:
    return [
        row.predicted
        for row in model.score(make_corpus_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]


def test_classifies_unseen_texts(spark, model):
    texts = [make_toxic_text(n, 20 + 7 * n % 300) for n in range(1000, 1050)] + [
        random_text(n, n % 400) for n in range(2000, 2200)
    ]
    assert predict_labels(spark, model, texts) == [1] * 50 + [0] * 200


def test_flags_toxic_words_stems_and_bigrams_but_not_incidental_words(spark, model):
    cases = {
        f"{random_text(5, 30_000)} grolk fnarx": 1,
        f"{random_text(6, 40)} «GROLK»$$$ {random_text(8, 40)} Zwimp!": 1,
        f"{random_text(6, 40)} grolkish {random_text(8, 4)} zwimpers": 1,
        make_toxic_text(3000, 60, ["wug blick"]): 1,
        f"wug {random_text(9, 20)} blick {random_text(10, 20)} wug": 0,
        f"harmless curiosity {random_text(7, 60)}": 0,
    }
    assert predict_labels(spark, model, cases) == list(cases.values())


def test_per_class_probabilities_sum_to_one_except_for_oov_mass(spark):
    texts = [make_toxic_text(n, 30) for n in range(30)] + [
        random_text(n, 30) for n in range(30, 60)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(60)]
    )
    small_model = ToxicityModel.fit(
        make_corpus_df(spark, list(enumerate(texts))), labels_df
    )
    vocabulary = {word for text in texts for word in text.split()}
    oov_words = {word[:4] + "qq" for word in vocabulary if len(word) >= 4} | {"qqqq"}
    rows = enumerate(["ka", *(f"ka {word}" for word in vocabulary | oov_words)])
    unigram, *bigrams = (
        small_model.score(make_corpus_df(spark, list(rows))).orderBy("doc_id").collect()
    )
    for column in ("toxic_log_likelihood", "ordinary_log_likelihood"):
        assert (
            0.97
            < sum(math.exp(2 * bigram[column] - unigram[column]) for bigram in bigrams)
            <= 1
        )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    documents_df = make_corpus_df(
        spark,
        [*EDGE_CASE_ROWS, (None, make_toxic_text(1, 30)), (-1, make_toxic_text(2, 30))],
    )
    scores = [row.score for row in model.score(documents_df).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for score in scores
    )
    assert_same_rows(
        model.drop_toxic(documents_df), make_corpus_df(spark, EDGE_CASE_ROWS)
    )


def test_predicts_non_toxic_when_trained_on_single_class(spark):
    documents_df = make_corpus_df(spark, [(1, make_toxic_text(1, 30)), (2, None)])
    scores_df = ToxicityModel.fit(
        documents_df, make_labels_df(spark, [(1, 1), (2, 1)])
    ).score(documents_df)
    assert_same_rows(
        scores_df.select("doc_id", "score", "predicted"), [(1, 0.0, 0), (2, 0.0, 0)]
    )
