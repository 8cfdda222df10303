from __future__ import annotations

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus_df, random_text
from tripstrata.llm.decontamination import Decontaminator
from tripstrata.llm.templates import with_template
from tripstrata.sources.literals import create_small_dataframe

# Synthetic benchmark items.
QUESTION_TEMPLATE = "{a} walks {n} {unit} to school and {b} walks {m} {unit} more than {c}. How far does {b} walk in {k} days?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Tom", b="Ann", c="Tom", n=3, m=2, k=3, unit="miles"
)
LONG_TEXT = random_text(1, 200)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, LONG_TEXT),
    (2, LONG_TEXT),
    (3, "Who painted the sleeping fox?"),
    (4, "12 + 7 * 3 - 9 / 4 = ?"),
]
EDGE_CASE_ITEMS = [(5, None), (6, ""), (7, "one"), (None, random_text(2, 20))]

CASES = {
    ORIGINAL_QUESTION: ([1], False),
    ORIGINAL_QUESTION.lower(): ([1], False),
    ORIGINAL_QUESTION.upper().replace(" ", " \n* "): ([1], False),
    QUESTION_TEMPLATE.format(
        a="Émile", b="Bo", c="Émile", n="1,200.5", m="seven", k="1,200.5", unit="km"
    ): ([1], True),
    " ".join(LONG_TEXT.split()[50:70]) + " " + ORIGINAL_QUESTION: ([1, 2], False),
    "who painted the sleeping fox": ([3], False),
    "12+7*3-9/4": ([4], False),
    random_text(2, 20): ([], False),
    QUESTION_TEMPLATE.format(a="Kim", b="Bo", c="Lee", n=5, m=6, k=5, unit="km"): None,
    QUESTION_TEMPLATE.format(a="Kim", b="Kim", c="Kim", n=5, m=6, k=5, unit="km"): None,
    QUESTION_TEMPLATE.format(a="Kim", b="Bo", c="Kim", n=5, m=6, k=9, unit="km"): None,
    QUESTION_TEMPLATE.format(a="Kim", b="Bo", c="Kim", n=5, m=6, k=5, unit="kg"): None,
    " ".join(LONG_TEXT.split()[50:60]): None,
    "who painted the sleeping dog": None,
    "13 + 7 * 3 - 9 / 5": None,
}
ROWS = [
    (n, f"{random_text(100 + n, 50)} so {text} so {random_text(200 + n, 9)}")
    for n, text in enumerate(CASES)
]


def make_decontaminator(spark, items) -> Decontaminator:
    return Decontaminator(
        create_small_dataframe(spark, items, "item_id long, text string").selectExpr(
            "*", "0 AS doc_id"
        )
    )


def test_template_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    row = with_template(
        create_small_dataframe(
            spark, [("The USA paid Zoë $1,000.50 for two Hours.",)], "text string"
        )
    ).first()
    assert (
        " ".join(row.template)
        == "the usa paid <name> <money> <number> for <number> <time>"
    )
    assert " ".join(row["values"]) == "the usa paid zoë $ 1,000.50 for two hours"


def test_flags_only_copies_and_consistent_template_variants(spark, any_size_limits):
    result_df = make_decontaminator(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS).verdicts(
        make_corpus_df(spark, ROWS + EDGE_CASE_ROWS)
    )
    outcomes = [
        *enumerate(CASES.values()),
        *((doc_id, None) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    expected = [
        (doc_id, outcome is not None, *(outcome or ([], False)))
        for doc_id, outcome in outcomes
    ]
    assert_same_rows(result_df.drop("matched_tokens"), expected)


def test_rows_with_same_id_are_checked_independently(spark):
    docs_df = make_corpus_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, ORIGINAL_QUESTION),
            (-1, ORIGINAL_QUESTION),
            (-1, ORIGINAL_QUESTION),
        ],
    )
    assert_same_rows(
        make_decontaminator(spark, BENCHMARK_ITEMS).drop_contaminated(docs_df),
        make_corpus_df(spark, EDGE_CASE_ROWS),
    )


def test_empty_benchmark_drops_no_rows(spark):
    assert make_decontaminator(spark, []).drop_contaminated(
        make_corpus_df(spark, ROWS)
    ).count() == len(ROWS)


def test_flags_variants_of_placeholder_heavy_items(spark, any_size_limits):
    # Synthetic benchmark items.
    template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who is faster?"
    )
    items = [
        (1, template.format("Tom", 5, 20, "Ann", 3, 15)),
        (2, "1 2 3 4 5 6 7 and 8 9 10 11 12 13 14"),
    ]
    cases = {
        template.format("Bob", 7, 30, "Eve", 4, 25): ([1], 18, True),
        items[0][1].title(): ([1], 18, False),
        items[1][1]: ([2], 15, False),
        template.format("Bob", 7, 30, "Bob", 4, 25): ([], 0, False),
        "21 22 23 24 25 26 27 and 28 29 30 31 32 33 34": ([], 0, False),
    }
    result_df = make_decontaminator(spark, items).verdicts(
        make_corpus_df(spark, list(enumerate(cases)))
    )
    assert_same_rows(
        result_df.drop("contaminated"),
        [(n, *outcome) for n, outcome in enumerate(cases.values())],
    )
