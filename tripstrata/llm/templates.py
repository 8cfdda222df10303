"""Convert texts to templates: token arrays with numbers, names and units replaced by typed placeholders (*slots*)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER, NAME = "<number>", "<name>"

# Matches a word, a number, a single character of a script written without spaces, or a currency or percent symbol.
TOKEN_PATTERN = r"[\p{L}\p{M}&&[^\x{3040}-\x{9fff}]]++|[0-9]++(?:[.,][0-9]++)*+|[\x{3040}-\x{9fff}\p{N}\p{Sc}%]"

# English number words, units grouped by dimension, and stop words that are not names even when capitalised.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
)
UNITS = {
    "length": "mm cm km meter meters metre metres kilometer kilometers inch inches foot feet yard yards mile miles",
    "mass": "mg kg gram grams kilogram kilograms ounce ounces pound pounds ton tons",
    "volume": "ml liter liters litre litres cup cups pint pints gallon gallons",
    "time": "seconds minute minutes hour hours day days week weeks month months year years",
    "money": "$ € £ ¥ cent cents dollar dollars euro euros",
    "ratio": "% percent",
}
COMMON_WORDS = (
    "a after all an and are as at before but by can did do does each every find for from he her his how i if in is it "
    "its of on or she so that the their then there these they this to was we what when where which while who why "
    "with you"
)


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: ``values`` (the lower-cased tokens) and their ``template``."""
    tokens_df = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
    )
    values_df = tokens_df.withColumn(
        "values", F.transform("tokens", lambda token: F.lower(token))
    )
    return values_df.withColumn(
        "template", F.zip_with("tokens", "values", placeholder)
    ).drop("text", "tokens")


def placeholder(token: Column, value: Column) -> Column:
    """Return the token's slot placeholder, or its lower-cased ``value`` if no slot applies."""
    slots = dict.fromkeys(NUMBER_WORDS.split(), NUMBER)
    slots |= {
        unit: f"<{dimension}>"
        for dimension, units in UNITS.items()
        for unit in units.split()
    }
    is_name = (
        (token != value)
        & token.rlike(r"^\p{Lu}\p{Ll}")
        & ~value.isin(COMMON_WORDS.split())
    )
    return (
        F.when(
            value.isin(*slots),
            F.map_from_arrays(F.lit(list(slots)), F.lit(list(slots.values())))[value],
        )
        .when((value >= "0") & (value < ":"), NUMBER)
        .when(is_name, NAME)
        .otherwise(value)
    )


def is_slot(template_token: Column) -> Column:
    return template_token.startswith("<")
