"""Helpers for building small test corpora. All words, names, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re
import string

from tripstrata.sources.literals import create_small_dataframe

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = "ka lo mi ne su ra ti ve do pa ru sé nü ba".split()

# Column names the operators use internally. Input columns with the same names must not interfere with them.
CONFLICTING_COLUMNS = "score spans digest content row salt key values template chunk node lower cell keep_id text_hash ids".split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(f"prose {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words with tokens unique to the seed and position."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "Émile\xa0ÉMILE \x00\x01 \U0001f600 K $0 \\"),
    (-1, "one"),
    (-1, "one"),
    (None, "a row without an id"),
    (None, None),
    (2**63 - 1, random_text(-1, 30_000)),
    (-(2**63), "x" * 100_000),
]


def make_corpus_df(spark, rows, num_partitions: int = 3):
    """Build a repartitioned DataFrame of (``doc_id``, ``text``) rows, with ``CONFLICTING_COLUMNS`` added."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)
