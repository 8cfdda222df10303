"""Detect personal data (PII) by bootstrapping context patterns from rule matches. Uses only DataFrame functions.

Rules match email addresses, IP addresses, card numbers and international phone numbers. These *seeds* show which
words surround such data. The context *patterns* and all identifier-like *instances* form a bipartite graph over which
confidence is propagated: a pattern's confidence for a kind depends on the share of its distinct instances of that
kind, and an instance takes the confidence of its best pattern. New instances matched by trusted patterns, such as
local phone numbers or obfuscated addresses, are then tagged wherever they occur and act as seeds in the next pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.corpus import materialize_with_cleanup, select_texts
from tripstrata.llm.spans import let, find_matches, replace_spans
from tripstrata.operators.joins import as_lookup, join_null_safe, materialize_lookup
from tripstrata.sources.literals import create_small_dataframe

# The key includes the text hash because ids may be null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]
CONTEXT_CHARACTERS = 48


class Rule(NamedTuple):
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_sum(digits: Column) -> Column:
        weighted = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        return F.aggregate(
            weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
        )

    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(16, 19) & (luhn_sum(digits) % 10 == 0),
    )


# Possessive quantifiers and anchoring at the start of a run keep matching linear on long character runs.
RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": Rule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."),
            lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4].|1?.?.?)$"),
        ),
    ),
    "card": Rule(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": Rule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}

# Potential identifiers: a long number in digit groups, an email address with "at" spelled out, or a token of six or
# more characters containing a digit, an underscore or an at sign.
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\w@.%+-])(?:"
    r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?![\p{L}\w@])"
    r"|[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|(?=[\p{L}.%+-]*+[0-9_@])(?=[\p{L}\w@.%+-]{6})[\p{L}\w@]++(?:[.%+-][\p{L}\w@]++)*+)"
)


@dataclass(frozen=True)
class PersonalDataFinder:
    """Finds PII spans using ``RULES`` and context patterns learned from the corpus.

    ``seeds`` optionally adds known (``value``, ``kind``) pairs, including new kinds. Instances are the matches of
    ``identifier``. ``doubt`` is a smoothing pseudocount of unlabeled instances per pattern, so low-support patterns
    are not trusted. Iteration stops when a pass finds nothing new; confidence decays, so ``passes`` is rarely reached.
    """

    seeds: DataFrame | None = None
    identifier: str = IDENTIFIER_PATTERN
    min_confidence: float = 0.7
    doubt: int = 2
    passes: int = 8

    def find(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans`` of (``kind``, ``start``, ``end``, ``by_rule``, ``confidence``).

        Spans are sorted by kind in ``RULES`` order, then by start. Null or empty texts have no spans. Duplicate rows
        get the same spans and count only once during bootstrapping.
        """
        return self._spans(documents).select("doc_id", "spans")

    def redact(
        self, documents: DataFrame, replacement: str = "[redacted]"
    ) -> DataFrame:
        """Return each row's ``doc_id`` and ``text`` with all detected spans replaced."""
        spans = self._spans(documents).filter(F.size("spans") > 0).distinct()
        keyed_docs = documents.select(
            "doc_id", "text", F.xxhash64("text").alias("text_hash")
        )
        redacted = replace_spans(F.col("text"), F.col("spans"), replacement)
        return join_null_safe(keyed_docs, spans, DOCUMENT_KEY, "left").select(
            "doc_id", redacted.alias("text")
        )

    def _spans(self, documents: DataFrame) -> DataFrame:
        text = F.col("text")
        scanned = materialize_with_cleanup(
            select_texts(documents).select(
                "doc_id",
                F.xxhash64(text).alias("text_hash"),
                find_rule_spans(text).alias("spans"),
                find_matches(text, self.identifier, _make_mention).alias("mentions"),
            )
        ).rows
        mentions = scanned.select(*DOCUMENT_KEY, F.inline("mentions"))
        span = _make_span(
            F.col("kind"), F.col("start"), F.col("end"), False, F.col("confidence")
        )
        learned = mentions.filter("rule_kind IS NULL").join(
            self._bootstrap(mentions), "value"
        )
        learned = learned.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(span).alias("learnt")
        )
        all_spans = F.concat("spans", F.coalesce("learnt", F.array()))
        return join_null_safe(scanned, learned, DOCUMENT_KEY, "left").select(
            *DOCUMENT_KEY, _sort_spans(all_spans).alias("spans")
        )

    def _bootstrap(self, mentions: DataFrame) -> DataFrame:
        """Return (``value``, ``kind``, ``confidence``) for instances classified as PII without a rule match."""
        edges = materialize_with_cleanup(
            mentions.select(
                "value", "rule_kind", F.explode("patterns").alias("pattern")
            ).distinct()
        ).rows
        seeds = (
            create_small_dataframe(edges.sparkSession, [], "value string, kind string")
            if self.seeds is None
            else self.seeds
        )
        seeds = seeds.select("value", "kind", F.lit(1.0).alias("confidence")).dropna()
        labeled = materialize_lookup(_select_most_confident(seeds))
        for _ in range(self.passes):
            trusted = as_lookup(self._trusted_patterns(edges, labeled.rows))
            candidates = (
                edges.filter("rule_kind IS NULL")
                .join(trusted, "pattern")
                .select(*seeds.columns)
            )
            previous = labeled
            labeled = materialize_lookup(
                _select_most_confident(candidates.union(seeds))
            )
            if labeled.count == previous.count:
                break
        return labeled.rows

    def _trusted_patterns(self, edges: DataFrame, labeled: DataFrame) -> DataFrame:
        """Return patterns whose smoothed mean instance confidence for their best kind meets ``min_confidence``."""
        kind = F.coalesce("rule_kind", "kind").alias("kind")
        weight = (
            F.when(F.col("rule_kind").isNotNull(), 1.0)
            .otherwise(F.col("confidence"))
            .cast("decimal(7, 6)")
        )
        per_kind = edges.join(labeled, "value", "left").groupBy("pattern", kind)
        kind_stats = per_kind.agg(
            F.sum(weight).alias("support"), F.count("*").alias("instances")
        )
        patterns = kind_stats.groupBy("pattern").agg(
            F.max(F.struct("support", "kind")).alias("best"),
            F.sum("instances").alias("instances"),
        )
        confidence = F.col("best.support").cast("double") / (
            F.col("instances") + self.doubt
        )
        scored = patterns.select("pattern", "best.kind", confidence.alias("confidence"))
        return scored.filter(F.col("confidence") >= self.min_confidence)


def find_rule_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each rule, excluding those that fail validation."""

    def match_rule(kind: str, rule: Rule) -> Column:
        def validate_match(
            value: Column, start: Column, end: Column, **_: Column
        ) -> Column:
            return F.when(
                rule.accepts(value),
                _make_span(F.lit(kind), start, end, True, F.lit(1.0)),
            )

        return F.array_compact(find_matches(text, rule.pattern, validate_match))

    spans = F.concat(*(match_rule(kind, rule) for kind, rule in RULES.items()))
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array())


def _make_span(
    kind: Column, start: Column, end: Column, by_rule: bool, confidence: Column
) -> Column:
    fields = {
        "kind": kind,
        "start": start,
        "end": end,
        "by_rule": F.lit(by_rule),
        "confidence": confidence,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _make_mention(
    value: Column, start: Column, end: Column, before: Column, after: Column
) -> Column:
    """Build a struct of an instance's value, offsets, rule kind (if any) and context patterns of up to two words."""

    def extract_words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)

    def build_patterns(context: Column) -> Column:
        (prev1, prev2), (next1, next2) = (
            [F.get(context[side], i) for i in (0, 1)] for side in (0, 1)
        )
        slot, space = F.lit(" _ "), F.lit(" ")
        templates = [
            (prev1, slot),
            (prev2, space, prev1, slot),
            (prev1, slot, next1),
            (slot, next1, space, next2),
        ]
        return F.array_compact(
            F.array(*(F.concat(*template) for template in templates))
        )

    width = F.lit(CONTEXT_CHARACTERS)
    context = F.array(
        F.reverse(extract_words(F.right(before, width))),
        extract_words(F.left(after, width)),
    )
    return F.struct(
        value.alias("value"),
        start.alias("start"),
        end.alias("end"),
        F.get(find_rule_spans(value), 0)["kind"].alias("rule_kind"),
        let(context, build_patterns).alias("patterns"),
    )


def _select_most_confident(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        rank = F.array_position(
            F.array_append(F.lit(list(RULES)), span["kind"]), span["kind"]
        )
        return F.struct(rank.alias("rank"), span.alias("span"))

    return F.sort_array(F.transform(spans, add_sort_key))["span"]
