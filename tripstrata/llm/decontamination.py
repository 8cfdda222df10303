"""Detect benchmark items in documents, even with different numbers, names or units. Uses only DataFrame functions.

Items and documents are converted to templates. Their sliding windows are joined on the hash of their values, and also
on the hash of their template if it contains a literal word. Matches at the same offset form an *alignment*, which
counts as a copy of the item only if it has enough literal words and its slots are consistent: a repeated item value
always has the same replacement, and distinct names remain distinct. Verbatim window matches always count.

The benchmark's windows are broadcast if their measured size is small enough, in which case only matches are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.corpus import select_texts
from tripstrata.llm.templates import NAME, is_slot, placeholder, with_template
from tripstrata.operators.joins import as_lookup, join_null_safe

# The keys include a text hash because ids may be null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]
ITEM_KEY = ["item_id", "item_hash", "item_tokens"]


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for contamination against a ``benchmark`` of (``item_id``, ``text``) rows.

    A document leaks an item if it matches at least ``min_tokens`` of the item's tokens, or a ``min_share`` fraction of
    them. Items shorter than ``window`` must match in full. Items with fewer than ``min_item_tokens`` tokens, including
    null and empty ones, are too short to detect. Matching ignores case, punctuation and whitespace.

    A match with substituted values needs ``min_literal_words`` words that are not numbers, names or units, or half of
    the item's tokens if that is fewer. Otherwise any list of numbers would match every item with a list as long.
    """

    benchmark: DataFrame
    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    min_item_tokens: int = 4
    min_literal_words: int = 3

    def leaks(self, documents: DataFrame) -> DataFrame:
        """Return ``matched_tokens``, ``share`` and ``verbatim`` for each distinct document and leaked item."""
        enough_literals = F.col("literal_words") >= F.least(
            F.lit(self.min_literal_words), F.col("item_tokens") / 2
        )
        is_copy = F.col("consistent") & enough_literals
        covered = F.flatten(
            F.collect_set(F.when(is_copy, F.col("matched")).otherwise(F.col("copied")))
        )
        per_item = (
            self._alignments(documents)
            .groupBy(*DOCUMENT_KEY, *ITEM_KEY)
            .agg(
                F.size(F.array_distinct(covered)).alias("matched_tokens"),
                _distinct_count("copied").alias("copied_tokens"),
            )
        )
        share = F.col("matched_tokens") / F.col("item_tokens")
        leaked = per_item.filter(
            (F.col("matched_tokens") >= self.min_tokens) | (share >= self.min_share)
        )
        verbatim = F.expr("copied_tokens = matched_tokens AS verbatim")
        return leaked.select(
            *DOCUMENT_KEY, "item_id", "matched_tokens", share.alias("share"), verbatim
        )

    def verdicts(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` flag, ``item_ids`` and maximum ``matched_tokens`` over items.

        Null and empty texts are never flagged, and an empty benchmark flags nothing.
        """
        doc_leaks = (
            self.leaks(documents)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.max("matched_tokens").alias("matched_tokens"),
                F.bool_and("verbatim").alias("verbatim"),
            )
        )
        return join_null_safe(
            _with_text_hash(documents).drop("text"), doc_leaks, DOCUMENT_KEY, "left"
        ).select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("matched_tokens", F.lit(0)).cast("long").alias("matched_tokens"),
            F.coalesce(~F.col("verbatim"), F.lit(False)).alias("reparameterised"),
        )

    def drop_contaminated(self, documents: DataFrame) -> DataFrame:
        """Drop the rows that leak any benchmark item."""
        leak_keys = as_lookup(self.leaks(documents).select(*DOCUMENT_KEY))
        conditions = (
            documents["doc_id"].eqNullSafe(leak_keys["doc_id"]),
            F.xxhash64("text") == leak_keys["text_hash"],
        )
        return documents.join(leak_keys, list(conditions), "left_anti")

    def _alignments(self, documents: DataFrame) -> DataFrame:
        """Collect ``matched`` and ``copied`` item positions per row, item and offset. Item length bounds each array."""
        positions = F.sequence(
            "item_position", F.col("item_position") + F.size("values") - 1
        )
        slots = F.filter(
            F.arrays_zip("template", "original", "values"),
            lambda token: is_slot(token["template"]),
        )
        literal_positions = F.filter(
            positions, lambda _, i: ~is_slot(F.get("template", i))
        )
        name_slots = F.filter("slots", lambda slot: slot["template"] == NAME)
        matches = self._matched_windows(documents).withColumn("slots", slots)
        bindings = F.transform(
            "slots", lambda slot: F.concat_ws(" ", slot["original"], slot["values"])
        )
        has_consistent_bindings = _distinct_count(bindings) == _distinct_count(
            "slots.original"
        )
        has_distinct_names = _distinct_count(name_slots["values"]) == _distinct_count(
            name_slots["original"]
        )
        return matches.groupBy(
            *DOCUMENT_KEY, *ITEM_KEY, F.expr("position - item_position AS offset")
        ).agg(
            _union_arrays(positions).alias("matched"),
            _union_arrays(
                F.when(F.col("values") == F.col("original"), positions)
            ).alias("copied"),
            _distinct_count(literal_positions).alias("literal_words"),
            (has_consistent_bindings & has_distinct_names).alias("consistent"),
        )

    def _matched_windows(self, documents: DataFrame) -> DataFrame:
        item_windows = as_lookup(self._item_windows())
        widths = item_windows.agg(F.collect_set("width")).first()[0] or [self.window]
        templates = with_template(_with_text_hash(documents)).withColumn(
            "width", F.explode(F.lit(sorted(widths)))
        )
        matches = self._windows(templates).join(item_windows.drop("width"), "key")
        return matches.withColumn("original", F.split("original", " ")).filter(
            F.size("original") == F.col("width")
        )

    def _item_windows(self) -> DataFrame:
        """Build windows from each item's template, plus a caseless variant for text whose casing doesn't mark names."""
        items = with_template(
            self.benchmark.select(
                "item_id", F.xxhash64("text").alias("item_hash"), "text"
            )
        )
        caseless_template = F.transform(
            "values", lambda value: placeholder(value, value)
        )
        variants = (
            items.withColumn("item_tokens", F.size("values"))
            .filter(F.col("item_tokens") >= self.min_item_tokens)
            .withColumn("width", F.least("item_tokens", F.lit(self.window)))
            .withColumn("template", F.explode(F.array("template", caseless_template)))
        )
        original = F.array_join("values", " ").alias("original")
        position = F.expr("position AS item_position")
        is_selective = (F.col("key") == F.xxhash64("values")) | ~F.forall(
            "template", is_slot
        )
        return (
            self._windows(variants)
            .filter(is_selective)
            .select("key", "width", *ITEM_KEY, position, original)
            .distinct()
        )

    def _windows(self, templates: DataFrame) -> DataFrame:
        """Emit each ``width``-token window keyed by its value hash, and again by its template hash if it has slots."""
        starts = templates.withColumn(
            "position",
            F.expr("explode(sequence(1, greatest(size(values) - width + 1, 1)))"),
        )
        windows = starts.withColumns(
            {
                name: F.slice(name, "position", "width")
                for name in ("template", "values")
            }
        )
        hashed = windows.withColumns(
            {"by_values": F.xxhash64("values"), "by_template": F.xxhash64("template")}
        )
        keyed = hashed.withColumn(
            "key", F.expr("explode(array(by_values, nullif(by_template, by_values)))")
        )
        return keyed.filter("key IS NOT NULL").drop("by_values", "by_template")


def _with_text_hash(documents: DataFrame) -> DataFrame:
    return select_texts(documents).withColumn("text_hash", F.xxhash64("text"))


def _union_arrays(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _distinct_count(arrays: Column | str) -> Column:
    return F.size(_union_arrays(arrays))
