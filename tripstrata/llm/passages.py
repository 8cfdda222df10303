"""Detect and remove passages that are exact or near duplicates of a passage in an earlier document.

Documents are tokenized into word shingles. Compact windows give the MinHash values of all minimum-length passages,
and joining the windows within an LSH band gives intervals that share a signature. Each interval is paired only with
the first occurrence of its signature in the corpus, so a passage in a million documents produces a million candidates
rather than all pairs. Overlapping candidates are merged, and each is verified against its source text.

A first occurrence that fails verification can mask a match between two later ones. So whenever a candidate is not
fully covered by a verified match, all documents that reference its source are searched again. Signatures over all
tokens map each exact duplicate to its first source. Near duplicates are then paired by prefix filtering: two
minimum-length passages that differ in few shingles must share one of their rarest. Each passage is compared with a
growing sample of those shingles' occurrences until it is covered or none remain. Using the occurrences of its
signature instead would cause an all-pairs comparison around a frequent line.

A minimum-length near duplicate with similarity s shares at least one signature with probability
1 - (1 - s**3)**4: 94% at 0.8, 99.5% at 0.9, and higher for longer passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.llm.alike_parts import find_similar_spans
from tripstrata.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    parent_indices,
    concat_ranges,
    stable_argsort,
)
from tripstrata.llm.blocks import make_records
from tripstrata.llm.census import CorpusAggregation
from tripstrata.llm.compact_windows import Signatures, band_signatures, full_signatures
from tripstrata.llm.corpus import IdSet, materialize_with_cleanup, select_texts
from tripstrata.llm.salting import join_salted
from tripstrata.llm.spans import replace_spans
from tripstrata.llm.tokens import (
    SHINGLE_WORDS,
    TextBytes,
    Tokens,
    hash_shingles,
    tokenize_words,
)
from tripstrata.llm.workers import arrow_schema, chunk_slices, sanitized_text
from tripstrata.operators.joins import as_lookup, materialize_lookup

REPEAT_SCHEMA = (
    "doc_id long, start long, end long, n_words long, shared_start long, shared_end long, "
    "source_doc_id long, source_start long, source_end long, similarity double"
)

# Per-pass growth factor for the number of rare-shingle occurrences that an uncovered passage is compared with.
HOLDER_GROWTH = 32
WINDOW_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class PassageFinder(CorpusAggregation):
    """Finds passages of at least ``min_words`` words with a shingle Jaccard similarity of at least ``threshold``."""

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 4
    hashes_per_band: int = 3

    fields, key_bits, recalls = 2, 40, True
    columns = "doc_id long, offset long, passage string, source_doc_id long, source_from long, source_to long"

    def find_repeats(self, documents: DataFrame) -> DataFrame:
        """Return one ``REPEAT_SCHEMA`` row per verified passage and source. The source has the lower id.

        Offsets are in code points and end-exclusive. A passage's *shared* span runs from the first to the last shingle
        that also occurs in the source; a passage whose shared span is contained in another's is dropped. Matching
        ignores ASCII case and whitespace. Repeats within the same document or id are not reported, and rows with a
        null text or id are skipped.
        """
        texts = select_texts(documents).dropna()
        with materialize_with_cleanup(self.take(texts)) as candidates:
            verified = materialize_with_cleanup(
                self._verified(candidates.rows, texts)
            ).rows
            unresolved = _find_unresolved_documents(candidates.rows, verified).among(
                texts
            )
        with materialize_with_cleanup(unresolved) as stored:
            verified = self._with_edited_repeats(
                self._with_equal_repeats(verified, stored.rows), stored.rows
            )
        order = (
            "shared_start",
            F.desc("shared_end"),
            F.desc("similarity"),
            "source_doc_id",
            "source_start",
        )
        preceding = (
            Window.partitionBy("doc_id")
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        max_end = F.coalesce(F.max("shared_end").over(preceding), F.lit(0))
        return (
            verified.withColumn("reached", max_end)
            .filter("shared_end > reached")
            .drop("reached")
        )

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``text`` with shared spans removed, keeping first occurrences."""
        shared_span = F.expr("struct(shared_start AS start, shared_end AS end)")
        spans = (
            self.find_repeats(documents)
            .groupBy("doc_id")
            .agg(F.collect_list(shared_span).alias("spans"))
        )
        joined = documents.select("doc_id", "text").join(spans, "doc_id", "left")
        return joined.select(
            "doc_id", replace_spans(F.col("text"), F.col("spans"), "").alias("text")
        )

    @property
    def _width(self) -> int:
        return self.min_words - self.shingle_words + 1

    def _signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> Signatures:
        bands = [
            band_signatures(shingles, bounds, self._width, n, self.hashes_per_band)
            for n in range(self.bands)
        ]
        return Signatures(*map(np.concatenate, zip(*bands, strict=True)))

    def observe(self, ids: pa.Array, texts: pa.Array) -> tuple:
        """Emit each signature with its document id and the byte range of its interval."""
        words = tokenize_words(texts)
        shingles, bounds = hash_shingles(words, self.shingle_words)
        signature, first, last = self._signatures(shingles, bounds)
        rows = np.searchsorted(bounds, first, "right") - 1
        word_shift = (words.bounds - bounds)[rows]
        start = words.starts[first + word_shift]
        end = words.ends[last + word_shift + self.min_words - 1]
        packed_span = (start - words.source.bounds[rows]) << 32 | end - start
        values = make_records(ids.to_numpy()[rows], packed_span)
        return signature, values, (rows, values, texts)

    def merge(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Reduce each signature to its earliest span in the document with the lowest id."""
        ids, spans = values[0].view(np.int64), values[1]
        min_ids = np.minimum.reduceat(ids, starts)
        is_min_id = ids == min_ids[parent_indices(np.append(starts, len(ids)))]
        return make_records(
            min_ids,
            np.minimum.reduceat(np.where(is_min_id, spans, ~np.uint64(0)), starts),
        )

    def conclude(self, ids: pa.Array, state: tuple, merged: np.ndarray) -> list:
        """Merge overlapping intervals with the same source document into one candidate."""
        (rows, values, texts), (source_id, source_span) = state, merged.view(np.int64)
        text = TextBytes.of(texts)
        packed_span = values[1].view(np.int64)
        start = text.bounds[rows] + (packed_span >> 32)
        end = start + (packed_span & 0xFFFFFFFF)
        idx = np.flatnonzero(source_id != ids.to_numpy()[rows])
        idx = idx[np.lexsort([start[idx], source_id[idx]])]
        rows, start, end, source_id, source_span = (
            field[idx] for field in (rows, start, end, source_id, source_span)
        )
        # Shift each source's intervals past the previous source's so that one running maximum works for all sources.
        shift = np.cumsum(change_mask(source_id)) * len(text.data)
        max_end = np.maximum.accumulate(np.append(0, end + shift))[:-1]
        run_idx = np.flatnonzero(start + shift >= max_end)
        rows, start, lengths = (
            rows[run_idx],
            start[run_idx],
            np.maximum.reduceat(end, run_idx) - start[run_idx],
        )
        return [
            ids.take(rows),
            text.code_points(rows, start),
            [
                text.data[pos : pos + length].tobytes()
                for pos, length in zip(start, lengths, strict=True)
            ],
            source_id[run_idx],
            np.minimum.reduceat(source_span >> 32, run_idx),
            np.maximum.reduceat(
                (source_span >> 32) + (source_span & 0xFFFFFFFF), run_idx
            ),
        ]

    def _with_equal_repeats(self, repeats: DataFrame, texts: DataFrame) -> DataFrame:
        """Add exact duplicates that were masked by a dissimilar first occurrence of their signature."""
        with materialize_with_cleanup(
            _find_uncovered_candidates(
                _ExactPassages(**asdict(self)).take(texts), repeats
            )
        ) as missed:
            return (
                repeats.union(
                    materialize_with_cleanup(self._verified(missed.rows, texts)).rows
                )
                if missed.count
                else repeats
            )

    def _with_edited_repeats(self, repeats: DataFrame, texts: DataFrame) -> DataFrame:
        """Add near duplicates found via rare shingles, probing in growing batches to avoid all-pairs comparison."""
        hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32
        with materialize_with_cleanup(
            _RareShingles(**asdict(self)).take(texts)
        ) as rare:
            min_rank = 0
            while (
                probes := materialize_lookup(
                    _find_uncovered_candidates(
                        rare.rows.filter(F.col("holders") > min_rank), repeats
                    )
                )
            ).count:
                rank, max_rank = (
                    hash_fraction * F.col("holders"),
                    max(min_rank, 1) * HOLDER_GROWTH,
                )
                postings = rare.rows.filter((rank >= min_rank) & (rank < max_rank))
                with materialize_with_cleanup(
                    _with_passages(_find_candidate_ranges(probes.rows, postings), texts)
                ) as candidates:
                    if candidates.count:
                        repeats = repeats.union(
                            materialize_with_cleanup(
                                self._verified(candidates.rows, texts)
                            ).rows
                        )
                min_rank = max_rank
        return repeats

    def _verified(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        return _with_sources(candidates, texts).mapInArrow(
            partial(self._verify, arrow_schema(REPEAT_SCHEMA)), REPEAT_SCHEMA
        )

    def _verify(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["passage"], batch["source"])
        ):
            texts = pa.concat_arrays(
                [chunk[name].cast(pa.large_string()) for name in ("passage", "source")]
            )
            words = tokenize_words(
                texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel())
            )
            shingles, bounds = hash_shingles(words, self.shingle_words)
            if matches := list(
                find_similar_spans(shingles, bounds, self._width, self.threshold)
            ):
                rows, span_pairs, shared, similarity = map(
                    np.concatenate, zip(*matches, strict=True)
                )
                spans = np.stack([span_pairs[:, 0], shared[:, 0], span_pairs[:, 1]])
                passage_spans, shared, source_spans = self._offsets(
                    words, bounds, spans
                )
                matched = chunk.drop_columns(["passage", "source"]).take(rows)
                offset = matched["offset"].to_numpy()
                source_offset = matched["source_offset"].to_numpy()
                columns = [
                    matched["doc_id"],
                    *(passage_spans + offset),
                    span_pairs[:, 0, 1] - span_pairs[:, 0, 0] + self.shingle_words - 1,
                    *(shared + offset),
                    matched["source_doc_id"],
                    *(source_spans + source_offset),
                    similarity,
                ]
                yield pa.record_batch(columns, schema=schema)

    def _offsets(
        self, words: Tokens, bounds: np.ndarray, shingle_ranges: np.ndarray
    ) -> np.ndarray:
        rows = np.searchsorted(bounds, shingle_ranges[..., 0], "right") - 1
        word_shift = (words.bounds - bounds)[rows]
        first = shingle_ranges[..., 0] + word_shift
        last = shingle_ranges[..., 1] + word_shift + self.shingle_words - 2
        return words.source.code_points(
            rows, np.stack([words.starts[first], words.ends[last]])
        ).swapaxes(0, 1)


class _ExactPassages(PassageFinder):
    """Finds exact-match candidates, for which a signature's first occurrence can represent all the others."""

    # These signatures are numerous and cheap, so recomputing them costs less than shuffling them back.
    recalls = False

    def _signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> Signatures:
        return full_signatures(shingles, bounds, self._width)


class _RareShingles(PassageFinder):
    """Selects the k + 1 rarest shingles of each minimum-length passage, where similar passages differ in at most k.

    Shingles that occur only once are dropped. Each row represents a run of overlapping passages from ``byte_from`` to
    ``byte_to``. The run is covered if a repeat spans ``offset`` to ``end``, which excludes the words that may differ.
    """

    fields, recalls = 1, False
    columns = "doc_id long, shingle long, holders long, offset long, end long, byte_from long, byte_to long"

    @property
    def _slack(self) -> int:
        return math.floor(
            self._width * (1 - self.threshold) / (1 + self.threshold) + 1e-9
        )

    def observe(self, ids: pa.Array, texts: pa.Array) -> tuple:
        words = tokenize_words(texts)
        shingles, bounds = hash_shingles(words, self.shingle_words)
        return (
            shingles,
            np.ones((1, len(shingles)), np.uint64),
            (words, shingles, bounds),
        )

    def merge(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, axis=1)

    def conclude(self, ids: pa.Array, state: tuple, merged: np.ndarray) -> list:
        (words, shingles, bounds), counts = state, merged[0]
        pos, first, last = np.concatenate(
            [np.zeros((3, 0), np.int64), *self._rarest(shingles, bounds, counts)],
            axis=1,
        )
        rows = np.searchsorted(bounds, first, "right") - 1
        word_shift = (words.bounds - bounds)[rows]
        margin = min(self._slack, (self.min_words - 1) // 2)
        first = first + word_shift
        last = last + word_shift + self.min_words - 1
        return [
            ids.take(rows),
            shingles[pos].view(np.int64),
            counts[pos].view(np.int64),
            *words.source.code_points(
                rows,
                np.stack([words.starts[first + margin], words.ends[last - margin]]),
            ),
            *(
                np.stack([words.starts[first], words.ends[last]])
                - words.source.bounds[rows]
            ),
        ]

    def _rarest(
        self, shingles: np.ndarray, bounds: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each rare shingle's position with the first and last start of each run of passages containing it."""
        starts = concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - self._width + 1, 0)
        )
        singleton_cumsum = lengths_to_offsets(counts == 1)
        starts = starts[
            singleton_cumsum[starts + self._width] - singleton_cumsum[starts]
            <= self._slack
        ]
        ranks = np.minimum(counts, np.uint64(2**24 - 1)) << np.uint64(
            40
        ) | shingles >> np.uint64(24)
        for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
            batch = starts[offset : offset + WINDOW_BATCH_SIZE]
            rarest = np.argpartition(
                sliding_window_view(ranks, self._width)[batch], self._slack
            )[:, : self._slack + 1]
            pos = (rarest + batch[:, None]).ravel()
            start = np.repeat(batch, self._slack + 1)
            order = np.flatnonzero(counts[pos] > 1)
            order = order[stable_argsort(shingles[pos[order]])]
            pos, start = pos[order], start[order]
            is_disjoint = np.diff(start, prepend=0) >= self._width
            run_idx = np.flatnonzero(change_mask(shingles[pos]) | is_disjoint)
            yield np.stack(
                [pos[run_idx], start[run_idx], np.maximum.reduceat(start, run_idx)]
            )


def _find_candidate_ranges(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the byte ranges that share a rare shingle with an earlier document, merging overlaps per source."""
    sources = postings.selectExpr(
        "shingle",
        "doc_id AS source_doc_id",
        "byte_from AS source_from",
        "byte_to AS source_to",
    )
    pairs = sources.join(probes, "shingle").filter("source_doc_id < doc_id")
    window = Window.partitionBy("doc_id", "source_doc_id").orderBy("byte_from")
    max_end = F.max("byte_to").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pairs.withColumn("apart", F.col("byte_from") >= max_end)
    runs = flagged.withColumn("run", F.count_if("apart").over(window))
    starts = (F.min(name).alias(name) for name in ("byte_from", "source_from"))
    ends = (F.max(name).alias(name) for name in ("byte_to", "source_to"))
    return (
        runs.groupBy("doc_id", "source_doc_id", "run").agg(*starts, *ends).drop("run")
    )


def _with_passages(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Convert pairs of byte ranges to candidates by extracting each passage's text and offset."""
    joined = texts.join(as_lookup(pairs), "doc_id").withColumn(
        "whole", sanitized_text().cast("binary")
    )
    return joined.selectExpr(
        "* EXCEPT (text, whole, byte_from, byte_to)",
        "bigint(length(string(substring(whole, 1, int(byte_from))))) AS offset",
        "make_valid_utf8(string(substring(whole, int(byte_from + 1), int(byte_to - byte_from)))) AS passage",
    )


def _find_uncovered_candidates(candidates: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return candidates not contained in any repeat's shared span. Requires a ``passage`` or ``end`` column."""
    shared_spans = repeats.select(
        "doc_id", F.col("shared_start").alias("offset"), "shared_end"
    )
    end = (
        F.col("end")
        if "end" in candidates.columns
        else F.col("offset") + F.length("passage")
    )
    with_end = candidates.withColumn("end", end)
    max_end = F.coalesce(
        F.max("shared_end").over(Window.partitionBy("doc_id").orderBy("offset")),
        F.lit(0),
    )
    combined = with_end.unionByName(shared_spans, allowMissingColumns=True).withColumn(
        "reached", max_end
    )
    return combined.filter(F.col("end") > F.col("reached")).select(candidates.columns)


def _find_unresolved_documents(candidates: DataFrame, repeats: DataFrame) -> IdSet:
    """Return the source ids of uncovered candidates and the ids of all documents with a candidate from them."""
    sources = (
        _find_uncovered_candidates(candidates, repeats)
        .select("source_doc_id")
        .distinct()
    )
    pairs = join_salted(
        candidates.select("doc_id", "source_doc_id"), sources, "source_doc_id", "doc_id"
    )
    return IdSet(pairs.selectExpr("explode(array(doc_id, source_doc_id)) AS doc_id"))


def _with_sources(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each candidate to its source text. The join is salted to avoid skew from frequently copied sources."""
    source_docs = IdSet(candidates.selectExpr("source_doc_id AS doc_id")).among(texts)
    sources = source_docs.select(
        F.col("doc_id").alias("source_doc_id"),
        sanitized_text().cast("binary").alias("whole"),
    )
    return join_salted(candidates, sources, "source_doc_id", "doc_id").selectExpr(
        "* EXCEPT (whole, source_from, source_to)",
        "length(string(substring(whole, 1, int(source_from)))) AS source_offset",
        "make_valid_utf8(string(substring(whole, int(source_from + 1), int(source_to - source_from)))) AS source",
    )
