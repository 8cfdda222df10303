"""Column expressions for text spans: structs with a ``start`` and an exclusive ``end``, in code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters that no pattern here matches. MARK delimits matches; MARK_STAND_IN replaces any MARK in the input.
MARK, MARK_STAND_IN = "\x01", "\x02"
PREFIX_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def find_matches(
    text: Column, pattern: str, build_entry: Callable[..., Column]
) -> Column:
    """Return an array with one entry per leftmost, non-overlapping match. ``pattern`` must not match an empty string.

    ``build_entry`` receives ``value``, ``start``, ``end``, and the unmatched text ``before`` and ``after`` the match.
    """

    def build_entries(segments: Column, starts: Column) -> Column:
        match_indices = F.filter(
            F.sequence(F.lit(0), F.size(segments) - 1), lambda i: i % 2 == 1
        )
        return F.transform(
            match_indices,
            lambda i: build_entry(
                value=segments[i],
                start=starts[i],
                end=starts[i + 1],
                before=segments[i - 1],
                after=segments[i + 1],
            ),
        )

    delimited = F.regexp_replace(
        F.replace(text, F.lit(MARK), F.lit(MARK_STAND_IN)), pattern, f"{MARK}$0{MARK}"
    )
    return let(
        F.split(delimited, MARK),
        lambda segments: let(
            _start_offsets(segments), lambda starts: build_entries(segments, starts)
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each group of overlapping spans with ``replacement``. If ``spans`` is null, the text is unchanged."""
    starts = F.concat(F.sort_array(spans["start"]), F.array(F.length(text)))
    ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    # With starts and ends sorted independently, the uncovered text lies exactly between each end and the next start.
    candidate_gaps = F.zip_with(
        ends,
        starts,
        lambda end, start: F.array(end + 1, start - end).cast("array<int>"),
    )
    gaps = F.filter(candidate_gaps, lambda gap: gap[1] >= 0)
    gap_texts = let(
        F.split(text, ""),
        lambda characters: F.transform(
            gaps, lambda gap: F.array_join(F.slice(characters, gap[0], gap[1]), "")
        ),
    )
    return F.when(
        text.isNotNull() & (F.size(spans) > 0), F.array_join(gap_texts, replacement)
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries. The spans must have a ``kind`` field."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _start_offsets(segments: Column) -> Column:
    """Return each segment's start offset, using a blockwise prefix sum to limit the cost on texts with many matches."""

    def sum_slice(values: Column, start: Column | int, count: Column | int) -> Column:
        return F.aggregate(
            F.slice(values, start + 1, count), F.lit(0), lambda acc, x: acc + x
        )

    def prefix_sums(lengths: Column) -> Column:
        block_starts = F.sequence(
            F.lit(0), F.size(lengths), F.lit(PREFIX_SUM_BLOCK_SIZE)
        )
        return let(
            F.transform(
                block_starts,
                lambda start: sum_slice(lengths, start, PREFIX_SUM_BLOCK_SIZE),
            ),
            lambda block_sums: F.transform(
                lengths,
                lambda _, i: sum_slice(
                    block_sums, 0, (i / PREFIX_SUM_BLOCK_SIZE).cast("int")
                )
                + sum_slice(
                    lengths, i - i % PREFIX_SUM_BLOCK_SIZE, i % PREFIX_SUM_BLOCK_SIZE
                ),
            ),
        )

    return let(F.transform(segments, lambda segment: F.length(segment)), prefix_sums)
