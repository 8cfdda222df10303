from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.texts import jaccard
from tripstrata.llm import alike_parts
from tripstrata.llm.arrays import lengths_to_offsets, hash_rows

WIDTH = 6


def reference_similar_spans(seqs, spans, threshold):
    """Yield the similar spans of one sequence pair, using a recursive, set-based reference implementation."""
    common = set(seqs[0][slice(*spans[0])]) & set(seqs[1][slice(*spans[1])])
    matches = [
        [pos for pos in range(*span) if seq[pos] in common]
        for seq, span in zip(seqs, spans, strict=True)
    ]
    if min(map(len, seqs)) < WIDTH or min(map(len, matches)) < threshold * WIDTH:
        return
    windows, largest_gaps = [], []
    for side, positions in enumerate(matches):
        end = min(max(positions[-1] + 1, positions[0] + WIDTH), len(seqs[side]))
        windows.append([min(positions[0], end - WIDTH), end])
        gaps = [0, *(np.diff(positions) - 1)]
        split_candidates = [
            pos for pos, gap in zip(positions, gaps, strict=True) if gap == max(gaps)
        ]
        largest_gaps.append(
            (max(gaps), split_candidates[len(split_candidates) // 2], side)
        )
    similarity = jaccard(
        *(set(seq[slice(*span)]) for seq, span in zip(seqs, windows, strict=True))
    )
    gap, split_pos, side = max(largest_gaps)
    if similarity >= threshold and gap < WIDTH:
        yield windows, [
            [positions[0], positions[-1] + 1] for positions in matches
        ], similarity
    elif gap:
        for subspan in ((spans[side][0], split_pos), (split_pos, spans[side][1])):
            yield from reference_similar_spans(
                seqs, [*spans[:side], subspan, *spans[side + 1 :]], threshold
            )


def make_spliced_pair(seed: int) -> list[list[int]]:
    """Build two sequences from slices of a shared base sequence, with repeats and random noise between slices."""
    rng = random.Random(seed)
    base_seq = rng.choices(range(rng.choice([2, 12, 500])), k=40)
    seqs = [[], []]
    for seq in seqs:
        for start in rng.choices(range(30), k=rng.randrange(6)):
            seq += base_seq[start : start + rng.randrange(25)]
            seq += rng.choices(range(1_000, 1_200), k=rng.choice([0, 1, 3, 8]))
    return seqs


@pytest.mark.parametrize(
    ("threshold", "at_once"), [(0.5, 10**6), (0.8, 10**6), (0.8, 100), (1.0, 10**6)]
)
def test_batched_spans_match_per_pair_reference(monkeypatch, threshold, at_once):
    monkeypatch.setattr(alike_parts, "SHINGLES_AT_ONCE", at_once)
    pairs = [make_spliced_pair(seed) for seed in range(400)]
    expected = [
        (pair_id, *span_match)
        for pair_id, seqs in enumerate(pairs)
        for span_match in reference_similar_spans(
            seqs, [(0, len(seq)) for seq in seqs], threshold
        )
    ]
    seqs = [seq for pair in pairs for seq in pair]
    actual = []
    shingles = hash_rows([np.concatenate(seqs)])
    offsets = lengths_to_offsets(list(map(len, seqs)))
    for pair_ids, spans, shared, similarity in alike_parts.find_similar_spans(
        shingles, offsets, WIDTH, threshold
    ):
        starts = offsets[:-1].reshape(-1, 2, 1)[pair_ids]
        actual += zip(
            pair_ids,
            (spans - starts).tolist(),
            (shared - starts).tolist(),
            similarity,
            strict=True,
        )
    assert len(expected) > 100 and sorted(actual) == sorted(expected)


def test_empty_sequences_yield_no_spans():
    assert not list(
        alike_parts.find_similar_spans(
            np.zeros(0, np.uint64), lengths_to_offsets([0, 0]), WIDTH, 0.8
        )
    )
