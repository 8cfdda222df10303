from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    jaccard,
    random_text,
    shingle_set,
)
from tripstrata.llm.arrays import lengths_to_offsets
from tripstrata.llm.components import connected_components
from tripstrata.llm.jaccard_join import JaccardJoin
from tripstrata.llm.rtree import RTree, build_count_vectors
from tripstrata.sources.literals import create_small_dataframe


def make_numbered_text(start: int, num_words: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + num_words))


TEXTS = [
    *(replace_random_words(random_text(1, 120), seed, seed % 4) for seed in range(70)),
    *(
        replace_random_words(random_text(2 + seed % 5, 200), seed, seed % 7)
        for seed in range(100, 130)
    ),
    *(make_numbered_text(8 * step, 100) for step in range(12)),
    *(
        f"{random_text(9, 100)} {random_text(seed, seed % 25)}"
        for seed in range(200, 230)
    ),
    make_numbered_text(1000, 104),
    make_numbered_text(1000, 84),
    make_numbered_text(2000, 104),
    make_numbered_text(2000, 83),
    "Too short",
    "too\n\tSHORT",
    "short too",
    "again and " * 50,
    "again and " * 9,
]
ROWS = [
    *zip(random.Random(0).sample(range(1000), len(TEXTS)), TEXTS, strict=True),
    *EDGE_CASE_ROWS,
]


def reference_similar_pairs(threshold: float) -> dict[tuple[int, int], float]:
    sets = sorted(
        {
            doc_id: shingle_set(text) for doc_id, text in ROWS if doc_id is not None
        }.items()
    )
    similarities = {
        (b, a): jaccard(left, right)
        for (a, left), (b, right) in combinations(sets, 2)
        if left and right
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def reference_component_labels(edges) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low < high
            else labels
        )
    return labels


@pytest.mark.parametrize(
    ("threshold", "tile_shingles"), [(0.8, 1_000_000), (0.8, 4_000), (0.5, 20_000)]
)
def test_components_and_pairs_match_brute_force(spark, threshold, tile_shingles):
    join = JaccardJoin(
        make_corpus_df(spark, ROWS), threshold, tile_shingles=tile_shingles
    )
    edges = reference_similar_pairs(threshold)
    labels = reference_component_labels(edges)
    expected = [
        (doc_id, len(shingle_set(text)), labels.get(doc_id, doc_id))
        for doc_id, text in ROWS
    ]
    assert_same_rows(join.components(), expected)

    canonical_ids = reference_component_labels(
        [pair for pair, similarity in edges.items() if similarity == 1]
    )
    duplicates = {
        doc_id: canonical_id
        for doc_id, canonical_id in canonical_ids.items()
        if doc_id != canonical_id
    }
    canonical_pairs = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if not duplicates.keys() & pair
    ]
    assert_same_rows(
        join.pairs(), canonical_pairs + [(*pair, 1.0) for pair in duplicates.items()]
    )


def test_id_with_two_texts_connects_both_components(spark, tight_size_limits):
    text_a = random_text(1, 99)
    text_b = random_text(2, 99)
    rows = [
        (5, text_a),
        (5, text_b),
        (1, replace_random_words(text_a, 0, 1)),
        (9, text_b),
        (None, text_b),
    ]
    components_df = (
        JaccardJoin(make_corpus_df(spark, rows)).components().drop("n_shingles")
    )
    assert_same_rows(components_df, [(5, 1), (5, 1), (1, 1), (9, 1), (None, None)])


def test_rtree_finds_all_similar_sets_and_prunes_unrelated_ones():
    rng = np.random.default_rng(0)
    base_sets = rng.integers(-(2**63), 2**63, (20, 100))
    sets = [
        rng.choice(base_sets[n % 20], rng.integers(70, 101), replace=False)
        for n in range(300)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    points = build_count_vectors(np.concatenate(sets), lengths_to_offsets(sizes))
    tree = RTree(points, sizes)
    for row in range(0, 300, 7):
        candidates = set(tree.search(points[row], sizes[row], Fraction(4, 5)))
        similar = {
            other
            for other in range(300)
            if jaccard(set(sets[row]), set(sets[other])) >= 0.8
        }
        assert similar <= candidates <= set(range(row % 20, 300, 20))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    pairs = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 140))]
    edges = [
        (max(pair), min(pair))
        for pair in pairs + [rng.sample(range(200, 300), 2) for _ in range(70)]
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "node long, lower long"), len(edges)
    )
    assert_same_rows(
        components_df,
        [
            (node, label)
            for node, label in reference_component_labels(edges).items()
            if node != label
        ],
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(make_corpus_df(spark, []), 0)
