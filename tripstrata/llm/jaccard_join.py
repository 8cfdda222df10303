"""An exact similarity self-join of documents, using the Jaccard similarity of their word shingle sets.

Sets are encoded as count vectors, an R-tree bounds their overlap by the sum of element-wise minima, and the remaining
candidate pairs are verified. A corpus does not fit in one tree, so the sets are first partitioned into *cells* such
that every similar pair shares a cell:

1. Shingles are sorted by document frequency. Two similar sets must share one of their rarest shingles (prefix
   filtering).
2. All sets with a given prefix shingle go to the cell of the smallest document id that indexes it. Near-duplicates
   therefore share one or two cells rather than one per shingle. Identical sets are deduplicated first.
3. A cell too large for one task is split into *tiles*. Each tile is first self-joined, which connects a large cluster
   of near-duplicates in linear time. Only the sets outside that cluster are then compared against every tile.

None of these steps drops a matching pair. Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    flatten_list_array,
    to_list_array,
    parent_indices,
    row_sums,
)
from tripstrata.llm.census import CorpusAggregation
from tripstrata.llm.components import LINKS_PER_TASK, connected_components
from tripstrata.llm.corpus import IdSet, required_partitions, materialize_with_cleanup
from tripstrata.llm.rtree import RTree, build_count_vectors, meets_jaccard_threshold
from tripstrata.llm.salting import with_group_aggregates
from tripstrata.llm.tokens import SHINGLE_WORDS, hash_shingles, tokenize_words
from tripstrata.operators.joins import as_lookup, materialize_lookup
from tripstrata.operators.materialize import Materialized

THRESHOLD = 0.8

# Target number of shingles per tile. Each set counts as its size plus a fixed overhead.
TILE_SHINGLES = 1_000_000
SET_OVERHEAD = 1_000


class JaccardJoin:
    """A similarity self-join of documents. The constructor reads the texts eagerly; the methods reuse the results.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle yields a single
    shingle; a null or blank text yields none and matches nothing. Rows with the same id are treated as one document
    with the links of all its texts. A row with a null id has no links and no component.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._tile_shingles = tile_shingles
        sets = materialize_with_cleanup(
            _SharedShingles(self._threshold, shingle_words).take(documents)
        )
        self._sets, self._count = sets.rows, sets.count
        self._tasks = required_partitions(
            documents.sparkSession, sets.count, LINKS_PER_TASK
        )

        candidates = self._sets.dropna(subset=["doc_id", "digest"])
        self._copies = materialize_with_cleanup(
            _link_identical_sets(candidates).coalesce(self._tasks)
        ).rows
        min_ids = as_lookup(
            candidates.groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
            .coalesce(self._tasks)
        )
        distinct_sets = candidates.join(min_ids, ["digest", "doc_id"], "left_semi")
        self._members = materialize_with_cleanup(
            _assign_cells(distinct_sets).coalesce(self._tasks)
        ).rows
        self._crowded = materialize_lookup(
            self._tiles_of(self._members, "tiles").filter("tiles > 1")
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        members = self._members.withColumn("node", F.col("doc_id"))
        labels = connected_components(
            self._connect(self._within_tiles(members)).rows.union(self._copies),
            self._count,
        )
        if self._crowded.count:
            skewed = members.join(self._crowded.rows, "cell").join(
                labels.hint("merge"), "node", "left"
            )
            skewed = materialize_with_cleanup(
                skewed.withColumn("node", F.coalesce("lower", "node")).coalesce(
                    self._tasks
                )
            ).rows
            sizes = skewed.groupBy("cell", "node").count().coalesce(self._tasks)
            largest = sizes.groupBy("cell").agg(
                F.max(F.struct("count", "node"))["node"].alias("node")
            )
            remaining = skewed.join(
                as_lookup(largest.coalesce(self._tasks)), ["cell", "node"], "left_anti"
            )
            cross_tile_links = self._connect(self._across_tiles(remaining, skewed))
            if cross_tile_links.count:
                labels = connected_components(
                    cross_tile_links.rows.union(labels), self._count
                )
        labelled = self._sets.join(
            labels.hint("merge"), F.col("doc_id") == F.col("node"), "left"
        )
        return labelled.select(
            "doc_id", "n_shingles", F.coalesce("lower", "doc_id").alias("component_id")
        )

    def pairs(self) -> DataFrame:
        """Return all links as (``doc_id``, ``lower_id``, ``similarity``). Output can be quadratic in the set count.

        Documents with identical sets are represented by the smallest id, and the duplicates link only to that id.
        """
        members = self._members.withColumn("node", F.col("doc_id")).join(
            self._crowded.rows, "cell", "left"
        )
        assignments = self._across_tiles(members, members.fillna({"tiles": 1}))
        links = self._join_tiles(
            assignments, _all_links, "node long, lower long, similarity double"
        )
        dupes = self._copies.withColumn("similarity", F.lit(1.0))
        return (
            links.union(dupes)
            .groupBy("node", "lower")
            .max("similarity")
            .toDF("doc_id", "lower_id", "similarity")
        )

    def _tiles_of(self, members: DataFrame, output_col: str) -> DataFrame:
        weight = F.sum(F.col("n_shingles") + SET_OVERHEAD)
        return (
            members.groupBy("cell")
            .agg(F.ceil(weight / self._tile_shingles).alias(output_col))
            .coalesce(self._tasks)
        )

    def _within_tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles. Oversized cells are tiled with two seeds so that per-tile components overlap."""
        tile_ids = F.array(
            _tile_index(0, "tiles"), F.col("tiles") + _tile_index(1, "tiles")
        )
        tile = F.explode(
            F.when(F.col("tiles").isNotNull(), tile_ids).otherwise(F.array(F.lit(0)))
        )
        tiled = members.join(self._crowded.rows, "cell", "left").withColumn(
            "tile", tile
        )
        return _places(tiled, F.col("tile"), probes=True, indexed=True)

    def _across_tiles(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Replicate rows so that every probe tile is paired with every member tile in the same cell."""
        probe_tiles = as_lookup(self._tiles_of(probes, "probe_tiles"))
        tiles = F.coalesce("tiles", F.lit(1))
        probes = probes.join(probe_tiles, "cell").withColumn(
            "each", F.explode(F.sequence(F.lit(0), tiles - 1))
        )
        members = members.join(probe_tiles, "cell").withColumn(
            "each", F.expr("explode(sequence(0, probe_tiles - 1))")
        )
        return _places(
            probes,
            _tile_index(0, "probe_tiles") * tiles + F.col("each"),
            probes=True,
            indexed=False,
        ).union(
            _places(
                members,
                F.col("each") * tiles + _tile_index(0, "tiles"),
                probes=False,
                indexed=True,
            )
        )

    def _connect(self, assignments: DataFrame) -> Materialized:
        return materialize_with_cleanup(
            self._join_tiles(assignments, _spanning_links, "node long, lower long")
        )

    def _join_tiles(
        self, assignments: DataFrame, join_fn: Callable, schema: str
    ) -> DataFrame:
        threshold = self._threshold
        sets = self._sets.select("doc_id", "digest", "n_shingles", "shared")
        tiles = (
            sets.join(as_lookup(assignments), ["doc_id", "digest"])
            .drop("doc_id", "digest")
            .groupBy("cell", "tile")
        )
        return tiles.applyInArrow(lambda tile: join_fn(tile, threshold), schema)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, plus all rows with a null id."""
    components = JaccardJoin(documents, threshold).components()
    return IdSet(components.filter("doc_id != component_id")).apart_from(documents)


@dataclass(frozen=True)
class _SharedShingles(CorpusAggregation):
    """Collects the shingles each document shares with others, rarest first, or none if too few to meet the threshold.

    ``probing`` and ``indexing`` are prefix lengths: any similar set shares a shingle in the probing prefix, and any
    similar set of equal or greater size shares one in the indexing prefix. Hash collisions within a bin only
    overestimate shingle frequencies, so they cause no false negatives.
    """

    threshold: Fraction
    shingle_words: int

    fields, key_bits, per_row = 1, 32, True
    columns = "doc_id long, n_shingles long, digest binary, shared array<long>, probing long, indexing long"

    def observe(self, ids: pa.Array, texts: pa.Array) -> tuple:
        shingles, offsets = hash_shingles(tokenize_words(texts), self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = change_mask(shingles, parent_indices(offsets))
        shingles = shingles[distinct_mask]
        offsets = lengths_to_offsets(row_sums(distinct_mask, offsets))
        return shingles, np.ones((1, len(shingles)), np.uint64), (shingles, offsets)

    def merge(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, axis=1)

    def conclude(self, ids: pa.Array, state: tuple, merged: np.ndarray) -> list:
        (shingles, offsets), doc_freqs = state, merged[0]
        sizes = np.diff(offsets)
        num_shared = row_sums(doc_freqs > 1, offsets)
        numerator, denominator = self.threshold.as_integer_ratio()
        probe_prefix_len = num_shared + 1 + (-sizes * numerator) // denominator
        index_prefix_len = (
            num_shared + 1 + (-sizes * 2 * numerator) // (numerator + denominator)
        )
        is_candidate = (probe_prefix_len > 0) & (sizes > 0)
        digests = [None] * len(ids)
        rarest_first = [shingles[:0]]
        for row in np.flatnonzero(is_candidate):
            span = slice(offsets[row], offsets[row + 1])
            digests[row] = xxhash.xxh3_128_digest(shingles[span].tobytes())
            rarest_first.append(
                shingles[span][
                    np.argsort(doc_freqs[span], kind="stable")[-num_shared[row] :]
                ]
            )
        shared = to_list_array(
            np.concatenate(rarest_first).view(np.int64),
            lengths_to_offsets(num_shared * is_candidate),
        )
        return [ids, sizes, digests, shared, probe_prefix_len, index_prefix_len]


def _link_identical_sets(sets: DataFrame) -> DataFrame:
    """Link each duplicate document to the smallest id with an identical shingle set."""
    nodes = sets.select(F.col("doc_id").alias("node"), "digest")
    linked = with_group_aggregates(
        nodes,
        "digest",
        "node",
        "holders > 1",
        holders=F.count("*"),
        lower=F.min("node"),
    )
    return linked.filter("node > lower").select("node", "lower")


def _assign_cells(sets: DataFrame) -> DataFrame:
    key_cols = ["doc_id", "digest", "n_shingles"]
    prefix = sets.select(
        *key_cols,
        "indexing",
        F.expr("posexplode(slice(shared, 1, int(probing))) AS (rank, shingle)"),
    )
    min_indexed_id = F.min(F.when(F.col("rank") < F.col("indexing"), F.col("doc_id")))
    condition = "sets > 1 AND cell IS NOT NULL"
    assigned = with_group_aggregates(
        prefix, "shingle", "doc_id", condition, sets=F.count("*"), cell=min_indexed_id
    )
    return assigned.select("cell", *key_cols).distinct()


def _tile_index(seed: int, num_tiles_col: str) -> Column:
    return F.pmod(F.xxhash64("digest", "cell", F.lit(seed)), F.col(num_tiles_col))


def _places(members: DataFrame, tile: Column, probes: bool, indexed: bool) -> DataFrame:
    role_cols = F.lit(probes).alias("probes"), F.lit(indexed).alias("indexed")
    return members.select(
        "doc_id", "digest", "node", "cell", tile.alias("tile"), *role_cols
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction, groups: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield a tile's similar row pairs from different ``groups``. The caller may merge groups during iteration."""
    shingles, offsets = flatten_list_array(tile["shared"].combine_chunks())
    sizes, is_probe, is_indexed = (
        tile[name].to_numpy() for name in ("n_shingles", "probes", "indexed")
    )
    vectors = build_count_vectors(shingles, offsets)
    indexed = np.flatnonzero(is_indexed)
    tree = RTree(vectors[indexed], sizes[indexed])
    sets = np.split(shingles, offsets[1:-1])
    for row in np.flatnonzero(is_probe):
        candidates = indexed[tree.search(vectors[row], sizes[row], threshold)]
        already_probed = is_probe[candidates] & (candidates < row)
        for other in candidates[(groups[candidates] != groups[row]) & ~already_probed]:
            if groups[other] != groups[row]:
                overlap = len(
                    np.intersect1d(sets[row], sets[other], assume_unique=True)
                )
                if meets_jaccard_threshold(
                    overlap, total_size := sizes[row] + sizes[other], threshold
                ):
                    yield row, other, overlap / (total_size - overlap)


def _spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each node to the smallest node in its component, skipping verification of already connected pairs."""
    nodes = tile["node"].to_numpy()
    labels = nodes.copy()
    for row, other, _ in _find_similar_pairs(tile, threshold, labels):
        low, high = sorted(labels[[row, other]])
        labels[labels == high] = low
    return pa.table({"node": nodes[nodes != labels], "lower": labels[nodes != labels]})


def _all_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    nodes = tile["node"].to_numpy()
    pairs = [
        (nodes[row], nodes[other], similarity)
        for row, other, similarity in _find_similar_pairs(tile, threshold, nodes)
    ]
    links = np.array(
        pairs, [("node", np.int64), ("lower", np.int64), ("similarity", np.float64)]
    )
    return pa.table(
        {
            name: links[name][links["node"] > links["lower"]]
            for name in links.dtype.names
        }
    )
