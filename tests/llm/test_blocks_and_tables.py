from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, shingle_set, split_words
from tripstrata.llm import blocks, files, workers
from tripstrata.llm.arrays import stable_argsort
from tripstrata.llm.hash_table import HashTable
from tripstrata.llm.tokens import hash_shingles, tokenize_words

TEXTS = [text or "" for _, text in EDGE_CASE_ROWS] + [
    "a b c d e",
    "A b c d e a b c d e",
    "a b",
    "b a",
    "ab",
]


def test_words_and_shingles_match_regex_reference():
    words = tokenize_words(pa.array(["cut off", *TEXTS])[1:])
    decoded = np.array(words.vocabulary.to_pylist(), object)[words.codes]
    assert [list(row) for row in np.split(decoded, words.bounds[1:-1])] == [
        split_words(text) for text in TEXTS
    ]
    shingles, offsets = hash_shingles(words)
    assert [len(set(row)) for row in np.split(shingles, offsets[1:-1])] == [
        len(shingle_set(text)) for text in TEXTS
    ]
    assert len(set(shingles)) == len(set().union(*map(shingle_set, TEXTS)))


def test_chunks_cover_all_rows_without_splitting_any(monkeypatch):
    monkeypatch.setattr(workers, "PORTION_BYTES", 10)
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "", "d" * 9])
    assert [texts[chunk].to_pylist() for chunk in workers.chunk_slices(texts)] == [
        ["aaaa", None, "bbbb"],
        ["c" * 50, ""],
        ["d" * 9],
    ]


@pytest.mark.parametrize("count", [0, 1, 4_096])
@pytest.mark.parametrize("mask", [0, 0xFF, 2**63 | 0xFF, 2**64 - 1])
def test_stable_argsort_matches_numpy_for_any_bit_mask(count, mask):
    keys = np.random.default_rng(0).integers(0, 2**64, count, np.uint64) & np.uint64(
        mask
    )
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@pytest.mark.parametrize("count", [0, 1, 5_000])
def test_pack_groups_records_by_bin_and_round_trips(count):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 300, count) ** 2
    records = blocks.make_records(
        rng.integers(-(2**63), 2**63, count), 0, bins, rng.integers(0, 300, count)
    )
    packed = pa.table(blocks.pack(bins, records))
    seen = []
    for row, bin_id in enumerate(packed["bin"].to_pylist()):
        unpacked = blocks.unpack_blocks(packed[row : row + 1], 4)
        assert set(unpacked[2]) == {bin_id}
        seen += unpacked.T.tolist()
    assert (
        sorted(seen)
        == sorted(records.T.tolist())
        == sorted(blocks.unpack_blocks(packed, 4).T.tolist())
    )


def test_exchange_routes_records_when_bins_exceed_fan_out(spark):
    workers.ship_package(spark)
    exchange = blocks.Exchange(bins=20, fan_out=3)
    values = np.arange(1_000)
    batches = [
        exchange.send(chunk % 20, blocks.make_records(chunk))
        for chunk in np.split(values, 10)
    ]
    assert max(map(len, batches)) == 3
    shuffled = exchange.deliver(
        spark.createDataFrame(pa.Table.from_batches(batches))
    ).toArrow()
    for bin_id in range(20):
        (bin_values,) = blocks.unpack_blocks(
            shuffled.filter(shuffled["bin"].to_numpy() == bin_id), 1
        )
        assert sorted(bin_values) == list(range(bin_id, 1_000, 20))


def test_hash_table_distinguishes_keys_with_same_high_bits(tmp_path):
    rng = np.random.default_rng(0)
    table = HashTable(str(tmp_path), shards=700)
    keys = np.unique(
        rng.integers(0, 3, 4_000, np.uint64) << 62
        | rng.integers(0, 2**32, 4_000, np.uint64)
    )
    values = blocks.make_records(np.arange(len(keys)) % 7 + 1, keys >> 20) * (
        np.arange(len(keys)) % 2 == 0
    )
    for shard in range(table.shards):
        shard_mask = (table.shard_of(keys) == shard) & (values[0] > 0)
        table.write_shard(shard, keys[shard_mask], values[:, shard_mask])
    assert (table.get(keys[::-1]) == values[:, ::-1]).all()


@pytest.mark.parametrize(
    ("location", "path"),
    [("/a b", "/a b"), ("file:/a", "/a"), ("file:///a", "/a"), ("hdfs://host/a", None)],
)
def test_mounted_path_resolves_only_local_locations(location, path):
    assert files.mounted_path(location) == path
