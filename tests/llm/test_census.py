from __future__ import annotations

import numpy as np

from tests.comparing import assert_same_rows
from tests.llm.texts import make_corpus_df
from tripstrata.llm.census import CorpusAggregation


def test_duplicate_rows_are_deduplicated_per_chunk_and_restored_in_output(
    spark, any_size_limits
):
    class ChunkSizes(CorpusAggregation):
        fields, key_bits, per_row = 1, 32, True
        columns = "doc_id long, chunk_rows long"

        def observe(self, ids, texts):
            return (
                np.zeros(len(ids), np.uint64),
                np.ones((1, len(ids)), np.uint64),
                None,
            )

        def merge(self, values, starts):
            return np.add.reduceat(values, starts, axis=1)

        def conclude(self, ids, chunk_state, merged):
            return [ids, np.full(len(ids), len(ids))]

    rows = [
        *[(1, "again")] * 5_000,
        *[(None, "again")] * 300,
        (1, "other"),
        (2, "again"),
        (3, None),
    ]
    actual = ChunkSizes().take(make_corpus_df(spark, rows)).collect()
    assert max(row.chunk_rows for row in actual) <= len(set(rows))
    assert_same_rows([(row.doc_id,) for row in actual], [row[:1] for row in rows])
