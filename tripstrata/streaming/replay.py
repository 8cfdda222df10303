"""Replay archived raw rows to a stream in chunks, for example for a backfill or a test run.

On each iteration, a generator publishes the next chunk and yields the source. The caller runs its query until
all available data is processed, so every chunk after the first resumes from the checkpoint. Rows are copied
unchanged, and the copy is deleted when the replay ends.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.session import disable_write_sort
from tripstrata.sources.landing import COMPLETION_MARKER, LandingFolder
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.streaming.sources import read_feed_stream


def replay_files(raw_df: DataFrame, instalments: int = 2) -> Iterator[LandingFolder]:
    """Publish complete monthly files to a landing directory in round-robin chunks, so months arrive out of order."""
    with ScratchFolder(raw_df.sparkSession, "replay") as scratch:
        landing = LandingFolder(raw_df.sparkSession, scratch / "landing")
        staged_paths = _split(raw_df, "source_file", scratch)
        for chunk_id in range(instalments):
            for name in list(staged_paths)[chunk_id::instalments]:
                scratch.move(staged_paths[name], landing.folder / name)
                landing.folder.create_text(f"{name}/{COMPLETION_MARKER}", "")
            yield landing


def replay_rows(raw_df: DataFrame, instalments: int = 2) -> Iterator[DataFrame]:
    """Replay rows in randomly assigned chunks, so every day gets late-arriving rows and duplicates span chunks.

    Columns that the stream does not use can be omitted from the input; they are read as null.
    """
    with ScratchFolder(raw_df.sparkSession, "replay") as scratch:
        chunked_df = raw_df.withColumn(
            "instalment", F.floor(F.rand(seed=0) * instalments)
        )
        staged_paths = _split(chunked_df, "instalment", scratch)
        for chunk_id in map(str, range(instalments)):
            if chunk_id in staged_paths:
                scratch.move(staged_paths[chunk_id], scratch / chunk_id)
            yield read_feed_stream(raw_df.sparkSession, scratch.path)


def _split(
    df: DataFrame, partition_column: str, scratch: ScratchFolder
) -> dict[str, str]:
    """Write rows partitioned by a column in one pass, and return the directories keyed by partition value."""
    # File streams ignore directories whose names start with an underscore.
    with disable_write_sort(df.sparkSession):
        df.write.partitionBy(partition_column).parquet(scratch / "_waiting")
    return {
        name.partition("=")[2]: f"_waiting/{name}"
        for name in scratch.names(f"_waiting/{partition_column}=*")
    }
