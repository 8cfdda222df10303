from __future__ import annotations

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, to_tuples
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    make_arrow_table,
    make_df,
    write_landing_files,
    make_three_month_trips,
    make_trip,
)
from tripstrata import schemas
from tripstrata.plans import bronze
from tripstrata.session import overriding
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.sources.versioned import VersionedTable
from tripstrata.streaming import layers, repeats, summaries
from tripstrata.streaming.replay import replay_rows
from tripstrata.streaming.sinks import run_available_now
from tripstrata.streaming.sources import read_feed_stream

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamHarness:
    """A file source stream with its input, checkpoint and output directories."""

    def __init__(self, spark, root):
        self.folder = root / "feed"
        self.progress = root / "progress"
        self.checkpoint = str(self.progress)
        self.output = str(root / "output")
        self.folder.mkdir()
        self.stream = read_feed_stream(spark, str(self.folder), max_bytes_per_batch=1)

    def send(self, *rows):
        pq.write_table(
            make_arrow_table(rows, schemas.RAW_SCHEMA),
            self.folder / f"{len(os.listdir(self.folder))}.parquet",
        )

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash after the sink write, so the batch is replayed."""
        commits_dir = self.progress / "commits"
        last_batch_id = max(
            int(name) for name in os.listdir(commits_dir) if name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_bronze_stream_loads_each_complete_file_once(
    spark, warehouse, landing, landing_path, feed
):
    def run_stream():
        layers.load_bronze(landing, warehouse, feed.checkpoint)
        return list(warehouse.bronze.current().revisions)

    assert run_stream() == []
    write_landing_files(landing_path, make_three_month_trips())
    partial_file = (landing_path / JANUARY).rename(landing_path / f"{JANUARY}.part")
    bronze.ingest_month(warehouse, landing, "2024-03")
    assert run_stream() == [MARCH, FEBRUARY]

    os.utime(partial_file.rename(landing_path / JANUARY), (86_400, 86_400))
    feed.forget_last_batch()
    assert run_stream() == run_stream() == [MARCH, FEBRUARY, JANUARY]
    assert warehouse.bronze.current().number == 3
    stored = bronze.to_raw_layout(warehouse.bronze.read().dropna(subset="_ingested_at"))
    assert_same_rows(
        stored.select(*schemas.RAW_SCHEMA.names),
        make_df(spark, make_three_month_trips()),
    )


def test_enriched_trips_are_written_once_on_batch_replay(spark, feed):
    trips = layers.enrich_trips(
        feed.stream,
        create_small_dataframe(
            spark, [(1, " North")], "locationid bigint, borough string"
        ),
    )
    feed.send(make_trip(), make_trip(), make_trip(fare_amount=0.0))
    layers.append_trips(trips, feed.output, feed.checkpoint)
    feed.forget_last_batch()
    feed.send(make_trip(pulocationid=None, dolocationid=1))
    layers.append_trips(trips, feed.output, feed.checkpoint)
    stored = spark.read.parquet(feed.output).select("pickup_borough", "dropoff_borough")
    assert_same_rows(stored, [(" North", None), (" North", None), (None, " North")])


def test_deduplicates_across_batches_files_and_restarts(spark, feed):
    table = repeats.distinct_trips_table(spark, feed.output)
    initial_rows = [
        make_trip(),
        make_trip(tip_amount=NAN),
        make_trip(None, month="2024-01"),
        make_trip("2084-05-05", month="2024-01"),
    ]
    new_rows = [
        make_trip(store_and_fwd_flag="n"),
        make_trip(store_and_fwd_flag="N "),
        make_trip("2002-01-01", month="2024-03"),
    ]
    feed.send(*initial_rows, *initial_rows)
    repeats.deduplicate(feed.stream, table, feed.checkpoint)
    feed.forget_last_batch()
    feed.send(*(row | {"source_file": MARCH} for row in initial_rows), *new_rows)
    feed.send(*new_rows)
    repeats.deduplicate(
        feed.stream, repeats.distinct_trips_table(spark, feed.output), feed.checkpoint
    )
    assert_same_rows(
        table.read().select(*schemas.TRIP_COLUMNS),
        make_df(spark, initial_rows + new_rows, schemas.TRIP_SCHEMA),
    )


def test_late_batch_scans_only_its_dates_and_reads_full_rows_only_on_match(
    spark, feed, monkeypatch
):
    table = repeats.distinct_trips_table(spark, feed.output)
    january_rows = [
        make_trip(f"2024-01-{day:02} {hour:02}:00")
        for day in range(1, 32)
        for hour in range(10)
    ]
    repeats.append_new_rows(table, make_df(spark, january_rows, schemas.TRIP_SCHEMA))
    original_stored_on = repeats.stored_on
    read_counts = []

    def spy_stored_on(*args):
        read_counts.append(original_stored_on(*args).count())
        return original_stored_on(*args)

    monkeypatch.setattr(repeats, "stored_on", spy_stored_on)
    repeats.append_new_rows(
        table,
        make_df(
            spark,
            [make_trip("2024-01-01 23:00"), make_trip("2024-01-31 23:00")],
            schemas.TRIP_SCHEMA,
        ),
    )
    repeats.append_new_rows(
        table,
        make_df(
            spark,
            [make_trip("2024-01-02 23:00"), january_rows[150]],
            schemas.TRIP_SCHEMA,
        ),
    )
    assert (
        read_counts == [20, 20, 10]
        and table.current().total_rows == len(january_rows) + 3
    )


def test_segment_count_stays_bounded_across_batches(spark, feed, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_SEGMENTS_PER_MONTH", 2)
    table = repeats.distinct_trips_table(spark, feed.output)
    rows = [make_trip(seconds=duration) for duration in range(6)]
    for row in rows:
        repeats.append_new_rows(table, make_df(spark, [row], schemas.TRIP_SCHEMA))
        assert len(table.current().segments) <= 2
    assert_same_rows(
        table.read().select(*schemas.TRIP_COLUMNS),
        make_df(spark, rows, schemas.TRIP_SCHEMA),
    )


def test_summary_stream_preserves_session_shuffle_partitions(spark, feed, monkeypatch):
    upsert_calls = []
    monkeypatch.setattr(
        summaries,
        "upsert",
        lambda *args: upsert_calls.append(
            (args[2].count(), spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        ),
    )
    feed.send(make_trip())
    with overriding(spark, {SHUFFLE_PARTITIONS_KEY: "7"}):
        summaries.summarise_payments(
            feed.stream, VersionedTable(spark, feed.output), feed.checkpoint
        )
    assert (
        upsert_calls == [(1, "7")]
        and not (feed.progress / "state" / "0" / "4").exists()
    )


def test_late_rows_update_the_payment_summary_once(spark, feed):
    table = VersionedTable(spark, feed.output)
    feed.send(make_trip(), make_trip("2024-03-01", payment_type=2, tip_amount=None))
    summaries.summarise_payments(feed.stream, table, feed.checkpoint)
    feed.forget_last_batch()
    feed.send(make_trip(fare_amount=15.0, tip_amount=None, total_amount=0.5))
    summaries.summarise_payments(feed.stream, table, feed.checkpoint)
    assert_same_rows(
        table.read(),
        [
            (date(2024, 1, 15), "Credit Card", 2, 12.5, 12.5, 2.0, 2.0),
            (date(2024, 3, 1), "Cash", 1, 12.0, 10.0, 2.0, None),
        ],
    )


def test_alerts_are_raised_updated_and_cleared(spark, feed):
    table = VersionedTable(spark, feed.output)
    valid = make_trip(vendorid=2)
    invalid = make_trip(vendorid=2, passenger_count=None)
    misdated = make_trip(vendorid=2, month="2024-02")
    alerts_per_batch = []
    for rows in (
        [invalid] * 3 + [valid] * 6 + [misdated],
        [valid],
        [invalid],
        [valid] * 5,
    ):
        feed.send(*rows)
        summaries.alert_on_rejects(feed.stream, table, feed.checkpoint)
        alerts_per_batch.append(
            to_tuples(table.read().select("total_rows", "rejected_rows"))
        )
    assert alerts_per_batch == [[], [(10, 3)], [(11, 4)], []]


def test_zone_demand_adds_each_batch_once_and_rewrites_only_affected_months(
    spark, feed
):
    table = summaries.zone_demand_table(spark, feed.output)
    feed.send(
        make_trip("2024-02-01 00:00"),
        make_trip("2024-03-10 02:29:59.999999"),
        make_trip(pulocationid=None),
    )
    summaries.count_zone_demand(feed.stream, table, feed.checkpoint)
    march_segments = table.current().segments_of(["2024-03"])
    feed.forget_last_batch()
    feed.send(make_trip("2024-01-31 23:45", passenger_count=2.0))
    summaries.count_zone_demand(feed.stream, table, feed.checkpoint)

    expected = {
        "01-31 23:00": (1, 2.0),
        "01-31 23:30": (2, 3.0),
        "02-01 00:00": (1, 1.0),
    }
    expected |= {"03-10 01:30": (1, 1.0), "03-10 02:00": (1, 1.0)}
    assert_same_rows(
        table.read().select("window_start", "total_trips", "total_passengers"),
        [
            (datetime.fromisoformat(f"2024-{start}"), *counts)
            for start, counts in expected.items()
        ],
    )
    assert table.current().segments_of(["2024-03"]) == march_segments
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        summaries.count_zone_demand(feed.stream, table, feed.checkpoint + "-new")


def test_replay_emits_every_row_once_across_batches(spark, feed):
    raw_df = make_df(spark, make_three_month_trips() * 10)
    batches = []
    for stream in replay_rows(raw_df, instalments=3):
        run_available_now(
            stream.writeStream.foreachBatch(
                lambda batch, _: batches.append(to_tuples(batch))
            ),
            feed.checkpoint,
        )
    assert len(batches) == 3 and all(batches)
    assert_same_rows([row for batch in batches for row in batch], raw_df)
