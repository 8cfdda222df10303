"""Indexed WARC archives.

The writer stores a Parquet index alongside the archives with each record's file, offset, length, URL and digest.
Reads start from that index: filter it like any DataFrame, and only the selected byte ranges are fetched, with nearby
ranges coalesced into one request. Each task attempt writes uniquely named files and only the committed attempt is
indexed, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm import files, warc_records
from tripstrata.llm.corpus import required_partitions, materialize_with_cleanup
from tripstrata.llm.salting import with_group_aggregates
from tripstrata.llm.workers import arrow_schema, chunk_slices, ship_package
from tripstrata.operators.joins import as_lookup, join_null_safe
from tripstrata.sources.storage import Folder

INDEX_SCHEMA = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

# Reading across a gap of this size is cheaper than a second request.
MAX_GAP_BYTES = 64 * 1024
MAX_REQUEST_BYTES = 4 * 1024 * 1024
BYTES_PER_TASK = 64 * 1024 * 1024

ByteRange = tuple[int, int]


class WarcArchive:
    """A folder of ``.warc.gz`` files and their index."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self, pages: DataFrame, min_revisit_bytes: int = 0, date: datetime | None = None
    ) -> None:
        """Write one record per (``page_id``, ``url``, ``html``) row. The folder must not already contain an index.

        The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
        deduplicated: the page with the largest id is written as the response and the rest as revisit records, with
        null ids ranked lowest. Duplicate rows produce duplicate records, a missing URL is recorded as
        ``about:blank``, and empty input produces an empty index.
        """
        payloads = pages.select(
            F.col("page_id").cast("long").alias("page_id"),
            F.make_valid_utf8("url").alias("url"),
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        ).withColumn("identity", F.unhex(F.sha2("payload", 256)))
        records = join_null_safe(
            payloads,
            _find_revisits(payloads, min_revisit_bytes),
            ["page_id", "identity"],
            "left",
        )
        warc_date = (
            (date or datetime.now(timezone.utc))
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_fn = partial(
            _write_file, self._folder / "records", warc_date, arrow_schema(INDEX_SCHEMA)
        )
        records.drop("identity").mapInArrow(write_fn, INDEX_SCHEMA).write.parquet(
            self._folder / "index"
        )

    def index(self) -> DataFrame:
        """Return the index, with one row per record and the columns in ``INDEX_SCHEMA``."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(self._folder / "index")

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index rows (all by default), with the columns in ``RECORDS_SCHEMA``.

        Every response is validated against its digest. Large files are split across tasks by offset.
        """
        ranges = (self.index() if index_df is None else index_df).select(
            "file", "offset", "length"
        )
        num_partitions = required_partitions(
            self._spark, ranges.agg(F.sum("length")).first()[0] or 0, BYTES_PER_TASK
        )
        partitioned_df = ranges.repartition(
            num_partitions, "file", F.floor(F.col("offset") / MAX_REQUEST_BYTES)
        )
        read_fn = partial(
            _read_ranges, self._folder / "records", arrow_schema(RECORDS_SCHEMA)
        )
        return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
            read_fn, RECORDS_SCHEMA
        )

    def payloads(self, index_df: DataFrame) -> DataFrame:
        """Return each distinct ``payload_digest`` in the given index rows with its ``payload``, resolving revisits."""
        responses = self.index().filter(F.col("record_type") == warc_records.RESPONSE)
        locations = responses.groupBy("payload_digest").agg(
            F.min(F.struct("file", "offset", "length")).alias("place")
        )
        matched_df = locations.join(
            index_df.select("payload_digest").distinct(), "payload_digest"
        )
        return self.read(matched_df.select("place.*")).select(
            "payload_digest", "payload"
        )


def coalesce_ranges(ranges: Iterable[ByteRange]) -> Iterator[list[ByteRange]]:
    """Group sorted (start, end) ranges into requests of bounded size without large gaps."""
    request: list[ByteRange] = []
    for start, end in ranges:
        if request and (
            start - request[-1][1] > MAX_GAP_BYTES
            or end - request[0][0] > MAX_REQUEST_BYTES
        ):
            yield request
            request = []
        request.append((start, end))
    if request:
        yield request


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit to the page it refers to. Matches on SHA-256 because SHA-1 collisions can be crafted."""
    pages = materialize_with_cleanup(
        payloads.filter(F.length("payload") >= min_bytes).select("page_id", "identity")
    ).rows
    duplicates = with_group_aggregates(
        pages,
        "identity",
        "page_id",
        "pages > 1",
        pages=F.count("*"),
        refers_to=F.max("page_id"),
    )
    return as_lookup(
        duplicates.filter("NOT page_id <=> refers_to").drop("pages").distinct()
    )


def _write_file(
    folder: str, date: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one archive per Arrow batch and yield its index rows once the file is complete."""
    for batch in batches:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        with files.create(f"{folder}/{filename}") as archive:
            for chunk in chunk_slices(batch["payload"]):
                for page in batch[chunk].to_pylist():
                    record = warc_records.build_record(**page)
                    location = {"file": filename, "offset": archive.tell()}
                    location["length"] = archive.write(
                        warc_records.serialise(record, date)
                    )
                    entries.append(
                        record._replace(url=page["url"], payload=None)._asdict()
                        | location
                    )
        yield pa.RecordBatch.from_pylist(entries, schema)


def _read_ranges(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for filename, group in groupby(entries, itemgetter("file")):
        with files.open_random_access(f"{folder}/{filename}") as archive:
            for request in coalesce_ranges(
                (entry["offset"], entry["offset"] + entry["length"]) for entry in group
            ):
                base_offset = request[0][0]
                data = archive.read_at(request[-1][1] - base_offset, base_offset)
                records = [
                    warc_records.parse(data[start - base_offset : end - base_offset])
                    for start, end in request
                ]
                yield pa.RecordBatch.from_pylist(
                    [record._asdict() for record in records], schema
                )
