from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import random_text
from tripstrata.llm import warc, warc_records
from tripstrata.sources.literals import create_small_dataframe

# Synthetic pages, including a payload that mimics a record boundary and a URL that attempts header injection.
PAGES = [
    (1, "http://example.com/a", "<p>é</p>"),
    (2, "http://example.com/b", "<p>é</p>"),
    (3, "http://example.com/c", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://example.com/ü\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (7, "http://example.com/long", random_text(1, 100_000)),
    (-8, "http://example.com/twice", "twice"),
    (-8, "http://example.com/twice", "twice"),
    (None, "http://example.com/unnumbered", "twice"),
]


def write_test_archive(spark, path, pages=PAGES, **options) -> warc.WarcArchive:
    archive = warc.WarcArchive(spark, str(path))
    pages_df = create_small_dataframe(
        spark, pages, "page_id long, url string, html string"
    ).repartition(3)
    archive.write(pages_df.selectExpr("*", "1 AS payload", "2 AS refers_to"), **options)
    return archive


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize(
    ("least", "refers_to"), [(0, {1: 3, 2: 3, 4: 5, None: -8}), (6, {1: 3, 2: 3})]
)
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, least, refers_to
):
    records_df = write_test_archive(spark, tmp_path, min_revisit_bytes=least).read()
    assert_same_rows(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            (
                page_id,
                len((html or "").encode()),
                digest(html),
                "revisit" if page_id in refers_to else "response",
                original_id,
            )
            for page_id, _, html in PAGES
            for original_id in [refers_to.get(page_id)]
        ],
    )


def test_index_locates_each_record_in_standard_gzip_files(spark, tmp_path):
    archive = write_test_archive(spark, tmp_path)
    for entry in archive.index().collect():
        compressed = (tmp_path / "records" / entry.file).read_bytes()
        record = gzip.decompress(compressed[entry.offset : entry.offset + entry.length])
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert record in gzip.decompress(compressed)
    assert_same_rows(
        archive.index().select("page_id", "url"), [page[:2] for page in PAGES]
    )


def test_payloads_reads_only_selected_records_and_resolves_revisits(spark, tmp_path):
    archive = write_test_archive(spark, tmp_path)
    unselected_entry = archive.index().filter("page_id = 7").first()
    with (tmp_path / "records" / unselected_entry.file).open("r+b") as warc_file:
        warc_file.seek(unselected_entry.offset)
        warc_file.write(bytes(unselected_entry.length))
    payloads_df = archive.payloads(archive.index().filter("page_id IN (1, 2, 6)"))
    assert_same_rows(
        payloads_df,
        [(digest(html), html.encode()) for html in (PAGES[0][2], PAGES[5][2])],
    )


def test_coalesces_nearby_ranges_up_to_max_request_size():
    distant_start = 30 + warc.MAX_GAP_BYTES + 1
    oversized_end = 10 * warc.MAX_REQUEST_BYTES
    ranges = [
        (0, 10),
        (10, 20),
        (25, 30),
        (distant_start, distant_start + 5),
        (distant_start + 5, oversized_end),
        (oversized_end, oversized_end + 1),
    ]
    assert list(warc.coalesce_ranges(ranges)) == [
        ranges[:3],
        [ranges[3]],
        [ranges[4]],
        [ranges[5]],
    ]


@pytest.mark.parametrize(
    ("damaged", "complaint"), [(b"hallo", "digest"), (b"hello!", "length")]
)
def test_parse_rejects_corrupt_record(damaged, complaint):
    gzip_member = warc_records.serialise(
        warc_records.build_record(1, None, b"hello", None), "2024-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match=complaint):
        warc_records.parse(
            gzip.compress(gzip.decompress(gzip_member).replace(b"hello", damaged))
        )
