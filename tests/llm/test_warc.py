"""Tests for the binary layout and lossless round trip of WARC archives."""

import base64
import io
import random
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard

from tests.llm.corpus import random_text
from tests.support.compare import assert_rows
from tillbook.llm import jobs, warc_format
from tillbook.llm.warc import read_archives, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload):
    return base64.b32encode(sha1(payload).digest()).decode()


def test_sample_pages_round_trip(spark, corpus_dir, sample):
    pages = [
        (page_id, html.encode()) for page_id, html in sample("pages", "page_id", "html")
    ]
    canonical_ids = {payload: page_id for page_id, payload in sorted(pages)}
    expected = [
        (page_id, len(payload), digest(payload))
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in pages
    ]
    assert_rows(jobs.archive_pages(spark, corpus_dir), expected)


def test_duplicates_become_revisits_of_largest_id_and_edge_cases_round_trip(
    spark, tmp_path
):
    edge_case_html = "é🙂\0\r\n\r\nWARC/1.1\r\n"
    long_html = random_text(random.Random(6), 900_000)
    rows = [
        (0, "http://a/é b\r\nWARC-Type: x", edge_case_html),
        (5, "http://b", edge_case_html),
        (None, "http://c", edge_case_html),
        (-1, None, None),
        (0, "", ""),
        (7, "http://d", long_html),
        (8, "http://e", "twice"),
        (8, "http://e", "twice"),
    ]
    pages = spark.createDataFrame(
        [(*row, 1) for row in rows], f"{PAGES_SCHEMA}, payload int"
    )
    write_archives(pages, output_dir := str(tmp_path / "two words"))
    records = read_archives(spark, output_dir)
    size = len(edge_case_html.encode())
    shared_digest = digest(edge_case_html.encode())
    assert_rows(
        records.drop("file"),
        [
            (
                0,
                "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x",
                "revisit",
                5,
                None,
                size,
                shared_digest,
            ),
            (
                5,
                "http://b",
                "response",
                None,
                edge_case_html.encode(),
                size,
                shared_digest,
            ),
            (None, "http://c", "revisit", 5, None, size, shared_digest),
            (-1, "about:invalid", "revisit", 0, None, 0, digest(b"")),
            (0, "about:invalid", "response", None, b"", 0, digest(b"")),
            (
                7,
                "http://d",
                "response",
                None,
                long_html.encode(),
                len(long_html),
                digest(long_html.encode()),
            ),
            *[(8, "http://e", "response", None, b"twice", 5, digest(b"twice"))] * 2,
        ],
    )


def test_min_revisit_bytes_skips_small_duplicates_and_writes_overwrite(spark, target):
    pages = spark.createDataFrame(
        [(i, "u", "abc"[: 2 + i // 2]) for i in range(4)], PAGES_SCHEMA
    )
    write_archives(pages, target, min_revisit_bytes=3)
    references = read_archives(spark, target).select("page_id", "refers_to")
    assert_rows(references, [(0, None), (1, None), (2, 3), (3, None)])
    assert write_archives(pages.limit(0), target).collect() == []
    assert read_archives(spark, target).collect() == []


def test_archive_has_dictionary_frame_then_one_frame_per_record(
    spark, corpus_dir, target
):
    archives = write_archives(jobs.read_table(spark, corpus_dir, "pages"), target)
    name, count, size = archives.orderBy(-archives["records"]).first()
    data = Path(target, name).read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18") and len(data) == size

    dictionary_end = 8 + int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8:dictionary_end])
    )
    remaining, records = data[dictionary_end:], []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == count
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert size < 0.8 * sum(len(zstandard.compress(record)) for record in records)


def test_archives_roll_over_and_reader_skips_unlisted_and_rejects_truncated_files(
    spark, corpus_dir, target
):
    pages = jobs.read_table(spark, corpus_dir, "pages")
    names = [
        row.file
        for row in write_archives(pages, target, archive_bytes=50_000).collect()
    ]
    first_archive = Path(target, names[0])
    Path(target, "pages-of-a-lost-task.warc.zst").write_bytes(
        first_archive.read_bytes()
    )
    assert len(names) > 3 and read_archives(spark, target).count() == pages.count()

    first_archive.write_bytes(first_archive.read_bytes()[:-3000])
    with pytest.raises(Exception, match="CorruptArchive"):
        read_archives(spark, target).collect()


@pytest.mark.parametrize("size", [0, 1, 100, 16_200, 70_000])
def test_builds_dictionary_for_single_record_of_any_size(size):
    block = random.Random(size).randbytes(size)
    archive = io.BytesIO()
    warc_format.write_archive(
        archive, iter([warc_format.format_record({}, block)]), 1 << 20, 3
    )
    archive.seek(0)
    assert [content for _, content in warc_format.read_archive(archive)] == [block]
