"""Test WARC reading and writing with synthetic pages and deliberately corrupted archives."""

import gzip
import random
import tracemalloc
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from haulbook.llm import queries, warc, warc_records
from haulbook.llm.warc import arrow_uri, index_pages, read_archives, write_archives
from haulbook.llm.warc_records import (
    CorruptRange,
    Record,
    TolerantWarcReader,
    serialize_record,
)
from tests.llm.corpora import generate_text, table, canonicalize_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 6, 28, 12, tzinfo=UTC)
parametrize_compression = pytest.mark.parametrize(
    "level", [None, 3], ids=["plain", "gzip"]
)


def _make_record(block, level=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2025-06-28T12:00:00Z",
    }
    return serialize_record(headers, block, level)


def _recover_payloads(data, max_record_bytes=1 << 24):
    entries = list(TolerantWarcReader(pa.BufferReader(data), max_record_bytes))
    byte_ranges = sorted({(entry.offset, entry.length) for entry in entries})
    assert [*(offset for offset, _ in byte_ranges), len(data)] == list(
        accumulate((length for _, length in byte_ranges), initial=0)
    )
    corrupt_ranges = [entry for entry in entries if isinstance(entry, CorruptRange)]
    return [
        entry.payload for entry in entries if isinstance(entry, Record)
    ], corrupt_ranges


def _corrupt_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]


@parametrize_compression
@pytest.mark.parametrize(
    "damage",
    [
        lambda record: _corrupt_byte(record, 0),
        lambda record: _corrupt_byte(record, len(record) - 6),
        lambda record: _corrupt_byte(record, len(record) // 2),
        lambda record: record[:40],
        lambda record: record[: len(record) // 2],
        lambda record: record[len(record) // 2 :],
        lambda record: b"\x1f\x8b\x08WARC/1.1\r\n" * 50 + bytes(40_000),
    ],
    ids=[
        "start",
        "end",
        "middle",
        "cut header",
        "cut tail",
        "cut head",
        "false starts",
    ],
)
def test_skips_only_corrupt_record_and_reports_exact_byte_range(level, damage):
    rng = random.Random(1)
    blocks = [generate_text(rng, 3000).encode() for _ in range(4)]
    records = [_make_record(block, level) for block in blocks]
    for i in range(len(records)):
        before = b"".join(records[:i])
        corrupted = damage(records[i])
        after = b"".join(records[i + 1 :])
        payloads, corrupt_ranges = _recover_payloads(before + corrupted + after)
        assert payloads == blocks[:i] + blocks[i + 1 :]
        assert [(entry.offset, entry.length) for entry in corrupt_ranges] == [
            (len(before), len(corrupted))
        ]


@parametrize_compression
def test_recovers_next_record_after_truncation_at_any_offset(level):
    first = _make_record(b"first block", level)
    second = _make_record(b"second block", level)
    for length in range(1, len(first)):
        payloads, corrupt_ranges = _recover_payloads(first[:length] + second)
        assert (payloads, [entry.length for entry in corrupt_ranges]) == (
            [b"second block"],
            [length],
        )


def test_reports_reason_for_each_validation_failure():
    record = _make_record(b"0123456789")
    cases = {
        "no_record_start": b"junk",
        "bad_header": record.replace(b"WARC-Date", b"WARC-Data"),
        "bad_length": record.replace(b"Length: 10", b"Length: 08"),
        "bad_digest": record.replace(b"345", b"543"),
        "truncated": record[:-1],
        "bad_gzip": _corrupt_byte(gzip.compress(record), -8),
        "too_large": _make_record(bytes(2000), 9),
    }
    assert [
        _recover_payloads(data, 1000)[1][0].reason for data in cases.values()
    ] == list(cases)


def test_reads_multi_record_gzip_member_and_keeps_nested_archive_as_payload():
    nested_archive = _make_record(b"inner") + _make_record(b"inner", 3)
    assert _recover_payloads(
        gzip.compress(_make_record(nested_archive) + _make_record(b""))
        + _make_record(b"last")
    ) == ([nested_archive, b"", b"last"], [])


def test_recovers_all_valid_records_from_large_gzip_member_with_bounded_memory(
    monkeypatch,
):
    monkeypatch.setattr(warc_records, "_READ_AHEAD_BYTES", 1 << 16)
    rng = random.Random(2)
    blocks = [rng.randbytes(rng.choice([0, 10, 5000, 100_000])) for _ in range(400)]
    records = [_make_record(block) for block in blocks]
    data = gzip.compress(
        b"".join(
            [*records[:200], _make_record(bytes(90_000))[:-70_000], *records[200:]]
        ),
        1,
    )
    payloads, corrupt_ranges = _recover_payloads(data, max_record_bytes=200_000)
    assert payloads == blocks and len(corrupt_ranges) == 1

    tracemalloc.start()
    assert sum(1 for _ in TolerantWarcReader(pa.BufferReader(data), 200_000)) == 401
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(data) / 4


@parametrize_compression
def test_edge_case_pages_round_trip(spark, tmp_path, level):
    long_page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 200_000
    pages = [
        (3, "http://example.org/a b\r\nWARC-Type: forged", "same"),
        (2, "http://example.org/ü", "same"),
        (2, "http://example.org/ü", "same"),
        (None, "http://example.org/nameless", "same"),
        (4, None, None),
        (5, "", ""),
        (6, "http://example.org/long", long_page),
    ]
    archive_dir = str(tmp_path / "crawl 100%")
    manifest_df = write_archives(
        table(spark, pages, PAGES_SCHEMA), archive_dir, NOON, level
    )
    read_result = read_archives(spark, archive_dir)

    assert sum(row.n_records for row in manifest_df.collect()) == len(pages)
    assert read_result.gaps.isEmpty()
    assert (
        read_result.records.where("page_id = 6").first().payload == long_page.encode()
    )
    index_df = index_pages(read_result.records).select(
        "page_id", "url", "record_type", "payload_bytes", "refers_to"
    )
    assert canonicalize_rows(index_df.collect()) == [
        *[(2, "http://example.org/ü", "response", 4, None)] * 2,
        (3, "http://example.org/a%20b%0D%0AWARC-Type:%20forged", "revisit", 4, 2),
        (4, "about:blank", "response", 0, None),
        (5, "about:blank", "revisit", 0, 4),
        (6, "http://example.org/long", "response", len(long_page.encode()), None),
        (None, "http://example.org/nameless", "revisit", 4, 2),
    ]
    with pytest.raises(FileExistsError):
        write_archives(table(spark, pages, PAGES_SCHEMA), archive_dir, NOON)


def test_keeps_revisit_record_when_referenced_response_is_corrupt(spark, tmp_path):
    pages = [(1, "u", "twice"), (2, "u", "twice"), (3, "u", "once")]
    write_archives(table(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path), NOON)
    (archive,) = tmp_path.glob("*.warc.gz")
    archive.write_bytes(_corrupt_byte(archive.read_bytes(), 50))

    read_result = read_archives(spark, str(tmp_path))
    assert canonicalize_rows(
        index_pages(read_result.records).select("page_id", "payload_bytes").collect()
    ) == [(2, None), (3, 4)]
    (corrupt_range,) = read_result.gaps.collect()
    assert (corrupt_range.offset, corrupt_range.length, corrupt_range.reason) == (
        0,
        read_result.records.first().offset,
        "bad_gzip",
    )


def test_query_fails_if_newly_written_archive_is_corrupt(
    spark, sample_dir, monkeypatch
):
    def write_and_corrupt(*args):
        archive = Path(write_archives(*args).first().path.removeprefix("file:"))
        archive.write_bytes(_corrupt_byte(archive.read_bytes(), 50))

    monkeypatch.setattr(warc, "write_archives", write_and_corrupt)
    with pytest.raises(PythonException, match="is damaged"):
        queries.archived_pages(spark, sample_dir)


def test_translates_hadoop_s3_uri_schemes():
    paths = [
        "s3a://crawl/a b",
        "s3n://crawl/a",
        "gs://crawl/s3a:",
        "hdfs://node:8020/a",
    ]
    assert [*map(arrow_uri, paths)] == ["s3://crawl/a%20b", "s3://crawl/a", *paths[2:]]
    assert warc._resolve_filesystem(paths[0], fs.LocalFileSystem())[1] == "crawl/a b"


def test_reads_and_writes_archives_with_custom_filesystem(spark, tmp_path):
    subtree_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    write_archives(
        table(spark, [(1, "u", "page")], PAGES_SCHEMA),
        str(tmp_path / "crawl"),
        NOON,
        filesystem=subtree_fs,
    )
    assert not (tmp_path / "crawl").exists()
    assert (
        read_archives(spark, str(tmp_path), filesystem=fs.LocalFileSystem())
        .records.first()
        .payload
        == b"page"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_archives(
        table(spark, [], PAGES_SCHEMA), str(tmp_path / "none"), NOON
    ).isEmpty()
    assert index_pages(read_archives(spark, str(tmp_path / "none")).records).isEmpty()
