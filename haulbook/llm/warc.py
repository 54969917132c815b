"""Write web pages to WARC archives, and read archives while skipping only the corrupt records.

Spark has no raw byte writer and can only read binary files whole, so tasks stream archives through Arrow file systems:
a shared mount, HDFS, S3 or GCS. Spark lists the files and balances them across tasks by size. Paths use Hadoop syntax.
Arrow does not read the Hadoop configuration, so pass a `filesystem` if the endpoint or credentials are only set there.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.frames import id_to_rank, checkpoint, checkpoint_and_count
from haulbook.llm.tasks import Columns, map_partitions, chunk_text_batches
from haulbook.llm.warc_records import (
    CorruptRange,
    Record,
    TolerantWarcReader,
    format_sha1_digest,
    serialize_record,
)
from haulbook.operators.joins import broadcast_within_limit, allow_skew_join
from haulbook.sources.files import Folder

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_BYTES_PER_BATCH = 1 << 22
# A Spark row holds just under 2 GiB.
_MAX_ROW_BYTES = (1 << 31) - (1 << 24)

# WARC header fields that are extracted into dedicated columns.
_COLUMN_TO_WARC_FIELD = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "payload_digest": "warc-payload-digest",
    "page_id": "warc-page-id",
}
_ENTRY_TYPES = {
    **{"path": "string", "offset": "bigint", "length": "bigint", "reason": "string"},
    **dict.fromkeys(_COLUMN_TO_WARC_FIELD, "string"),
    "payload": "binary",
}


def arrow_uri(path: str) -> str:
    """Convert a Hadoop path to an Arrow URI. Hadoop paths are not percent-encoded and use their own S3 schemes."""
    return re.sub("^s3[an]:", "s3:", quote(path, safe=":/@"))


def _resolve_filesystem(
    path: str, filesystem: fs.FileSystem | None
) -> tuple[fs.FileSystem, str]:
    """Return the file system and the path within it. Object store paths start with the bucket name."""
    if filesystem is None:
        return fs.FileSystem.from_uri(arrow_uri(path))
    scheme, host, uri_path, _, _ = urlsplit(arrow_uri(path))
    return filesystem, unquote(host + uri_path if scheme in ("s3", "gs") else uri_path)


def _record_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"


def _serialize_page(
    page: dict, captured_at: str, compression_level: int | None
) -> bytes:
    payload = page["text"]
    is_revisit = page["response_id"] not in (None, page["record_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_urn(page["record_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _UNSAFE_IN_FIELD.sub(
            lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["WARC-Page-ID"] = page["page_id"]
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_urn(page["response_id"]),
        }
    return serialize_record(
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload),
        compression_level,
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    captured_at: str,
    compression_level: int | None,
    filesystem: fs.FileSystem | None,
) -> Iterator[Columns]:
    """Write to a hidden temporary file and rename it, so failed or retried tasks never leave a partial archive."""
    pages = (
        page for batch in chunk_text_batches(batches) for page in batch.to_pylist()
    )
    first_page = next(pages, None)
    task = TaskContext.get()
    if first_page is None:
        return
    arrow_fs, root = _resolve_filesystem(folder, filesystem)
    name = f"pages-{task.partitionId():06d}.warc" + (
        "" if compression_level is None else ".gz"
    )
    temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
    record_count = 0
    byte_count = 0
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BYTES_PER_BATCH
    ) as archive:
        for page in chain([first_page], pages):
            byte_count += archive.write(
                _serialize_page(page, captured_at, compression_level)
            )
            record_count += 1
    arrow_fs.move(temp_path, f"{root}/{name}")
    yield {
        "path": [f"{folder}/{name}"],
        "n_records": [record_count],
        "n_bytes": [byte_count],
    }


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    compression_level: int | None = 3,
    filesystem: fs.FileSystem | None = None,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to an empty folder, one archive per partition.

    Each record is a separate gzip member, or uncompressed if `compression_level` is None. Payloads are deduplicated:
    the page with the smallest id is written as a response, and the others as revisits that refer to it and omit the
    payload. Returns `path`, `n_records` and `n_bytes` for each archive.

    Null HTML becomes an empty payload, and a null or empty URL becomes about:blank. Spaces and control characters in
    URLs are percent-encoded. Null ids sort last, ties on id are broken deterministically, and exact duplicate rows
    produce identical records. Pages are never split across records. Other columns are ignored, and an empty table
    produces no archives.
    """
    folder = Folder(pages.sparkSession, folder).uri
    arrow_fs, root = _resolve_filesystem(folder, filesystem)
    if arrow_fs.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    arrow_fs.create_dir(root)

    records = (
        pages.selectExpr(
            "CAST(page_id AS BIGINT)",
            "make_valid_utf8(CAST(url AS STRING)) AS url",
            "CAST(coalesce(html, '') AS BINARY) AS text",
        )
        .withColumn("content", F.sha2("text", 256))
        .withColumn(
            "record_id", F.md5(F.to_json(F.struct("page_id", "url", "content")))
        )
    )
    sort_key = F.struct(id_to_rank("page_id"), "record_id")
    responses, response_count = checkpoint_and_count(
        records.groupBy("content")
        .agg(
            F.min(sort_key)["record_id"].alias("response_id"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    records = records.join(
        broadcast_within_limit(responses, response_count), "content", "left"
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_partition,
        folder=folder,
        captured_at=warc_date,
        compression_level=compression_level,
        filesystem=filesystem,
    )
    return checkpoint(
        map_partitions(records, write, "path string, n_records bigint, n_bytes bigint")
    )


def _build_entry(path: str, item: Record | CorruptRange) -> dict:
    entry = {"path": path, "offset": item.offset, "length": item.length}
    if isinstance(item, CorruptRange):
        return entry | {"reason": item.reason}
    fields = {
        column: item.fields.get(name) for column, name in _COLUMN_TO_WARC_FIELD.items()
    }
    return entry | fields | {"payload": item.payload}


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool, filesystem: fs.FileSystem | None
) -> Iterator[Columns]:
    def to_columns(entries: list[dict]) -> Columns:
        return {
            column: [entry.get(column) for entry in entries] for column in _ENTRY_TYPES
        }

    entries, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        arrow_fs, file_path = _resolve_filesystem(path, filesystem)
        with arrow_fs.open_input_file(file_path) as archive:
            for item in TolerantWarcReader(archive, _MAX_ROW_BYTES):
                if strict and isinstance(item, CorruptRange):
                    raise OSError(f"{path} is damaged: {item}")
                entries.append(_build_entry(path, item))
                buffered_bytes += sum(
                    len(value)
                    for value in entries[-1].values()
                    if isinstance(value, str | bytes)
                )
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield to_columns(entries)
                    entries, buffered_bytes = [], 0
    yield to_columns(entries)


@dataclass(frozen=True)
class ArchiveScan:
    """A scan of an archive folder. `entries` has one row per record or corrupt range; persist it to avoid rereading."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """Valid records with their location, main header fields and `payload`. Revisits have an empty payload."""
        return self.entries.where("reason IS NULL").drop("reason")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: `path`, `offset`, `length` and `reason` for each skipped byte range."""
        return self.entries.where("reason IS NOT NULL").select(
            "path", "offset", "length", "reason"
        )


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = False,
    filesystem: fs.FileSystem | None = None,
) -> ArchiveScan:
    """Read every archive under `folder`, skipping corrupt data. Each file is read by a single task.

    A record is valid if its gzip checksum, version line, mandatory fields, length, trailing blank line and digests
    pass validation. Anything else, up to the next valid record, is reported as a corrupt range, as is a record too
    large for a Spark row. With `strict`, a corrupt range fails the read. Gzip members of any size are streamed.
    """
    paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path")
    )
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in _ENTRY_TYPES.items()
    )
    entries = map_partitions(
        paths, partial(_read_files, strict=strict, filesystem=filesystem), schema
    )
    casts = {
        "page_id": F.col("page_id").try_cast("bigint"),
        "captured_at": F.col("captured_at").try_cast("timestamp"),
    }
    return ArchiveScan(entries.withColumns(casts))


def index_pages(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, without their payloads.

    Adds `payload_bytes`, the size of the full payload, and `refers_to`, the `page_id` of a revisit's response.
    Both are null for a revisit whose response is missing.
    """
    pages = records.where("record_type IN ('response', 'revisit')")
    pages = checkpoint(
        pages.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    responses = pages.where("record_type = 'response'")
    targets = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    revisits = pages.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = revisits.join(
        allow_skew_join(targets, "refers_to_record"), "refers_to_record", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
