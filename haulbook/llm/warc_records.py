"""Serialize and parse WARC records (ISO 28500), recovering valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain
from typing import Any, NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINES = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

_MAX_HEADER_BYTES = 1 << 20
_READ_AHEAD_BYTES = 1 << 22
_STEP_BYTES = 1 << 14
_MAX_CHECKPOINTS = 3


@dataclass(frozen=True)
class Record:
    """A validated record. If it is compressed, `offset` and `length` refer to the enclosing gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A skipped byte range and the validation check that failed at its start."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The argument is the reason code."""


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(
    fields: Mapping[str, str], block: bytes, compression_level: int | None = None
) -> bytes:
    """Serialize a record with its length and block digest, as a separate gzip member if `compression_level` is set."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    record = b"".join([_VERSION_LINES[0], header, _BLANK_LINE, block, _BLANK_LINE])
    return (
        record
        if compression_level is None
        else zlib.compress(record, compression_level, _GZIP_WBITS)
    )


def _verify_digest(digest_field: str | None, data: bytes) -> bool:
    """Check `data` against a base32 or hex digest. Missing digests and unknown algorithms are treated as valid."""
    algorithm, _, expected = (digest_field or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the version line, lowercasing their names."""
    fields = {}
    for line in _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]:
        name, colon, value = line.partition(":")
        # A mandatory field appears twice when a truncated header runs into the next record's header.
        if not colon or name.lower() in _MANDATORY_FIELDS & fields.keys():
            raise _CorruptRecordError("bad_header")
        fields[name.lower()] = value.strip(" \t")
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields


def _extract_verified_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    if not _verify_digest(fields.get("warc-block-digest"), block):
        raise _CorruptRecordError("bad_digest")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    # In these cases the payload digest describes something other than the stored bytes.
    is_partial = fields["warc-type"] == "revisit" or fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    is_encoded = b"\ntransfer-encoding:" in http_header.lower()
    if not (
        is_partial
        or is_encoded
        or _verify_digest(fields.get("warc-payload-digest"), payload)
    ):
        raise _CorruptRecordError("bad_digest")
    return payload


class _InflateCheckpoint(NamedTuple):
    """The position and decompressor state needed to resume decompressing a gzip member."""

    inflated: int
    offset: int
    inflater: Any


class _GzipMember:
    """A file-like view of the decompressed content of a gzip member with a valid checksum.

    Small members are cached in memory. Large ones, such as a whole archive gzipped at once, are decompressed again on
    demand, resuming from checkpoints saved at the start of recent reads.
    """

    def __init__(self, read: Callable[[int, int], bytes], offset: int):
        self._read = read
        self._marks = [_InflateCheckpoint(0, offset, zlib.decompressobj(_GZIP_WBITS))]
        self._beginning = bytearray()
        for chunk, self._end in self._inflate(self._marks[0]):
            self._beginning += chunk[: _READ_AHEAD_BYTES - len(self._beginning)]
        self.length = self._end.offset - len(self._end.inflater.unused_data) - offset

    def size(self) -> int:
        return self._end.inflated

    def read_at(self, length: int, offset: int) -> bytes:
        if offset + length <= len(self._beginning):
            return bytes(self._beginning[offset : offset + length])
        checkpoint = max(
            (saved for saved in self._marks if saved.inflated <= offset),
            key=lambda saved: saved.inflated,
        )
        buffer = bytearray()
        for chunk, position in self._inflate(checkpoint):
            if position.inflated <= offset:
                checkpoint = position._replace(inflater=position.inflater.copy())
                continue
            buffer += chunk
            if position.inflated >= offset + length:
                break
        self._marks[1:] = [*self._marks[1:][-_MAX_CHECKPOINTS:], checkpoint]
        return bytes(memoryview(buffer)[offset - checkpoint.inflated :][:length])

    def _inflate(
        self, checkpoint: _InflateCheckpoint
    ) -> Iterator[tuple[bytes, _InflateCheckpoint]]:
        """Decompress from `checkpoint`, yielding each chunk with the position after it."""
        inflated = checkpoint.inflated
        offset = checkpoint.offset
        inflater = checkpoint.inflater.copy()
        while not inflater.eof:
            compressed = self._read(offset, _STEP_BYTES)
            if not compressed:
                raise _CorruptRecordError("truncated")
            try:
                chunk = inflater.decompress(compressed)
            except zlib.error as error:
                raise _CorruptRecordError("bad_gzip") from error
            inflated = inflated + len(chunk)
            offset = offset + len(compressed)
            yield chunk, _InflateCheckpoint(inflated, offset, inflater)


class TolerantWarcReader:
    """Streams uncompressed records, gzip members or both, keeping one record plus a few megabytes in memory."""

    def __init__(
        self,
        source: pa.NativeFile | _GzipMember,
        max_record_bytes: int,
        inside_member: bool = False,
    ):
        self._source, self._size = source, source.size()
        self._max_record_bytes = max_record_bytes
        self._inside_member = inside_member
        self._buffer, self._buffer_offset = b"", 0

    def __iter__(self) -> Iterator[Record | CorruptRange]:
        """Yield records and corrupt ranges in file order; together they cover every byte.

        After a validation failure, resynchronize at the next gzip header or version line that starts a valid record.
        """
        offset, corrupt_range = 0, None
        while offset < self._size:
            try:
                is_member = (
                    not self._inside_member
                    and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
                )
                items = (
                    self._member_at(offset)
                    if is_member
                    else iter([self._record_at(offset)])
                )
                first = next(items)
            except _CorruptRecordError as error:
                corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
                offset = self._next_start(offset + 1)
                continue
            if corrupt_range:
                yield replace(corrupt_range, length=offset - corrupt_range.offset)
            yield from chain([first], items)
            offset = offset + first.length
            corrupt_range = None
        if corrupt_range:
            yield replace(corrupt_range, length=self._size - corrupt_range.offset)

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset < end and (
            offset < self._buffer_offset
            or end > self._buffer_offset + len(self._buffer)
        ):
            read_size = min(max(length, _READ_AHEAD_BYTES), self._size - offset)
            self._buffer, self._buffer_offset = (
                self._source.read_at(read_size, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_offset : end - self._buffer_offset]

    def _next_start(self, offset: int) -> int:
        for chunk_start in range(offset, self._size, _STEP_BYTES):
            if match := _RECORD_START.search(
                self._read(chunk_start, _STEP_BYTES + len(_VERSION_LINES[0]))
            ):
                return chunk_start + match.start()
        return self._size

    def _header_at(self, offset: int) -> bytes:
        if self._read(offset, len(_VERSION_LINES[0])) not in _VERSION_LINES:
            raise _CorruptRecordError("no_record_start")
        for limit in (_STEP_BYTES, _MAX_HEADER_BYTES):
            header, blank_line, _ = self._read(offset, limit).partition(_BLANK_LINE)
            if blank_line:
                return header
        raise _CorruptRecordError(
            "truncated" if offset + _MAX_HEADER_BYTES > self._size else "bad_header"
        )

    def _record_at(self, offset: int) -> Record:
        header = self._header_at(offset)
        fields = _parse_fields(header)
        block_offset = offset + len(header) + len(_BLANK_LINE)
        block_length = int(fields["content-length"])
        end = block_offset + block_length + len(_BLANK_LINE)
        if end > self._size:
            raise _CorruptRecordError("truncated")
        if block_length > self._max_record_bytes:
            raise _CorruptRecordError("too_large")
        if self._read(end - len(_BLANK_LINE), len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("bad_length")
        return Record(
            offset,
            end - offset,
            fields,
            _extract_verified_payload(fields, self._read(block_offset, block_length)),
        )

    def _member_at(self, offset: int) -> Iterator[Record | CorruptRange]:
        """Yield all valid records in a gzip member. A partly corrupt member is also reported as a corrupt range."""
        member = _GzipMember(self._read, offset)
        corrupt_range = None
        has_records = False
        for item in TolerantWarcReader(
            member, self._max_record_bytes, inside_member=True
        ):
            if isinstance(item, CorruptRange):
                corrupt_range = corrupt_range or item
            else:
                has_records = True
                yield replace(item, offset=offset, length=member.length)
        if not has_records:
            raise _CorruptRecordError(
                corrupt_range.reason if corrupt_range else "no_record_start"
            )
        if corrupt_range:
            yield replace(corrupt_range, offset=offset, length=member.length)
