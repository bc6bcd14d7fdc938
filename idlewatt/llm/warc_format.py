"""Build and parse WARC records (ISO 28500), and write them as gzip members with an offset index."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
RECORD_END = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 24
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "archive string, offset long, length long, content_length long, "
    "record_id string, record_type string, target_uri string"
)


class DamagedArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and all raw bytes, header first."""

    fields: dict[str, str]
    chunks: Iterable[bytes]


def make_record(fields: dict[str, str | None], block: bytes) -> Record:
    """Build a record, omitting fields set to None. Values must not contain line breaks."""
    fields = {name: value for name, value in fields.items() if value is not None}
    fields["Content-Length"] = str(len(block))
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join(lines).encode() + RECORD_END
    return Record(
        {name.lower(): value for name, value in fields.items()},
        [header, block, RECORD_END],
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the first line and joining folded lines."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, colon, value in parts if colon}


def split_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream in a single pass.

    Consume each record's chunks before advancing to the next record. Boundaries are determined by
    Content-Length, so a block can safely contain data that looks like a WARC record.
    """
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise DamagedArchiveError(f"a record starts with {line[:20]!r}")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            line = stream.readline(MAX_HEADER_BYTES)
            header += line
            if not line or len(header) > MAX_HEADER_BYTES:
                raise DamagedArchiveError("a record header does not end")
        fields = parse_fields(header)
        length = fields.get("content-length", "")
        if not (length.isdecimal() and len(length) < 19):
            raise DamagedArchiveError(f"a record has the length {length[:20]!r}")
        yield Record(fields, _iter_record_chunks(bytes(header), stream, int(length)))


class MemberWriter:
    """Writes each record as a separate gzip member and appends an entry to a JSON Lines index."""

    def __init__(self, archive: BinaryIO, index: BinaryIO, name: str, level: int):
        self._archive = archive
        self._index = index
        self._name = name
        self._level = level
        self.records = self.bytes = 0

    def add(self, record: Record) -> None:
        """Append a record and its index entry. Nothing is written if reading the record fails."""
        compressor = zlib.compressobj(self._level, wbits=GZIP_WBITS)
        member = b"".join(
            [*map(compressor.compress, record.chunks), compressor.flush()]
        )
        entry = {
            "archive": self._name,
            "offset": self.bytes,
            "length": len(member),
            "content_length": int(record.fields["content-length"]),
            "record_id": record.fields.get("warc-record-id"),
            "record_type": record.fields.get("warc-type"),
            "target_uri": record.fields.get("warc-target-uri"),
        }
        self._archive.write(member)
        self._index.write(f"{json.dumps(entry)}\n".encode())
        self.records += 1
        self.bytes += len(member)


def _iter_record_chunks(
    header: bytes, stream: BinaryIO, remaining_bytes: int
) -> Iterator[bytes]:
    yield header
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, CHUNK_BYTES))
        if not chunk:
            raise DamagedArchiveError("the last record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk
    yield RECORD_END
