"""Low-level web archive formats: range reads of ZIP and ZIP64 directories, WARC 1.1 records and CDXJ index lines."""

import base64
import gzip
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

STORED, DEFLATED = 0, 8

# WARC extension field that holds the id of the record's source page.
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADER = re.compile(rb"\r?\n\r?\n")
_HTTP_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_NOT_IN_A_URI = re.compile(r"[\x00-\x20\x7f<>]")
_HOST_AND_REST = re.compile(r"[^:/?#]+://([^/?#]*)([^#]*)")


class _ZipStructure(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)


# ZIP record signatures and `struct` formats. Only the fields used in this module are unpacked.
_EOCD = _ZipStructure(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = _ZipStructure(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _ZipStructure(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_DIRECTORY_ENTRY = _ZipStructure(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _ZipStructure(b"PK\x03\x04", "<26xHH")

_LONGEST_COMMENT = 0xFFFF
_ZIP64_FIELD = 0x0001
_IN_ZIP64_FIELD = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_READ_CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """An archive is damaged, or cannot be read in place."""


class ZipMember(NamedTuple):
    name: str
    method: int
    crc32: int
    data_offset: int
    stored_bytes: int
    size: int


def read_central_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of a ZIP or ZIP64 file, reading only the end of the file and each member's local header."""
    entry_count, size, start = _locate_central_directory(file)
    directory = read_range(file, start, size)
    position = 0
    for _ in range(entry_count):
        (
            flags,
            method,
            crc32,
            compressed_size,
            size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = _unpack_structure(_CENTRAL_DIRECTORY_ENTRY, directory, position)
        name_end = position + _CENTRAL_DIRECTORY_ENTRY.size + name_size
        name = directory[name_end - name_size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        size, compressed_size, offset = _resolve_zip64_values(
            directory[name_end : name_end + extra_size], size, compressed_size, offset
        )
        # The local header's extra fields may differ from those in the central directory entry.
        header = read_range(file, offset, _LOCAL_HEADER.size)
        yield ZipMember(
            name,
            method,
            crc32,
            offset + len(header) + sum(_unpack_structure(_LOCAL_HEADER, header)),
            compressed_size,
            size,
        )
        position = name_end + extra_size + comment_size


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if min(offset, size) < 0 or offset + size > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + size} lie outside the file")
    return file.read_at(size, offset)


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated ZIP member, which may itself be a gzip file."""
    stream = io.BufferedReader(_ChunkStream(_read_member_chunks(file, member)))
    yield from gzip.GzipFile(fileobj=stream) if member.name.endswith(".gz") else stream


def _read_member_chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unsupported compression method {member.method}"
        )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for start in range(0, member.stored_bytes, _READ_CHUNK_BYTES):
        chunk = read_range(
            file,
            member.data_offset + start,
            min(_READ_CHUNK_BYTES, member.stored_bytes - start),
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ArchiveError(f"{member.name} does not match its checksum")


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    signature = _EOCD.signature
    eocd = _EOCD
    locator = _ZIP64_EOCD_LOCATOR
    tail_size = min(file.size(), locator.size + eocd.size + _LONGEST_COMMENT)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature may also appear in the archive comment. The real EOCD record is the one whose comment ends at EOF.
    position = tail.rfind(signature, 0, max(0, tail_size - eocd.size + len(signature)))
    while (
        position >= 0
        and position + eocd.size + _unpack_structure(_EOCD, tail, position)[-1]
        != tail_size
    ):
        position = tail.rfind(signature, 0, position)
    if position < 0:
        raise ArchiveError("no ZIP directory found; the file may be cut short")
    disk_number, entry_count, size, start, _ = _unpack_structure(_EOCD, tail, position)
    if position >= locator.size and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, position - locator.size
    ):
        (offset,) = _unpack_structure(
            _ZIP64_EOCD_LOCATOR, tail, position - locator.size
        )
        disk_number, entry_count, size, start = _unpack_structure(
            _ZIP64_EOCD, read_range(file, offset, _ZIP64_EOCD.size)
        )
    if disk_number:
        raise ArchiveError("the archive is split over several files")
    return entry_count, size, start


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values, read in order from the ZIP64 extra field."""
    position = 0
    overflow_count = values.count(_IN_ZIP64_FIELD)
    while overflow_count and position + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, position)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, position + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        position += 4 + size
    return list(values)


def _unpack_structure(
    structure: _ZipStructure, data: bytes, position: int = 0
) -> tuple[int, ...]:
    if not data.startswith(
        structure.signature, position
    ) or position + structure.size > len(data):
        raise ArchiveError(
            f"the ZIP structure {structure.signature.hex()} is missing or cut short"
        )
    return struct.unpack_from(structure.layout, data, position)


class Page(NamedTuple):
    """A page to archive. For revisit records, `original` is the id of the page whose payload it duplicates."""

    page_id: int | None
    url: str | None
    payload: bytes
    payload_bytes: int
    sha1: bytes
    original: int | None

    @property
    def target(self) -> str:
        return _NOT_IN_A_URI.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )

    @property
    def digest(self) -> str:
        return f"sha1:{base64.b32encode(self.sha1).decode()}"


def format_record(page: Page, capture_time: datetime) -> bytes:
    """Serialize a WARC response or revisit record as a separate gzip member to allow random access."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}\r\n\r\n"
    block = http_header.encode() + page.payload
    is_revisit = page.original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page.page_id, page.digest),
        "WARC-Date": f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": page.digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page.original, page.digest) if is_revisit else None
        ),
        PAGE_ID_FIELD: page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=4,
        mtime=0,
    )


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped WARC record. `payload` is the raw HTTP body, or the whole block for non-HTTP records."""
    record = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    header, *rest = _END_OF_HEADER.split(record, maxsplit=1)
    if not header.startswith(b"WARC/") or not rest:
        raise ArchiveError("no WARC record starts here")
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode("utf-8", "replace")).split("\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(fields.get("content-length", -1))
    if not 0 <= content_length <= len(rest[0]):
        raise ArchiveError("the record is cut short, or does not state its length")
    payload = rest[0][:content_length]
    status_match = None
    if fields.get("content-type", "").lower().startswith("application/http"):
        status_match = _HTTP_STATUS.match(payload)
        payload = b"".join(_END_OF_HEADER.split(payload, maxsplit=1)[1:])
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "http_status": status_match and int(status_match[1]),
        "fields": list(fields.items()),
        "payload": payload,
    }


def format_index_line(
    page: Page, capture_time: datetime, filename: str, offset: int, length: int
) -> str:
    match = _HOST_AND_REST.match(page.target.lower())
    sort_key = (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"
        if match
        else page.target
    )
    mime = "text/html" if page.original is None else "warc/revisit"
    metadata = {"url": page.target, "mime": mime, "status": 200, "digest": page.digest}
    location = {"length": length, "offset": offset, "filename": filename}
    return f"{sort_key} {capture_time:%Y%m%d%H%M%S} {json.dumps(metadata | location)}\n"


def parse_index_line(line: bytes) -> dict:
    _, timestamp, metadata_json = line.split(b" ", 2)
    return json.loads(metadata_json) | {"timestamp": timestamp.decode()}


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}#{page_id}').urn}>"
