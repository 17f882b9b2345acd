"""Encode and decode the Zstandard WARC format: an optional dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers from RFC 8878 and the Zstandard profile for WARC files.
_DATA_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_FRAME_MAGICS[0], 0)

# ISO 28500 requirements for all records, and for the record types that describe a resource.
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when archive data is malformed."""


class Record(NamedTuple):
    """The record at ``offset`` in an archive: headers keyed by lowercase name and a payload, or an error."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record with ``block`` as its content. Headers set to ``None`` are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        _SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading frame for an archive whose records are compressed with ``dictionary``."""
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decode an archive frame by frame.

    A corrupt or oversized record yields an error and reading continues. If the framing itself is corrupt,
    a final error is yielded and the rest of the file is skipped. Buffering of a frame stops once it
    exceeds ``max_record_bytes``.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame_and_size := _read_frame(stream, max_record_bytes):
            frame, size = frame_and_size
            if _get_magic_number(frame) == _DATA_FRAME_MAGIC and size > len(frame):
                yield Record(
                    offset, error=f"the frame holds more than {max_record_bytes} bytes"
                )
            elif _get_magic_number(frame) == _DATA_FRAME_MAGIC:
                yield _decode_record(offset, frame, decompressor, max_record_bytes)
            elif _get_magic_number(frame) == _DICTIONARY_FRAME_MAGIC:
                decompressor = _create_dictionary_decompressor(
                    frame[8:], max_record_bytes
                )
            offset += size
    except (ArchiveError, zstandard.ZstdError) as error:
        yield Record(offset, error=f"{error}; the rest of the archive is unread")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Validate the headers, length and digests of exactly one record, and return its headers and payload."""
    header_bytes, _, body = data.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"Content-Length is {length}, but the record does not end there"
        )
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    _check_digest(headers, "warc-block-digest", block)
    # Skip revisit, truncated, segmented and transfer-encoded records: their digest is not of the stored payload.
    is_partial = headers["warc-type"] == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if not is_partial and b"transfer-encoding:" not in http_headers.lower():
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise ArchiveError("not a WARC record")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name:
            raise ArchiveError("malformed header line")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    requires_target_uri = headers.get("warc-type") in _TYPES_WITH_TARGET
    for name in _MANDATORY_FIELDS + ("warc-target-uri",) * requires_target_uri:
        if not headers.get(name):
            raise ArchiveError(f"{name} is missing")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise ArchiveError("content-length is not a number")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ArchiveError("warc-date is not a date")
    return headers


def _check_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"{field} does not match")


def _decode_record(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Record:
    try:
        return Record(
            offset, *parse_record(_decompress(frame, decompressor, max_bytes))
        )
    except (ArchiveError, zstandard.ZstdError) as error:
        return Record(offset, error=str(error))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _create_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if _get_magic_number(content) == _DATA_FRAME_MAGIC:
        content = _decompress(content, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _read_frame(stream: BinaryIO, max_bytes: int) -> tuple[bytes, int] | None:
    """Return the next frame and its full size. Chunks that start beyond ``max_bytes`` are discarded."""
    chunks, size = [], 0
    for chunk in _iter_frame_chunks(stream):
        if size <= max_bytes:
            chunks.append(chunk)
        size += len(chunk)
    return (b"".join(chunks), size) if size else None


def _iter_frame_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield one frame in chunks, using its block sizes to find the end without decompressing it."""
    prefix = stream.read(1)
    if not prefix:
        return
    prefix += _read_exactly(stream, 4)
    if _get_magic_number(prefix) in _SKIPPABLE_FRAME_MAGICS:
        yield (prefix := prefix + _read_exactly(stream, 3))
        size = int.from_bytes(prefix[4:], "little")
        yield from (
            _read_exactly(stream, min(remaining, _CHUNK_BYTES))
            for remaining in range(size, 0, -_CHUNK_BYTES)
        )
        return
    if _get_magic_number(prefix) != _DATA_FRAME_MAGIC:
        raise ArchiveError("no Zstandard frame starts here")
    yield prefix + _read_exactly(
        stream, zstandard.frame_header_size(prefix) - len(prefix)
    )
    is_last, has_checksum = False, prefix[4] & 4
    while not is_last:
        block_header = _read_exactly(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last, is_rle_block, size = bits & 1, bits >> 1 & 3 == 1, bits >> 3
        yield block_header + _read_exactly(
            stream,
            (1 if is_rle_block else size) + (4 if is_last and has_checksum else 0),
        )


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ArchiveError("the frame is cut off")
    return data


def _get_magic_number(frame: bytes) -> int:
    return int.from_bytes(frame[:4], "little")
