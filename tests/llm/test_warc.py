import base64
import hashlib
import io
import struct
import tracemalloc

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpus import make_df, generate_text, write_tables
from tests.support import at, collect_sorted_rows, sort_rows
from tillhouse.llm import queries
from tillhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tillhouse.llm.warc_format import format_record, read_records

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2025-03-01T10:00:00Z",
    "WARC-Target-URI": "https://site.example/",
}
VALID_RECORD = format_record(FIELDS, b"hello\r\n\r\nworld")


def read(*frames, max_bytes=1 << 20):
    return list(read_records(io.BytesIO(b"".join(frames)), max_bytes))


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, rng):
    shared_html = generate_text(rng, 40, "de")
    pages = [
        (page_id, f"https://site.example/{page_id}", shared_html)
        for page_id in (9, 3, 5)
    ] + [
        (10, None, None),
        (11, "", ""),
        (12, "https://site.example/a b\r\nWARC-Type: revisit", "x" * 99),
        (13, "https://site.example/é", "x" * 99),
        (14, "u", "é" * 50),
        (15, "u", "é" * 50),
        (15, "u", "é" * 50),
        (None, "u", shared_html),
        (16, "u", "\r\n\r\nWARC/1.1\r\n\0" + generate_text(rng, 200_000)),
    ]
    original_ids = {9: 3, 5: 3, None: 3, 15: 14}

    result_df = queries.archived_pages(spark, write_tables(tmp_path, pages=pages))

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert collect_sorted_rows(result_df) == sort_rows(
        (
            page_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, data in payloads
    )


def test_archives_start_with_dictionary_frame_and_round_trip_payloads(
    spark, tmp_path, rng
):
    texts = [f"<html><p>{generate_text(rng, 150)}</p></html>" for _ in range(100)]
    pages = [
        (page_id, f"https://site.example/{page_id}", texts[page_id % 100])
        for page_id in range(130)
    ]
    archive_dir = tmp_path / "my archives"

    write_archives(make_df(spark, pages, "pages"), str(archive_dir), at("10:00"))

    assert {path.read_bytes()[:4] for path in archive_dir.glob("*.warc.zst")} == {
        b"\x5d\x2a\x4d\x18"
    }
    for whole_file_bytes in (0, 1 << 20):
        records_df = read_archives(
            spark, str(archive_dir), whole_file_bytes=whole_file_bytes
        )
        resolved_df = resolve_revisits(
            records_df, payload=F.col("payload").cast("string")
        )
        assert collect_sorted_rows(
            resolved_df, "headers.warc-target-uri", "payload", "error"
        ) == sort_rows((*page[1:], None) for page in pages)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        queries.archived_pages(spark, write_tables(tmp_path, pages=[])).collect() == []
    )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_uncompressed_and_compressed_dictionaries(pack, rng):
    dictionary = zstandard.train_dictionary(
        4096,
        [format_record(FIELDS, generate_text(rng, 50).encode()) for _ in range(100)],
    )
    dict_bytes = pack(dictionary.as_bytes())
    record_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(VALID_RECORD)
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes
    assert [
        (record.offset, record.payload) for record in read(dict_frame, record_frame)
    ] == [(len(dict_frame), b"hello\r\n\r\nworld")]
    assert read(record_frame)[0].error


# These records are intentionally invalid.
@pytest.mark.parametrize(
    "record, complaint",
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "warc-date is missing"),
        (
            VALID_RECORD.replace(b"WARC-Target-URI", b"URI"),
            "warc-target-uri is missing",
        ),
        (VALID_RECORD.replace(b"2025-03-01", b"yesterday"), "not a date"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "malformed header"),
        (VALID_RECORD.replace(b"Length: 14", b"Length: 5"), "does not end there"),
        (VALID_RECORD.replace(b"Length: 14", b"Length: 15"), "does not end there"),
        (VALID_RECORD.replace(b"Length: 14", b"Length: -1"), "not a number"),
        (VALID_RECORD + VALID_RECORD, "does not end there"),
        (VALID_RECORD.replace(b"world", b"w0rld"), "warc-block-digest does not match"),
        (format_record(FIELDS, bytes(2 << 20)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(record, complaint):
    invalid_record, next_record = read(
        zstandard.compress(record), zstandard.compress(VALID_RECORD)
    )
    assert complaint in invalid_record.error and invalid_record.payload is None
    assert next_record.error is None


def test_reports_corrupt_and_truncated_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    assert [
        bool(record.error)
        for record in read(frame[:-1] + bytes([frame[-1] ^ 1]), frame)
    ] == [True, False]
    assert "no Zstandard frame" in read(frame, b"plain text")[1].error
    assert all(
        "cut off" in read(frame, frame[:size])[1].error for size in range(1, len(frame))
    )


def test_skips_oversized_frames_without_buffering(rng):
    random_bytes = rng.randbytes(20 << 20)
    oversized_frame = zstandard.compress(format_record(FIELDS, random_bytes))
    skippable_header = struct.pack("<II", 0x184D2A50, len(random_bytes))
    archive = io.BytesIO(
        oversized_frame
        + skippable_header
        + random_bytes
        + zstandard.compress(VALID_RECORD)
    )
    tracemalloc.start()
    try:
        rejected_record, next_record = read_records(archive, 1 << 20)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert "more than" in rejected_record.error and peak_bytes < len(random_bytes) / 2
    assert (next_record.offset, next_record.error) == (
        len(oversized_frame) + len(skippable_header) + len(random_bytes),
        None,
    )


def test_reads_records_from_third_party_writers():
    body = b"a" * 300_000
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    record = format_record(
        {**FIELDS, "warc-payload-digest": f"sha1:{digest}", "Note": "one\r\n two"}, body
    )
    (parsed,) = read(
        zstandard.ZstdCompressor(write_content_size=False).compress(
            record.replace(b"/1.1", b"/1.0")
        )
    )
    assert (parsed.error, parsed.headers["note"], parsed.payload) == (
        None,
        "one two",
        body,
    )
