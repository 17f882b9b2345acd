"""Read and write web archives in the Zstandard WARC format (``.warc.zst``)."""

from __future__ import annotations

import io
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import packed, unpack_rows, utf8
from tillhouse.llm.scratch import ScratchSpace
from tillhouse.llm.tasks import Batches, flat_map, configure_llm_session, iter_rows
from tillhouse.llm.warc_format import (
    EMPTY_FRAME,
    build_dictionary_frame,
    format_record,
    read_records,
)
from tillhouse.operators.skew import skew_join

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "Page-ID"

_RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, payload binary, error string"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Limits for the compression dictionary and its training sample. The dictionary only affects output file size.
_DICTIONARY_BYTES = 64 << 10
_SAMPLE_PAGES = 500
_SAMPLE_PAGE_BYTES = 128 << 10


def read_archives(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: int = 256 << 20,
    whole_file_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives under ``input_dir`` recursively, returning one row per record.

    The columns are ``archive``, the ``offset`` of the record's frame, ``headers`` keyed by lowercase name,
    ``payload`` without HTTP headers, and ``error``. A record with an invalid frame, header, length or digest,
    or whose decompressed size would exceed ``max_record_bytes``, has ``error`` set and no content.
    Storage failures fail the task instead of being reported in ``error``.

    Spark reads files of up to ``whole_file_bytes``. Larger files are streamed record by record through
    PyArrow, which then needs its own access to the storage. Empty files and directories produce no rows.
    """
    reader = (
        configure_llm_session(spark)
        .read.format("binaryFile")
        .options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    )
    files_df = reader.load(input_dir)
    small_files_df = files_df.filter(F.col("length") <= whole_file_bytes).select(
        "path", "content"
    )
    large_files_df = files_df.filter(F.col("length") > whole_file_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    return flat_map(
        small_files_df.union(large_files_df),
        partial(_read_archive, max_record_bytes=max_record_bytes),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, evaluated on the referenced response for revisit records and on the record itself otherwise.

    For example, ``payload=F.col("payload")`` restores deduplicated payloads. A revisit whose response is
    missing from ``records_df`` gets nulls. Existing columns with the same names are replaced.
    """
    record_type = F.col("headers")["warc-type"]
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    responses_by_id = records_df.filter(record_type == "response").groupBy(
        F.col("headers")["warc-record-id"].alias("target")
    )
    revisits_df = packed(
        records_df.filter(record_type == "revisit"),
        target=F.col("headers")["warc-refers-to"],
    )
    resolved_df = skew_join(
        revisits_df,
        responses_by_id.agg(F.first(values).alias("original")),
        "target",
        "left",
    ).drop("target")
    non_revisits_df = packed(
        records_df.filter(~record_type.eqNullSafe("revisit")), original=values
    )
    return unpack_rows(
        non_revisits_df.unionByName(resolved_df),
        **{name: F.col("original")[name] for name in columns},
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    crawled_at: datetime,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one record per page and one archive per task to ``output_dir``, which must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id``
    is written as a response and the others as revisit records. Null ids sort last, and ties are broken by
    the smallest record id, which is a hash of the row. Duplicate rows produce duplicate records.

    A null ``html`` becomes an empty payload, and payloads are never truncated. A null or empty ``url``
    becomes ``about:blank``; spaces, control and non-ASCII characters in URLs are percent-encoded.
    Other columns are ignored. Empty input produces an empty archive.
    """
    spark = configure_llm_session(pages_df.sparkSession)
    captures_df = (
        pages_df.select("page_id", "url", utf8("html").alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    serialise = partial(
        _serialise_record,
        date=crawled_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    sample_rows = captures_df.filter(F.length("payload") <= _SAMPLE_PAGE_BYTES).take(
        _SAMPLE_PAGES
    )
    dictionary = _train_dictionary([serialise(*row, None) for row in sample_rows])
    with ScratchSpace(spark) as scratch:
        originals_df = scratch.table(
            captures_df.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.min(F.struct(F.isnull("page_id"), "page_id", "record_id")).alias(
                    "first"
                ),
                F.count("*").alias("n"),
            )
            .filter(F.col("n") > 1)
            .select("digest", F.col("first.record_id").alias("original"))
        )
        records_df = skew_join(captures_df, originals_df, "digest", "left")
        frames_df = records_df.select(
            *captures_df.columns, F.nullif("original", "record_id")
        ).mapInArrow(
            partial(_compress_batches, serialise=serialise, dictionary=dictionary),
            "frames binary",
        )
        _write_files(frames_df, output_dir)


def _read_archive(
    path: str, content: bytes | None, max_record_bytes: int
) -> Iterator[tuple]:
    if content is None:
        filesystem, file_path = fs.FileSystem.from_uri(quote(path, safe="/:@"))
        stream = filesystem.open_input_stream(
            file_path, compression=None, buffer_size=1 << 20
        )
    else:
        stream = io.BytesIO(content)
    with stream:
        for record in read_records(stream, max_record_bytes):
            yield path, *record


def _serialise_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    record_id: str,
    original: str | None,
    date: str,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _md5_to_uuid_urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and _md5_to_uuid_urn(original),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _md5_to_uuid_urn(md5: str) -> str:
    """Format an MD5 hash as a name-based UUID URN, with fixed version and variant digits."""
    return f"<urn:uuid:{md5[:8]}-{md5[8:12]}-3{md5[13:16]}-8{md5[17:20]}-{md5[20:]}>"


def _train_dictionary(records: list[bytes]) -> bytes | None:
    """Train a Zstandard compression dictionary, or return ``None`` if there are too few records."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _compress_batches(batches: Batches, serialise, dictionary: bytes | None) -> Batches:
    compression_dict = dictionary and zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    frames = [build_dictionary_frame(dictionary)] if dictionary else []
    for batch in batches:
        frames += (compressor.compress(serialise(*row)) for row in iter_rows(batch))
        yield pa.record_batch({"frames": pa.array([b"".join(frames)], pa.binary())})
        frames = []


def _write_files(frames_df: DataFrame, output_dir: str) -> None:
    """Write each partition's bytes as one archive.

    Spark's text writer passes bytes through unchanged and commits each task exactly once, on any
    storage. It requires a line separator, so an empty skippable frame is used, which readers ignore.
    """
    writer = frames_df.select(F.col("frames").cast("string")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(output_dir, compression="none", lineSep=EMPTY_FRAME.decode())
    spark = frames_df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    filesystem = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for part_path in (
        status.getPath() for status in filesystem.listStatus(hadoop_path(output_dir))
    ):
        if part_path.getName().endswith(".txt"):
            archive_path = hadoop_path(
                part_path.getParent(), part_path.getName().removesuffix(".txt") + SUFFIX
            )
            if not filesystem.rename(part_path, archive_path):
                raise OSError(f"Could not name the archive {archive_path}")
