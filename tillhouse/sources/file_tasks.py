"""Executor-side functions that process batches of files. ``files`` wraps them as DataFrame operations.

Spark's built-in reader requires one schema for all files and fails on the first corrupt file, so
unvalidated files are opened individually with Arrow.
"""

from __future__ import annotations

import logging
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

_DAMAGE = (ValueError, OSError, NotImplementedError)
_OUTPUT_ROWS = 65_536
_TIME = pa.timestamp("us", "UTC")
_LISTING = pa.schema(
    {"file_key": pa.string(), "size_bytes": pa.int64(), "modified_at": _TIME}
)

# Cache remote storage connections to avoid an extra request per file.
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def list_folders(batches: Batches, root: str, recursive: bool) -> Batches:
    """Expand each directory row, identified by a null size, into its entries. File rows pass through."""
    filesystem, base_path = _get_filesystem(root)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_LISTING)
        for key in batch.filter(batch["size_bytes"].is_null())["file_key"].to_pylist():
            file_infos = filesystem.get_file_info(
                fs.FileSelector(
                    f"{base_path}/{key}", allow_not_found=True, recursive=recursive
                )
            )
            entries = [
                {
                    "file_key": posixpath.relpath(info.path, base_path),
                    "size_bytes": info.size,
                    "modified_at": info.mtime,
                }
                for info in file_infos
                if info.is_file or not recursive
            ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING)


def read_footers(batches: Batches, copies: str | None = None) -> Batches:
    """Append each file's column names and row count, both null if the file is not valid Parquet.

    Files with an up-to-date copy in ``copies`` are skipped.
    """
    for batch in skip_copied_files(batches, copies) if copies else batches:
        column_lists, row_counts = [], []
        for file in batch.to_pylist():
            with _open(file) as source:
                column_names, row_count = _read_footer(source)
            column_lists.append(column_names)
            row_counts.append(row_count)
        batch_with_names = batch.append_column(
            "column_names", pa.array(column_lists, pa.list_(pa.string()))
        )
        yield batch_with_names.append_column(
            "row_count", pa.array(row_counts, pa.int64())
        )


def read_records(
    batches: Batches, schema: pa.Schema, required: Sequence[str]
) -> Batches:
    """Yield the records of every readable file that has the required columns, tagged with ``file_key``."""
    buffered_tables, row_count = [], 0
    for batch in batches:
        for file in batch.to_pylist():
            records = _read_parquet_table(file)
            if records is None or not set(required) <= set(records.column_names):
                logging.getLogger("tillhouse").warning(
                    "Skipped %s: damaged or incomplete", file["file_key"]
                )
                continue
            file_keys = pa.repeat(file["file_key"], len(records))
            buffered_tables.append(
                conform_to_schema(records, schema).add_column(0, "file_key", file_keys)
            )
            row_count += len(records)
            if row_count >= _OUTPUT_ROWS:
                yield from pa.concat_tables(
                    buffered_tables
                ).combine_chunks().to_batches(_OUTPUT_ROWS)
                buffered_tables, row_count = [], 0
    if buffered_tables:
        yield from pa.concat_tables(buffered_tables).combine_chunks().to_batches()


def skip_copied_files(batches: Batches, root: str) -> Batches:
    """Filter out files whose copy in ``root`` is at least as recent as the source."""
    filesystem, base_path = _get_filesystem(root)
    for batch in batches:
        copies = filesystem.get_file_info(
            [f"{base_path}/{key}" for key in batch["file_key"].to_pylist()]
        )
        needs_copy = (
            not copy.is_file or copy.mtime < mtime
            for copy, mtime in zip(copies, batch["modified_at"].to_pylist())
        )
        yield batch.filter(pa.array(needs_copy, pa.bool_()))


def copy_files(
    batches: Batches, root: str, schemas: Mapping[str, pa.Schema]
) -> Batches:
    """Copy valid files to ``root`` by key, and yield every file's validation result without its content."""
    filesystem, base_path = _get_filesystem(root)
    for batch in batches:
        verdicts = []
        for file in batch.to_pylist():
            is_corrupt = file["verdict"] == "ok" and not _copy_file(
                file, filesystem, base_path, schemas[file["entity"]]
            )
            verdicts.append("unreadable" if is_corrupt else file["verdict"])
        file_metadata = batch.select(["file_key", "size_bytes", "missing_columns"])
        yield file_metadata.append_column("verdict", pa.array(verdicts, pa.string()))


def conform_to_schema(records: pa.Table, schema: pa.Schema) -> pa.Table:
    """Match columns by name and cast them to ``schema``. Missing columns and failed casts become null."""
    columns = dict(zip(records.column_names, records.columns))
    nulls = pa.nulls(len(records))
    return pa.table(
        {
            field.name: _cast_or_null(columns.get(field.name, nulls), field.type)
            for field in schema
        }
    )


def _get_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    if root not in _connections:
        _connections[root] = fs.FileSystem.from_uri(
            f"s3:{location}" if scheme == "s3a" else root
        )
    return _connections[root]


def _open(file: dict) -> pa.NativeFile:
    if "content" in file:
        return pa.BufferReader(file["content"])
    filesystem, base_path = _get_filesystem(file["root"])
    return filesystem.open_input_file(f"{base_path}/{file['file_key']}")


def _read_footer(source: pa.NativeFile) -> tuple[list[str], int] | tuple[None, None]:
    # Arrow raises the same errors for corruption and storage failures, so fetch the bytes before parsing.
    file_size = source.size()
    metadata_length = (
        int.from_bytes(source.read_at(4, file_size - 8), "little")
        if file_size >= 8
        else file_size
    )
    footer_length = metadata_length + 8 if metadata_length + 8 <= file_size else 0
    footer = pa.BufferReader(
        b"PAR1" + source.read_at(footer_length, file_size - footer_length)
    )
    try:
        parquet_file = pq.ParquetFile(footer)
        return parquet_file.schema_arrow.names, parquet_file.metadata.num_rows
    except _DAMAGE:
        return None, None


def _read_parquet_table(file: dict) -> pa.Table | None:
    # Fetch the bytes before parsing, so a storage error fails the task and triggers a retry.
    with _open(file) as source:
        content = pa.BufferReader(source.read_buffer())
    try:
        return pq.ParquetFile(content, coerce_int96_timestamp_unit="us").read(
            use_threads=False
        )
    except _DAMAGE:
        return None


def _copy_file(
    file: dict, filesystem: fs.FileSystem, base_path: str, schema: pa.Schema
) -> bool:
    """Copy one file. Return False without copying if it needs rewriting and is found to be corrupt."""
    target = f"{base_path}/{file['file_key']}"
    filesystem.create_dir(posixpath.dirname(target))
    # Readers ignore dot-prefixed files, so a failed task never exposes partial output.
    temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.partial"
    try:
        with _open(file) as source, filesystem.open_output_stream(temp_path) as sink:
            _rewrite_parquet(
                source, sink, schema, pa.scalar(file["modified_at"], _TIME)
            )
    except _DAMAGE:
        # A second, buffered read distinguishes corruption from a storage error, which must fail the task.
        if _read_parquet_table(file) is not None:
            raise
        filesystem.delete_file(temp_path)
        return False
    filesystem.move(temp_path, target)
    return True


def _rewrite_parquet(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    schema: pa.Schema,
    modified_at: pa.Scalar,
) -> None:
    source_types = {field.name: field.type for field in pq.read_schema(source)}
    drifted_columns = {
        field.name
        for field in schema
        if source_types.get(field.name, field.type) != field.type
    }
    needs_snapshot_ts = (
        "snapshot_ts" in schema.names and "snapshot_ts" not in source_types
    )
    if not (drifted_columns or needs_snapshot_ts):
        source.seek(0)
        shutil.copyfileobj(source, sink)
        return

    def normalize_records(records: pa.Table | pa.RecordBatch) -> pa.Table:
        columns = {
            name: (
                _cast_or_null(column, schema.field(name).type)
                if name in drifted_columns
                else column
            )
            for name, column in zip(records.column_names, records.columns)
        }
        return pa.table(
            columns | {"snapshot_ts": pa.repeat(modified_at, len(records))}
            if needs_snapshot_ts
            else columns
        )

    parquet_file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
    with pq.ParquetWriter(
        sink, normalize_records(parquet_file.schema_arrow.empty_table()).schema
    ) as writer:
        for records in parquet_file.iter_batches(_OUTPUT_ROWS, use_threads=False):
            writer.write_table(normalize_records(records))


def _cast_or_null(
    values: pa.Array | pa.ChunkedArray, target: pa.DataType
) -> pa.Array | pa.ChunkedArray:
    if values.type == target:
        return values
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    is_string = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
    is_compatible = is_string or pa.types.is_temporal(
        values.type
    ) == pa.types.is_temporal(target)
    if pa.types.is_boolean(values.type) or not is_compatible:
        return pa.nulls(len(values), target)
    try:
        return _cast(values, target)
    except pa.ArrowNotImplementedError:
        return pa.nulls(len(values), target)
    except pa.ArrowInvalid:
        # Arrow casts are all-or-nothing, so bisect the array to isolate the invalid values.
        if len(values) <= 1:
            return pa.nulls(len(values), target)
        midpoint = len(values) // 2
        return pa.concat_arrays(
            [
                _cast_or_null(values[:midpoint], target),
                _cast_or_null(values[midpoint:], target),
            ]
        )


def _cast(values: pa.Array, target: pa.DataType) -> pa.Array:
    if pa.types.is_decimal(values.type) and pa.types.is_floating(target):
        return values.cast(pa.string()).cast(target)
    if not pa.types.is_timestamp(target):
        return values.cast(target, safe=not pa.types.is_floating(target))
    if pa.types.is_timestamp(values.type):
        return values.cast(target, safe=values.type.unit != "ns")
    try:
        return values.cast(pa.timestamp("us")).cast(target)
    except pa.ArrowInvalid:
        return values.cast(target)
