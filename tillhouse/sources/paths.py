"""Path utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Writer options that create a ``_SUCCESS`` marker on completion, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the paths under ``parent`` that match the glob ``pattern``, relative to ``parent``."""
    fs, hadoop_pattern = _resolve_hadoop_path(spark, f"{parent}/{pattern}")
    split_paths = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(hadoop_pattern) or []
    )
    return ["/".join(parts[-1 - pattern.count("/") :]) for parts in split_paths]


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that contain a ``_SUCCESS`` marker."""
    return [
        posixpath.dirname(marker) for marker in glob_paths(spark, parent, "*/_SUCCESS")
    ]


def put_in_place(spark: SparkSession, temp_path: str, target_path: str) -> None:
    """Rename a temporary file or folder to ``target_path``, which must not already exist."""
    fs, hadoop_target = _resolve_hadoop_path(spark, target_path)
    fs.mkdirs(hadoop_target.getParent())
    if fs.exists(hadoop_target) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_target
    ):
        raise OSError(f"Could not put {temp_path} at {target_path}")


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Assign increasing modification times in file name order, regardless of which task finished first."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = sorted(
        fs.listStatus(hadoop_path), key=lambda status: status.getPath().getName()
    )
    min_mtime = min(status.getModificationTime() for status in statuses)
    for index, status in enumerate(statuses):
        fs.setTimes(status.getPath(), min_mtime + index, -1)


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small ``value`` to a new JSON file."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    overwrite_json(spark, temp_path, value)
    put_in_place(spark, temp_path, path)


def overwrite_json(spark: SparkSession, path: str, value: Any) -> None:
    """Overwrite a small JSON file. A crash can corrupt it, so only rely on it as an optimization."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps([value]).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by this module, returning ``None`` if it is missing or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())[0]
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
