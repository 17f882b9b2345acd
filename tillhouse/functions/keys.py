"""Deterministic hash-based keys that are stable across task retries and reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, *key_cols: Column | str) -> Column:
    """Derive a deterministic, UUID-formatted ID from ``namespace`` and ``key_cols``."""
    digest = F.sha2(F.concat_ws("/", F.lit(namespace), *key_cols), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def partition_key(text: Column | str) -> Column:
    """Build a path-safe partition value from free text: a readable slug plus a hash to avoid collisions.

    Raw text is unsafe as a directory name: empty strings are read back as null, long strings exceed
    the file name limit, and some file systems ignore differences in case or Unicode normalisation.
    """
    slug = F.substring(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), 1, 40)
    return F.concat(slug, F.lit("-"), F.substring(F.sha2(text, 256), 1, 24))


def extract_partition_value(path_col: Column | str, name: str) -> Column:
    """Extract the value of a path's ``name=value`` partition directory, or an empty string if there is none."""
    return F.regexp_extract(path_col, f"(?:^|/){name}=([^/]*)/", 1)
