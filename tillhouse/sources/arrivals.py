"""Track unpromoted files in a RAW table so promotion never has to list the table's full history."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from tillhouse.sources import paths
from tillhouse.sources.tables import FolderTable


def note_arrival(raw: FolderTable, keys: Collection[str]) -> None:
    """Append the table-relative paths of new files or partition directories to the arrival log."""
    if keys:
        _, next_offset = _find_unpromoted_keys(raw)
        paths.write_json_atomic(
            raw.spark, f"{raw.path}/_arrivals/{next_offset}", sorted(keys)
        )


@contextmanager
def new_arrivals(raw: FolderTable) -> Iterator[list[str]]:
    """Yield unpromoted keys and commit the log offset on success. Keys are redelivered after a failure."""
    keys, next_offset = _find_unpromoted_keys(raw)
    yield sorted(keys)
    if keys:
        paths.overwrite_json(raw.spark, f"{raw.path}/_arrivals/position", next_offset)


def _find_unpromoted_keys(raw: FolderTable) -> tuple[set[str], int]:
    keys = set()
    offset = paths.read_json(raw.spark, f"{raw.path}/_arrivals/position") or 0
    while logged_keys := paths.read_json(raw.spark, f"{raw.path}/_arrivals/{offset}"):
        keys.update(logged_keys)
        offset += 1
    return keys, offset
