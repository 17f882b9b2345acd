"""Build status and error columns from named conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching condition, or ``otherwise`` if none match."""
    (name, condition), *remaining = conditions.items()
    label = F.when(condition, name)
    for name, condition in remaining:
        label = label.when(condition, name)
    return label.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all matching conditions as an alphabetically sorted array."""
    # Use array_remove because it supports codegen, unlike array_compact.
    return F.array_remove(
        F.array(
            *(
                F.when(conditions[name], name).otherwise("")
                for name in sorted(conditions)
            )
        ),
        "",
    )
