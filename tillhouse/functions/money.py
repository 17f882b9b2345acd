"""Column expressions for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total() -> Column:
    """Return unit price times quantity, or null if either is null."""
    return F.col("price_at_time") * F.col("quantity")


def sale_amount(weight_by_quantity: bool) -> Column:
    """Return the line total if ``weight_by_quantity``, otherwise the unit price that the classic reports sum."""
    return line_total() if weight_by_quantity else F.col("price_at_time")


def to_cents(amount: Column | str) -> Column:
    """Round to two decimal places so that floating-point summation order does not affect rankings."""
    return F.round(amount, 2)
