"""Sequential rules for stock allocation and email claims, where each row depends on earlier outcomes.

Both run on executors, over sorted Arrow batches whose size is bounded by the calling operator.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def serve_orders(batches: Batches, queue: str) -> Batches:
    """Add ``stock_after`` (null if stock is insufficient) to orders and returns sorted by ``queue`` and arrival."""
    current_key, remaining_stock = None, 0
    for batch in batches:
        stock_after = []
        columns = (
            batch[name].to_pylist()
            for name in (queue, "stock", "quantity", "takes_stock", "returned")
        )
        for key, stock, quantity, takes_stock, returned in zip(*columns):
            if key != current_key:
                current_key, remaining_stock = key, stock
            remaining_stock += returned
            in_stock = quantity is not None and quantity <= remaining_stock
            stock_after.append(remaining_stock - quantity if in_stock else None)
            if takes_stock and in_stock:
                remaining_stock -= quantity
        yield batch.append_column("stock_after", pa.array(stock_after, pa.int64()))


def grant_claims(batches: Batches) -> Batches:
    """Yield the ``outcome`` of each email claim: true unless another owner holds the address.

    Claims that share an owner or an address must be sorted by arrival.
    ``prior`` is the latest claim on the same address known to be granted, and ``ends_by`` is the
    sequence number by which a granted claim is known to be released. A ``certain`` claim is
    recorded as granted without further checks.
    """
    last_grant_by_email, last_seq_by_owner = {}, {}
    for batch in batches:
        outcomes = []
        for claim in batch.to_pylist():
            grants = [
                grant
                for grant in (claim["prior"], last_grant_by_email.get(claim["email"]))
                if grant
            ]
            latest_grant = max(grants, key=lambda grant: grant["seq"], default=None)
            granted = (
                claim["certain"]
                or latest_grant is None
                or latest_grant["owner"] == claim["owner"]
                or latest_grant["ends_by"] < claim["seq"]
                or last_seq_by_owner.get(latest_grant["owner"], latest_grant["seq"])
                > latest_grant["seq"]
            )
            if granted:
                last_grant_by_email[claim["email"]] = claim
                last_seq_by_owner[claim["owner"]] = claim["seq"]
            outcomes.append(granted)
        yield batch.select(["seq"]).append_column(
            "outcome", pa.array(outcomes, pa.bool_())
        )
