"""Resolve email address ownership from an ordered sequence of claims and releases.

An owner holds an address from a granted claim until their next granted claim or their deletion. A
claim is rejected while another owner holds the address, so its outcome can depend on a chain of
earlier claims.
"""

from __future__ import annotations

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import arrival_order
from tillhouse.operators.identity import connected_components
from tillhouse.operators.ordering import (
    max_before,
    min_before,
    with_row_number,
    with_running_aggregates,
)
from tillhouse.operators.skew import skew_join
from tillhouse.schemas import BOOLEAN, LONG, schema
from tillhouse.session import checkpointed

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(arrival_order)

MAX_CLAIMS_PER_TASK = 100_000

_NEVER = 2**63 - 1


def find_rejected_claims(
    claims: DataFrame, max_claims_per_task: int = MAX_CLAIMS_PER_TASK
) -> DataFrame:
    """Return the ``seq`` of every rejected claim.

    Each claim has a ``seq``, ``owner`` and ``email``, the owner's ``deleted_at``, and a flag for
    whether it is already known to be ``granted``.

    Each pass first resolves, in parallel, all claims whose outcome does not depend on an unresolved claim.
    This covers nearly all claims, however many compete for one address. The claims that affect the rest
    form conflict groups, connected by owner and address. Groups are processed in parallel, each in order.
    Another pass is only needed if a group has more than ``max_claims_per_task`` claims.
    """
    rejected = []
    while True:
        classified = checkpointed(_with_known_outcomes(claims))
        rejected.append(classified.filter(~F.col("certain")).select("seq"))
        related_claims = checkpointed(
            _select_unresolved_owner_claims(
                classified.filter(F.coalesce("certain", F.lit(True)))
            )
        )
        queue = checkpointed(
            _with_conflict_group(related_claims).filter(~F.col("granted"))
        )
        is_last_pass = (
            queue.groupBy("conflict")
            .count()
            .filter(F.col("count") > max_claims_per_task)
            .isEmpty()
        )
        if not is_last_pass:
            queue = with_row_number(queue, "turn", ["seq"], ["conflict"]).filter(
                F.col("turn") <= max_claims_per_task
            )
        outcomes = checkpointed(_serve_in_order(queue))
        rejected.append(outcomes.filter(~F.col("outcome")).select("seq"))
        if is_last_pass:
            return reduce(DataFrame.union, rejected)
        remaining = related_claims.join(outcomes, "seq", "left").filter(
            F.coalesce("outcome", F.lit(True))
        )
        claims = remaining.withColumn(
            "granted", F.coalesce("certain", "outcome", F.lit(False))
        ).select(*claims.columns)


def _with_known_outcomes(claims: DataFrame) -> DataFrame:
    """Add each claim's outcome as ``certain``, or null if it may depend on unresolved claims.

    If granted, a claim ``lasts_to`` its owner's next possible email change, and ``ends_by`` their next
    confirmed one. ``prior`` is the latest earlier claim on the same address that is known to be granted.
    """
    seq = F.col("seq")
    owner = F.col("owner")
    granted = F.col("granted")
    with_next_seqs = with_running_aggregates(
        claims,
        [seq.desc()],
        ["owner"],
        lasts_to=min_before(seq),
        ends_by=min_before(F.when(granted, seq)),
    )
    intervals = with_next_seqs.withColumns(
        {
            end_col: F.least(end_col, "deleted_at", F.lit(_NEVER))
            for end_col in ("lasts_to", "ends_by")
        }
    )
    with_email_history = with_running_aggregates(
        intervals,
        ["seq"],
        ["email"],
        prior=max_before(
            F.when(granted, F.struct("seq", "owner", "lasts_to", "ends_by"))
        ),
        free_after=max_before("ends_by"),
        least_rival=min_before(owner),
        greatest_rival=max_before(owner),
    )
    is_uncontested = (F.col("least_rival") == owner) & (
        F.col("greatest_rival") == owner
    )
    is_available = F.col("free_after").isNull() | (F.col("free_after") < seq)
    is_held = F.col("prior.lasts_to") >= seq
    outcome = F.when(granted | is_available | is_uncontested, True).when(
        is_held, F.col("prior.owner") == owner
    )
    return with_email_history.select(
        *claims.columns, "ends_by", "prior", outcome.alias("certain")
    )


def _select_unresolved_owner_claims(claims: DataFrame) -> DataFrame:
    """Return all claims by owners who have claimed an address that has an unresolved claim."""
    unresolved_emails = (
        claims.filter(F.col("certain").isNull()).select("email").distinct()
    )
    owners = (
        skew_join(claims, unresolved_emails, "email", "left_semi")
        .select("owner")
        .distinct()
    )
    return skew_join(claims, owners, "owner", "left_semi")


def _with_conflict_group(claims: DataFrame) -> DataFrame:
    """Add ``conflict``: the minimum owner in the connected component of owners linked by shared addresses."""
    min_owners = claims.groupBy("email").agg(F.min("owner").alias("first"))
    components = connected_components(
        skew_join(claims, min_owners, "email").select("owner", "first")
    ).toDF("owner", "conflict")
    return skew_join(claims, components, "owner", "left").withColumn(
        "conflict", F.coalesce("conflict", "owner")
    )


def _serve_in_order(queue: DataFrame) -> DataFrame:
    sorted_claims = queue.repartition("conflict").sortWithinPartitions("seq")
    return sorted_claims.mapInArrow(
        arrival_order.grant_claims, schema(seq=LONG, outcome=BOOLEAN)
    )
