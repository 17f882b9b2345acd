"""Identity resolution for customer accounts that share an email address or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join
from tillhouse.session import checkpointed

_MIN_PHONE_DIGITS = 7
_PLACEHOLDER_PHONE_SUFFIX = "0000000"


def resolve_customer_identities(accounts: DataFrame) -> DataFrame:
    """Return each customer's ``group_id`` (the smallest customer id in the group) and ``group_size``.

    ``accounts`` may contain multiple rows per customer. Phone numbers are normalized to digits;
    short and placeholder numbers are ignored.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    is_valid_phone = (F.length(digits) >= _MIN_PHONE_DIGITS) & ~digits.endswith(
        _PLACEHOLDER_PHONE_SUFFIX
    )
    email = F.when(F.col("email") != "", F.concat(F.lit("email:"), "email"))
    phone = F.when(is_valid_phone, F.concat(F.lit("phone:"), digits))
    contacts = accounts.select(
        "customer_id", F.explode(F.array(email, phone)).alias("contact")
    ).dropna()
    # Linking to each contact's smallest customer id needs one edge per customer instead of one per pair.
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    edges = skew_join(contacts, shared_contacts, "contact").select(
        "customer_id", "first"
    )
    members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    all_customers = (
        accounts.select("customer_id").distinct().join(members, "customer_id", "left")
    )
    grouped = all_customers.withColumn(
        "group_id", F.coalesce("group_id", "customer_id")
    )
    identities = skew_join(grouped, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
    return identities.select("customer_id", "group_id", "group_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``high``) to the smallest node in its component (``low``), excluding self-pairs.

    Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths shrink geometrically, and the edge count never grows.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    current_edges = checkpointed(
        oriented.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointed(_small_star(_large_star(current_edges)))
    return current_edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = skew_join(
        edges, _find_min_neighbours(edges).toDF("low", "lowest"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges), "high")
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
