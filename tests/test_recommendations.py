import math
import random
from collections import Counter
from unittest.mock import patch

from tests.support import assert_same_rows, at, collect_sorted_rows, table
from tillhouse import schemas
from tillhouse.models import recommendations


def reference_recommendations(histories, k=10):
    """Yield the top-k recommendations under default settings by scoring each customer against every candidate cluster."""
    buyer_counts = Counter(
        product for products in histories.values() for product in products
    )
    prior = {
        product: count / buyer_counts.total() for product, count in buyer_counts.items()
    }
    seeds = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))[
        : len(histories) // 10
    ]
    assignments = {
        customer: max(
            (seeds.index(p) + 1 for p in histories[customer] if p in seeds), default=1
        )
        for customer in histories
    }

    def count_products_by_cluster():
        return {
            c: Counter(
                p
                for customer in histories
                if assignments[customer] == c
                for p in histories[customer]
            )
            for c in set(assignments.values())
        }

    def score_cluster(customer, cluster, counts):
        lifts = (
            (counts[p] - (assignments[customer] == cluster))
            / (counts.total() + 50)
            / prior[p]
            for p in histories[customer]
            if counts[p]
        )
        return sum(int(math.log1p(0.5 * lift) * 1e6) for lift in lifts), cluster

    for _ in range(3):
        cluster_counts = count_products_by_cluster().items()
        assignments = {
            customer: max(
                score_cluster(customer, c, counts)
                for c, counts in cluster_counts
                if histories[customer] & counts.keys()
            )[1]
            for customer in histories
        }
    cluster_counts = count_products_by_cluster()
    for customer, products in histories.items():
        counts = cluster_counts[assignments[customer]]
        ranked = sorted(
            (-(counts[p] + 50 * prior[p]) / (counts.total() + 50), p)
            for p in buyer_counts.keys() - products
        )
        yield from (
            (customer, rank, p, -score)
            for rank, (score, p) in enumerate(ranked[:k], start=1)
        )


def test_chunked_scoring_matches_reference_recommendations(spark):
    rng = random.Random(7)
    products = [f"p{number}" for number in range(60)]
    histories = {
        customer: set(
            rng.choices(
                products[customer % 4 :: rng.choice((1, 4))], k=rng.randint(1, 12)
            )
        )
        for customer in range(150)
    }
    histories |= {150: set(products), 151: set(products[3:]), 152: {"bought once"}}
    rows = [
        {"customer_id": customer, "product_id": product}
        for customer in histories
        for product in histories[customer]
    ]
    purchases_df = table(spark, schemas.PURCHASE, rows, purchased_at=at("10:00"))
    with patch.multiple(recommendations, PIECE_PRODUCTS=6, BLOCK_PRODUCTS=70):
        actual = collect_sorted_rows(
            recommendations.recommend_products(purchases_df, at("11:00"))
        )
    assert_same_rows(actual, list(reference_recommendations(histories)))
