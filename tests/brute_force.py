"""Brute-force reference recommender that uses dense matrices and scores every user against every SKU."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from retailmart.plans.common_sql import FILE_PAIRS, PURCHASE_LINES
from tests.compare import fetch_sql_rows

Pairs = set[tuple[int, int]]


def read_file_pairs(data_dir: str) -> Pairs:
    return set(fetch_sql_rows(data_dir, f"SELECT user_id, sku_id FROM {FILE_PAIRS}"))


def read_order_pairs(data_dir: str, date_predicate: str = "IS NULL OR true") -> Pairs:
    """Return the user-SKU pairs whose first order date satisfies a SQL predicate."""
    sql = f"SELECT user_id, sku_id FROM {PURCHASE_LINES} GROUP BY ALL HAVING min(order_date) {date_predicate}"
    return set(fetch_sql_rows(data_dir, sql))


def baskets(pairs: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    skus_by_user = defaultdict(set)
    for user, sku in pairs:
        skus_by_user[user].add(sku)
    return dict(skus_by_user)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms >= 1e-9)


def best(
    ids: Iterable[int],
    scores: Iterable[float],
    excluded_ids: set[int] = frozenset(),
    n: int = 5,
) -> list[tuple]:
    """Return ``(rank, id, score)`` for the top ``n`` IDs by score rounded to six decimals, breaking ties by lower ID."""
    ranked = sorted(
        (-round(float(score), 6), i, float(score))
        for i, score in zip(ids, scores, strict=True)
    )
    candidates = [entry for entry in ranked if entry[1] not in excluded_ids]
    return [
        (rank, i, score) for rank, (_, i, score) in enumerate(candidates[:n], start=1)
    ]


def hit_rate(
    recommendations: Iterable[tuple], train_pairs: Pairs, holdout_pairs: Pairs
) -> float:
    """Return the fraction of users in both splits who bought a recommended SKU in the holdout period."""
    users_with_hits = {
        user for user, _, sku, *_ in recommendations if (user, sku) in holdout_pairs
    }
    return len(users_with_hits) / len(
        baskets(train_pairs).keys() & baskets(holdout_pairs).keys()
    )


class DenseModel:
    def __init__(self, pairs: Pairs, rank: int = 5):
        self.baskets = baskets(pairs)
        self.users = sorted(self.baskets)
        self.skus = sorted({sku for _, sku in pairs})
        self.matrix = np.array([self.row(self.baskets[user]) for user in self.users])
        _, singular_values, vt = np.linalg.svd(self.matrix, full_matrices=False)
        self.singular_values = singular_values[singular_values > 1e-9][:rank]
        self.sku_factors = vt[: len(self.singular_values)].T
        self.cosines = (
            normalize_vectors(self.matrix @ self.sku_factors)
            @ normalize_vectors(self.sku_factors).T
        )

    def row(self, basket: set[int]) -> np.ndarray:
        return np.array([sku in basket for sku in self.skus], float)

    def top(self) -> list[tuple]:
        return best(self.skus, self.cosines.mean(axis=0))

    def offers(self, user_baskets: dict[int, set[int]]) -> list[tuple]:
        """Return ``(user, rank, sku, cosine)`` for the most similar unpurchased SKUs. Skip users with no known SKU."""
        return [
            (user, *recommendation)
            for user, basket in user_baskets.items()
            if (interactions := self.row(basket)).any()
            for recommendation in best(
                self.skus,
                normalize_vectors(self.sku_factors)
                @ normalize_vectors(interactions @ self.sku_factors),
                basket,
            )
        ]

    def bestsellers(self) -> list[tuple]:
        buyer_counts = self.matrix.sum(axis=0)
        return [
            (user, *recommendation)
            for user, basket in self.baskets.items()
            for recommendation in best(self.skus, buyer_counts, basket)
        ]
