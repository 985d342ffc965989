"""Tests for SKU co-occurrence when some orders are too large to explode into pairs."""

import random
from collections import Counter
from itertools import permutations
from math import sqrt

import pytest

from retailmart.operators import cooccurrence
from retailmart.operators.cooccurrence import bought_together
from tests.compare import assert_same_rows, sort_rows
from tests.shop import create_df


def brute_force_cooccurrences(orders: list[list[int]], n: int = 5) -> list[tuple]:
    sku_counts = Counter(sku for order in orders for sku in order)
    pair_counts = Counter(pair for order in orders for pair in permutations(order, 2))
    rows, ranks = [], Counter()
    for (sku, other_sku), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[sku] += 1
        if ranks[sku] <= n:
            rows.append(
                (
                    sku,
                    ranks[sku],
                    other_sku,
                    count,
                    count / sqrt(sku_counts[sku] * sku_counts[other_sku]),
                )
            )
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        pytest.param([150, 140, 30, 9, *[3] * 40, 1], id="a few large orders"),
        pytest.param(
            [150, *[12] * 80, *[2] * 40],
            id="more large orders than one mask word holds",
        ),
        pytest.param([75] * 100, id="a hundred overlapping large orders"),
        pytest.param(
            [100, 90, 80, *[4] * 1500], id="ordinary orders decide most lists"
        ),
        pytest.param([150, 150, 150], id="copies of the whole catalogue"),
    ],
)
def test_large_order_counts_match_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(cooccurrence, "_LINES_PER_BLOCK", 1000)
    rng = random.Random(0)
    orders = [rng.sample(range(150), size) for size in sizes]
    lines = [(order_id, sku) for order_id, order in enumerate(orders) for sku in order]
    invalid_lines = [(None, 1), (None, 2), (0, None), (0, 999)]
    lines = create_df(
        spark, "order_id bigint, sku_id bigint", [*lines, *lines[::7], *invalid_lines]
    )
    assert_same_rows(
        bought_together(lines, spark.range(150), large_order=4),
        brute_force_cooccurrences(orders),
    )


def test_order_with_100k_skus_is_not_exploded_into_pairs(spark, no_broadcasts):
    skus = spark.range(100_000)
    lines = skus.selectExpr("0L as order_id", "id as sku_id").union(
        skus.selectExpr("1 + id div 2", "id")
    )
    actual = bought_together(lines, skus)
    assert actual.count() == 500_000
    assert [row[2:4] for row in sort_rows(actual.filter("sku_id = 777"))] == [
        (776, 2),
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
