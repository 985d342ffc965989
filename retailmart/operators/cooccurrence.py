"""Exact top-N SKU co-occurrence for orders of any size.

Small orders are exploded into SKU pairs, since each line contributes to a bounded number of counts. A large order may
contain most of the catalogue and is never exploded, however many such orders there are. A SKU's top co-occurring SKUs
either share a small order with it or are among its top few by large orders alone. Shared large orders are counted only
for these candidate pairs, using bitmasks with one bit per order.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import filter_known_ids, skew_join, skew_join_all
from retailmart.operators.ranking import number_rows, top_n_per_group
from retailmart.sources.scratch import materialize

_LINES_PER_BLOCK = 250_000
_CANONICAL_PAIR_EXPRS = "least(sku_id, other) as low", "greatest(sku_id, other) as high"


def _count_sku_pairs(items: DataFrame) -> DataFrame:
    """Count SKU pairs in orders of bounded size, returning ``low, high, shared_orders``."""
    orders = items.groupBy("order_id").agg(F.collect_list("sku_id").alias("skus"))
    exploded = orders.selectExpr("posexplode(skus) as (before, sku_id)", "skus")
    pairs = exploded.selectExpr(
        "sku_id", "explode(slice(skus, 1, before)) as other"
    ).selectExpr(*_CANONICAL_PAIR_EXPRS)
    return pairs.groupBy("low", "high").agg(F.count("*").alias("shared_orders"))


def _top_cooccurring_skus(pairs: DataFrame, n: int) -> DataFrame:
    directed_pairs = pairs.selectExpr(
        "stack(2, low, high, high, low) as (sku_id, other_sku_id)", "shared_orders"
    )
    return top_n_per_group(
        directed_pairs, ["sku_id"], [F.desc("shared_orders"), "other_sku_id"], n, "rank"
    )


def _top_cooccurring_by_block(
    query_lines: DataFrame, candidate_lines: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` candidate SKUs (``other``) by shared orders for each query SKU (``asker``).

    Both inputs must be materialized. Each is hash-partitioned into blocks by SKU, and a task receives the lines of the
    orders common to a pair of blocks. It counts co-occurrences for one SKU at a time and emits only the top ``n``.
    """

    def assign_blocks(
        lines: DataFrame, block_column: str, min_blocks: int
    ) -> DataFrame:
        num_blocks = max(ceil(lines.count() / _LINES_PER_BLOCK), min_blocks)
        return lines.withColumn(block_column, F.pmod(F.xxhash64("sku_id"), num_blocks))

    def count_top_cooccurrences(
        query_block: pa.Table, candidate_block: pa.Table
    ) -> pa.Table:
        skus_by_order = _group_values_by_key(candidate_block, "order_id", "sku_id")
        results = []
        for sku, orders in _group_values_by_key(
            query_block, "sku_id", "order_id"
        ).items():
            other_skus, counts = np.unique(
                np.concatenate([skus_by_order[order] for order in orders]),
                return_counts=True,
            )
            top_indices = np.argsort(-counts, kind="stable")[:n]
            results.append(
                [
                    np.full(len(top_indices), sku),
                    other_skus[top_indices],
                    counts[top_indices],
                ]
            )
        return pa.table(list(np.hstack(results)), ["asker", "other", "shared"])

    parallelism = query_lines.sparkSession.sparkContext.defaultParallelism
    query_lines = assign_blocks(query_lines, "row", parallelism)
    candidate_lines = assign_blocks(candidate_lines, "column", 1)
    left = skew_join(
        query_lines, candidate_lines.select("order_id", "column").distinct(), "order_id"
    )
    right = skew_join(
        candidate_lines, query_lines.select("order_id", "row").distinct(), "order_id"
    )
    right = right.selectExpr(
        "row as their_row",
        "column as their_column",
        "order_id as order_id",
        "sku_id as sku_id",
    )
    block_pairs = left.groupBy("row", "column").cogroup(
        right.groupBy("their_row", "their_column")
    )
    pair_counts = block_pairs.applyInArrow(
        count_top_cooccurrences, "asker bigint, other bigint, shared bigint"
    )
    return top_n_per_group(
        pair_counts, ["asker"], [F.desc("shared"), "other"], n
    ).select("asker", "other")


def _group_values_by_key(
    lines: pa.Table, key: str, value: str
) -> dict[int, np.ndarray]:
    lines = lines.sort_by(key)
    keys, offsets = np.unique(lines[key].to_numpy(), return_index=True)
    return dict(zip(keys, np.split(lines[value].to_numpy(), offsets[1:]), strict=True))


def _find_large_order_candidates(
    large_items: DataFrame, profiles: DataFrame, counted: DataFrame, n: int
) -> DataFrame:
    """Return candidate ``low, high`` pairs covering each eligible SKU's top ``n`` by large orders alone.

    A SKU is pruned if ``n`` other SKUs each share more small orders with it than it has large orders. SKUs with the
    same profile differ only by id, so one per profile is queried and only the ``n + 1`` lowest ids are candidates.
    """
    thresholds = (
        _top_cooccurring_skus(counted, n)
        .filter(F.col("rank") == n)
        .select("sku_id", "shared_orders")
    )
    eligible_skus = profiles.join(thresholds, "sku_id", "left").filter(
        "coalesce(shared_orders, 0) <= profile.orders"
    )
    eligible_skus = materialize(eligible_skus.select("profile", "sku_id"))
    query_skus = materialize(
        eligible_skus.groupBy("profile").agg(F.min("sku_id").alias("asker"))
    )
    query_lines, candidate_lines = (
        materialize(
            skew_join(
                large_items.select("order_id", "sku_id"), skus, "sku_id", "left_semi"
            )
        )
        for skus in (
            query_skus.selectExpr("asker as sku_id"),
            top_n_per_group(profiles, ["profile"], ["sku_id"], n + 1),
        )
    )
    top_candidates = materialize(
        _top_cooccurring_by_block(query_lines, candidate_lines, n + 1).join(
            query_skus, "asker"
        )
    )
    return (
        skew_join(eligible_skus, top_candidates, "profile")
        .filter("sku_id != other")
        .selectExpr(*_CANONICAL_PAIR_EXPRS)
    )


def _count_shared_large_orders(
    pairs: DataFrame, large_items: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count shared large orders per materialized pair and bitmask word, joining from the less frequent SKU's words."""
    words = large_items.groupBy("sku_id", F.expr("number div 64 as word"))
    bitmasks = materialize(
        words.agg(F.expr("bit_or(shiftleft(1L, int(number % 64))) as bits"))
    )
    order_counts = profiles.select("sku_id", "profile.orders")
    with_counts = skew_join_all(
        pairs,
        {side: order_counts.toDF(side, f"{side}_orders") for side in ("low", "high")},
    )
    rarer_sku = "if(low_orders < high_orders, low, high)"
    other_sku = "if(low_orders < high_orders, high, low)"
    oriented_pairs = with_counts.selectExpr(
        "low", "high", f"{rarer_sku} as sku_id", f"{other_sku} as other"
    )
    joined = oriented_pairs.join(bitmasks, "sku_id").join(
        bitmasks.toDF("other", "word", "other_bits"), ["other", "word"]
    )
    return joined.selectExpr(
        "low", "high", "bit_count(bits & other_bits) as shared_orders"
    )


def _count_shared_orders(items: DataFrame, n: int, large_order: int) -> DataFrame:
    """Return ``low, high, shared_orders`` for a superset of every SKU's top ``n`` pairs."""

    def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.union(right)
            .groupBy("low", "high")
            .agg(F.sum("shared_orders").alias("shared_orders"))
        )

    large_order_ids = materialize(
        items.groupBy("order_id")
        .count()
        .filter(F.col("count") > large_order)
        .drop("count")
    )
    if large_order_ids.isEmpty():
        return _count_sku_pairs(items)
    small_order_pairs = materialize(
        _count_sku_pairs(skew_join(items, large_order_ids, "order_id", "left_anti"))
    )
    large_items = materialize(
        skew_join(
            items, number_rows(large_order_ids, ["order_id"], "number"), "order_id"
        )
    )
    # A SKU's profile is a fingerprint of its set of large orders: the order count and a 128-bit hash.
    hashes = (
        F.bit_xor(F.xxhash64("number", F.lit(seed))).alias(f"hash_{seed}")
        for seed in range(2)
    )
    profile = F.struct(F.count("*").alias("orders"), *hashes)
    profiles = materialize(large_items.groupBy("sku_id").agg(profile.alias("profile")))
    candidates = _find_large_order_candidates(
        large_items, profiles, small_order_pairs, n
    ).withColumn("shared_orders", F.lit(0))
    pairs = materialize(merge_counts(small_order_pairs, candidates))
    return merge_counts(pairs, _count_shared_large_orders(pairs, large_items, profiles))


def bought_together(
    lines: DataFrame, skus: DataFrame, n: int = 5, large_order: int = 256
) -> DataFrame:
    """Return each known SKU's top ``n`` co-occurring SKUs, with the cosine similarity of their order sets.

    Orders with more than ``large_order`` SKUs are treated as large; this threshold affects performance only.
    """
    order_skus = lines.select("order_id", "sku_id").dropna()
    items = materialize(filter_known_ids(order_skus, skus, "sku_id").distinct())
    top_pairs = materialize(
        _top_cooccurring_skus(_count_shared_orders(items, n, large_order), n)
    )
    counts = items.groupBy("sku_id").agg(F.count("*").cast("double").alias("orders"))
    joined = skew_join(
        top_pairs.join(counts, "sku_id"),
        counts.toDF("other_sku_id", "others"),
        "other_sku_id",
        keys_of=top_pairs,
    )
    cosine = "shared_orders / sqrt(orders * others) as cosine"
    return joined.selectExpr("sku_id", "rank", "other_sku_id", "shared_orders", cosine)
