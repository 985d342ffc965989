"""Tests for partial broadcast joins, which avoid shuffling rows with hot keys."""

import pytest
from pyspark.sql import functions as F

from retailmart.functions.vectors import cosine, aggregate_elementwise
from retailmart.operators import joins, scoring
from retailmart.operators.svd import Factorization
from retailmart.sources.scratch import materialize
from tests.traffic import force_evaluation, measure_io_bytes


@pytest.fixture
def pairs(spark, configure):
    """Return skewed user-SKU pairs in which 135 SKUs account for 90% of purchases."""
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    sku_expr = "case when id < 90000 then id div 2000 * 3 + pmod(hash(id), 3) when id % 50 > 0 then id - 80000 end"
    return materialize(
        spark.range(100_000, numPartitions=16).selectExpr(
            "id % 2000 as user_id", f"{sku_expr} as sku_id"
        )
    )


@pytest.fixture
def factors(spark):
    vector_expr = (
        "transform(sequence(1, 8), axis -> xxhash64(id, axis) / pow(2, 64)) as factors"
    )
    return materialize(spark.range(1, 15_000).selectExpr("id as sku_id", vector_expr))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_regular_join_for_hot_rare_unmatched_and_null_keys(pairs, factors, how):
    actual = joins.partial_broadcast_join(pairs, factors, "sku_id", how)
    expected = pairs.join(factors, "sku_id", how)
    checksum_exprs = [F.count("*"), F.sum(F.hash(*expected.columns))]
    assert actual.columns == expected.columns
    assert actual.agg(*checksum_exprs).first() == expected.agg(*checksum_exprs).first()


def test_user_projection_avoids_shuffling_vectors_for_hot_key_rows(
    spark, configure, pairs, factors
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "40")
    model = Factorization((1.0,) * 8, factors)
    baseline = (
        pairs.join(factors, "sku_id", "left")
        .groupBy("user_id")
        .agg(aggregate_elementwise("sum", "factors", 8))
    )
    io_bytes = measure_io_bytes(
        spark, lambda: force_evaluation(scoring.project_users(pairs, model))
    )
    assert io_bytes < 0.8 * measure_io_bytes(spark, lambda: force_evaluation(baseline))


def test_cosine_scoring_avoids_shuffling_vectors_for_hot_key_rows(
    spark, pairs, factors
):
    model = Factorization((1.0,) * 8, factors)
    users = materialize(scoring.project_users(pairs, model))
    baseline = pairs.join(
        users.selectExpr("user_id", "factors as taste"), "user_id"
    ).join(factors, "sku_id")
    baseline = baseline.select(
        "user_id", "sku_id", cosine("taste", "factors", 8).alias("similarity")
    )
    checksum_exprs = [F.count("*"), F.sum(F.hash(*baseline.columns))]
    assert (
        scoring.cosine_scores(pairs, users, model).agg(*checksum_exprs).first()
        == baseline.agg(*checksum_exprs).first()
    )
    io_bytes = measure_io_bytes(
        spark, lambda: force_evaluation(scoring.cosine_scores(pairs, users, model))
    )
    assert io_bytes < 0.9 * measure_io_bytes(spark, lambda: force_evaluation(baseline))
