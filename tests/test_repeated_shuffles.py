"""Tests that initializing a factorization and projecting a few users avoid unnecessary shuffles of SKU data."""

from retailmart.operators import scoring, sku_blocks
from retailmart.operators.svd import Factorization
from retailmart.sources.scratch import materialize
from tests.compare import sort_rows
from tests.shop import create_df
from tests.traffic import force_evaluation, measure_io_bytes


def test_tiled_block_initialization_shuffles_skus_once(spark, no_broadcasts):
    columns = [
        "id div 5000 as user_id",
        "xxhash64(id % 5000) as sku_id",
        "1D as weight",
    ]
    entries = spark.range(100_000, numPartitions=20).selectExpr(*columns)
    single_shuffle_bytes = measure_io_bytes(
        spark, lambda: force_evaluation(entries.groupBy("sku_id").count())
    )
    assert (
        measure_io_bytes(
            spark, lambda: sku_blocks.create_random_block(entries, 1, 2).thing.close()
        )
        < 2.5 * single_shuffle_bytes
    )


def test_projecting_a_few_users_does_not_shuffle_the_model(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    factors = materialize(
        spark.range(100_000).selectExpr("id as sku_id", "array(id / 2, 1D) as factors")
    )
    pairs = materialize(
        create_df(
            spark,
            "user_id bigint, sku_id bigint",
            [(1, 4), (1, 6), (1, -1), (2, 4), (3, None)],
        )
    )
    model = Factorization((1.0, 1.0), factors)
    expected = [(1, 2, 1, [5.0, 2.0]), (2, 1, 0, [2.0, 1.0]), (3, 0, 1, [0.0, 0.0])]
    assert sort_rows(scoring.project_users(pairs, model)) == expected
    assert (
        measure_io_bytes(
            spark, lambda: force_evaluation(scoring.project_users(pairs, model))
        )
        < 50_000
    )
