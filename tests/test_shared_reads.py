"""Tests that the nightly jobs avoid redundant scans of their inputs."""

from datetime import date

import pytest

from retailmart.jobs import features
from retailmart.operators import encoding, joins, purchases
from retailmart.sources.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan
from tests.shop import create_df
from tests.traffic import force_evaluation, measure_rows_read

NUM_ROWS = 120_000


@pytest.fixture
def pairs(spark):
    """Return user-SKU pairs where a third of the rows have user 7 and another third have SKU 7."""
    id_exprs = [
        "if(id % 3 = 0, 7, id % 500) as user_id",
        "if(id % 3 = 1, 7, id % 700) as sku_id",
    ]
    return materialize(spark.range(NUM_ROWS).selectExpr(*id_exprs))


def test_dictionary_counts_identify_hot_keys_without_rescanning_pairs(
    spark, no_broadcasts, pairs
):
    dictionaries = purchases.index_ids(pairs)
    assert (
        measure_rows_read(
            spark, lambda: force_evaluation(purchases.apply_index(pairs, *dictionaries))
        )
        < 1.1 * NUM_ROWS
    )
    assert (
        measure_rows_read(
            spark, lambda: force_evaluation(encoding.build_purchase_matrix(pairs))
        )
        < 2.1 * NUM_ROWS
    )
    for key, dictionary in zip(purchases.PAIR_COLUMNS, dictionaries, strict=True):
        assert (
            joins.hot_keys(dictionary, key, counted_share=1)
            == joins.hot_keys(pairs, key)
            != []
        )
    assert "_salt" in get_physical_plan(purchases.apply_index(pairs, *dictionaries))


@pytest.mark.parametrize(
    ("rows", "mapped"),
    [
        (
            [(5, 9), (5, 9), (None, 3), (2, None), (8, 4)],
            [(5, 9, 1, 2), (5, 9, 1, 2), (8, 4, 2, 1)],
        ),
        ([], []),
    ],
)
def test_indexing_preserves_duplicates_and_drops_null_ids(
    spark, no_broadcasts, rows, mapped
):
    pairs_df = materialize(create_df(spark, "user_id bigint, sku_id bigint", rows))
    assert_same_rows(
        purchases.apply_index(pairs_df, *purchases.index_ids(pairs_df)), mapped
    )


@pytest.mark.parametrize("key", ["id % 10", "id"], ids=["popular", "even"])
def test_partial_broadcast_join_samples_once_for_frequent_and_hot_keys(
    spark, configure, key
):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    facts_df = materialize(
        spark.range(NUM_ROWS).selectExpr(f"if(id % 3 = 0, null, {key}) as key")
    )
    lookup_df = spark.range(5000).toDF("key")
    results = []
    assert (
        measure_rows_read(
            spark,
            lambda: results.append(
                joins.partial_broadcast_join(facts_df, lookup_df, "key", "left")
            ),
        )
        < 1.2 * NUM_ROWS
    )
    assert "_salt" in get_physical_plan(results[0]) and results[0].count() == NUM_ROWS
