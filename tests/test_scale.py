"""Tests for data skew, large groups and physical plan structure."""

import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailmart.operators import buyers, purchases
from retailmart.operators.joins import (
    flag_unknown_keys,
    hot_keys,
    filter_known_ids,
    skew_join,
)
from retailmart.operators.ranking import latest_per_key, number_rows
from retailmart.plans import loading, sales
from retailmart.sources import schemas
from retailmart.sources.warehouse import get_export_table
from tests.compare import sort_rows, get_physical_plan
from tests.shop import create_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    return spark.range(120_000).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then null else id end as key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, skewed, how):
    labels = [(7, "hot"), (7, "twice"), (None, "none"), (5, "cold"), (-1, "unused")]
    lookup_df = create_df(spark, "key int, label string", labels)
    salted_df = skew_join(skewed, lookup_df, "key", how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    checksum_exprs = [F.count("*"), F.sum(F.hash(*unsalted_df.columns))]
    assert (
        salted_df.agg(*checksum_exprs).first()
        == unsalted_df.agg(*checksum_exprs).first()
    )


def test_salted_join_spreads_hot_keys_across_partitions(
    spark, no_broadcasts, configure, skewed
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = skew_join(skewed, spark.range(1000).toDF("key"), "key", "left")
    assert len(hot_keys(skewed, "key")) == 2
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 30_000
    )


def test_skew_join_broadcasts_small_table_without_shuffling_facts(spark, skewed):
    plan = get_physical_plan(skew_join(skewed, spark.range(1000).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_key_validation_against_large_dimension_does_not_shuffle_facts(
    spark, configure, skewed
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    dimension_df = spark.range(10, 200_000)
    valid_df = filter_known_ids(skewed, dimension_df, "key")
    flagged_df = flag_unknown_keys(skewed, {"unknown": dimension_df.toDF("key")})
    assert "hashpartitioning" not in get_physical_plan(valid_df) + get_physical_plan(
        flagged_df
    )
    assert (
        valid_df.count()
        == flagged_df.filter("not unknown").count()
        == skewed.filter("key >= 10").count()
    )
    assert (
        flagged_df.filter("unknown").count()
        == skewed.filter("key is null or key < 10").count()
    )


def test_hot_order_id_on_both_sides_does_not_cause_join_explosion(spark):
    # Joining these without deduplication would produce ten billion rows.
    etl_date_expr = "'20240101' as etl_date"
    order_date_expr = "timestamp_ntz'2020-01-01' + id * interval 1 second as order_date"
    lines = spark.range(2_000_000).selectExpr(
        "1L as order_id", "id % 3 as sku_id", order_date_expr, etl_date_expr
    )
    headers = spark.range(5000).selectExpr(
        "1L as order_id", "id as user_id", etl_date_expr
    )
    assert purchases.find_purchases(lines, headers, spark.range(2)).count() == 10_000
    assert purchases.find_purchased_ids(lines, headers, spark.range(2)).count() == 5002
    counts_df = (
        purchases.find_dated_purchases(lines, headers, spark.range(2))
        .groupBy("sku_id", "first_order_date")
        .count()
    )
    assert sort_rows(counts_df) == [
        (sku, datetime(2020, 1, 1, 0, 0, sku), 5000) for sku in range(2)
    ]


def test_unskewed_lines_and_headers_are_shuffled_once_without_salting(
    spark, configure, generated_exports
):
    def get_shuffle_keys(df) -> list[str]:
        keys = re.findall(r"hashpartitioning\((.*), \d+\)", get_physical_plan(df))
        return [re.sub(r"#\d+L?", "", names) for names in keys]

    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    facts = [
        get_export_table(spark, generated_exports, spec).read()
        for spec in (schemas.ORDER_LINES, schemas.ORDER_HEADERS)
    ]
    assert get_shuffle_keys(purchases.find_purchases(*facts, spark.range(50))) == [
        "order_id",
        "order_id",
        "user_id, sku_id",
    ]
    provinces = spark.range(5).selectExpr("id", "'name' as province_name")
    first_key, second_key, *sketch_keys = get_shuffle_keys(
        buyers.approx_distinct_buyers(*facts, provinces)
    )
    assert first_key == second_key == "order_id" and len(sketch_keys) == 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, generated_exports):
    assert "GreaterThanOrEqual(order_date,2020-01-01" in get_physical_plan(
        sales.filter_year(spark, generated_exports)
    )
    assert "Or(GreaterThan(operate_time" in get_physical_plan(
        loading.changed_since(spark, generated_exports)
    )
    assert "sku_name" not in get_physical_plan(
        sales.rank_in_month(spark, generated_exports)
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        spark.range(5000).selectExpr("id * id as value"),
        [F.desc("value")],
        "place",
        start=10,
    )
    assert len(numbered_df.inputFiles()) == 8
    assert sort_rows(numbered_df) == [(i * i, 5009 - i) for i in range(5000)]
