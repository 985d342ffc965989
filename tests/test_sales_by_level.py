"""Tests for sales by user level and category when the dimensions are too large to broadcast."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from retailmart.operators.buyers import consumption_by_level_and_category
from retailmart.operators.consumption import consumption_aggregates
from retailmart.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.shop import create_df
from tests.traffic import force_evaluation, measure_io_bytes


def test_avoids_shuffling_amounts_by_hot_sku_or_user(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    line_exprs = [
        "id div 3 as order_id",
        "pmod(hash(id), if(id % 4 = 0, 20000, 30)) as sku_id",
        "timestamp_ntz'2020-01-01' as order_date",
        "cast(pmod(xxhash64(id), 100000) / 100 as decimal(16,2)) as final_total_amount",
    ]
    header_exprs = [
        "id as order_id",
        "pmod(xxhash64(id), 20000) as user_id",
        "'20200101' as etl_date",
    ]
    lines = materialize(spark.range(150_000).selectExpr(*line_exprs))
    headers = materialize(spark.range(50_000).selectExpr(*header_exprs))
    users = spark.range(20_000).selectExpr("id", "int(id % 5) as user_level")
    skus = spark.range(20_000).selectExpr("id", "id % 20 as category_id")
    baseline_df = lines.join(skus.toDF("sku_id", "category_id"), "sku_id").join(
        headers, "order_id"
    )
    baseline_df = baseline_df.join(users.toDF("user_id", "user_level"), "user_id")
    baseline_df = baseline_df.groupBy(F.year("order_date"), "user_level", "category_id")
    baseline_df = baseline_df.agg(
        *consumption_aggregates(), F.count_distinct("user_id")
    )

    assert_same_rows(
        consumption_by_level_and_category(lines, headers, users, skus),
        baseline_df.select("*"),
    )
    io_bytes = measure_io_bytes(
        spark,
        lambda: force_evaluation(
            consumption_by_level_and_category(lines, headers, users, skus)
        ),
    )
    assert io_bytes < 0.9 * measure_io_bytes(
        spark, lambda: force_evaluation(baseline_df)
    )


def test_null_unknown_and_duplicate_ids_do_not_drop_or_duplicate_lines(
    spark, no_broadcasts
):
    order_date = datetime(2020, 5, 1)
    amount = Decimal(1)
    line_rows = [
        (1, 1, order_date, amount),
        (1, 1, order_date, amount),
        (2, 1, order_date, None),
        (3, 9, order_date, None),
        (4, None, order_date, None),
    ]
    schema = "order_id bigint, sku_id bigint, order_date timestamp_ntz, final_total_amount decimal(16,2)"
    lines = create_df(spark, schema, [*line_rows, (None, 1, None, amount)])
    initial_headers = [(1, 8), (2, 6), (2, 7), (2, 7), (3, 99), (4, None), (None, 8)]
    header_rows = [
        *((*header, "20200501") for header in initial_headers),
        (1, 7, "20200502"),
        (1, None, "20200503"),
    ]
    headers = create_df(
        spark, "order_id bigint, user_id bigint, etl_date string", header_rows
    )
    users = create_df(spark, "id bigint, user_level int", [(6, 3), (7, 1), (8, 2)])
    skus = create_df(spark, "id bigint, category_id bigint", [(1, 10)])
    expected = [
        (2020, 1, 10, 2 * amount, 3, 1),
        (2020, None, None, None, 2, 1),
        (None, None, 10, amount, 0, 0),
    ]
    assert_same_rows(
        consumption_by_level_and_category(lines, headers, users, skus), expected
    )
    assert consumption_by_level_and_category(
        lines.limit(0), headers, users, skus
    ).isEmpty()
