"""Tests for order line enrichment when order headers and versioned dimensions are too large to broadcast."""

from pyspark.sql import functions as F

from retailmart.operators import buyers
from retailmart.sources.scratch import materialize
from tests.traffic import force_evaluation, measure_io_bytes


def test_order_lines_with_skewed_skus_are_shuffled_once(spark, configure):
    def generate_df(num_rows: int, *exprs: str):
        return materialize(
            spark.range(num_rows).selectExpr(*exprs, "'20240101' as etl_date")
        )

    def build_timestamp_expr(day_offset: str, alias: str) -> str:
        return f"timestamp_ntz'2020-01-01' + ({day_offset}) * interval 1 day as {alias}"

    lines_df = generate_df(
        60_000,
        "nullif(id div 6, 3) as order_id",
        "if(id % 10 = 0, nullif(id div 10, 77), id % 7) as sku_id",
        "concat(sha2(string(id), 512), sha2(string(-id), 512)) as sku_name",
        "1L as province_id",
        "1L as region_id",
        build_timestamp_expr("nullif(id div 4 % 9, 2)", "order_date"),
        "cast(id as decimal(16,2)) as final_total_amount",
    )
    headers_df = generate_df(9000, "id as order_id", "id % 6000 as user_id")
    version_exprs = [
        "id div 2 as id",
        build_timestamp_expr("1 + id % 2 * 4", "create_time"),
    ]
    users_df = generate_df(
        10_000,
        *version_exprs,
        build_timestamp_expr("int(null)", "operate_time"),
        "int(id) as user_level",
    )
    skus_df = generate_df(
        10_000,
        *version_exprs,
        "id as category_id",
        "cast(id as decimal(16,2)) as price",
    )
    geo_dfs = [
        spark.range(3).selectExpr("id", f"'name' as {level}_name")
        for level in ("province", "region")
    ]

    def build_enriched_df():
        return buyers.enrich_order_lines(
            lines_df, headers_df, users_df, skus_df, *geo_dfs
        )

    configure("spark.sql.autoBroadcastJoinThreshold", "32k")
    single_shuffle_bytes = measure_io_bytes(
        spark, lambda: force_evaluation(lines_df.repartition("order_id"))
    )
    assert (
        measure_io_bytes(spark, lambda: force_evaluation(build_enriched_df()))
        < 1.6 * single_shuffle_bytes
    )
    effective_version = (
        "case when day(order_date) > 5 then 1 when day(order_date) > 1 then 0 end"
    )
    matches_expected = F.expr(
        f"""user_id <=> if(order_id < 9000, order_id % 6000, null)
        and user_level <=> if(user_id < 5000, 2 * user_id + {effective_version}, null)
        and category_id <=> if(sku_id < 5000, 2 * sku_id + {effective_version}, null)"""
    )
    assert tuple(
        build_enriched_df().agg(F.count("*"), F.count_if(matches_expected)).first()
    ) == (60_000, 60_000)
