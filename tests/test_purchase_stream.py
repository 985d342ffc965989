"""Tests for the purchase stream with too many SKUs to broadcast: read amplification, skew and edge cases."""

from collections.abc import Callable
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import hot_keys
from retailmart.sources import schemas
from retailmart.sources.warehouse import Warehouse
from retailmart.streaming import purchases
from retailmart.streaming.batches import read_parquet_stream
from tests.compare import assert_same_rows
from tests.shop import create_df
from tests.traffic import measure_rows_read

EVENTS_SCHEMA = (
    "order_id bigint, user_id bigint, sku_id bigint, order_date timestamp_ntz"
)
NUM_SKUS = 30_000


@pytest.fixture
def shop(spark, configure, warehouse) -> Warehouse:
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    table = warehouse.table(schemas.DIM_SKUS)
    ids = spark.range(NUM_SKUS).withColumn("etl_date", F.lit("20241207"))
    table.create(ids.unionByName(table.read(), allowMissingColumns=True))
    return warehouse


@pytest.fixture
def deliver(spark, shop, tmp_path) -> Callable[[DataFrame], int]:
    """Return a function that appends a batch of lines and headers, restarts the stream and counts the rows read."""

    def process_batch(events: DataFrame) -> int:
        events.write.parquet(str(tmp_path), mode="append")
        stream = read_parquet_stream(spark, schemas.SEEN_ORDERS, str(tmp_path))
        return measure_rows_read(
            spark,
            lambda: purchases.stream_purchase_pairs(
                shop, stream, stream
            ).awaitTermination(),
        )

    return process_batch


def test_reads_of_batch_and_matching_state_are_bounded(spark, configure, shop, deliver):
    def build_events(
        ids: DataFrame, line_key_expr: str, header_key_expr: str
    ) -> DataFrame:
        lines = ids.selectExpr(line_key_expr, "id % 10 as sku_id")
        headers = ids.selectExpr(header_key_expr, "id % 7 as user_id")
        return lines.unionByName(headers, allowMissingColumns=True)

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = spark.range(100_000)
    even_key_expr = "2 * id as order_id"
    odd_key_expr = "2 * id + 1 as order_id"
    deliver(build_events(ids, even_key_expr, odd_key_expr))
    # The two streams share source files in this test, so each reads both lines and headers.
    scan_counts = {
        "arriving": 4,
        "new lines": 3,
        "new headers": 4,
        "earlier lines": 2,
        "earlier headers": 1,
    }
    assert (
        deliver(build_events(ids, odd_key_expr, even_key_expr))
        < sum(scan_counts.values()) * ids.count() + 3 * NUM_SKUS
    )
    assert purchases.read_current_purchases(shop).count() == 70


def test_skew_handling_applies_to_hot_order_on_line_and_header_arrival(
    spark, shop, deliver, monkeypatch
):
    join_spy = Mock(wraps=purchases.join_purchases)
    monkeypatch.setattr(purchases, "join_purchases", join_spy)
    lines = spark.range(2 * NUM_SKUS).selectExpr(
        f"if(id < {NUM_SKUS}, 1, id) as order_id", f"id % {NUM_SKUS} as sku_id"
    )
    deliver(lines)
    deliver(create_df(spark, EVENTS_SCHEMA, [(1, 7, None, None)]))
    assert purchases.read_current_purchases(shop).count() == NUM_SKUS
    (hot_order,) = hot_keys(lines, "order_id")
    assert [call.kwargs["hot_orders"] for call in join_spy.call_args_list] == [
        [hot_order]
    ] * 4


def test_handles_nulls_duplicates_unknown_skus_and_batches_without_valid_rows(
    spark, shop, deliver
):
    sku = 4
    earlier_time = datetime(2020, 1, 1)
    later_time = datetime(2021, 1, 1)
    invalid_batch = [(None, 5, sku, earlier_time), (1, None, None, earlier_time)]
    first_batch = [
        (1, None, sku, later_time),
        (1, None, sku, later_time),
        (1, None, -9, earlier_time),
        (2, 8, None, None),
        (2, 8, None, None),
    ]
    second_batch = [
        (1, 6, None, None),
        (1, 7, None, None),
        (2, None, sku, None),
        (2, None, -8, later_time),
        (-3, 7, sku, earlier_time),
    ]
    for events in (invalid_batch, first_batch, invalid_batch, second_batch):
        deliver(create_df(spark, EVENTS_SCHEMA, events))
    assert_same_rows(
        purchases.read_current_purchases(shop),
        [(6, sku, later_time), (7, sku, earlier_time), (8, sku, None)],
    )
