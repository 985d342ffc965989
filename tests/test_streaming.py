"""Tests that each streaming job matches its batch counterpart, even when a micro-batch is replayed."""

import random
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from retailmart.jobs import features
from retailmart.jobs.entities import USERS
from retailmart.plans import loading_sql, sales_sql
from retailmart.plans.common_sql import FILE_PAIRS
from retailmart.session import with_settings
from retailmart.sources import schemas
from retailmart.sources.pair_files import read_pairs
from retailmart.sources.schemas import TableSpec
from retailmart.sources.tables import Table
from retailmart.sources.warehouse import create_scratch_warehouse
from retailmart.streaming import dimensions, purchases, sales
from retailmart.streaming.batches import (
    StreamCheckpoint,
    create_file_stream_reader,
    read_parquet_stream,
)
from retailmart.streaming.live_tables import LiveTable, get_merge_batch_range
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.shop import create_df, generate_edge_case_tables, write_rows

SHOP_TABLES = generate_edge_case_tables()


@pytest.fixture
def stream_of(spark, tmp_path) -> Callable:
    """Return a factory that randomly splits an edge-case table into two files and streams one per micro-batch."""

    def create_stream(spec: TableSpec):
        rows = random.Random(0).sample(
            SHOP_TABLES[spec.name], len(SHOP_TABLES[spec.name])
        )
        input_dir = tmp_path / spec.name
        input_dir.mkdir()
        for file_index in range(2):
            write_rows(input_dir / f"{file_index}.parquet", spec, rows[file_index::2])
        return read_parquet_stream(spark, spec, str(input_dir), files_per_batch=1)

    return create_stream


@pytest.fixture
def run_with_a_crash(monkeypatch) -> Callable:
    """Return a runner that fails a job between processing and committing its second micro-batch, then restarts it."""
    original_start = StreamCheckpoint.start

    def start_with_failure(checkpoint, stream, process_batch, *args, **options):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise ConnectionError("stopped on purpose")

        return original_start(
            checkpoint, stream, process_batch_and_fail, *args, **options
        )

    def run(job: Callable) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(StreamCheckpoint, "start", start_with_failure)
            job().awaitTermination()
        job().awaitTermination()

    return run


def test_stream_ingest_users(spark, odd_exports, stream_of, run_with_a_crash):
    warehouse = create_scratch_warehouse(spark, odd_exports, copy=[schemas.RAW_USERS])
    changes = stream_of(schemas.USER_INFO)
    run_with_a_crash(
        partial(dimensions.stream_ingest, warehouse, USERS, changes, date(2024, 12, 10))
    )
    expected_sql = f"SELECT * FROM ods_user_info UNION ALL ({loading_sql.INGEST_USERS})"
    assert_matches_sql(warehouse.read(schemas.RAW_USERS), expected_sql, odd_exports)


def test_user_batch_rewrites_daily_partition_only_on_update(spark, warehouse, tmp_path):
    def ingest_batch(*rows: tuple) -> set[str]:
        write_rows(
            tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet",
            schemas.USER_INFO,
            rows,
        )
        changes = read_parquet_stream(spark, schemas.USER_INFO, str(tmp_path))
        dimensions.stream_ingest(
            warehouse, USERS, changes, date(2024, 12, 10)
        ).awaitTermination()
        return set(warehouse.read(schemas.RAW_USERS).inputFiles())

    def make_user(user_id: int, hour: int) -> tuple:
        return user_id, f"at {hour}", None, 1, datetime(2024, 12, 9, hour), None

    initial_files = ingest_batch(make_user(1, 5))
    assert initial_files < ingest_batch(make_user(2, 5), make_user(1, 4))
    assert initial_files.isdisjoint(ingest_batch(make_user(1, 6)))
    users_df = spark.table(f"{warehouse.database}.{schemas.RAW_USERS.name}")
    assert_same_rows(users_df.select("id", "login_name"), [(1, "at 6"), (2, "at 5")])


def test_stream_merge_skus(spark, odd_exports, stream_of, run_with_a_crash):
    def get_recency_key(row: Sequence) -> list:
        return [(value is not None, value) for value in row[5:]]

    warehouse = create_scratch_warehouse(spark, odd_exports)
    run_with_a_crash(
        partial(dimensions.stream_merge_skus, warehouse, stream_of(schemas.RAW_SKUS))
    )
    snapshot = [
        (*row[:6], None) for row in SHOP_TABLES["dim_sku_info"] if row[-1] == "20241207"
    ]
    latest_by_id = {
        row[0]: row
        for row in sorted(snapshot + SHOP_TABLES["ods_sku_info"], key=get_recency_key)
    }
    assert_same_rows(dimensions.read_current_skus(warehouse), latest_by_id.values())


def test_stream_province_consumption(spark, odd_exports, stream_of, run_with_a_crash):
    warehouse = create_scratch_warehouse(spark, odd_exports)
    run_with_a_crash(
        partial(
            sales.stream_province_consumption, warehouse, stream_of(schemas.ORDER_LINES)
        )
    )
    assert_matches_sql(
        warehouse.read(schemas.LIVE_CONSUMPTION), sales_sql.RANK_IN_MONTH, odd_exports
    )


def test_stream_settings_do_not_leak_into_parent_session(spark):
    isolated_df = with_settings(spark.range(3), {"spark.sql.shuffle.partitions": "2"})
    assert (
        isolated_df.count() == 3
        and isolated_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "2"
    )
    assert isolated_df.sparkSession.conf.get(
        "spark.sql.session.timeZone"
    ) == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_purchase_pairs(spark, odd_exports, stream_of, run_with_a_crash):
    warehouse = create_scratch_warehouse(spark, odd_exports)
    lines = stream_of(schemas.ORDER_LINES)
    headers = stream_of(schemas.ORDER_HEADERS)
    run_with_a_crash(
        partial(purchases.stream_purchase_pairs, warehouse, lines, headers)
    )
    assert_same_rows(
        purchases.read_current_purchases(warehouse),
        features.materialize_dated_purchases(warehouse),
    )


def test_late_order_reads_only_its_partition_of_compacted_history(
    spark, odd_exports, tmp_path, monkeypatch
):
    warehouse = create_scratch_warehouse(spark, odd_exports)
    scanned_partitions = []
    original_read = Table.read
    sku_id = warehouse.latest(schemas.DIM_SKUS).first().id

    def spy_on_read(table: Table, *args, **options):
        df = original_read(table, *args, **options)
        scanned_partitions.extend(
            Path(path).parent.name
            for path in df.inputFiles()
            if table.spec == schemas.SEEN_ORDERS
        )
        return df

    def ingest_batch(*events: tuple) -> None:
        write_rows(
            tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet",
            schemas.SEEN_ORDERS,
            events,
        )
        stream = read_parquet_stream(spark, schemas.SEEN_ORDERS, str(tmp_path))
        purchases.stream_purchase_pairs(
            warehouse, stream, stream, range_width=10
        ).awaitTermination()

    monkeypatch.setattr(Table, "read", spy_on_read)
    monkeypatch.setattr(purchases, "_MOST_WRITES_PER_RANGE", 1)
    ingest_batch(
        *((order_id, 100 + order_id, None, None, None) for order_id in range(50))
    )
    ingest_batch((13, None, sku_id, None, None), (77, None, sku_id, None, None))
    assert set(scanned_partitions) == {"id_range=1"}
    assert_same_rows(purchases.read_current_purchases(warehouse), [(113, sku_id, None)])
    assert len(warehouse.table(schemas.SEEN_ORDERS).read(["1"]).inputFiles()) == 1


def test_stream_user_baskets(
    spark, warehouse, odd_exports, tmp_path: Path, run_with_a_crash
):
    for file_name, _, text in SHOP_TABLES["pair_csv_lines"]:
        with (tmp_path / file_name).open("a", encoding="utf-8") as file:
            print(text, file=file)
    pairs = read_pairs(
        create_file_stream_reader(spark, files_per_batch=1), str(tmp_path)
    )
    bucket_counts = iter([3, 5])
    run_with_a_crash(
        lambda: purchases.stream_user_baskets(
            warehouse, pairs, buckets=next(bucket_counts)
        )
    )
    basket_aggregates = (
        "list(DISTINCT sku_id ORDER BY sku_id), count(DISTINCT sku_id), count(*)"
    )
    expected = fetch_sql_rows(
        odd_exports,
        f"SELECT user_id, {basket_aggregates} FROM {FILE_PAIRS} GROUP BY user_id",
    )
    assert_same_rows(purchases.read_current_baskets(warehouse), expected)


def test_running_query_processes_new_files(spark, warehouse, tmp_path):
    query = purchases.stream_user_baskets(
        warehouse,
        read_pairs(create_file_stream_reader(spark), str(tmp_path)),
        every="1 second",
    )
    for file_index, text in enumerate(
        ["user_id,sku_id\n", "user_id,sku_id\n1,5\n1,3\n"]
    ):
        (tmp_path / ".landing").write_text(text)
        (tmp_path / ".landing").rename(tmp_path / f"{file_index}.csv")
        query.processAllAvailable()
    query.stop()
    assert_same_rows(purchases.read_current_baskets(warehouse), [(1, [3, 5], 2, 2)])


def test_every_batch_belongs_to_exactly_one_merge_range():
    merge_ranges = sorted(
        {get_merge_batch_range(batch_id) for batch_id in range(2048)}, key=min
    )
    assert [
        batch_id for merge_range in merge_ranges for batch_id in merge_range
    ] == list(range(2048))
    assert len(merge_ranges) < 30


def test_live_table_defers_merges_and_applies_each_batch_exactly_once(spark, warehouse):
    def aggregate_hits(df):
        return df.groupBy("bucket", "code").agg(
            F.sum("hits").alias("hits"), F.max("last_batch").alias("last_batch")
        )

    columns = dict(code="int", hits="bigint", last_batch="bigint", bucket="int")
    table = warehouse.table(
        TableSpec("hits", "dws", columns, key=("code",), partition_by="bucket")
    )
    live_table = LiveTable(table, aggregate_hits)
    expected = Counter()
    rewrite_batch_ids = []
    for batch_id, codes in {
        3: [1, None],
        4: [1, 2],
        5: [None],
        8: [],
        9: [2, 3],
        10: [2, None],
        11: [],
        12: [1],
    }.items():
        files_before = table.read().inputFiles()
        for _ in range(2):
            live_table.apply(
                create_df(
                    spark,
                    "code int, hits bigint, bucket int",
                    [(code, 1, 0) for code in codes],
                ),
                batch_id,
            )
        expected.update(codes)
        assert_same_rows(live_table.read(), expected.items())
        if table.read().inputFiles() != files_before:
            rewrite_batch_ids.append(batch_id)
    assert rewrite_batch_ids == [3, 5, 11]
