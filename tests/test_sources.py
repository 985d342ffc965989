"""Tests for the catalog, JDBC sources, pair files and scratch storage."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from retailmart.jobs import dimensions, features, ingest, maintenance
from retailmart.jobs.entities import SKUS, USERS
from retailmart.plans import loading_sql
from retailmart.sources import jdbc, pair_files, scratch
from retailmart.sources.files import Location
from retailmart.sources.schemas import DIM_SKUS, RAW_USERS, USER_INFO
from retailmart.sources.warehouse import (
    Warehouse,
    get_export_table,
    create_scratch_warehouse,
)
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.shop import MALFORMED_LINES, create_df


def test_register_is_idempotent_and_drop_table_preserves_files(spark, odd_exports):
    warehouse = create_scratch_warehouse(spark, odd_exports, copy=[DIM_SKUS])
    warehouse.register(DIM_SKUS)
    catalog_table = warehouse.register(DIM_SKUS)
    assert catalog_table.partitions() == [
        "20241201",
        "20241203",
        "20241206",
        "20241207",
    ]
    spark.sql(f"DROP TABLE {catalog_table.name}")
    assert_same_rows(
        warehouse.read(DIM_SKUS), get_export_table(spark, odd_exports, DIM_SKUS).read()
    )


def test_register_rejects_conflicting_table_location(spark, warehouse, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "it's mine"), warehouse.database)
    other_warehouse.register(DIM_SKUS)
    other_warehouse.register(DIM_SKUS)
    with pytest.raises(ValueError, match="already stands for"):
        warehouse.register(DIM_SKUS)


def test_snapshot_expiration_persists_and_preserves_files(spark, odd_exports):
    warehouse = create_scratch_warehouse(spark, odd_exports, copy=[DIM_SKUS])
    expired = maintenance.expire_snapshots(warehouse, DIM_SKUS, keep=2).collect()
    assert sorted(row.etl_date for row in expired) == ["20241201", "20241203"]
    assert all(Location(spark, row.folder).children("part-*") for row in expired)
    assert maintenance.expire_snapshots(warehouse, DIM_SKUS, keep=2).collect() == []

    dimensions.merge_daily_snapshot(warehouse, SKUS, "20241208", datetime(2024, 12, 9))
    expected_dates = [("20241206",), ("20241207",), ("20241208",)]
    for df in (
        warehouse.read(DIM_SKUS),
        spark.table(f"{warehouse.database}.{DIM_SKUS.name}"),
    ):
        assert_same_rows(df.select("etl_date").distinct(), expected_dates)
    assert warehouse.table(DIM_SKUS).read(["20241203"]).collect() == []


def test_refuses_to_drop_managed_table(spark, warehouse):
    catalog_table = warehouse.register(DIM_SKUS)
    catalog_table.forget()
    spark.sql(f"CREATE TABLE {catalog_table.name} (id bigint) USING parquet")
    with pytest.raises(PermissionError):
        catalog_table.forget()


def test_import_does_not_overwrite_existing_table(warehouse, odd_exports):
    warehouse.import_exports(odd_exports, [DIM_SKUS])
    with pytest.raises(FileExistsError):
        warehouse.import_exports(odd_exports, [DIM_SKUS])


@pytest.fixture
def machine_in_shanghai(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Asia/Shanghai"))
    yield
    timezone_class.setDefault(original_timezone)


@pytest.fixture
def shop(spark, generated_exports, machine_in_shanghai) -> jdbc.Database:
    database = jdbc.embedded_database(spark)
    jdbc.write_jdbc(
        get_export_table(spark, generated_exports, USER_INFO).read(),
        database,
        USER_INFO.name,
    )
    return database


@pytest.mark.parametrize("connections", [1, 3])
def test_partitioned_jdbc_read_does_not_drop_or_duplicate_rows(
    spark, machine_in_shanghai, connections
):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    users = [
        (i, " 茶 😀 ", nickname, None, timestamp, None)
        for i in (None, -(2**63), -4, 0, 5, 5)
        for nickname in (None, "")
    ]
    database = jdbc.Database(jdbc.embedded_database(spark).url, connections=connections)
    jdbc.write_jdbc(create_df(spark, USER_INFO.schema, users), database, USER_INFO.name)
    jdbc_df = jdbc.scan_jdbc(spark, database, USER_INFO)
    assert f"numPartitions={connections}" in get_physical_plan(jdbc_df)
    assert_same_rows(jdbc_df, users)


def test_timestamp_filter_is_pushed_down_to_database(spark, shop, generated_exports):
    warehouse = create_scratch_warehouse(spark, generated_exports)
    extracted_df = ingest.extract(
        warehouse, USERS, shop, ingest.read_high_water_mark(warehouse, USERS)
    )
    assert "*Or(GreaterThan(operate_time" in get_physical_plan(extracted_df)
    assert_matches_sql(extracted_df, loading_sql.CHANGED_SINCE, generated_exports)


def test_jdbc_ingest_matches_file_ingest(spark, shop, generated_exports):
    warehouse = create_scratch_warehouse(spark, generated_exports, copy=[RAW_USERS])
    loaded_df = ingest.ingest(warehouse, USERS, date(2024, 12, 10), shop)
    assert_matches_sql(loaded_df, loading_sql.INGEST_USERS, generated_exports)


def test_database_repr_omits_credentials():
    # The URL and credentials are dummy test values.
    database = jdbc.Database(
        "jdbc:mysql://shop.invalid/store?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)
    assert database.quote("id") == "`id`"


def test_pair_readers_distinguish_valid_and_malformed_lines(spark, tmp_path):
    lines = [line for malformed in MALFORMED_LINES for line in (malformed, '"007",08')]
    (tmp_path / "a b+c.csv").write_text(
        "\n".join(["user_id,sku_id", *lines, "", "  ", "user_id,sku_id"]), "utf-8"
    )
    (tmp_path / "headless.csv").write_bytes(b"1,2\r\n3,4\r\n")
    pairs = [("a b+c.csv", 7, 8, "08")] * len(MALFORMED_LINES)
    pairs += [("headless.csv", 1, 2, "2"), ("headless.csv", 3, 4, "4")]
    assert_same_rows(
        pair_files.read_pairs(spark.read, str(tmp_path)), [row[1:] for row in pairs]
    )
    assert pair_files.read_pairs(spark.read, str(tmp_path)).count() == len(pairs)
    assert_same_rows(
        pair_files.scan_csv(spark, str(tmp_path)),
        [(*row[:3], None) for row in pairs]
        + [("a b+c.csv", None, None, malformed) for malformed in MALFORMED_LINES],
    )


def test_exports_overwrite_previous_output(spark, tmp_path):
    for indexed_pairs in ([(5, 6), (7, 8)], [(0, 12)]):
        pair_files.export_csv(
            create_df(spark, "user_index bigint, sku_index bigint", indexed_pairs),
            str(tmp_path / "csv"),
        )
        pair_files.export_text(
            create_df(spark, "user_index bigint, sku_index bigint", indexed_pairs),
            str(tmp_path / "text"),
        )
    assert (
        "".join(map(Path.read_text, tmp_path.glob("csv/part-*")))
        == "user_id,sku_id\n0,12\n"
    )
    assert "".join(map(Path.read_text, tmp_path.glob("text/part-*"))) == "(0,12)\n"


def test_scope_cleans_up_only_its_own_scratch_tables(spark):
    outer_dir = scratch.create_scratch_dir(spark, "outer")
    scratch.materialize(spark.range(3), outer_dir)
    with scratch.scope():
        inner_dir = scratch.create_scratch_dir(spark, "inner")
        assert scratch.materialize(spark.range(3), inner_dir).count() == 3
    assert outer_dir.location.exists() and not inner_dir.location.exists()


def test_cluster_scratch_storage_requires_shared_checkpoint_dir():
    def mock_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(mock_cluster_session({}))
