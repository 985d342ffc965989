"""Tests for job idempotency, out-of-order runs and failure recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml.stat import Summarizer

from retailmart.jobs import dimensions, facts, features, ingest, maintenance, reports
from retailmart.jobs.entities import SKUS, USERS
from retailmart.operators import snapshots
from retailmart.sources import schemas
from retailmart.sources.warehouse import Warehouse, create_scratch_warehouse
from tests.compare import assert_same_rows
from tests.shop import create_df

RUN_DATE = date(2024, 12, 10)
NOW = datetime(2024, 12, 10, 1)


def test_two_incremental_loads_produce_expected_snapshot(spark, warehouse):
    old_time = datetime(2024, 12, 1)
    watermark = datetime(2024, 12, 8, 12)
    new_time = datetime(2024, 12, 9, 9)
    first_run_time = datetime(2024, 12, 9, 1)
    source_rows = [
        (1, "ann", None, 1, old_time, None),
        (2, "bo", None, 1, old_time, watermark),
    ]
    ingest.ingest(
        warehouse,
        USERS,
        first_run_time.date(),
        create_df(spark, schemas.USER_INFO.schema, source_rows),
    )
    dimensions.catch_up(warehouse, USERS)

    # The source has a new column. User 2 (updated exactly at the watermark) and user 4 (no timestamps) are missed.
    source_rows = [
        (1, "anne", None, 2, old_time, new_time, "north"),
        (2, "bob", None, 2, old_time, watermark, "south"),
        (3, "cy", None, 1, new_time, None, "west"),
        (4, "di", None, 1, None, None, "east"),
        (None, "nobody", None, 1, new_time, new_time, "east"),
    ]
    ingest.ingest(
        warehouse,
        USERS,
        RUN_DATE,
        create_df(spark, f"{schemas.USER_INFO.schema}, area string", source_rows),
    )
    assert dimensions.catch_up(warehouse, USERS, user="etl") == ["20241209"]
    assert_same_rows(
        warehouse.table(schemas.DIM_USERS).read(["20241209"], extra_columns=True),
        [
            (
                1,
                "anne",
                None,
                2,
                old_time,
                new_time,
                "etl",
                "etl",
                NOW,
                NOW,
                "20241209",
                "north",
            ),
            (
                2,
                "bo",
                None,
                1,
                old_time,
                watermark,
                "etl",
                "etl",
                first_run_time,
                NOW,
                "20241209",
                None,
            ),
            (
                3,
                "cy",
                None,
                1,
                new_time,
                new_time,
                "etl",
                "etl",
                NOW,
                NOW,
                "20241209",
                "west",
            ),
        ],
    )
    assert spark.table(f"{warehouse.database}.ods_user_info").count() == 4
    assert spark.table(f"{warehouse.database}.dim_user_info").count() == 5


@pytest.mark.parametrize("entity", [USERS, SKUS], ids=["users", "skus"])
def test_jobs_are_idempotent(spark, odd_exports, entity):
    warehouse = create_scratch_warehouse(
        spark, odd_exports, copy=[entity.raw, entity.dimension]
    )
    for target_spec, job in (
        (entity.raw, lambda: ingest.ingest(warehouse, entity, RUN_DATE)),
        (entity.raw, lambda: ingest.ingest_edits(warehouse, entity, RUN_DATE)),
        (
            entity.dimension,
            lambda: dimensions.merge_daily_snapshot(warehouse, entity, "20241209", NOW),
        ),
    ):
        job()
        first_run_rows = warehouse.read(target_spec).collect()
        job()
        assert_same_rows(warehouse.read(target_spec), first_run_rows)


@pytest.mark.parametrize("entity", [USERS, SKUS], ids=["users", "skus"])
def test_full_rebuild_matches_incremental_merges(spark, odd_exports, entity):
    incremental, rebuilt = (
        create_scratch_warehouse(spark, odd_exports, omit=[entity.dimension])
        for _ in range(2)
    )
    dimensions.catch_up(incremental, entity)
    assert_same_rows(
        dimensions.rebuild_dimension(rebuilt, entity),
        incremental.read(entity.dimension),
    )


def test_refresh_rewrites_only_affected_month_partitions(spark, generated_exports):
    warehouse = create_scratch_warehouse(spark, generated_exports)
    first_df = reports.refresh_monthly_consumption(warehouse, "20241208")
    rows = first_df.collect()
    files = set(first_df.inputFiles())
    second_df = reports.refresh_monthly_consumption(warehouse, "20241208")
    rewritten_partitions = {
        Path(name).parent.name for name in files - set(second_df.inputFiles())
    }
    assert rewritten_partitions == {
        f"period={row.period}" for row in rows if row.last_load
    }
    assert 0 < len(rewritten_partitions) < len({row.period for row in rows}) / 2
    assert_same_rows(second_df, rows)


def test_extending_dictionaries_preserves_existing_indices(spark, warehouse):
    def extend(*pairs):
        ids = [entry for user, sku in pairs for entry in (("user", user), ("sku", sku))]
        return features.extend_dictionaries(
            warehouse, create_df(spark, "kind string, id bigint", ids)
        ).collect()

    extend((50, 7), (30, 7))
    expected = [
        ("user", 30, 0, False),
        ("user", 50, 1, False),
        ("user", 10, 2, True),
        ("sku", 7, 0, False),
    ]
    assert_same_rows(extend((10, 7), (50, 7)), expected)
    assert_same_rows(extend((10, 7)), [(*row[:3], False) for row in expected])


def test_union_of_valid_and_quarantined_lines_equals_input(spark, odd_exports):
    warehouse = create_scratch_warehouse(spark, odd_exports)
    valid, quarantine = maintenance.validate_order_lines(warehouse)
    assert not valid.read().isEmpty()
    assert_same_rows(
        valid.read().union(quarantine.read().drop("reasons")),
        warehouse.read(schemas.ORDER_LINES),
    )


def test_appending_months_preserves_existing_keys(spark, odd_exports):
    warehouse = create_scratch_warehouse(spark, odd_exports)
    initial_rows = reports.append_consumption(
        warehouse, reports.read_order_lines_for_year(warehouse, 2020), batch=1
    ).collect()
    appended_df = reports.append_consumption(
        warehouse, warehouse.read(schemas.ORDER_LINES), batch=2
    )
    assert_same_rows(appended_df.filter("year = 2020"), initial_rows)
    assert appended_df.count() > len(initial_rows) > 0


def test_failed_merge_is_not_used_as_base_snapshot(spark, odd_exports, monkeypatch):
    original_audit = snapshots.audit_touch

    def audit_and_fail_on_second_day(df, now, user):
        return original_audit(df, now, user).filter(
            "assert_true(etl_date != '20241202' or id < 20) is null"
        )

    interrupted, baseline = (
        create_scratch_warehouse(spark, odd_exports, omit=[schemas.DIM_USERS])
        for _ in range(2)
    )
    with monkeypatch.context() as patch, pytest.raises((PySparkException, Py4JError)):
        patch.setattr(snapshots, "audit_touch", audit_and_fail_on_second_day)
        dimensions.catch_up(interrupted, USERS)
    assert dimensions.catch_up(interrupted, USERS) == [
        "20241202",
        "20241206",
        "20241208",
    ]
    assert_same_rows(
        interrupted.read(schemas.DIM_USERS),
        dimensions.rebuild_dimension(baseline, USERS),
    )


def test_deleted_id_is_excluded_until_reinserted_in_source(spark, warehouse):
    def run_daily_load(day: int, created_day_by_user: dict[int, int]) -> str:
        users = [
            (user, "name", None, 1, datetime(2024, 12, created_day), None)
            for user, created_day in created_day_by_user.items()
        ]
        warehouse.table(schemas.USER_INFO).overwrite(
            create_df(spark, schemas.USER_INFO.schema, users)
        )
        ingest.ingest(warehouse, USERS, date(2024, 12, day + 1))
        dimensions.merge_daily_snapshot(warehouse, USERS, f"202412{day:02}", NOW)
        return f"202412{day:02}"

    run_daily_load(1, {1: 1, 2: 1, 3: 1})
    deletion_date = run_daily_load(2, {1: 1})
    for _ in range(2):
        deletions = dimensions.apply_deletions(warehouse, deletion_date, NOW)
        assert_same_rows(
            deletions, [("user", user, deletion_date, deletion_date) for user in (2, 3)]
        )
    dimensions.apply_deletions(warehouse, run_daily_load(3, {}), NOW)
    run_daily_load(4, {1: 1, 3: 4})
    dimensions.catch_up(warehouse, USERS, days=["20241201", deletion_date])
    expected = [
        ("20241201", 2),
        ("20241201", 3),
        ("20241204", 3),
        *((f"2024120{day}", 1) for day in range(1, 5)),
    ]
    assert_same_rows(
        warehouse.read(schemas.DIM_USERS).select("etl_date", "id"), expected
    )


def test_partial_load_is_hidden_from_readers_and_completed_before_next_load(
    spark, odd_exports
):
    warehouse = create_scratch_warehouse(spark, odd_exports)
    monthly_table = facts.MonthlyOrderLines(warehouse)
    source_table = warehouse.table(schemas.ORDER_LINES)
    first_partition, second_partition, *_ = source_table.partitions()
    monthly_table.load(first_partition)
    initial_files = set(monthly_table.read().inputFiles())
    monthly_table.write(
        monthly_table.next_run(second_partition),
        source_table.read([second_partition]).limit(1),
    )
    assert_same_rows(
        monthly_table.read().select(*source_table.spec.columns),
        source_table.read([first_partition]),
    )
    monthly_table.load()
    assert_same_rows(
        monthly_table.read().select(*source_table.spec.columns), source_table.read()
    )
    assert initial_files < set(monthly_table.read().inputFiles())


def test_reopened_warehouse_uses_migrated_table_and_preserves_original(
    spark, odd_exports
):
    original = create_scratch_warehouse(
        spark, odd_exports, copy=[SKUS.raw, SKUS.dimension]
    )
    original_files = set(original.register(SKUS.dimension).read().inputFiles())
    maintenance.migrate_table(
        original, SKUS.dimension, original.folder("converted").path, "orc"
    )
    reopened = Warehouse.open(spark, original.root, original.database)
    dimensions.merge_daily_snapshot(reopened, SKUS, "20241208", NOW)
    assert all(
        name.endswith(".orc")
        for name in spark.table(f"{reopened.database}.dim_sku_info").inputFiles()
    )
    assert reopened.table(SKUS.dimension).partitions()[-1] == "20241208"
    assert set(original.read(SKUS.dimension).inputFiles()) == original_files


def test_stored_buyer_features_are_mllib_compatible(spark, odd_exports):
    warehouse = create_scratch_warehouse(spark, odd_exports)
    vectors, dictionary = features.rebuild_buyer_features(warehouse)
    (buyer_counts,) = vectors.select(Summarizer.sum(vectors.features)).first()
    expected = features.materialize_purchases(warehouse).groupBy("sku_id").count()
    skus = dictionary.dropna(subset="sku_id").collect()
    assert_same_rows(
        [(row.sku_id, buyer_counts[row.position]) for row in skus], expected
    )
