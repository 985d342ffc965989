"""Plans that ingest the shop's source extracts into the raw layer."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from retailmart.functions.times import etl_date_for_run
from retailmart.jobs import ingest
from retailmart.jobs.entities import SKUS, USERS
from retailmart.operators import changes, history, partitions, ranking
from retailmart.plans.dates import RUN_DATE
from retailmart.sources.schemas import RAW_SKUS, RAW_USERS, SKU_INFO, USER_INFO
from retailmart.sources.warehouse import get_export_table, create_scratch_warehouse


def ingest_users(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the users changed since the raw layer's high-water mark and return yesterday's partition."""
    return ingest.ingest(
        create_scratch_warehouse(spark, data_dir, copy=[RAW_USERS]), USERS, run_date
    )


def ingest_skus(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the SKUs created since the raw layer's high-water mark and return yesterday's partition."""
    return ingest.ingest(
        create_scratch_warehouse(spark, data_dir, copy=[RAW_SKUS]), SKUS, run_date
    )


def ingest_sku_edits(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the SKUs that are new or differ in content, and return them as inserts and updates."""
    return ingest.ingest_edits(
        create_scratch_warehouse(spark, data_dir, copy=[RAW_SKUS]), SKUS, run_date
    )


def ingest_user_edits(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the users that are new or differ in content, and return them as inserts and updates."""
    return ingest.ingest_edits(
        create_scratch_warehouse(spark, data_dir, copy=[RAW_USERS]), USERS, run_date
    )


def reload_users(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 12, 6)
) -> DataFrame:
    """Upsert user changes from ``since`` onward into their change-date partitions and return the full raw table."""
    return ingest.reload_since(
        create_scratch_warehouse(spark, data_dir, copy=[RAW_USERS]), USERS, since
    )


def reconcile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users that differ between source and raw layer: deleted, pending, or missed by the high-water mark."""
    return ingest.reconcile(create_scratch_warehouse(spark, data_dir), USERS)


def reconcile_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs that differ between source and raw layer: deleted, pending, or missed by the high-water mark."""
    return ingest.reconcile(create_scratch_warehouse(spark, data_dir), SKUS)


def compact_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest raw record and version count."""
    return changes.compact_changes(
        get_export_table(spark, data_dir, RAW_USERS).read(), USERS.time
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's names and level, with validity intervals."""
    raw_users = get_export_table(spark, data_dir, RAW_USERS).read()
    return history.build_version_history(
        raw_users, USERS.times, history.USER_PROFILE_COLUMNS
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest user change in the raw layer."""
    return changes.high_water_mark(get_export_table(spark, data_dir, RAW_USERS).read())


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source user rows changed after the high-water mark, without transforming them."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return changes.filter_changed_since(
        warehouse.read(USER_INFO), ingest.read_high_water_mark(warehouse, USERS)
    )


def created_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source SKU rows created after the high-water mark, without transforming them."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return changes.filter_created_since(
        warehouse.read(SKU_INFO), ingest.read_high_water_mark(warehouse, SKUS)
    )


def backfill_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source users with null ``operate_time`` values filled from ``create_time``."""
    return changes.backfill_time(get_export_table(spark, data_dir, USER_INFO).read())


def stamp_partition(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the source SKUs with the run's ``etl_date`` partition column."""
    return partitions.with_partition_date(
        get_export_table(spark, data_dir, SKU_INFO).read(), etl_date_for_run(run_date)
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each SKU, breaking ties by the latest ``etl_date``."""
    return ranking.latest_per_key(
        get_export_table(spark, data_dir, RAW_SKUS).read(),
        ["id"],
        [SKUS.time, "etl_date"],
    )
