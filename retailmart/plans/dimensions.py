"""Plans that build the daily dimension snapshots from the raw layer."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.times import etl_date_for_run
from retailmart.jobs import dimensions, maintenance
from retailmart.jobs.entities import SKUS, USERS, Entity
from retailmart.jobs.ingest import ingest
from retailmart.operators import history, snapshots
from retailmart.plans.dates import LAST_LOAD, LAST_MERGE_CLOCK, RUN_CLOCK, RUN_DATE
from retailmart.sources.schemas import DIM_SKUS, DIM_USERS, RAW_USERS
from retailmart.sources.tables import Table
from retailmart.sources.warehouse import get_export_table, create_scratch_warehouse


def _run_dimension_merge(
    spark: SparkSession, data_dir: str, entity: Entity, etl_date: str, now: datetime
) -> Table:
    warehouse = create_scratch_warehouse(spark, data_dir, copy=[entity.dimension])
    dimensions.merge_daily_snapshot(warehouse, entity, etl_date, now)
    return warehouse.table(entity.dimension)


def merge_user_dim(
    spark: SparkSession,
    data_dir: str,
    etl_date: str = LAST_LOAD,
    now: datetime = LAST_MERGE_CLOCK,
) -> DataFrame:
    """Merge a day's user changes with the previous snapshot and return the new snapshot with audit columns."""
    return _run_dimension_merge(spark, data_dir, USERS, etl_date, now).read([etl_date])


def merge_sku_dim(
    spark: SparkSession,
    data_dir: str,
    etl_date: str = LAST_LOAD,
    now: datetime = LAST_MERGE_CLOCK,
) -> DataFrame:
    """Merge a day's SKU changes with the previous snapshot and return the new snapshot with audit columns."""
    return _run_dimension_merge(spark, data_dir, SKUS, etl_date, now).read([etl_date])


def rerun_sku_merge(
    spark: SparkSession,
    data_dir: str,
    etl_date: str = "20241206",
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Rerun a past day's SKU merge and return the full dimension. Only that day's partition changes."""
    return _run_dimension_merge(spark, data_dir, SKUS, etl_date, now).read()


def merge_keep_insert_time(
    spark: SparkSession,
    data_dir: str,
    etl_date: str = LAST_LOAD,
    now: datetime = LAST_MERGE_CLOCK,
) -> DataFrame:
    """Merge a day's user changes, preserving original insert times, and report the merge outcome for each id."""
    warehouse = create_scratch_warehouse(spark, data_dir, copy=[DIM_USERS])
    return dimensions.merge_daily_snapshot(
        warehouse, USERS, etl_date, now, keep_insert_time=True
    )


def apply_deletions(
    spark: SparkSession,
    data_dir: str,
    etl_date: str = LAST_LOAD,
    now: datetime = LAST_MERGE_CLOCK,
) -> DataFrame:
    """Run a day's merge excluding users and SKUs deleted at the source, and return the active and deleted ids."""
    warehouse = create_scratch_warehouse(spark, data_dir, copy=[DIM_USERS, DIM_SKUS])
    deletions = dimensions.apply_deletions(warehouse, etl_date, now)

    def build_deletion_report(entity: Entity, name_column: str) -> DataFrame:
        dimension = warehouse.table(entity.dimension)
        output_exprs = f"{name_column} as name", "dwd_insert_time", "dwd_modify_time"
        active = dimension.read([etl_date]).selectExpr(
            f"'{entity.kind}' as kind", "id", "false as is_deleted", *output_exprs
        )
        deleted = deletions.filter(F.col("kind") == entity.kind).selectExpr(
            "kind", "id", "true as is_deleted"
        )
        last_etl_dates = (
            dimension.read().groupBy("id").agg(F.max("etl_date").alias("last_etl_date"))
        )
        report = active.unionByName(deleted, allowMissingColumns=True).join(
            last_etl_dates, "id", "left"
        )
        return report.select(*active.columns, "last_etl_date")

    return build_deletion_report(USERS, "nick_name").union(
        build_deletion_report(SKUS, "sku_name")
    )


def migrate_table_format(
    spark: SparkSession,
    data_dir: str,
    etl_date: str = LAST_LOAD,
    now: datetime = LAST_MERGE_CLOCK,
) -> DataFrame:
    """Migrate the raw and dimension SKU tables to ORC, run a day's merge, and read the dimension by table name."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, copy=[SKUS.raw, SKUS.dimension]
    )
    for spec in (SKUS.raw, SKUS.dimension):
        warehouse = maintenance.migrate_table(
            warehouse, spec, warehouse.folder(f"orc/{spec.name}").path, "orc"
        )
    dimensions.merge_daily_snapshot(warehouse, SKUS, etl_date, now)
    return warehouse.register(SKUS.dimension).read()


def first_load_users(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Load all users into an empty warehouse and return the initial snapshot."""
    warehouse = create_scratch_warehouse(spark, data_dir, omit=[RAW_USERS, DIM_USERS])
    ingest(warehouse, USERS, run_date)
    dimensions.merge_daily_snapshot(warehouse, USERS, etl_date_for_run(run_date), now)
    return warehouse.read(DIM_USERS)


def catch_up_user_dim(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest after an outage, merge the first pending day, resume with the rest, and return the new snapshots."""
    warehouse = create_scratch_warehouse(spark, data_dir, copy=[RAW_USERS, DIM_USERS])
    ingest(warehouse, USERS, run_date)
    initial_days = dimensions.catch_up(
        warehouse, USERS, days=dimensions.list_pending_days(warehouse, USERS)[:1]
    )
    remaining_days = dimensions.catch_up(warehouse, USERS)
    return warehouse.table(DIM_USERS).read(initial_days + remaining_days)


def rebuild_user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all daily user snapshots using only the raw layer."""
    return dimensions.rebuild_dimension(
        create_scratch_warehouse(spark, data_dir, omit=[DIM_USERS]), USERS
    )


def rebuild_sku_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all daily SKU snapshots using only the raw layer."""
    return dimensions.rebuild_dimension(
        create_scratch_warehouse(spark, data_dir, omit=[DIM_SKUS]), SKUS
    )


def user_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users added, removed or changed between the two latest snapshots."""
    return dimensions.diff_latest_snapshots(
        create_scratch_warehouse(spark, data_dir), USERS
    )


def sku_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs added, removed or changed between the two latest snapshots."""
    return dimensions.diff_latest_snapshots(
        create_scratch_warehouse(spark, data_dir), SKUS
    )


def sku_range(
    spark: SparkSession, data_dir: str, low: int = 15, high: int = 20
) -> DataFrame:
    """Return the SKUs with ``low < id <= high`` across all snapshots."""
    return history.filter_sku_range(
        get_export_table(spark, data_dir, DIM_SKUS).read(), low, high
    )


def sku_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's runs of consecutive snapshots with the same price."""
    return history.find_consecutive_runs(
        get_export_table(spark, data_dir, DIM_SKUS).read(), "price"
    )


def union_evolving(
    spark: SparkSession, data_dir: str, etl_date: str = LAST_LOAD
) -> DataFrame:
    """Return the merge candidates: the union of a day's user changes and the previous snapshot."""
    return snapshots.union_evolving(
        *dimensions.read_merge_inputs(
            create_scratch_warehouse(spark, data_dir), USERS, etl_date
        )
    )


def audit_touch(
    spark: SparkSession, data_dir: str, now: datetime = LAST_MERGE_CLOCK
) -> DataFrame:
    """Populate the user dimension's audit columns, setting every modify time to ``now``."""
    return snapshots.audit_touch(
        get_export_table(spark, data_dir, DIM_USERS).read(), now
    )


def audit_keep(
    spark: SparkSession, data_dir: str, now: datetime = LAST_MERGE_CLOCK
) -> DataFrame:
    """Populate the SKU dimension's audit columns, preserving existing audit timestamps."""
    return snapshots.audit_keep(get_export_table(spark, data_dir, DIM_SKUS).read(), now)
