"""Plans for reading, writing and registering warehouse tables, and expiring old snapshots."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.jobs import maintenance
from retailmart.operators import partitions
from retailmart.plans.dates import LAST_LOAD
from retailmart.session import run_concurrently
from retailmart.sources import catalog
from retailmart.sources.schemas import (
    DAILY_TABLES,
    DIM_SKUS,
    DIM_USERS,
    ORDER_LINES,
    RAW_SKUS,
    RAW_USERS,
    TableSpec,
)
from retailmart.sources.scratch import materialize
from retailmart.sources.warehouse import get_export_table, create_scratch_warehouse

CURRENT_USERS = "SELECT * FROM dim_user_info WHERE etl_date = (SELECT max(etl_date) FROM dim_user_info)"


def scan_table(
    spark: SparkSession, data_dir: str, spec: TableSpec = ORDER_LINES
) -> DataFrame:
    """Read a full table using its declared schema."""
    return get_export_table(spark, data_dir, spec).read()


def scan_partition(
    spark: SparkSession, data_dir: str, etl_date: str = LAST_LOAD
) -> DataFrame:
    """Read one daily partition of raw user changes."""
    return get_export_table(spark, data_dir, RAW_USERS).read([etl_date])


def scan_latest_partition(
    spark: SparkSession, data_dir: str, spec: TableSpec = DIM_SKUS
) -> DataFrame:
    """Read the latest snapshot of a dimension."""
    return get_export_table(spark, data_dir, spec).latest()


def query_views(
    spark: SparkSession,
    data_dir: str,
    sql: str = CURRENT_USERS,
    tables: tuple[TableSpec, ...] = (DIM_USERS,),
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql``. The default query lists the current users."""
    return catalog.query_views(
        spark,
        sql,
        **{spec.name: get_export_table(spark, data_dir, spec).read() for spec in tables}
    )


def partition_count(
    spark: SparkSession, data_dir: str, etl_date: str = LAST_LOAD
) -> DataFrame:
    """Count the rows in the ``etl_date`` partition and the latest partition of each daily table."""
    tables = {
        spec.name: get_export_table(spark, data_dir, spec).read()
        for spec in DAILY_TABLES
    }
    return partitions.count_partition_rows(tables, etl_date)


def append_table(
    spark: SparkSession, data_dir: str, etl_date: str = LAST_LOAD
) -> DataFrame:
    """Seed the raw SKU table with one partition, then append the full export without creating duplicates."""
    export_table = get_export_table(spark, data_dir, RAW_SKUS)
    table = create_scratch_warehouse(spark, data_dir, omit=[RAW_SKUS]).table(RAW_SKUS)
    table.append(export_table.read([etl_date]))
    table.append(export_table.read())
    return table.read()


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the SKU dimension, including its history, with the export's latest snapshot."""
    table = create_scratch_warehouse(spark, data_dir, copy=[DIM_SKUS]).table(DIM_SKUS)
    return table.overwrite(get_export_table(spark, data_dir, DIM_SKUS).latest())


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the partitioned raw SKU directory as a catalog table and read it by name."""
    return (
        create_scratch_warehouse(spark, data_dir, copy=[RAW_SKUS])
        .register(RAW_SKUS)
        .read()
    )


def sync_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync externally written raw user partitions to the catalog; return each stage's partitions and row counts.

    The stages are ``registered`` (first day only), ``added`` (last day added explicitly) and ``discovered`` (all days).
    """
    export_table = get_export_table(spark, data_dir, RAW_USERS)
    warehouse = create_scratch_warehouse(spark, data_dir, omit=[RAW_USERS])
    etl_dates = export_table.partitions()
    table = warehouse.table(RAW_USERS)
    table.replace_partitions(export_table.read(etl_dates[:1]))
    catalog_table = warehouse.register(RAW_USERS)
    table.replace_partitions(export_table.read(etl_dates[1:]))

    partitions_by_stage = {"registered": catalog_table.partitions()}
    for etl_date in etl_dates[-1:]:
        catalog_table.sync_partitions(etl_date)
    partitions_by_stage["added"] = catalog_table.partitions()
    catalog_table.sync_partitions()
    partitions_by_stage["discovered"] = catalog_table.partitions()

    stages = F.array(
        *(
            F.when(F.col("etl_date").isin(values), stage)
            for stage, values in partitions_by_stage.items()
        )
    )
    row_counts = (
        catalog_table.read().groupBy("etl_date").agg(F.count("*").alias("record_count"))
    )
    return row_counts.select(
        F.explode(F.array_compact(stages)).alias("stage"), "etl_date", "record_count"
    )


def expire_snapshots(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Expire old snapshots in copies of both dimensions and return partition row counts before and after."""
    warehouse = create_scratch_warehouse(spark, data_dir, copy=[DIM_USERS, DIM_SKUS])

    def expire(spec: TableSpec) -> DataFrame:
        counts_before = materialize(
            warehouse.read(spec)
            .groupBy("etl_date")
            .agg(F.count("*").alias("rows_before"))
        )
        maintenance.expire_snapshots(warehouse, spec, keep)
        counts_after = (
            warehouse.read(spec)
            .groupBy("etl_date")
            .agg(F.count("*").alias("rows_after"))
        )
        return (
            counts_before.join(counts_after, "etl_date", "left")
            .fillna(0)
            .select(F.lit(spec.name).alias("table_name"), "*")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, partial(expire, DIM_USERS), partial(expire, DIM_SKUS)),
    )
