"""Restart scenarios for multi-job workflows. Each interrupts and resumes a run, then summarizes its output tables."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.times import etl_date_for_run
from retailmart.jobs import dimensions, maintenance, workflows
from retailmart.jobs.entities import USERS
from retailmart.jobs.ingest import ingest
from retailmart.plans.dates import LAST_LOAD, LAST_MERGE_CLOCK, RUN_CLOCK, RUN_DATE
from retailmart.sources import schemas, scratch
from retailmart.sources.warehouse import (
    Warehouse,
    get_export_table,
    create_scratch_warehouse,
)

# Report tables and the column summed for each one's control total.
_CONTROL_TOTALS = (
    (schemas.PROVINCE_CONSUMPTION, "total_amount"),
    (schemas.TOP_TEN, "topprice"),
    (schemas.NATION_MEDIAN, "provincemedian"),
)


def report_workflow(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the three sales reports, restarting after the first; return each table's row count and control total."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    workflows.run_reports(warehouse, run_date, only=workflows.REPORTS[:1])
    workflows.run_reports(warehouse, run_date)
    summaries = (
        warehouse.read(spec).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(column).cast("double").alias("total"),
        )
        for spec, column in _CONTROL_TOTALS
    )
    return reduce(DataFrame.union, summaries)


def nightly_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    now: datetime = RUN_CLOCK,
    days: Sequence[str] = (LAST_LOAD, etl_date_for_run(RUN_DATE)),
) -> DataFrame:
    """Run all ten jobs, restarting after the loads; return row counts for each output and its latest partition."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, copy=workflows.NIGHTLY_UPDATED_TABLES
    )
    workflows.run_nightly(warehouse, run_date, now, days=days, loads_only=True)
    workflows.run_nightly(warehouse, run_date, now, days=days)
    return maintenance.count_table_rows(warehouse, workflows.NIGHTLY_OUTPUTS)


def reopen_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run import, load, merge and expire, resetting the catalog before each step; list the remaining partitions."""
    root = scratch.create_scratch_database_dir(spark, "trial")

    def reset_and_reopen() -> Warehouse:
        spark.sql(f"DROP DATABASE IF EXISTS {root.name} CASCADE")
        return Warehouse.open(spark, root.path, root.name)

    initial_warehouse = reset_and_reopen()
    initial_warehouse.import_exports(data_dir, workflows.NIGHTLY_UPDATED_TABLES)
    for spec in workflows.NIGHTLY_UPDATED_TABLES:
        initial_warehouse.register(spec)
    ingest(
        reset_and_reopen(),
        USERS,
        run_date,
        get_export_table(spark, data_dir, USERS.source).read(),
    )
    dimensions.merge_daily_snapshot(
        reset_and_reopen(), USERS, LAST_LOAD, LAST_MERGE_CLOCK
    )
    for spec in (schemas.DIM_USERS, schemas.DIM_SKUS):
        maintenance.expire_snapshots(reset_and_reopen(), spec)
    return maintenance.list_partitions(reset_and_reopen())
