"""Commands to initialize a warehouse, run the nightly jobs, and validate, register and maintain tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.times import utc_now
from retailmart.jobs import facts, maintenance, workflows
from retailmart.jobs.entities import Entity
from retailmart.operators.consumption import REPORT_YEAR
from retailmart.sources import catalog, schemas
from retailmart.sources.jdbc import Database
from retailmart.sources.warehouse import Warehouse


def import_exports(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Initialize a warehouse from a directory of Parquet exports."""
    warehouse.import_exports(data_dir)
    return maintenance.count_table_rows(warehouse, schemas.EXPORTED_TABLES)


def nightly(
    warehouse: Warehouse,
    run_date: date,
    now: datetime | None = None,
    year: int = REPORT_YEAR,
    shop: Database | None = None,
    reporting: Database | None = None,
) -> DataFrame:
    """Run or resume all ten nightly jobs, from source ingestion to recommendations."""
    workflows.run_nightly(
        warehouse, run_date, now or utc_now(), year, shop=shop, reporting=reporting
    )
    return maintenance.count_table_rows(warehouse, workflows.NIGHTLY_OUTPUTS)


def count(warehouse: Warehouse, etl_date: str) -> DataFrame:
    """Count the rows in the given partition and the latest partition of every daily table."""
    return maintenance.count_partitions(warehouse, etl_date)


def validate(warehouse: Warehouse) -> DataFrame:
    """Split order lines into valid and quarantined rows, and count the failures by reason."""
    _, quarantine = maintenance.validate_order_lines(warehouse)
    return (
        quarantine.read()
        .select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .count()
    )


def register(warehouse: Warehouse) -> DataFrame:
    """Register the daily tables in the catalog and discover their partitions."""
    for spec in schemas.DAILY_TABLES:
        warehouse.register(spec)
    return warehouse.spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": warehouse.database}
    )


def tables(warehouse: Warehouse) -> DataFrame:
    """List the partitions of every registered table with their sizes."""
    return maintenance.list_partitions(warehouse).orderBy("table_name", "etl_date")


def migrate(
    warehouse: Warehouse, entity: Entity, target: str, file_format: str = "orc"
) -> DataFrame:
    """Convert a raw table and its dimension to another file format, which later commands then use."""
    for spec in (entity.raw, entity.dimension):
        warehouse = maintenance.migrate_table(
            warehouse, spec, f"{target}/{spec.name}", file_format
        )
    return maintenance.count_table_rows(warehouse, (entity.raw, entity.dimension))


def load_order_lines(warehouse: Warehouse, through: str | None = None) -> DataFrame:
    """Load pending batches of order lines into the table partitioned by order month."""
    monthly_table = facts.MonthlyOrderLines(warehouse)
    monthly_table.load(through)
    return monthly_table.read().groupBy("load_run").count().orderBy(F.desc("load_run"))


def enrich_order_lines(warehouse: Warehouse) -> DataFrame:
    """Overwrite the denormalized order lines table."""
    return facts.enrich_order_lines(warehouse)


def expire(warehouse: Warehouse, entity: Entity, keep: int = 2) -> DataFrame:
    """Permanently expire a dimension's old snapshots and list the directories that can be archived."""
    return maintenance.expire_snapshots(warehouse, entity.dimension, keep)


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement against the daily tables."""
    tables = {
        spec.name: warehouse.read(spec)
        for spec in schemas.DAILY_TABLES
        if spec.name in statement.lower()
    }
    return catalog.query_views(warehouse.spark, statement, **tables)
