"""Load validation and warehouse maintenance jobs."""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.jobs.features import read_purchase_inputs
from retailmart.jobs.reports import read_geography
from retailmart.operators.buyers import check_order_lines
from retailmart.operators.partitions import count_partition_rows
from retailmart.sources import schemas
from retailmart.sources.catalog import CatalogTable
from retailmart.sources.schemas import TableSpec
from retailmart.sources.tables import Table
from retailmart.sources.warehouse import Warehouse


def count_partitions(warehouse: Warehouse, etl_date: str) -> DataFrame:
    """Count rows in the ``etl_date`` and latest partitions of each daily table, without scanning other partitions."""
    tables = [warehouse.table(spec) for spec in schemas.DAILY_TABLES]
    return count_partition_rows(
        {t.spec.name: t.read({etl_date, *t.partitions()[-1:]}) for t in tables},
        etl_date,
    )


def count_table_rows(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return each table's ``row_count``, plus ``latest_etl_date`` and its ``latest_count`` for daily tables."""

    def count_rows(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        latest_etl_date = None
        latest_count = F.lit(None)
        if spec.partition_by == "etl_date":
            latest_etl_date = max(table.partitions(), default=None)
            latest_count = F.count_if(F.col("etl_date") == F.lit(latest_etl_date))
        return table.read().agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(latest_etl_date).cast("string").alias("latest_etl_date"),
            latest_count.cast("bigint").alias("latest_count"),
        )

    return reduce(DataFrame.union, map(count_rows, specs))


def list_partitions(warehouse: Warehouse) -> DataFrame:
    """Restore the warehouse catalog and return the ``record_count`` for each ``table_name`` and ``etl_date`` in it."""
    counts = warehouse.spark.createDataFrame(
        [], "table_name string, etl_date string, record_count bigint"
    ).limit(0)
    for catalog_table in warehouse.restore_catalog():
        spec = catalog_table.table.spec
        partition_col = F.col(spec.partition_by) if spec.partition_by else F.lit(None)
        counts = counts.union(
            catalog_table.read()
            .groupBy(F.lit(spec.name), partition_col.cast("string"))
            .count()
        )
    return counts


def migrate_table(
    warehouse: Warehouse, spec: TableSpec, path: str, file_format: str
) -> Warehouse:
    """Copy a partitioned table to a new path and file format, and return a warehouse that uses the copy.

    The catalog entry is switched to the copy only if all partition row counts match. The old files are not deleted.
    """
    if file_format not in ("parquet", "orc"):
        raise ValueError("the format must be parquet or orc")
    layouts = {**warehouse.layouts, spec.name: replace(spec, format=file_format)}
    migrated = replace(
        warehouse, locations={**warehouse.locations, spec.name: path}, layouts=layouts
    )
    source = warehouse.table(spec)
    target = migrated.table(spec)
    target.create(source.read(extra_columns=True))
    before, after = (
        dict(table.read().groupBy(spec.partition_by).count().collect())
        for table in (source, target)
    )
    if before != after:
        raise RuntimeError(
            f"the copy of {spec.name} at {path} differs in {sorted(before.items() ^ after.items())}"
        )
    CatalogTable(source, warehouse.database).forget()
    migrated.register(spec)
    return migrated


def validate_order_lines(warehouse: Warehouse) -> tuple[Table, Table]:
    """Split all order lines into a clean table and a quarantine table with failure reasons, and return both.

    The tables are two partitions of one folder, so they are written in a single pass and always cover the full input.
    """
    checked_lines = check_order_lines(
        *read_purchase_inputs(warehouse), *read_geography(warehouse)
    )
    destination = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    checked_table = warehouse.table(schemas.CHECKED_LINES)
    checked_table.overwrite(checked_lines.withColumn("destination", destination))
    return (
        Table(
            schemas.CLEAN_LINES,
            checked_table.location / "destination=clean",
            read_only=True,
        ),
        Table(
            schemas.QUARANTINED_LINES,
            checked_table.location / "destination=quarantine",
            read_only=True,
        ),
    )


def expire_snapshots(warehouse: Warehouse, spec: TableSpec, keep: int = 2) -> DataFrame:
    """Expire all but a dimension's latest ``keep`` snapshots, and return each newly expired date with its ``folder``.

    Expired snapshots are hidden from jobs and catalog readers. Archiving or deleting the folders is up to their owner.
    """
    if keep < 1:
        raise ValueError("at least the newest snapshot must be kept")
    table = warehouse.table(spec)
    table.recover()
    expired = [
        (etl_date, folder.path)
        for etl_date, folder in table.expire(table.partitions()[:-keep]).items()
    ]
    warehouse.register(spec)
    return warehouse.spark.createDataFrame(expired, "etl_date string, folder string")
