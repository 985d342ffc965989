"""Incrementally load the shop's users and SKUs into the raw layer, with one partition of changes per day.

Rows without an ID are rejected by the upsert.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from retailmart.functions.times import to_partition_date, etl_date_for_run
from retailmart.jobs.entities import Entity
from retailmart.operators import changes
from retailmart.operators.partitions import with_partition_date
from retailmart.sources.jdbc import Database, scan_jdbc, format_jdbc_timestamp
from retailmart.sources.scratch import materialize
from retailmart.sources.warehouse import Warehouse

# Source of a shop table: a JDBC database, a DataFrame, or None for the extract in the warehouse's source layer.
Source = Database | DataFrame | None


def read_high_water_mark(warehouse: Warehouse, entity: Entity) -> datetime | None:
    """Return the latest change timestamp in the raw table, or None before the first load."""
    return (
        changes.high_water_mark(warehouse.read(entity.raw), entity.times).first().mark
    )


def extract(
    warehouse: Warehouse,
    entity: Entity,
    source: Source = None,
    watermark: datetime | None = None,
) -> DataFrame:
    """Read source rows changed after ``watermark`` (all rows if None), without transforming them.

    For a database source, the filter is pushed down.
    """
    if isinstance(source, Database):
        predicate = (
            None
            if watermark is None
            else changes.is_changed_after(
                format_jdbc_timestamp(watermark), entity.times
            )
        )
        return scan_jdbc(warehouse.spark, source, entity.source, predicate)
    source_df = (
        warehouse.table(entity.source).read(extra_columns=True)
        if source is None
        else source
    )
    return changes.filter_changed_since(source_df, watermark, entity.times)


def extract_new_rows(
    warehouse: Warehouse, entity: Entity, source: Source, watermark: datetime | None
) -> DataFrame:
    """Extract rows changed after ``watermark`` and backfill missing change timestamps for the raw layer."""
    return changes.backfill_time(
        extract(warehouse, entity, source, watermark), entity.time, entity.times[-1]
    )


def ingest(
    warehouse: Warehouse, entity: Entity, run_date: date, source: Source = None
) -> DataFrame:
    """Upsert rows changed since the high-water mark into the partition for the day before ``run_date``.

    The high-water mark is derived from the table itself and advances atomically with the write, so an interrupted run
    cannot lose or duplicate rows. Returns the stored partition.
    """
    raw_table = warehouse.table(entity.raw)
    etl_date = etl_date_for_run(run_date)
    raw_table.recover()
    raw_table.upsert(
        with_partition_date(
            extract_new_rows(
                warehouse, entity, source, read_high_water_mark(warehouse, entity)
            ),
            etl_date,
        ),
        [etl_date],
    )
    warehouse.register(entity.raw)
    return raw_table.read([etl_date])


def ingest_edits(
    warehouse: Warehouse, entity: Entity, run_date: date, source: Source = None
) -> DataFrame:
    """Upsert rows whose content differs from the raw layer, regardless of timestamp; return them with ``change_type``.

    This requires a full source scan, but catches late-arriving rows and edits that did not update the change timestamp.
    """
    raw_table = warehouse.table(entity.raw)
    etl_date = etl_date_for_run(run_date)
    source_df = extract(warehouse, entity, source)
    raw_table.recover()
    stored_df = raw_table.read(
        extra_columns=not set(source_df.columns) <= set(entity.raw.columns)
    )
    changed_df = materialize(
        with_partition_date(
            changes.detect_content_changes(source_df, stored_df, entity.times), etl_date
        )
    )
    raw_table.upsert(changed_df.drop("change_type"), [etl_date])
    warehouse.register(entity.raw)
    return changed_df.select(*source_df.columns, "etl_date", "change_type")


def reload_since(
    warehouse: Warehouse, entity: Entity, since: datetime, source: Source = None
) -> DataFrame:
    """Reload rows changed at or after ``since``, partitioned by change date, and return the full raw table.

    The lookback picks up late-arriving rows whose timestamps were already behind the high-water mark.
    """
    raw_table = warehouse.table(entity.raw)
    changed_df = extract_new_rows(
        warehouse, entity, source, since - timedelta.resolution
    )
    raw_table.upsert(
        materialize(changed_df.withColumn("etl_date", to_partition_date(entity.time)))
    )
    warehouse.register(entity.raw)
    return raw_table.read()


def reconcile(warehouse: Warehouse, entity: Entity, source: Source = None) -> DataFrame:
    """Return the IDs of records that differ between the source and the raw layer, with the mismatch reason."""
    source_df = extract(warehouse, entity, source).select(*entity.source.columns)
    return changes.find_mismatches(source_df, warehouse.read(entity.raw), entity.times)
