"""Maintain the user and SKU dimensions as full daily snapshots with audit columns."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions.times import scheduled_merge_time
from retailmart.jobs.entities import SKUS, USERS, Entity
from retailmart.jobs.ingest import extract
from retailmart.operators import history, snapshots
from retailmart.operators.partitions import with_partition_date
from retailmart.operators.snapshots import AUDIT_USER
from retailmart.session import run_concurrently
from retailmart.sources.jdbc import Database
from retailmart.sources.schemas import DELETED_IDS
from retailmart.sources.warehouse import Warehouse


def read_merge_inputs(
    warehouse: Warehouse, entity: Entity, etl_date: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw changes for ``etl_date`` and the last snapshot strictly before it, including undeclared columns.

    Using the preceding snapshot instead of the latest one lets a past day be reprocessed without leaking later data.
    Ids recorded as deleted as of ``etl_date`` are excluded from both DataFrames.
    """
    dimension = warehouse.table(entity.dimension)
    earlier_days = [day for day in dimension.partitions() if day < etl_date]
    changes = warehouse.table(entity.raw).read([etl_date], extra_columns=True)
    previous = dimension.read(earlier_days[-1:], extra_columns=True)
    deleted_ids = _read_deleted_ids(warehouse, entity)
    return snapshots.exclude_deleted(
        changes, deleted_ids, etl_date
    ), snapshots.exclude_deleted(previous, deleted_ids, etl_date)


def _read_deleted_ids(warehouse: Warehouse, entity: Entity) -> DataFrame:
    return warehouse.read(DELETED_IDS).filter(F.col("kind") == entity.kind).drop("kind")


def merge_daily_snapshot(
    warehouse: Warehouse,
    entity: Entity,
    etl_date: str,
    now: datetime | Column,
    *,
    user: str = AUDIT_USER,
    keep_insert_time: bool = False,
) -> DataFrame:
    """Merge a day's changes with the previous snapshot and upsert the result as that day's snapshot.

    Returns the merged rows with each id's ``outcome``, which is not stored.
    """
    dimension = warehouse.table(entity.dimension)
    dimension.recover()
    changes, previous = read_merge_inputs(warehouse, entity, etl_date)
    merged = snapshots.merge_changes(
        changes, previous, entity.time, keep_insert_time=keep_insert_time
    )
    set_audit_columns = snapshots.audit_touch if entity.touch else snapshots.audit_keep
    snapshot = set_audit_columns(with_partition_date(merged, etl_date), now, user)
    dimension.upsert(snapshot.drop("outcome"), [etl_date])
    warehouse.register(entity.dimension)
    return snapshot.select(
        *dict.fromkeys([*entity.dimension.columns, *snapshot.columns])
    )


def apply_deletions(
    warehouse: Warehouse,
    etl_date: str,
    now: datetime,
    shop: Database | None = None,
    *,
    user: str = AUDIT_USER,
) -> DataFrame:
    """Record users and SKUs deleted from the source, merge ``etl_date`` without them, and return the deleted ids.

    Deleted records remain in older snapshots and the raw layer. Later merges restore a record only if it reappears in
    the source. A source table with no non-null ids is treated as a failed extract and causes no deletions.
    """

    def detect_deletions(entity: Entity) -> DataFrame:
        source = extract(warehouse, entity, shop).dropna(subset="id")
        deleted_ids = _read_deleted_ids(warehouse, entity)
        if not source.isEmpty():
            raw, dimension = (
                warehouse.read(spec).select("id", "etl_date")
                for spec in (entity.raw, entity.dimension)
            )
            deleted_ids = snapshots.deleted_ids(
                source, raw.union(dimension), deleted_ids, etl_date
            )
        return deleted_ids.withColumn("kind", F.lit(entity.kind))

    def delete_and_merge(entity: Entity) -> None:
        dimension = warehouse.table(entity.dimension)
        if etl_date in dimension.partitions():
            dimension.delete(_read_deleted_ids(warehouse, entity), etl_date)
        merge_daily_snapshot(warehouse, entity, etl_date, now, user=user)

    for spec in (DELETED_IDS, USERS.dimension, SKUS.dimension):
        warehouse.table(spec).recover()
    all_deleted_ids = warehouse.table(DELETED_IDS).overwrite(
        detect_deletions(USERS).unionByName(detect_deletions(SKUS))
    )
    run_concurrently(
        warehouse.spark,
        partial(delete_and_merge, USERS),
        partial(delete_and_merge, SKUS),
    )
    return all_deleted_ids


def list_pending_days(warehouse: Warehouse, entity: Entity) -> list[str]:
    """Return the raw partition dates after the dimension's latest snapshot, oldest first."""
    last_merged_day = max(warehouse.table(entity.dimension).partitions(), default="")
    return [
        day for day in warehouse.table(entity.raw).partitions() if day > last_merged_day
    ]


def catch_up(
    warehouse: Warehouse,
    entity: Entity,
    now: datetime | None = None,
    days: Iterable[str] | None = None,
    *,
    user: str = AUDIT_USER,
) -> list[str]:
    """Merge the given days (default: all pending days), oldest first, and return them.

    Snapshots are published atomically, so an interrupted run resumes at the first incomplete day. If ``now`` is
    omitted, each day's scheduled merge time is used as its audit timestamp.
    """
    warehouse.table(entity.dimension).recover()
    days = list_pending_days(warehouse, entity) if days is None else sorted(days)
    for day in days:
        merge_daily_snapshot(
            warehouse, entity, day, now or scheduled_merge_time(F.lit(day)), user=user
        )
    return days


def rebuild_dimension(
    warehouse: Warehouse, entity: Entity, *, user: str = AUDIT_USER
) -> DataFrame:
    """Rebuild the snapshot for every raw partition using only the raw layer, and return the stored dimension."""
    dimension = warehouse.table(entity.dimension)
    raw = warehouse.table(entity.raw).read(extra_columns=True)
    dimension.replace_partitions(
        snapshots.rebuild_snapshots(raw, entity.time, touch=entity.touch, user=user)
    )
    warehouse.register(entity.dimension)
    return dimension.read()


def diff_latest_snapshots(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the differences between the two latest snapshots, ignoring audit columns."""
    dimension = warehouse.table(entity.dimension)
    days = dimension.partitions()
    compare_columns = [column for column in entity.source.columns if column != "id"]
    return history.diff_snapshots(
        dimension.read(days[-2:-1]), dimension.read(days[-1:]), compare_columns
    )
