"""Commands to ingest and merge users and SKUs and inspect their history."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.times import utc_now
from retailmart.jobs import dimensions
from retailmart.jobs import ingest as loads
from retailmart.jobs.entities import Entity
from retailmart.operators import changes, history
from retailmart.operators.snapshots import AUDIT_USER
from retailmart.sources import schemas
from retailmart.sources.jdbc import Database
from retailmart.sources.warehouse import Warehouse


def _count_rows_per_day(df: DataFrame) -> DataFrame:
    return df.groupBy("etl_date").count().orderBy(F.desc("etl_date"))


def ingest(
    warehouse: Warehouse, entity: Entity, run_date: date, shop: Database | None = None
) -> DataFrame:
    """Load rows changed since the high-water mark into the raw partition for the day before the run date."""
    return _count_rows_per_day(loads.ingest(warehouse, entity, run_date, shop))


def ingest_edits(
    warehouse: Warehouse, entity: Entity, run_date: date, shop: Database | None = None
) -> DataFrame:
    """Load rows whose content differs from the raw layer, regardless of their change timestamp."""
    return loads.ingest_edits(warehouse, entity, run_date, shop)


def reload(
    warehouse: Warehouse, entity: Entity, since: datetime, shop: Database | None = None
) -> DataFrame:
    """Reload recent changes into the raw partitions for their change dates."""
    return _count_rows_per_day(loads.reload_since(warehouse, entity, since, shop))


def reconcile(
    warehouse: Warehouse, entity: Entity, shop: Database | None = None
) -> DataFrame:
    """List the ids whose records differ between the source and the raw layer."""
    return loads.reconcile(warehouse, entity, shop)


def merge(
    warehouse: Warehouse,
    entity: Entity,
    etl_date: str,
    now: datetime | None = None,
    user: str = AUDIT_USER,
    keep_insert_time: bool = False,
) -> DataFrame:
    """Merge one day's raw changes into a dimension snapshot, or reprocess a past day."""
    dimensions.merge_daily_snapshot(
        warehouse,
        entity,
        etl_date,
        now or utc_now(),
        user=user,
        keep_insert_time=keep_insert_time,
    )
    return _count_rows_per_day(warehouse.table(entity.dimension).read([etl_date]))


def catch_up(warehouse: Warehouse, entity: Entity, user: str = AUDIT_USER) -> DataFrame:
    """Merge all pending days, oldest first, using each day's scheduled merge time as its audit timestamp."""
    return _count_rows_per_day(
        warehouse.table(entity.dimension).read(
            dimensions.catch_up(warehouse, entity, user=user)
        )
    )


def apply_deletions(
    warehouse: Warehouse,
    etl_date: str,
    now: datetime | None = None,
    shop: Database | None = None,
) -> DataFrame:
    """Record users and SKUs deleted from the source, and merge the day's snapshots without them."""
    return dimensions.apply_deletions(warehouse, etl_date, now or utc_now(), shop)


def rebuild(warehouse: Warehouse, entity: Entity, user: str = AUDIT_USER) -> DataFrame:
    """Rebuild all snapshots of a dimension from the raw layer."""
    return _count_rows_per_day(
        dimensions.rebuild_dimension(warehouse, entity, user=user)
    )


def snapshot_diff(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """List the records added, removed or changed between the two latest snapshots."""
    return dimensions.diff_latest_snapshots(warehouse, entity)


def sku_range(warehouse: Warehouse, low: int = 15, high: int = 20) -> DataFrame:
    """Show a range of SKU ids across all snapshots."""
    return history.filter_sku_range(warehouse.read(schemas.DIM_SKUS), low, high)


def compact(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Compact the raw changes into the latest record for each id."""
    return changes.compact_changes(warehouse.read(entity.raw), entity.time)


def user_history(warehouse: Warehouse) -> DataFrame:
    """List every version of each user with its validity interval."""
    return history.build_version_history(
        warehouse.read(schemas.RAW_USERS),
        changes.USER_CHANGE_TIME_COLUMNS,
        history.USER_PROFILE_COLUMNS,
    )


def price_history(warehouse: Warehouse) -> DataFrame:
    """List the periods during which each SKU's price was unchanged."""
    return history.find_consecutive_runs(warehouse.read(schemas.DIM_SKUS), "price")
