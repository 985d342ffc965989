"""Daily dimension snapshots: upserting daily changes, populating audit columns and rebuilding snapshot history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import to_timestamp_column, scheduled_merge_time
from retailmart.operators.partitions import partition_dates_array, distinct_values
from retailmart.operators.ranking import latest_per_key

# Default account written to the audit user columns.
AUDIT_USER = "user1"


def union_evolving(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Union by column name with schema evolution, filling columns missing from either side with nulls."""
    return changes.unionByName(snapshot, allowMissingColumns=True)


def merge_changes(
    changes: DataFrame,
    snapshot: DataFrame,
    time_column: str,
    *,
    keep_insert_time: bool = False
) -> DataFrame:
    """Upsert a day's changes into the previous snapshot, returning one row per id. Ids must be unique in each input.

    The entire row with the latest ``time_column`` is kept; nulls rank last and ties prefer the change. Changes have no
    audit columns, so replacing a row clears its insert time unless ``keep_insert_time`` copies it from the snapshot.
    ``outcome`` is ``inserted``, ``carried`` (no change), ``replaced`` or ``stale`` (outdated change discarded).
    """
    id_window = Window.partitionBy("id")
    combined = union_evolving(
        changes.withColumn("_change", F.lit(True)),
        snapshot.withColumn("_change", F.lit(False)),
    )
    combined = combined.withColumn("_contested", F.count("*").over(id_window) > 1)
    if keep_insert_time:
        combined = combined.withColumn(
            "dwd_insert_time", F.max("dwd_insert_time").over(id_window)
        )
    outcome = F.expr(
        "if(_contested, if(_change, 'replaced', 'stale'), if(_change, 'inserted', 'carried'))"
    )
    return (
        latest_per_key(combined, ["id"], [time_column, "_change"])
        .withColumn("outcome", outcome)
        .drop("_change", "_contested")
    )


def deleted_ids(
    shop: DataFrame, stored: DataFrame, tombstones: DataFrame, etl_date: str
) -> DataFrame:
    """Return the ids in ``stored`` (``id``, ``etl_date``) or existing ``tombstones`` that are missing from ``shop``.

    ``deleted_on`` is the date the id was first found missing, and ``last_seen`` is the latest date that contains it.
    """
    candidates = stored.select(
        "id", F.lit(etl_date).alias("deleted_on"), F.col("etl_date").alias("last_seen")
    )
    date_aggs = F.min("deleted_on").alias("deleted_on"), F.max("last_seen").alias(
        "last_seen"
    )
    known_ids = candidates.unionByName(tombstones).groupBy("id").agg(*date_aggs)
    return known_ids.join(shop.select("id").distinct(), "id", "left_anti")


def exclude_deleted(rows: DataFrame, tombstones: DataFrame, etl_date: str) -> DataFrame:
    """Filter out rows deleted as of ``etl_date``. Rows loaded after their id's ``last_seen`` are kept as reinserts."""
    active_tombstones = tombstones.filter(F.col("deleted_on") <= etl_date).selectExpr(
        "id as _deleted", "last_seen as _last_seen"
    )
    return rows.join(
        active_tombstones,
        F.expr("id = _deleted and etl_date <= _last_seen"),
        "left_anti",
    )


def audit_keep(
    rows: DataFrame, now: datetime | Column, user: str = AUDIT_USER
) -> DataFrame:
    """Set both audit user columns to ``user`` and fill null audit timestamps with ``now``."""
    timestamps = {
        column: F.coalesce(column, to_timestamp_column(now))
        for column in ("dwd_insert_time", "dwd_modify_time")
    }
    return rows.withColumns(
        {"dwd_insert_user": F.lit(user), "dwd_modify_user": F.lit(user), **timestamps}
    )


def audit_touch(
    rows: DataFrame, now: datetime | Column, user: str = AUDIT_USER
) -> DataFrame:
    """Like :func:`audit_keep`, but overwrite the modify time with ``now`` on every row."""
    return audit_keep(
        rows.withColumn("dwd_modify_time", to_timestamp_column(now)), now, user
    )


def rebuild_snapshots(
    raw: DataFrame, time_column: str, *, touch: bool, user: str = AUDIT_USER
) -> DataFrame:
    """Rebuild all snapshots as if each raw partition were merged on schedule, oldest first, into an empty dimension.

    Instead of one merge per day, a single shuffle finds the date range in which each raw row is the current version of
    its id; the row is then exploded over those dates. ``touch`` selects :func:`audit_touch` over :func:`audit_keep`.
    """
    dates = partition_dates_array(distinct_values(raw))
    history_window = Window.partitionBy("id").orderBy("etl_date")
    running_max = F.max(time_column).over(
        history_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    versions = (
        raw.withColumn("_wins", F.col(time_column).eqNullSafe(running_max))
        .filter("_wins")
        .drop("_wins")
    )
    start_index = F.array_position(dates, F.col("etl_date"))
    end_index = F.coalesce(F.lead(start_index).over(history_window), F.size(dates) + 1)
    merged_at = scheduled_merge_time(F.col("etl_date"))
    with_valid_dates = versions.withColumns(
        {
            "dwd_insert_time": merged_at,
            "dwd_modify_time": merged_at,
            "_days": F.slice(dates, start_index, end_index - start_index),
        }
    )
    snapshots = with_valid_dates.withColumn("etl_date", F.explode("_days")).drop(
        "_days"
    )
    return (audit_touch if touch else audit_keep)(snapshots, merged_at, user)
