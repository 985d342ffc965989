"""Derive dimension history from daily partitions.

An id has at most one row per partition, so every window here is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.operators.joins import partial_broadcast_join
from retailmart.operators.partitions import partition_dates_array, distinct_values

# A change in any of these columns starts a new version of a user.
USER_PROFILE_COLUMNS = ("login_name", "nick_name", "user_level")


def filter_sku_range(dimension: DataFrame, low: int = 15, high: int = 20) -> DataFrame:
    """Return SKUs with ``low < id <= high`` from every snapshot, ordered by id, as a spot check after a merge."""
    projected = dimension.select(
        "id", "sku_desc", "dwd_insert_user", "dwd_modify_time", "etl_date"
    )
    return projected.filter((F.col("id") > low) & (F.col("id") <= high)).orderBy("id")


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ids ``added``, ``removed`` or ``changed`` between two snapshots, with the columns that changed."""
    attributes = F.struct(*columns)
    joined = old_df.select("id", attributes.alias("old")).join(
        new_df.select("id", attributes.alias("new")), "id", "full"
    )
    change_type = F.expr(
        "case when old is null then 'added' when new is null then 'removed' else 'changed' end"
    )
    changed_columns = [
        F.when(F.expr(f"change_type = 'changed' and not old.`{c}` <=> new.`{c}`"), c)
        for c in columns
    ]
    changes = joined.filter("not old <=> new").withColumn("change_type", change_type)
    return changes.select(
        "id",
        "change_type",
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
    )


def build_version_history(
    raw_df: DataFrame, time_columns: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns``, with each version valid until the next one's change time.

    Rows are ordered by change time, the first non-null of ``time_columns``, regardless of load order. Ties keep the
    latest load, and rows without a change time are dropped.
    """
    window = Window.partitionBy("id").orderBy("valid_from", "etl_date")
    attributes = F.struct(*tracked_columns)
    timestamped = raw_df.withColumn("valid_from", F.coalesce(*time_columns)).dropna(
        subset="valid_from"
    )
    is_superseded = F.lead("valid_from").over(window).eqNullSafe(F.col("valid_from"))
    deduplicated = timestamped.withColumn("_reloaded", is_superseded).filter(
        "not _reloaded"
    )
    changes = deduplicated.withColumn(
        "_same", F.lag(attributes).over(window).eqNullSafe(attributes)
    ).filter("not _same")
    return changes.select(
        "id",
        F.row_number().over(window).alias("version"),
        *tracked_columns,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )


def find_consecutive_runs(dimension: DataFrame, column: str) -> DataFrame:
    """Find the maximal runs of consecutive snapshots in which an id is present with the same value of ``column``."""
    etl_dates = distinct_values(dimension)
    # Gaps and islands: snapshot number and row number increase together within a run, so their difference identifies it.
    snapshot_number = F.array_position(
        partition_dates_array(etl_dates), F.col("etl_date")
    )
    row_number = F.row_number().over(
        Window.partitionBy("id", column).orderBy("etl_date")
    )
    runs = dimension.withColumn("_run", snapshot_number - row_number).groupBy(
        "id", column, "_run"
    )
    return runs.agg(
        F.min("etl_date").alias("first_etl_date"),
        F.max("etl_date").alias("last_etl_date"),
        F.count("*").alias("snapshot_count"),
        F.max("etl_date").isin(etl_dates[-1:]).alias("is_current"),
    ).select(
        "id", "first_etl_date", "last_etl_date", column, "snapshot_count", "is_current"
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    valid_from: str,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the latest version of its ``key`` with ``valid_from <= event_time``.

    Ties on ``valid_from`` use the latest ``etl_date``. Versions are converted to validity intervals so that ``df``,
    which may be skewed, is only joined and never sorted by key. See :func:`skew_join` for ``keys_of``.
    """
    valid_to = F.lead(valid_from).over(
        Window.partitionBy(key).orderBy(valid_from, "etl_date")
    )
    intervals = (
        versions.dropna(subset=[key, valid_from])
        .withColumn("_until", valid_to)
        .drop("etl_date")
    )
    in_interval = (F.col(valid_from) <= F.col(event_time)) & (
        F.isnull("_until") | (F.col(event_time) < F.col("_until"))
    )
    return partial_broadcast_join(
        df, intervals, key, "left", where=in_interval, keys_of=keys_of
    ).drop("_until")
