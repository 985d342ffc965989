"""Detect changes in a source table since its last load into the raw layer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import to_timestamp_column
from retailmart.operators.ranking import latest_per_key

# A row's change time is the first of these columns that is not null.
USER_CHANGE_TIME_COLUMNS = ("operate_time", "create_time")
SKU_CHANGE_TIME_COLUMNS = ("create_time",)


def high_water_mark(
    raw: DataFrame, time_cols: Sequence[str] = USER_CHANGE_TIME_COLUMNS
) -> DataFrame:
    """Return one row whose ``mark`` is the latest change time loaded so far, or null if there is none."""
    return raw.agg(F.max(F.coalesce(*time_cols)).alias("mark"))


def is_changed_after(watermark: Column, time_cols: Sequence[str]) -> Column:
    """Return a predicate for rows whose change time is strictly after the watermark.

    Each column is compared separately, because a ``coalesce`` predicate is not pushed down to database or file scans.
    """
    *preferred, fallback = time_cols
    is_later = F.col(fallback) > watermark
    for column in reversed(preferred):
        is_later = (F.col(column) > watermark) | (F.col(column).isNull() & is_later)
    return is_later


def filter_changed_since(
    source: DataFrame,
    watermark: datetime | None,
    time_cols: Sequence[str] = USER_CHANGE_TIME_COLUMNS,
) -> DataFrame:
    """Return the rows changed strictly after the watermark, or all rows if it is None."""
    return (
        source
        if watermark is None
        else source.filter(is_changed_after(to_timestamp_column(watermark), time_cols))
    )


def filter_created_since(source: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows created strictly after the watermark, or all rows if it is None. In-place updates are missed."""
    return filter_changed_since(source, watermark, SKU_CHANGE_TIME_COLUMNS)


def backfill_time(
    df: DataFrame, column: str = "operate_time", fallback: str = "create_time"
) -> DataFrame:
    """Fill null update times with the creation time."""
    return df.withColumn(column, F.coalesce(column, fallback))


def compact_changes(raw: DataFrame, time_col: str) -> DataFrame:
    """Return the latest raw row per id by ``time_col``, with its ``version_count``. Ties go to the latest load.

    An id has at most one raw row per day, which bounds the window partition size.
    """
    with_counts = raw.withColumn(
        "version_count", F.count("*").over(Window.partitionBy("id"))
    )
    return latest_per_key(with_counts, ["id"], [time_col, "etl_date"])


def _diff_current_rows(
    source: DataFrame, raw: DataFrame, time_cols: Sequence[str], how: str
) -> DataFrame:
    """Return ids whose latest rows differ after backfilling change times, with ``source`` and ``stored`` structs."""
    time_col = time_cols[0]
    source, raw = (
        df.withColumn(time_col, F.coalesce(*time_cols)) for df in (source, raw)
    )
    latest_source = latest_per_key(
        source.dropna(subset="id"), ["id"], [time_col, *source.columns]
    )
    latest_raw = latest_per_key(
        raw.unionByName(source.limit(0), allowMissingColumns=True),
        ["id"],
        [time_col, "etl_date"],
    )
    record = F.struct(*source.columns)
    joined = latest_source.select("id", record.alias("source")).join(
        latest_raw.select("id", record.alias("stored")), "id", how
    )
    return joined.filter("not source <=> stored")


def detect_content_changes(
    source: DataFrame,
    raw: DataFrame,
    time_cols: Sequence[str] = SKU_CHANGE_TIME_COLUMNS,
) -> DataFrame:
    """Return the latest source rows that are missing from the raw layer (``insert``) or differ from it (``update``)."""
    diff = _diff_current_rows(source, raw, time_cols, "left")
    return diff.selectExpr(
        "source.*", "if(stored is null, 'insert', 'update') as change_type"
    )


def find_mismatches(
    source: DataFrame,
    raw: DataFrame,
    time_cols: Sequence[str] = USER_CHANGE_TIME_COLUMNS,
) -> DataFrame:
    """Return the ids that differ between the source and the raw layer, and whether the next load will reconcile them.

    Only ``pending`` ids are past the high-water mark. A timestamp-based incremental load never picks up ``deleted``
    ids, or inserts and updates that are not past the mark (``missed_insert``, ``missed_update``).
    """
    watermark = high_water_mark(raw, time_cols).scalar()
    source_time = F.col("source")[time_cols[0]]
    stored_time = F.col("stored")[time_cols[0]]
    status = (
        F.when(F.col("source").isNull(), "deleted")
        .when(watermark.isNull() | (source_time > watermark), "pending")
        .when(F.col("stored").isNull(), "missed_insert")
        .otherwise("missed_update")
    )
    return _diff_current_rows(source, raw, time_cols, "full").select(
        "id",
        status.alias("status"),
        source_time.alias("source_time"),
        stored_time.alias("stored_time"),
    )
