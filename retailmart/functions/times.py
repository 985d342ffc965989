"""Helpers for business timestamps and partition dates.

Timestamps are timezone-naive (``timestamp_ntz``), so session and system time zones don't affect them. Partition dates
are ``yyyyMMdd`` strings, which sort chronologically.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SPARK_DAY_FORMAT = "yyyyMMdd"
PYTHON_DAY_FORMAT = "%Y%m%d"

# Each day's changes are scheduled to be merged at 01:00 the next day.
MERGE_DELAY = timedelta(days=1, hours=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_timestamp_column(value: date | datetime | Column | None) -> Column:
    """Convert a value to a ``timestamp_ntz`` literal. Columns are returned unchanged."""
    if isinstance(value, Column):
        return value
    return F.lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def in_time_range(column: str, start: date, end: date) -> Column:
    """Return ``start <= column < end``. Unlike ``year(column) = ...``, this supports predicate pushdown."""
    return (F.col(column) >= to_timestamp_column(start)) & (
        F.col(column) < to_timestamp_column(end)
    )


def etl_date_for_run(run_date: date) -> str:
    """Return the partition date that a run loads: the day before ``run_date``."""
    return (run_date - timedelta(days=1)).strftime(PYTHON_DAY_FORMAT)


def to_partition_date(column: str) -> Column:
    """Convert a timestamp column to a partition date."""
    return F.date_format(F.to_date(column), SPARK_DAY_FORMAT)


def scheduled_merge_time(etl_date: Column) -> Column:
    """Return the scheduled merge time for a partition date."""
    return F.to_timestamp_ntz(etl_date, F.lit(SPARK_DAY_FORMAT)) + F.lit(MERGE_DELAY)
