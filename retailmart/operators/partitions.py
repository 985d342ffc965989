"""Helpers for filtering, assigning and counting rows in a table's daily partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, column: str = "etl_date") -> list[str]:
    """Return a partition column's non-null values as sorted strings. Only one value per partition is collected."""
    values = df.select(F.col(column).cast("string")).dropna().distinct()
    return sorted(row[0] for row in values.collect())


def partition_dates_array(etl_dates: Sequence[str]) -> Column:
    """Return the partition dates as a constant array column."""
    return F.split(F.lit(",".join(etl_dates)), ",")


def scan_partition(df: DataFrame, etl_date: str) -> DataFrame:
    """Return the rows in the given ``etl_date`` partition."""
    return df.filter(F.col("etl_date") == etl_date)


def scan_latest_partition(df: DataFrame, column: str = "etl_date") -> DataFrame:
    """Return the rows in the table's latest partition."""
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())


def with_partition_date(df: DataFrame, etl_date: str) -> DataFrame:
    """Set the ``etl_date`` partition column on every row."""
    return df.withColumn("etl_date", F.lit(etl_date))


def count_partition_rows(tables: Mapping[str, DataFrame], etl_date: str) -> DataFrame:
    """Count each table's rows in the requested (``named``) and ``latest`` partitions. A missing partition counts as 0."""
    spark = next(iter(tables.values())).sparkSession
    # Add a zero-count placeholder row per table so that empty tables appear in the result.
    combined = spark.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name"),
        F.lit(None).alias("etl_date"),
        F.lit(0).alias("rows"),
    )
    for name, df in tables.items():
        combined = combined.union(df.select(F.lit(name), "etl_date", F.lit(1)))
    partition_counts = combined.groupBy("table_name", "etl_date").agg(
        F.sum("rows").alias("rows")
    )
    requested_count = F.sum(
        F.when(F.col("etl_date") == etl_date, F.col("rows")).otherwise(0)
    )
    table_counts = partition_counts.groupBy("table_name").agg(
        F.lit(etl_date).alias("named_day"),
        requested_count.alias("named_rows"),
        F.max("etl_date").alias("latest_day"),
        F.coalesce(F.max_by("rows", "etl_date"), F.lit(0)).alias("latest_rows"),
    )
    unpivot_expr = (
        "stack(2, 'named', named_day, named_rows, 'latest', latest_day, latest_rows)"
    )
    return table_counts.selectExpr(
        "table_name", f"{unpivot_expr} as (scope, etl_date, record_count)"
    )
