"""Ranking, top-N and deduplication operators that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def rank_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, name: str = "sequence"
) -> DataFrame:
    """Add a 1-based row number within each group. Each group is sorted by a single task, so groups must be small."""
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    n: int,
    name: str = "sequence",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Safe for large groups: Spark rewrites the filter as a limit that each task applies before the shuffle.
    """
    return rank_within_groups(df, group_by, order_by, name).filter(F.col(name) <= n)


def global_top_n(
    df: DataFrame, order_by: SortOrder, n: int, name: str = "sequence"
) -> DataFrame:
    """Return the top ``n`` rows overall, ranked from 1. The limit is applied before the unpartitioned window."""
    return rank_within_groups(df.orderBy(*order_by).limit(n), [], order_by, name)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by the ``order_by`` columns, descending with nulls last."""
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(column) for column in order_by], 1, "_place"
    ).drop("_place")


def number_rows(
    df: DataFrame, order_by: SortOrder, name: str, start: int = 0
) -> DataFrame:
    """Assign consecutive global row numbers by ``order_by``, which must have no ties.

    Each task sorts and numbers one range partition. The partitions are materialized because their bounds are sampled
    and would change on recomputation. Each is then offset by the row count of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - min_id
        start += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return partitioned.withColumn(name, F.col(name) + offset).drop("_range")
