"""Keyed merge-on-read tables whose write cost scales with the micro-batch size rather than the table size.

Merging into Parquet rewrites every partition that a batch touches, and random keys soon touch them all. That is
acceptable early in a stream, when each batch is a large fraction of the table. Later batches go to a change log next to
the table and are merged at increasing intervals. Reads combine the table and the log, so they are always up to date.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.sources.tables import Table

_MAX_LOGGED_BATCHES = 256


def get_merge_batch_range(batch_id: int) -> range:
    """Return the range of batch IDs that are merged together with ``batch_id``.

    Batches 0-3 are merged individually, 4-7 in pairs, 8-15 in fours, and so on up to ``_MAX_LOGGED_BATCHES`` at a time.
    The range depends only on the ID, so a batch replayed after a restart is handled the same way as before.
    """
    range_size = min(1 << max(batch_id.bit_length() - 2, 0), _MAX_LOGGED_BATCHES)
    start_id = batch_id - batch_id % range_size
    return range(start_id, start_id + range_size)


@dataclass(frozen=True)
class LiveTable:
    """A table with a ``last_batch`` column and a ``collapse`` function that reduces it to one row per key.

    If ``collapse`` aggregates rows, it must keep their maximum ``last_batch`` so that each batch is counted only once.
    """

    table: Table
    collapse: Callable[[DataFrame], DataFrame]

    def apply(self, delta_df: DataFrame, batch_id: int) -> None:
        """Merge or log a batch, which must have at most one row per key."""
        delta_df = delta_df.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
        batch_range = get_merge_batch_range(batch_id)
        if batch_id == batch_range[-1]:
            self.table.merge(
                delta_df.unionByName(self._logged(batch_range)), self._combine
            )
        else:
            # Each batch range overwrites the previous range's slots, which keeps the log bounded.
            self._log.replace_partitions(
                delta_df.withColumn("slot", F.lit(batch_id - batch_range.start))
            )

    def read(self) -> DataFrame:
        """Return the current rows, including logged changes that have not been merged yet."""
        df = self.table.read()
        if self._log.location.exists():
            (latest_batch_id,) = self._log.read().agg(F.max("last_batch")).first()
            df = self._combine(
                df, self._logged(get_merge_batch_range(latest_batch_id or 0))
            )
        return df.select(*self.table.spec.columns).drop("last_batch", "bucket")

    @property
    def _log(self) -> Table:
        spec = replace(
            self.table.spec,
            columns={**self.table.spec.columns, "slot": "int"},
            partition_by="slot",
        )
        return Table(
            spec, self.table.location.sibling(f"{self.table.location.name}_log")
        )

    def _logged(self, batch_range: range) -> DataFrame:
        return (
            self._log.read()
            .filter(F.col("last_batch") >= batch_range.start)
            .drop("slot")
        )

    def _combine(self, existing_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("_held", F.col("last_batch")).unionByName(
            delta_df, allowMissingColumns=True
        )
        last_merged_batch = F.max("_held").over(
            Window.partitionBy(*self.table.identity)
        )
        is_already_merged = F.col("_held").isNull() & F.coalesce(
            F.col("last_batch") <= last_merged_batch, F.lit(False)
        )
        return self.collapse(
            combined_df.withColumn("_repeat", is_already_merged)
            .filter("not _repeat")
            .drop("_held", "_repeat")
        )
