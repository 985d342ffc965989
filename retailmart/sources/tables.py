"""Parquet and ORC tables with support for partition pruning, overwrite, append and upsert.

Partitions are replaced with Spark's dynamic partition overwrite, which stages the files and renames each partition
directory into place on job commit. New partitions therefore appear atomically on file systems with atomic renames.
Data that replaces existing rows is first materialized in a staging directory next to the table. A failure during
staging leaves the existing data intact. After a later failure, reads raise an error until the next write recovers the
table. Concurrent writers to the same table are not supported.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart.operators.partitions import distinct_values, scan_latest_partition
from retailmart.operators.ranking import latest_per_key
from retailmart.session import run_concurrently
from retailmart.sources.files import Location, ManagedFolder
from retailmart.sources.schemas import TableSpec
from retailmart.sources.scratch import materialize

_EXPIRED = "_EXPIRED"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"

_logger = logging.getLogger(__name__)


class IncompleteWriteError(RuntimeError):
    """A table rewrite is in progress or was interrupted. Rerun the writing job to complete an interrupted rewrite."""


@dataclass(frozen=True)
class Table:
    """A table spec bound to a storage location."""

    spec: TableSpec
    location: Location
    read_only: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def read(
        self, partitions: Iterable[str] | None = None, *, extra_columns: bool = False
    ) -> DataFrame:
        """Read the table with its declared schema. If ``partitions`` is given, scan only those directories.

        Set ``extra_columns`` to include columns that are present in the files but not in the declared schema.
        """
        self._require_settled()
        if not self.location.exists():
            if self.spec.required:
                raise FileNotFoundError(
                    f"table {self.spec.name} is missing at {self.location.path}"
                )
            return self._empty()
        expired = self.expired()
        if partitions is None and not expired:
            return self._scan([self.location], extra_columns)
        folders = self.partition_folders()
        requested = list(folders if partitions is None else partitions)
        if folders or expired:
            return self._scan(
                [folders[value] for value in requested if value in folders],
                extra_columns,
            )
        return self._scan([self.location], extra_columns).filter(
            F.col(self.spec.partition_by).isin(requested)
        )

    def partitions(self) -> list[str]:
        """Return the partition values in lexicographic order. Only unpartitioned exports require a data scan."""
        if folders := self.partition_folders():
            return sorted(folders)
        return distinct_values(self.read(), self.spec.partition_by)

    def latest(self) -> DataFrame:
        """Read the latest partition, which for a dimension table is the current snapshot."""
        if folders := self.partition_folders():
            return self.read([max(folders)])
        return scan_latest_partition(self.read(), self.spec.partition_by)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, failing if it already exists."""
        self.recover()
        self._writer(df).mode("errorifexists").save()

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and read it back."""
        if self.location.exists() or self.spec.required or self._unpublished():
            overwrite_tables((self, df))
        else:
            self.create(df)
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data. Keyed tables skip existing keys, making retries idempotent."""
        self.recover()
        if self.spec.key:
            affected_partitions = self.spec.partition_by and distinct_values(
                df, self.spec.partition_by
            )
            if expired := self.expired().intersection(affected_partitions or ()):
                raise ValueError(
                    f"cannot append to the expired partitions {sorted(expired)} of {self.spec.name}"
                )
            # Join on structs for null-safe equality, since key columns may be null.
            existing_keys_df = self.read(affected_partitions).select(
                F.struct(*self.identity).alias("_stored")
            )
            df = df.join(
                existing_keys_df,
                F.struct(*self.identity) == F.col("_stored"),
                "left_anti",
            )
        self._writer(df).mode("append").save()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must be recomputable without reading this table."""
        self.recover()
        self._swap_in(df)

    def upsert(
        self,
        batch_df: DataFrame,
        partitions: Iterable[str] | None = None,
        *,
        keep_newer: bool = False,
    ) -> None:
        """Upsert rows by key within each partition, dropping incoming rows with a null key or partition value.

        The batch is deduplicated by key, keeping the highest ``order_by`` value and breaking ties by the highest values
        in the remaining columns. Incoming rows replace existing rows regardless of age, unless ``keep_newer`` is set,
        in which case both are ranked by the same ordering.
        """

        def deduplicate(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            df = incoming_df.withColumn("_first", F.lit(not keep_newer)).unionByName(
                existing_df.withColumn("_first", F.lit(False)), allowMissingColumns=True
            )
            sort_columns = dict.fromkeys(
                ["_first", *self.spec.order_by, *self.spec.columns, *df.columns]
            )
            return latest_per_key(
                df, self.identity, [c for c in sort_columns if c not in self.identity]
            ).drop("_first")

        self.merge(batch_df.dropna(subset=self.identity), deduplicate, partitions)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: Iterable[str] | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``batch_df`` with the result of ``merge_fn(existing_df, batch_df)``.

        Passing ``partitions`` avoids an extra scan of the batch.
        """
        if (column := self.spec.partition_by) is None:
            raise ValueError(
                f"table {self.spec.name} needs a partition column to be merged into"
            )
        self.recover()
        affected_partitions = (
            distinct_values(batch_df, column)
            if partitions is None
            else list(partitions)
        )
        existing_partitions = sorted(
            self.partition_folders().keys() & set(affected_partitions)
        )
        _logger.info(
            "%s: merging into %d partitions, of which %d exist",
            self.spec.name,
            len(affected_partitions),
            len(existing_partitions),
        )
        merged_df = merge_fn(
            self.read(existing_partitions, extra_columns=True), batch_df
        )
        # A row outside the affected partitions would overwrite a partition whose existing rows were not merged.
        partition_error = F.raise_error(
            f"a row for {self.spec.name} lies outside the named partitions"
        )
        merged_df = merged_df.withColumn(
            column,
            F.when(F.col(column).isin(affected_partitions), F.col(column)).otherwise(
                partition_error
            ),
        )
        if not existing_partitions:
            self._swap_in(merged_df)
        elif partitions is None or not batch_df.isEmpty():
            staging_dir = ManagedFolder(self._pending, "merge")
            merged_df = materialize(self._conform(merged_df), staging_dir)
            (staging_dir.location / _READY).touch()
            self._publish(merged_df, staging_dir.location)
            staging_dir.remove()

    def delete(self, keys_df: DataFrame, partition: str) -> None:
        """Delete rows with the given keys from one partition. If no rows would remain, expire the partition."""
        self.recover()
        existing_df = self.read([partition])
        join_keys = list(self.spec.key)
        to_delete_df = existing_df.join(keys_df, join_keys, "left_semi")
        if existing_df.join(keys_df, join_keys, "left_anti").isEmpty():
            self.expire([partition])
        else:
            self.merge(
                to_delete_df,
                lambda df, _: df.join(keys_df, join_keys, "left_anti"),
                [partition],
            )

    def expire(self, partitions: Iterable[str]) -> dict[str, Location]:
        """Logically delete partitions and return their directories for the caller to archive or remove.

        The marker file is stored in the partition directory, so it persists until that is removed or overwritten.
        """
        self.recover()
        folders = self.partition_folders()
        expiring = {value: folders[value] for value in partitions if value in folders}
        for folder in expiring.values():
            # The table-level marker lets tables without expired partitions skip the per-partition search.
            (self.location / _EXPIRED).touch()
            (folder / _EXPIRED).touch()
        return expiring

    def expired(self) -> set[str]:
        """Return the values of expired partitions whose directories still exist."""
        if not (self.location / _EXPIRED).exists():
            return set()
        return set(
            self._by_value(
                self.location.holders(f"{self.spec.partition_by}=*", _EXPIRED)
            )
        )

    def recover(self) -> None:
        """Complete an interrupted rewrite from its staged data. Writes that preserve existing rows call this first."""
        self._require_writable()
        for staging_dir in self._unpublished():
            _logger.warning(
                "%s: finishing the stopped write saved at %s",
                self.spec.name,
                staging_dir.path,
            )
            self._publish(self.spark.read.parquet(staging_dir.path), staging_dir)

    @property
    def identity(self) -> list[str]:
        """The partition and key columns that together uniquely identify a row."""
        return [column for column in (self.spec.partition_by, *self.spec.key) if column]

    def partition_folders(self) -> dict[str, Location]:
        """Map each unexpired partition value to its directory. The result is empty for an unpartitioned export."""
        folders = self._by_value(self.location.children(f"{self.spec.partition_by}=*"))
        expired = self.expired() if folders else ()
        return {
            value: folder for value, folder in folders.items() if value not in expired
        }

    @staticmethod
    def _by_value(folders: list[Location]) -> dict[str, Location]:
        return {unquote(folder.name.partition("=")[2]): folder for folder in folders}

    @property
    def _pending(self) -> Location:
        """The staging root, kept outside the table directory so that an overwrite does not delete it."""
        return self.location.sibling("_pending") / self.location.name

    def _unpublished(self) -> list[Location]:
        return self._pending.holders("*", _READY)

    def _require_writable(self) -> None:
        if self.read_only:
            raise PermissionError(
                f"table {self.spec.name} at {self.location.path} is read-only"
            )
        if self.spec.partition_by and self.location.children(f"*.{self.spec.format}"):
            raise ValueError(
                f"{self.location.path} is not partitioned by {self.spec.partition_by}; import it first"
            )

    def _require_settled(self) -> None:
        if not self.read_only and self._unpublished():
            raise IncompleteWriteError(self.location.path)

    def _empty(self) -> DataFrame:
        null_exprs = [
            f"cast(null as {data_type}) as `{name}`"
            for name, data_type in self.spec.columns.items()
        ]
        return self.spark.range(1).selectExpr(*null_exprs).filter("false")

    def _scan(self, folders: list[Location], extra_columns: bool) -> DataFrame:
        if not folders:
            return self._empty()
        paths = [folder.path for folder in folders]
        options = {} if folders == [self.location] else {"basePath": self.location.path}
        df = self.spark.read.load(paths, self.spec.format, self.spec.schema, **options)
        extra_fields = []
        if extra_columns and df.inputFiles():
            merged_schema = self.spark.read.load(
                paths, self.spec.format, mergeSchema=True, **options
            ).schema
            extra_fields = [
                field for field in merged_schema if field.name not in self.spec.columns
            ]
        if extra_fields:
            df = self.spark.read.load(
                paths,
                self.spec.format,
                StructType([*df.schema, *extra_fields]),
                **options,
            )
        # Spark puts the partition column last, regardless of its position in the declared schema.
        columns = [*self.spec.columns, *(field.name for field in extra_fields)]
        return (
            df if self.spec.partition_by in (None, columns[-1]) else df.select(*columns)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        cast_exprs = [
            f"cast(`{name}` as {data_type}) as `{name}`"
            for name, data_type in self.spec.columns.items()
        ]
        return df.selectExpr(
            *cast_exprs,
            *(f"`{name}`" for name in df.columns if name not in self.spec.columns),
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = (
            self._conform(df)
            .write.format(self.spec.format)
            .option("path", self.location.path)
        )
        return (
            writer.partitionBy(self.spec.partition_by)
            if self.spec.partition_by
            else writer
        )

    def _swap_in(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def _replace_all(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()

    def _publish(self, df: DataFrame, staging_dir: Location) -> None:
        (
            self._replace_all
            if staging_dir.name.startswith("overwrite")
            else self._swap_in
        )(df)
        _mark_published(staging_dir)


def overwrite_tables(*replacements: tuple[Table, DataFrame]) -> None:
    """Overwrite related tables together, so readers never see a mix of old and new data, even after a failure."""
    tables = [table for table, _ in replacements]
    for table in tables:
        table._require_writable()
        table.location.require_replaceable(f"{table.spec.partition_by}=")
    spark = tables[0].spark
    staging_dirs = [ManagedFolder(table._pending, "overwrite") for table in tables]
    conformed_dfs = (table._conform(df) for table, df in replacements)
    staging_tasks = (
        partial(materialize, df, staging_dir)
        for df, staging_dir in zip(conformed_dfs, staging_dirs, strict=True)
    )
    try:
        staged_dfs = run_concurrently(spark, *staging_tasks)
    except Exception:
        for staging_dir in staging_dirs:
            staging_dir.remove()
        raise
    for table, staging_dir in zip(tables, staging_dirs, strict=True):
        superseded_dirs = table._unpublished()
        (staging_dir.location / _READY).touch()
        for superseded_dir in superseded_dirs:
            _mark_published(superseded_dir)
    staged_writes = zip(tables, staged_dfs, staging_dirs, strict=True)
    run_concurrently(
        spark,
        *(
            partial(table._publish, df, staging_dir.location)
            for table, df, staging_dir in staged_writes
        ),
    )
    for staging_dir in staging_dirs:
        staging_dir.remove()


def _mark_published(staging_dir: Location) -> None:
    (staging_dir / _READY).rename(staging_dir / _PUBLISHED)
