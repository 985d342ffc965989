"""Shared utilities for streaming jobs: file sources, checkpoints and micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from retailmart.session import setting
from retailmart.sources import scratch
from retailmart.sources.files import Location, ManagedFolder
from retailmart.sources.schemas import TableSpec
from retailmart.sources.warehouse import Warehouse

# A merge rewrites only the hash buckets that contain its keys. Each bucket is still written by many tasks.
NUM_BUCKETS = 8

_MAX_OPEN_FILES = 4


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = 1000
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively and splits a backlog across micro-batches."""
    return spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )


def read_parquet_stream(
    spark: SparkSession, spec: TableSpec, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(spec.schema)
        .parquet(folder)
    )


def store_apart(batch: DataFrame, folder: ManagedFolder, flag: str) -> DataFrame:
    """Materialize a batch partitioned by ``flag``, so that filters on that column can prune partitions."""
    # Concurrent writers avoid a sort. The batch's session is private to its stream, so the setting stays isolated.
    with setting(
        batch.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        batch.write.partitionBy(flag).parquet(folder.location.path)
    return folder.location.spark.read.schema(batch.schema).parquet(folder.location.path)


@dataclass(frozen=True)
class StreamCheckpoint:
    """A streaming job's checkpoint, stored in the warehouse because it is only valid together with the job's tables."""

    warehouse: Warehouse
    job: str

    @property
    def _folder(self) -> Location:
        return self.warehouse.folder(f"_streams/{self.job}")

    def decided(self, name: str) -> str | None:
        """Return the value persisted by :meth:`at_first_start`, or ``None`` if there is none."""
        marker_files = self._folder.children(f"{name}=*")
        return unquote(marker_files[0].name.partition("=")[2]) if marker_files else None

    def at_first_start(self, name: str, compute_value: Callable[[], object]) -> str:
        """Compute and persist a value on the job's first run, and return the same string after every restart."""
        if (saved_value := self.decided(name)) is not None:
            return saved_value
        value = str(compute_value())
        (self._folder / f"{name}={quote(value, safe='')}").touch()
        return value

    def bucket(self, key: str, num_buckets: int) -> Column:
        """Return a key's hash bucket. The bucket count is fixed on the first run because stored rows depend on it."""
        return F.pmod(
            F.xxhash64(key),
            F.lit(int(self.at_first_start("buckets", lambda: num_buckets))),
        ).cast("int")

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        every: str | None,
        *,
        condense: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        store: Callable[[DataFrame, ManagedFolder], DataFrame] = scratch.materialize,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that reduces each batch with ``condense`` and passes it to ``process_batch`` with its ID.

        The last batch may be replayed after a restart. Each batch is materialized first, so ``process_batch`` can read
        it repeatedly. Its scratch space is released as soon as it has been processed.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch.scope():
                process_batch(
                    store(
                        condense(batch),
                        scratch.create_scratch_dir(self.warehouse.spark, "batch"),
                    ),
                    batch_id,
                )

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            handle_batch
        )
        writer = (
            writer.trigger(availableNow=True)
            if every is None
            else writer.trigger(processingTime=every)
        )
        return writer.option(
            "checkpointLocation", (self._folder / "checkpoint").path
        ).start()
