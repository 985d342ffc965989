"""Streaming ingestion and merging of user and SKU changes."""

from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailmart.functions.times import etl_date_for_run
from retailmart.jobs.entities import Entity
from retailmart.jobs.ingest import extract_new_rows, read_high_water_mark
from retailmart.operators.partitions import with_partition_date
from retailmart.operators.ranking import latest_per_key
from retailmart.sources.schemas import CURRENT_SKUS, DIM_SKUS, SKU_INFO
from retailmart.sources.warehouse import Warehouse
from retailmart.streaming.batches import NUM_BUCKETS, StreamCheckpoint
from retailmart.streaming.live_tables import LiveTable


def stream_ingest(
    warehouse: Warehouse,
    entity: Entity,
    changes: DataFrame,
    run_date: date,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of source rows into the raw partition for the day before ``run_date``.

    The high-water mark is read once, on the first run. Advancing it per batch would drop a late row that arrives after
    a newer row with a different ID. A batch containing only IDs that are new to the partition is appended. The
    partition is rewritten only when a batch updates an existing row.
    """
    checkpoint = StreamCheckpoint(warehouse, entity.raw.name)
    raw_table = warehouse.table(entity.raw)
    etl_date = etl_date_for_run(run_date)
    raw_table.recover()
    saved_mark = checkpoint.at_first_start(
        "mark", lambda: read_high_water_mark(warehouse, entity) or ""
    )
    high_water_mark = datetime.fromisoformat(saved_mark) if saved_mark else None
    incremental_df = with_partition_date(
        extract_new_rows(warehouse, entity, changes, high_water_mark), etl_date
    ).dropna(subset="id")
    order_cols = list(dict.fromkeys([*entity.raw.order_by, *entity.raw.columns]))
    catalog_table = warehouse.register(entity.raw)
    sync_partition_once = cache(partial(catalog_table.sync_partitions, etl_date))

    def upsert_batch(batch: DataFrame, _: int) -> None:
        raw_table.recover()
        existing_df = raw_table.read([etl_date]).select(
            "id", F.struct(*order_cols).alias("_stored")
        )
        changed_df = batch.join(existing_df, "id", "left").filter(
            F.isnull("_stored") | (F.struct(*order_cols) > F.col("_stored"))
        )
        num_changed, num_updated = changed_df.agg(
            F.count("*"), F.count("_stored")
        ).first()
        if num_updated:
            raw_table.upsert(batch, [etl_date], keep_newer=True)
        elif num_changed:
            raw_table.append(batch)
            sync_partition_once()
        warehouse.spark.catalog.refreshTable(catalog_table.name)

    return checkpoint.start(
        incremental_df,
        upsert_batch,
        every,
        condense=lambda rows: latest_per_key(rows, ["id"], order_cols),
    )


def _get_latest_skus(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["bucket", "id"], CURRENT_SKUS.order_by)


def stream_merge_skus(
    warehouse: Warehouse,
    raw_changes: DataFrame,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain one current row per SKU, seeded from the latest snapshot. Raw changes may arrive out of order.

    The row with the latest ``create_time`` is kept, with ties broken by the later load. ``source_etl_date`` is null
    until the snapshot row is replaced.
    """
    checkpoint = StreamCheckpoint(warehouse, CURRENT_SKUS.name)
    current_skus = LiveTable(warehouse.table(CURRENT_SKUS), _get_latest_skus)
    bucket = checkpoint.bucket("id", buckets)

    def seed_from_snapshot() -> str:
        snapshot_df = warehouse.latest(DIM_SKUS).select(*SKU_INFO.columns)
        metadata_cols = {
            "source_etl_date": F.lit(None),
            "last_batch": F.lit(-1),
            "bucket": bucket,
        }
        current_skus.table.replace_partitions(snapshot_df.withColumns(metadata_cols))
        return DIM_SKUS.name

    checkpoint.at_first_start("seeded_from", seed_from_snapshot)
    changes = raw_changes.withColumnRenamed("etl_date", "source_etl_date").withColumn(
        "bucket", bucket
    )
    return checkpoint.start(
        changes, current_skus.apply, every, condense=_get_latest_skus
    )


def read_current_skus(warehouse: Warehouse) -> DataFrame:
    """Read the current SKU rows maintained by :func:`stream_merge_skus`."""
    return LiveTable(warehouse.table(CURRENT_SKUS), _get_latest_skus).read()
