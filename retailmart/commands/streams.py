"""Commands for streaming jobs that read new files from an input directory."""

from datetime import date

from retailmart.jobs.entities import Entity
from retailmart.sources import pair_files, schemas
from retailmart.sources.warehouse import Warehouse
from retailmart.streaming import dimensions, purchases, sales
from retailmart.streaming.batches import create_file_stream_reader, read_parquet_stream


def stream_ingest(
    warehouse: Warehouse,
    entity: Entity,
    inbox: str,
    run_date: date,
    every: str | None = None,
) -> None:
    """Stream source rows into the raw partition for the day before the run date."""
    changes = read_parquet_stream(warehouse.spark, entity.source, inbox)
    dimensions.stream_ingest(
        warehouse, entity, changes, run_date, every
    ).awaitTermination()


def stream_merge_skus(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> None:
    """Merge a stream of raw changes into the current SKU table."""
    changes = read_parquet_stream(warehouse.spark, schemas.RAW_SKUS, inbox)
    dimensions.stream_merge_skus(warehouse, changes, every).awaitTermination()


def stream_consumption(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> None:
    """Update the monthly consumption summary from a stream of order lines."""
    lines = read_parquet_stream(warehouse.spark, schemas.ORDER_LINES, inbox)
    sales.stream_province_consumption(warehouse, lines, every).awaitTermination()


def stream_top_products(
    warehouse: Warehouse, inbox: str, n: int = 10, every: str | None = None
) -> None:
    """Update the monthly top product rankings from a stream of order lines."""
    lines = read_parquet_stream(warehouse.spark, schemas.ORDER_LINES, inbox)
    sales.stream_top_products(warehouse, lines, n, every).awaitTermination()


def stream_purchases(
    warehouse: Warehouse, inbox: str, header_inbox: str, every: str | None = None
) -> None:
    """Join the order line and order header streams and write the result to the purchases table."""
    lines = read_parquet_stream(warehouse.spark, schemas.ORDER_LINES, inbox)
    headers = read_parquet_stream(warehouse.spark, schemas.ORDER_HEADERS, header_inbox)
    purchases.stream_purchase_pairs(warehouse, lines, headers, every).awaitTermination()


def stream_baskets(warehouse: Warehouse, inbox: str, every: str | None = None) -> None:
    """Add purchases from a stream of pair files to each user's basket."""
    pairs = pair_files.read_pairs(create_file_stream_reader(warehouse.spark), inbox)
    purchases.stream_user_baskets(warehouse, pairs, every).awaitTermination()


def stream_recommendations(
    warehouse: Warehouse, inbox: str, n: int = 5, every: str | None = None
) -> None:
    """Refresh the target users' recommendations using the saved model as their order lines arrive."""
    lines = read_parquet_stream(warehouse.spark, schemas.ORDER_LINES, inbox)
    target_users = warehouse.read(schemas.TARGET_USERS)
    purchases.stream_recommendations(
        warehouse, lines, target_users, n, every
    ).awaitTermination()
