"""Streaming jobs that incrementally update purchases, baskets and recommendations from orders and pair files."""

from functools import partial
from itertools import pairwise
from statistics import median_high

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailmart.jobs.recommendations import load_model
from retailmart.operators.joins import (
    fits_broadcast,
    hot_keys_from_stats,
    build_key_stats,
    find_unknown_ids,
)
from retailmart.operators.purchases import (
    PAIR_COLUMNS,
    find_purchases,
    join_purchases,
    filter_purchases_by_users,
)
from retailmart.operators.scoring import recommend_per_user, build_sku_search_index
from retailmart.session import run_concurrently
from retailmart.sources import schemas
from retailmart.sources.files import Location
from retailmart.sources.scratch import materialize
from retailmart.sources.tables import Table
from retailmart.sources.warehouse import Warehouse
from retailmart.streaming.batches import NUM_BUCKETS, StreamCheckpoint, store_apart
from retailmart.streaming.live_tables import LiveTable

_MIN_RANGE_WIDTH = 1 << 20
_MOST_WRITES_PER_RANGE = 16


def _get_live_purchases_table(warehouse: Warehouse) -> LiveTable:
    agg_exprs = [
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_batch").alias("last_batch"),
    ]
    return LiveTable(
        warehouse.table(schemas.LIVE_PURCHASES),
        lambda df: df.groupBy("bucket", *PAIR_COLUMNS).agg(*agg_exprs),
    )


def _get_live_baskets_table(warehouse: Warehouse) -> LiveTable:
    agg_exprs = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("sku_ids")))).alias(
            "sku_ids"
        ),
        F.sum("pair_lines").alias("pair_lines"),
        F.max("last_batch").alias("last_batch"),
    ]
    return LiveTable(
        warehouse.table(schemas.LIVE_BASKETS),
        lambda df: df.groupBy("bucket", "user_id").agg(*agg_exprs),
    )


def stream_purchase_pairs(
    warehouse: Warehouse,
    lines: DataFrame,
    headers: DataFrame,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
    range_width: int | None = None,
) -> StreamingQuery:
    """Join streams of order lines and order headers into distinct purchases, each with its first order date.

    A matching row can arrive arbitrarily late, so both sides must be retained indefinitely. A stream-stream join would
    hold them in executor state, with each order in a single task. Instead they are appended to a history table,
    partitioned into ranges of ``range_width`` order IDs. Each side of a batch is joined only against the ranges it
    touches, and ranges that accumulate many files are compacted. The width is fixed at the first non-empty batch and is
    estimated from that batch by default.
    """
    checkpoint = StreamCheckpoint(warehouse, schemas.LIVE_PURCHASES.name)
    purchases_table = _get_live_purchases_table(warehouse)
    history = warehouse.table(schemas.SEEN_ORDERS)
    bucket = checkpoint.bucket("user_id", buckets)
    skus = materialize(warehouse.latest(schemas.DIM_SKUS).select("id"))

    lines = lines.select("order_id", "sku_id", "order_date").dropna(
        subset=["order_id", "sku_id"]
    )
    events_df = lines.unionByName(
        headers.select("order_id", "user_id").dropna(), allowMissingColumns=True
    )

    def init_range_width(batch: DataFrame) -> int | str:
        return (
            1
            if batch.isEmpty()
            else checkpoint.at_first_start(
                "width", lambda: range_width or _estimate_range_width(batch)
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        width = checkpoint.decided("width") or init_range_width(batch)
        batch = batch.withColumn("id_range", F.expr(f"order_id div {width}"))
        key_stats = build_key_stats(batch, ["id_range", "sku_id"], "order_id")
        line_ranges, header_ranges = _get_line_and_header_ranges(key_stats)
        ranges = sorted({*line_ranges, *header_ranges})
        history.recover()
        # Unlike dropna, these filters are pushed down, so the scan uses null counts to skip the other side's files.
        history_lines = history.read(header_ranges).filter("sku_id is not null")
        history_headers = history.read(line_ranges).filter("user_id is not null")
        purchases_df = _join_new_purchases(
            batch, key_stats, history_lines, history_headers, skus
        )
        purchases_df = purchases_df.groupBy(*PAIR_COLUMNS).agg(
            F.min("order_date").alias("first_order_date")
        )
        purchases_df = materialize(purchases_df.withColumn("bucket", bucket))
        run_concurrently(
            warehouse.spark,
            partial(purchases_table.apply, purchases_df, batch_id),
            partial(_log, history, batch, ranges),
        )

    store = partial(store_apart, flag="is_line")
    return checkpoint.start(
        events_df,
        process_batch,
        every,
        condense=lambda batch: _flag_lines(_deduplicate_events(batch)),
        store=store,
    )


def _flag_lines(events_df: DataFrame) -> DataFrame:
    return events_df.withColumn("is_line", F.isnotnull("sku_id"))


def _get_line_and_header_ranges(events_df: DataFrame) -> list[list[str]]:
    """Return the order ID ranges that contain lines and those that contain headers."""
    range_rows = (
        _flag_lines(events_df).select("id_range", "is_line").distinct().collect()
    )
    return [
        sorted(str(row.id_range) for row in range_rows if row.is_line == is_line)
        for is_line in (True, False)
    ]


def _join_new_purchases(
    batch: DataFrame,
    key_stats: DataFrame,
    history_lines: DataFrame,
    history_headers: DataFrame,
    skus: DataFrame,
) -> DataFrame:
    """Return the purchases whose line or header is in the batch. ``key_stats`` holds its SKU and order statistics.

    Unknown SKUs and hot order keys are detected once and shared by both joins. A broadcast join needs neither.
    """
    lines, headers = (
        batch.filter(predicate).drop("is_line")
        for predicate in ("is_line", "not is_line")
    )
    if not (
        fits_broadcast(skus) and fits_broadcast(headers.select("order_id", "user_id"))
    ):
        key_stats = key_stats.drop("id_range").unionByName(
            build_key_stats(history_lines, ["sku_id"], "order_id")
        )
    unknown_skus = (
        None if fits_broadcast(skus) else find_unknown_ids(key_stats, skus, "sku_id")
    )
    hot_orders = hot_keys_from_stats(key_stats.dropna(subset="sku_id"), "order_id")
    join_orders = partial(
        join_purchases,
        skus=skus,
        keep=["order_date"],
        unknown_skus=unknown_skus,
        hot_orders=hot_orders,
    )
    return join_orders(lines, headers.unionByName(history_headers)).union(
        join_orders(history_lines, headers)
    )


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*events_df.drop("order_date").columns).agg(
        F.min("order_date").alias("order_date")
    )


def _estimate_range_width(batch: DataFrame) -> int:
    """Estimate the ID span covering a quarter of a batch, so that an in-order batch touches only a few ranges."""
    (quartiles,) = batch.agg(
        F.percentile_approx("order_id", [0.0, 0.25, 0.5, 0.75, 1.0])
    ).first()
    return max(
        median_high(high - low for low, high in pairwise(quartiles)), _MIN_RANGE_WIDTH
    )


def _log(history: Table, batch: DataFrame, ranges: list[str]) -> None:
    """Append a batch to the history, compacting fragmented ranges. Duplicates from a replay do not affect matches."""

    def rebalance(events_df: DataFrame) -> DataFrame:
        # Lines and headers are read separately, so write them to separate files unless there are only a few rows.
        return (
            _flag_lines(events_df)
            .hint("rebalance", "id_range", "is_line")
            .drop("is_line")
        )

    def compact(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return rebalance(
            _deduplicate_events(existing_df.unionByName(new_df.drop("is_line")))
        )

    folders = history.partition_folders()
    ranges_to_compact = [
        id_range
        for id_range in ranges
        if id_range in folders
        and _count_writes(folders[id_range]) >= _MOST_WRITES_PER_RANGE
    ]
    needs_compaction = F.col("id_range").cast("string").isin(ranges_to_compact)
    history.append(rebalance(batch.filter(~needs_compaction)))
    if ranges_to_compact:
        history.merge(batch.filter(needs_compaction), compact, ranges_to_compact)


def _count_writes(folder: Location) -> int:
    """Count the distinct writes that produced a folder's files. Spark names files ``part-<task>-<write ID>...``."""
    return len({file.name.split("-")[2] for file in folder.children("part-*")})


def read_current_purchases(warehouse: Warehouse) -> DataFrame:
    """Read the purchases maintained by :func:`stream_purchase_pairs`."""
    return _get_live_purchases_table(warehouse).read()


def stream_user_baskets(
    warehouse: Warehouse,
    pairs: DataFrame,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain each user's sorted distinct SKUs and pair line count from a stream of user-SKU pairs."""
    checkpoint = StreamCheckpoint(warehouse, schemas.LIVE_BASKETS.name)
    baskets_table = _get_live_baskets_table(warehouse)
    bucket = checkpoint.bucket("user_id", buckets)

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sort_array(F.collect_set("sku_id")).alias("sku_ids"),
            F.count("*").alias("pair_lines"),
        ]
        return batch.groupBy("user_id").agg(*agg_exprs).withColumn("bucket", bucket)

    return checkpoint.start(pairs, baskets_table.apply, every, condense=aggregate_batch)


def read_current_baskets(warehouse: Warehouse) -> DataFrame:
    """Read the baskets maintained by :func:`stream_user_baskets`, with their sizes."""
    baskets_df = _get_live_baskets_table(warehouse).read()
    return baskets_df.selectExpr(
        "user_id", "sku_ids", "bigint(size(sku_ids)) as basket_size", "pair_lines"
    )


def stream_recommendations(
    warehouse: Warehouse,
    lines: DataFrame,
    audience: DataFrame,
    n: int = 5,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain the top ``n`` recommendations for each user in ``audience`` as their order lines arrive.

    The stored model, headers and SKUs are loaded once when the query starts, which is also when the model is indexed.
    Each batch recomputes user vectors and rankings only for the users with an order line in it.
    """
    checkpoint = StreamCheckpoint(warehouse, schemas.LIVE_RECOMMENDATIONS.name)
    model = load_model(warehouse)
    search_index = build_sku_search_index(model)
    purchases_table = warehouse.table(schemas.AUDIENCE_PURCHASES)
    recommendations_table = warehouse.table(schemas.LIVE_RECOMMENDATIONS)
    bucket = checkpoint.bucket("user_id", buckets)
    skus = materialize(warehouse.latest(schemas.DIM_SKUS).select("id"))
    headers = materialize(
        filter_purchases_by_users(warehouse.read(schemas.ORDER_HEADERS), audience)
    )

    def refresh_recommendations(new_pairs: DataFrame, _: int) -> None:
        purchases_table.recover()
        purchases_df = materialize(
            filter_purchases_by_users(purchases_table.read(), new_pairs)
            .select(*PAIR_COLUMNS)
            .union(new_pairs)
            .distinct()
        )
        # Store one row per user, so that upserting a shorter or empty list fully replaces the previous one.
        offers_col = F.sort_array(
            F.collect_list(F.struct("rank", "sku_id", "similarity"))
        ).alias("offers")
        recommendations_df = (
            recommend_per_user(purchases_df, model, n, search_index)
            .groupBy("user_id")
            .agg(offers_col)
        )
        users_df = new_pairs.select("user_id", bucket.alias("bucket")).distinct()
        run_concurrently(
            warehouse.spark,
            partial(purchases_table.upsert, new_pairs.withColumn("bucket", bucket)),
            partial(
                recommendations_table.upsert,
                users_df.join(recommendations_df, "user_id", "left"),
            ),
        )

    return checkpoint.start(
        lines,
        refresh_recommendations,
        every,
        condense=lambda batch: find_purchases(batch, headers, skus),
    )


def read_current_recommendations(warehouse: Warehouse) -> DataFrame:
    """Read the recommendations maintained by :func:`stream_recommendations`, one row per user and rank."""
    return warehouse.read(schemas.LIVE_RECOMMENDATIONS).select(
        "user_id", F.inline("offers")
    )
