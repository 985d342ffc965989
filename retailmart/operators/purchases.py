"""Derive purchases (distinct user-SKU pairs) from orders and build dense indices for their ids."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.buyers import get_distinct_order_buyers, prepare_buyer_join
from retailmart.operators.joins import (
    count_frequencies,
    filter_known_ids,
    skew_join,
    skew_join_all,
)
from retailmart.operators.ranking import number_rows
from retailmart.session import run_concurrently

PAIR_COLUMNS = ("user_id", "sku_id")


def _join_known_lines_to_buyers(
    lines: DataFrame,
    buyers: DataFrame,
    skus: DataFrame,
    unknown_skus: DataFrame | None = None,
    hot_orders: list[int] | None = None,
) -> DataFrame:
    return skew_join(
        filter_known_ids(lines, skus, "sku_id", unknown_skus),
        buyers,
        "order_id",
        keys_of=lines,
        hot=hot_orders,
    )


def join_purchases(
    lines: DataFrame,
    headers: DataFrame,
    skus: DataFrame,
    keep: Sequence[str] = (),
    *,
    unknown_skus: DataFrame | None = None,
    hot_orders: list[int] | None = None,
) -> DataFrame:
    """Join lines of known SKUs to each buyer of their order, returning ``user_id``, ``sku_id`` and the ``keep`` columns.

    Passing precomputed ``unknown_skus`` or ``hot_orders`` saves one scan of ``lines`` each.
    """
    items = lines.select("order_id", "sku_id", *keep)
    return _join_known_lines_to_buyers(
        items, get_distinct_order_buyers(headers), skus, unknown_skus, hot_orders
    ).select(*PAIR_COLUMNS, *keep)


def distinct_pairs(rows: DataFrame) -> DataFrame:
    """Each ``(user_id, sku_id)`` once."""
    return rows.select(*PAIR_COLUMNS).distinct()


def find_purchases(lines: DataFrame, headers: DataFrame, skus: DataFrame) -> DataFrame:
    """Return all purchases of known SKUs, regardless of date or amount."""
    join_inputs = prepare_buyer_join(
        lines.select("order_id", "sku_id"), headers.select("order_id", "user_id")
    )
    return distinct_pairs(_join_known_lines_to_buyers(*join_inputs, skus))


def find_dated_purchases(
    lines: DataFrame, headers: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return all purchases with their ``first_order_date``, which is null if none of their lines has a date."""
    items = lines.select("order_id", "sku_id", "order_date")
    join_inputs = prepare_buyer_join(
        items, headers.select("order_id", "user_id"), earliest=["order_date"]
    )
    return (
        _join_known_lines_to_buyers(*join_inputs, skus)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("order_date").alias("first_order_date"))
    )


def find_purchased_ids(
    lines: DataFrame, headers: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return every ``kind`` (user or sku) and ``id`` that occurs in a purchase, without computing the distinct pairs.

    ``first_load`` is the earliest ``etl_date``, as an integer, by which such a purchase had both a line and a header loaded.
    """
    items = lines.selectExpr("order_id", "sku_id", "int(etl_date) as line_load")
    buyers = headers.selectExpr("order_id", "user_id", "int(etl_date) as header_load")
    matched = _join_known_lines_to_buyers(
        *prepare_buyer_join(items, buyers, earliest=["line_load", "header_load"]), skus
    )
    ids = matched.selectExpr(
        "stack(2, 'user', user_id, 'sku', sku_id) as (kind, id)",
        "line_load",
        "header_load",
    )
    return ids.groupBy("kind", "id").agg(
        F.min(F.greatest("line_load", "header_load")).alias("first_load")
    )


def filter_purchases_by_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the purchases made by ``users``, which may contain duplicate, null or unmatched ids."""
    return skew_join(pairs, users.select("user_id").distinct(), "user_id", "left_semi")


def exclude_purchases_by_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Drop the purchases made by ``users``."""
    return skew_join(pairs, users.select("user_id"), "user_id", "left_anti")


def dense_index(
    rows: DataFrame, column: str, name: str, start: int = 0, *, counted: bool = False
) -> DataFrame:
    """Build a lookup table mapping the distinct non-null values of ``column``, ascending, to consecutive indices.

    With ``counted``, it includes each value's frequency, so joining it back to ``rows`` needs no scan for hot keys.
    """
    values = rows.select(column).dropna()
    return number_rows(
        count_frequencies(values) if counted else values.distinct(),
        [column],
        name,
        start,
    )


def index_ids(pairs: DataFrame) -> list[DataFrame]:
    """Build the ``user_index`` and ``sku_index`` lookup tables, with id frequencies, from materialized pairs."""
    tasks = [
        partial(dense_index, pairs, f"{kind}_id", f"{kind}_index", counted=True)
        for kind in ("user", "sku")
    ]
    return run_concurrently(pairs.sparkSession, *tasks)


def apply_index(
    pairs: DataFrame, user_index: DataFrame, sku_index: DataFrame
) -> DataFrame:
    """Join each pair to its ``user_index`` and ``sku_index``."""
    indexed_pairs = skew_join_all(pairs, {"user_id": user_index, "sku_id": sku_index})
    return indexed_pairs.select(*PAIR_COLUMNS, "user_index", "sku_index")


def format_pairs(indexed_pairs: DataFrame) -> DataFrame:
    """Add ``pair_text`` in the format ``user_index:sku_index``, such as ``0:12``."""
    return indexed_pairs.withColumn(
        "pair_text", F.concat_ws(":", "user_index", "sku_index")
    )


def mapping_preview(indexed_pairs: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` pairs in index order."""
    return indexed_pairs.orderBy("user_index", "sku_index").limit(n)


def exclude_purchased(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop the candidates whose user has already purchased the SKU."""
    return candidates.join(
        pairs.select(*PAIR_COLUMNS), list(PAIR_COLUMNS), "left_anti"
    ).select(*candidates.columns)
