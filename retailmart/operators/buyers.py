"""Join order lines to their buyers for sales metrics, enrichment and data quality checks.

``lines`` and ``headers`` are the two fact tables. The other DataFrame arguments are single dimension snapshots, unless
prefixed with ``raw_``.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.operators.changes import (
    SKU_CHANGE_TIME_COLUMNS,
    USER_CHANGE_TIME_COLUMNS,
)
from retailmart.operators.consumption import (
    add_year_month,
    consumption_aggregates,
    add_geography_names,
)
from retailmart.operators.history import join_as_of
from retailmart.operators.joins import (
    flag_unknown_keys,
    hot_keys,
    skew_join,
    partial_broadcast_join,
)
from retailmart.operators.ranking import latest_per_key
from retailmart.sources.schemas import MONEY_TOTAL, WIDE_LINES
from retailmart.sources.scratch import materialize

_HOT_ORDER_HEADER_THRESHOLD = 500


def get_distinct_order_buyers(headers: DataFrame) -> DataFrame:
    """Return distinct non-null ``(order_id, user_id)`` pairs, so that duplicate headers cause no join fan-out."""
    return headers.select("order_id", "user_id").dropna().distinct()


def get_latest_buyers(headers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``user_id`` from the latest header of each ``order_id``, breaking ties by the highest ``user_id``.

    The ``keep`` columns come from that same header.
    """
    valid_headers = headers.dropna(subset=["order_id", "user_id"])
    return latest_per_key(valid_headers, ["order_id"], ["etl_date", "user_id"]).select(
        "order_id", "user_id", *keep
    )


def prepare_buyer_join(
    lines: DataFrame, headers: DataFrame, earliest: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Prepare column-pruned lines and headers for a join that tolerates duplicates, dropping headers with null keys.

    An order nearly always has one header, so it is cheaper to ignore duplicates downstream and shuffle each side only
    for the join. A hot order id with many headers would cause fan-out, however. If one exists, both sides are
    deduplicated first, keeping the minimum of each ``earliest`` column.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        min_aggs = [
            F.min(column).alias(column) for column in df.columns if column in earliest
        ]
        return (
            df.groupBy(*df.drop(*earliest).columns).agg(*min_aggs)
            if min_aggs
            else df.distinct()
        )

    headers = headers.dropna(subset=["order_id", "user_id"])
    return (
        (deduplicate(lines), deduplicate(headers))
        if hot_keys(headers, "order_id", _HOT_ORDER_HEADER_THRESHOLD)
        else (lines, headers)
    )


def check_order_lines(
    lines: DataFrame,
    headers: DataFrame,
    skus: DataFrame,
    provinces: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Add a ``reasons`` array listing why a report or the recommender would skip each line; empty for valid lines."""
    parent_keys = {
        "no_buyer": headers.dropna(subset=["order_id", "user_id"])
        .select("order_id")
        .distinct(),
        "unknown_sku": skus.selectExpr("id as sku_id"),
        "unknown_province": provinces.selectExpr("id as province_id"),
        "unknown_region": regions.selectExpr("id as region_id"),
    }
    violations = {
        "no_date": F.isnull("order_date"),
        "no_amount": F.isnull("final_total_amount"),
    }
    violations |= {reason: F.col(reason) for reason in parent_keys}
    reasons = F.array_compact(
        F.array(
            *(F.when(condition, reason) for reason, condition in violations.items())
        )
    )
    return flag_unknown_keys(lines, parent_keys).select(
        *lines.columns, reasons.alias("reasons")
    )


def consumption_by_level_and_category(
    lines: DataFrame, headers: DataFrame, users: DataFrame, skus: DataFrame
) -> DataFrame:
    """Aggregate yearly sales by buyer level and SKU category, each null if unknown. No lines are dropped.

    An order with several buyers is attributed to the one in its latest header. Levels are joined to the headers, which
    are fewer and narrower than the lines, and the categories of hot SKUs are broadcast to avoid shuffling their lines.
    """
    sales = lines.select(
        "order_id", "sku_id", F.year("order_date").alias("year"), "final_total_amount"
    )
    categorized = partial_broadcast_join(
        sales, skus.selectExpr("id as sku_id", "category_id"), "sku_id", "left"
    ).drop("sku_id")
    valid_headers = headers.dropna(subset=["order_id", "user_id"])
    with_levels = skew_join(
        valid_headers,
        users.selectExpr("id as user_id", "user_level"),
        "user_id",
        "left",
    )
    joined = skew_join(
        categorized,
        get_latest_buyers(with_levels, ["user_level"]),
        "order_id",
        "left",
        keys_of=sales,
    )
    # Only the distinct count needs a row per buyer. Put amounts in separate rows so they aggregate before the shuffle.
    stack_expr = "stack(2, user_id, null, null, null, order_id, final_total_amount)"
    group_cols = ["year", "user_level", "category_id"]
    stacked = joined.selectExpr(
        *group_cols, f"{stack_expr} as (user_id, order_id, final_total_amount)"
    )
    subtotals = stacked.groupBy(*group_cols, "user_id").agg(*consumption_aggregates())
    return subtotals.groupBy(*group_cols).agg(
        F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.sum("total_count").alias("total_count"),
        F.count("user_id").alias("buyer_count"),
    )


def approx_distinct_buyers(
    lines: DataFrame, headers: DataFrame, provinces: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate distinct buyers and orders per province for each ``month``, each ``year`` and ``all`` time.

    Only the monthly HyperLogLog sketches are built from the lines; the longer periods are unions of those. A sketch
    has ``2 ** precision`` registers, which by default gives a standard error of about 1%.
    """
    dated_lines = add_year_month(lines.dropna(subset=["order_date", "province_id"]))
    keys = ["province_id", "year", "month"]
    join_inputs = prepare_buyer_join(
        dated_lines.select("order_id", *keys), headers.select("order_id", "user_id")
    )
    joined = skew_join(*join_inputs, "order_id", keys_of=dated_lines)
    metrics = {"approx_buyers": "user_id", "approx_orders": "order_id"}
    sketches = [
        F.hll_sketch_agg(column, precision).alias(name)
        for name, column in metrics.items()
    ]
    monthly = add_geography_names(joined.groupBy(*keys).agg(*sketches), provinces)
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in metrics
    ]
    rollup = monthly.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(*estimates)
    period_expr = "case when year is null then 'all' when month is null then 'year' else 'month' end as period"
    return rollup.selectExpr("province_id", period_expr, "year", "month", *metrics)


def enrich_order_lines(
    lines: DataFrame,
    headers: DataFrame,
    raw_users: DataFrame,
    raw_skus: DataFrame,
    provinces: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Add each line's buyer, user and SKU versions as of the order date, and current province and region names.

    No lines are dropped or duplicated; unmatched attributes are null. The buyer and their version are resolved once per
    order and timestamp, to avoid shuffling the wide lines by buyer.
    """

    def select_versions(
        entity: str, raw: DataFrame, time_cols: Collection[str], *attributes: str
    ) -> DataFrame:
        version_time = F.coalesce(*time_cols).alias(f"{entity}_version_time")
        return raw.select(
            F.col("id").alias(f"{entity}_id"), version_time, "etl_date", *attributes
        )

    users = select_versions("user", raw_users, USER_CHANGE_TIME_COLUMNS, "user_level")
    skus = select_versions(
        "sku", raw_skus, SKU_CHANGE_TIME_COLUMNS, "category_id", "price"
    )
    hot_orders = hot_keys(lines, "order_id")
    order_times = (
        lines.selectExpr("order_id", "order_date as _ordered")
        .dropna(subset="order_id")
        .distinct()
    )
    # Materialize the join, because hot buyers can only be detected after orders are matched to buyers.
    buyers = materialize(
        skew_join(order_times, get_latest_buyers(headers), "order_id", hot=hot_orders)
    )
    buyers = join_as_of(buyers, users, "user_id", "_ordered", "user_version_time")
    enriched = skew_join(
        lines,
        buyers,
        "order_id",
        "left",
        where=F.expr("order_date <=> _ordered"),
        hot=hot_orders,
    ).drop("_ordered")
    enriched = join_as_of(
        enriched, skus, "sku_id", "order_date", "sku_version_time", keys_of=lines
    )
    for entity, dim in (("province", provinces), ("region", regions)):
        key = f"{entity}_id"
        enriched = skew_join(
            enriched,
            dim.selectExpr(f"id as {key}", f"{entity}_name"),
            key,
            "left",
            keys_of=lines,
        )
    return enriched.select(*WIDE_LINES.columns)


def buyer_retention(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute monthly active buyers and cumulative returning buyers for each first-purchase-month cohort.

    Lines are reduced to one row per buyer and month before any window, so high-volume buyers do not cause skew.
    """
    month_index = (12 * F.year("order_date") + F.month("order_date") - 1).alias("month")
    dated_lines = lines.dropna(subset="order_date").select("order_id", month_index)
    join_inputs = prepare_buyer_join(dated_lines, headers.select("order_id", "user_id"))
    by_buyer = skew_join(*join_inputs, "order_id", keys_of=dated_lines).groupBy(
        "user_id"
    )
    active_months = by_buyer.agg(F.sort_array(F.collect_set("month")).alias("months"))
    activity = active_months.selectExpr(
        "months[0] as cohort", "posexplode(months) as (visit, month)"
    )
    first_returns = F.count_if(F.col("visit") == 1).alias("back")
    counts = activity.groupBy("cohort", "month").agg(
        F.count("*").alias("active_buyers"), first_returns
    )
    window = Window.partitionBy("cohort").orderBy("month")
    window_cols = {
        "cohort_size": F.first("active_buyers").over(window),
        "returned_buyers": F.sum("back").over(window),
    }
    return counts.withColumns(window_cols).selectExpr(
        "int(floor(cohort / 12)) as cohort_year",
        "pmod(cohort, 12) + 1 as cohort_month",
        "month - cohort as months_since",
        "cohort_size",
        "active_buyers",
        "returned_buyers",
        "active_buyers / cohort_size as retention",
    )
