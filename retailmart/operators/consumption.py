"""Consumption aggregates by geography and time period.

``provinces`` and ``regions`` are single snapshots of the geography dimensions; unmatched order lines are dropped.
Lines are aggregated before the dimension joins, so joins and windows process one row per location and period.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import in_time_range
from retailmart.operators.joins import skew_join
from retailmart.operators.ranking import rank_within_groups
from retailmart.sources.schemas import MONEY_TOTAL

REPORT_YEAR = 2020

_GEOGRAPHY_COLUMNS = ("province_id", "province_name", "region_id", "region_name")


def filter_year(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Filter order lines to one calendar year."""
    return lines.filter(
        in_time_range("order_date", date(year, 1, 1), date(year + 1, 1, 1))
    )


def months_between(start_date: date, end_date: date) -> list[tuple[int, int]]:
    """Return the ``(year, month)`` pairs from ``start_date`` to ``end_date``, inclusive."""
    month_indices = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [(index // 12, index % 12 + 1) for index in month_indices]


def filter_months(
    lines: DataFrame, months: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Filter order lines to the given ``(year, month)`` pairs; ``(None, None)`` matches a null ``order_date``."""
    months = set(months)
    month_indices = {year * 12 + month - 1 for year, month in months - {(None, None)}}
    starts = sorted(index for index in month_indices if index - 1 not in month_indices)
    ends = sorted(
        index + 1 for index in month_indices if index + 1 not in month_indices
    )
    predicate = F.col("order_date").isNull() if (None, None) in months else F.lit(False)
    for bounds in zip(starts, ends, strict=True):
        predicate |= in_time_range(
            "order_date", *(date(index // 12, index % 12 + 1, 1) for index in bounds)
        )
    return lines.filter(predicate)


def add_year_month(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Add ``year`` and ``month`` columns derived from a date or timestamp column."""
    return df.withColumns({"year": F.year(column), "month": F.month(column)})


def add_surrogate_key(df: DataFrame, name: str = "uuid") -> DataFrame:
    """Add a random UUID to every row. The keys are nondeterministic, so materialize the result before using them."""
    return df.withColumn(name, F.expr("uuid()"))


def truncate_amount(df: DataFrame, column: str = "total_amount") -> DataFrame:
    """Truncate an amount toward zero to an integer."""
    return df.withColumn(column, F.col(column).cast("bigint"))


def consumption_aggregates() -> list[Column]:
    """Return the amount and count aggregates. The count is of lines with a non-null ``order_id``, not distinct orders."""
    return [
        F.sum("final_total_amount").alias("total_amount"),
        F.count("order_id").alias("total_count"),
    ]


def join_geography(
    lines: DataFrame, provinces: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add ``province_name`` and ``region_name`` by joining on each line's own ``province_id`` and ``region_id``."""
    joined = skew_join(
        lines, provinces.selectExpr("id as province_id", "province_name"), "province_id"
    )
    joined = skew_join(
        joined,
        regions.selectExpr("id as region_id", "region_name"),
        "region_id",
        keys_of=lines,
    )
    return joined.select(*lines.columns, "province_name", "region_name")


def add_geography_names(
    totals: DataFrame,
    provinces: DataFrame | None = None,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Add ``province_name``, ``region_name`` or both to aggregated totals, which need no skew handling."""
    for level, dimension in (("province", provinces), ("region", regions)):
        if dimension is not None:
            key, name = f"{level}_id", f"{level}_name"
            totals = totals.join(
                dimension.selectExpr(f"id as {key}", name), key
            ).selectExpr(*totals.columns, name)
    return totals


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate amount and count by month, province and region. Undated lines are grouped under a null year and month."""
    return (
        add_year_month(lines)
        .groupBy("year", "month", "province_id", "region_id")
        .agg(*consumption_aggregates())
    )


def _rank_by_amount(totals: DataFrame, *period_columns: str) -> DataFrame:
    return rank_within_groups(
        totals,
        period_columns,
        [F.desc_nulls_last("total_amount"), "province_id", "region_id"],
    )


def rank_in_month(totals: DataFrame) -> DataFrame:
    """Add ``sequence``, each row's rank by amount within its month, across all regions."""
    return _rank_by_amount(totals, "year", "month")


def build_ranked_summary(
    totals: DataFrame, provinces: DataFrame, regions: DataFrame
) -> DataFrame:
    """Inner join :func:`monthly_totals` to the geography dimensions and rank the rows within each month."""
    ranked = rank_in_month(add_geography_names(totals, provinces, regions))
    return ranked.select(
        "year", "month", *_GEOGRAPHY_COLUMNS, "total_amount", "total_count", "sequence"
    )


def province_consumption(
    lines: DataFrame, provinces: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute monthly consumption per province and region, ranked within each month."""
    return build_ranked_summary(monthly_totals(lines), provinces, regions)


def top_consumption_by_line_count(summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` monthly summary rows by line count, with amounts truncated to integers."""
    order_by = [
        F.desc("total_count"),
        F.desc("total_amount"),
        F.desc("province_id"),
        "year",
        "month",
        "region_id",
    ]
    columns = [
        "province_id",
        "province_name",
        "region_name",
        "total_amount",
        "total_count",
        "sequence",
        "year",
        "month",
    ]
    return truncate_amount(summary).orderBy(*order_by).limit(n).select(*columns)


def daily_consumption(
    lines: DataFrame, provinces: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute consumption per day, province and region, with a daily rank and a month-to-date total."""
    dated_lines = lines.dropna(subset="order_date").withColumn(
        "order_day", F.to_date("order_date")
    )
    totals = dated_lines.groupBy("order_day", "province_id", "region_id").agg(
        *consumption_aggregates()
    )
    month_window = Window.partitionBy(
        "province_id", "region_id", F.trunc("order_day", "month")
    ).orderBy("order_day")
    month_to_date = (
        F.sum("total_amount")
        .over(month_window)
        .cast(MONEY_TOTAL)
        .alias("month_to_date")
    )
    ranked = _rank_by_amount(
        add_geography_names(totals, provinces, regions), "order_day"
    )
    return ranked.select(
        "order_day",
        *_GEOGRAPHY_COLUMNS,
        "total_amount",
        "total_count",
        "sequence",
        month_to_date,
    )


def consumption_rollup(
    lines: DataFrame, provinces: DataFrame, regions: DataFrame
) -> DataFrame:
    """Roll up monthly amounts, line counts and distinct order counts at ``province``, ``region`` and ``nation`` level.

    Distinct order counts are not additive across levels. They are computed by shuffling on both location and order,
    which distributes even the national aggregate across all tasks.
    """
    projected = lines.select(
        "order_id", "province_id", "region_id", "order_date", "final_total_amount"
    )
    matched_lines = join_geography(
        projected.dropna(subset="order_date"), provinces, regions
    )
    keys = ["year", "month", "region_id", "province_id"]
    grouped = add_year_month(matched_lines).groupingSets(
        [keys, keys[:3], keys[:2]], *keys
    )
    totals = grouped.agg(
        *consumption_aggregates(), F.count_distinct("order_id").alias("order_count")
    )
    level = "case when region_id is null then 'nation' when province_id is null then 'region' else 'province' end"
    return totals.selectExpr(
        *keys[:2],
        f"{level} as level",
        *keys[2:],
        "total_amount",
        "total_count",
        "order_count",
    )


def consumption_growth(
    lines: DataFrame, provinces: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute each province's monthly amount, prior-period amounts, and month-over-month and year-over-year growth."""
    matched_totals = add_geography_names(
        monthly_totals(lines.dropna(subset="order_date")), provinces, regions
    )
    total = F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount")
    province_window = Window.partitionBy("province_id").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    previous_amounts = {
        period: F.max("total_amount").over(
            province_window.rangeBetween(-months, -months)
        )
        for period, months in (("month", 1), ("year", 12))
    }
    growth_rates = {
        period: F.try_divide(
            (F.col("total_amount") - amount).cast("double"),
            F.abs(amount).cast("double"),
        )
        for period, amount in previous_amounts.items()
    }
    return (
        matched_totals.groupBy("province_id", "year", "month")
        .agg(total)
        .withColumns(
            {
                f"previous_{period}_amount": amount
                for period, amount in previous_amounts.items()
            }
        )
        .withColumns(
            {f"{period}_growth": rate for period, rate in growth_rates.items()}
        )
    )
