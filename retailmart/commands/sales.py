"""Commands for sales reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.jobs import features, reports, workflows
from retailmart.operators import buyers, consumption, medians, products
from retailmart.operators.consumption import (
    REPORT_YEAR,
    top_consumption_by_line_count,
    filter_months,
    months_between,
)
from retailmart.sources import schemas
from retailmart.sources.jdbc import Database
from retailmart.sources.warehouse import Warehouse


def run_reports(
    warehouse: Warehouse,
    run_date: date,
    year: int = REPORT_YEAR,
    reporting: Database | None = None,
) -> None:
    """Run or resume the three sales reports as a single workflow."""
    workflows.run_reports(warehouse, run_date, year, reporting=reporting)


def province_consumption(
    warehouse: Warehouse, reporting: Database | None = None
) -> DataFrame:
    """Overwrite the monthly consumption summary and show the top rows by order line count."""
    return top_consumption_by_line_count(
        reports.province_consumption(warehouse, reporting)
    )


def top_products(
    warehouse: Warehouse,
    year: int = REPORT_YEAR,
    n: int = 10,
    reporting: Database | None = None,
) -> DataFrame:
    """Overwrite the top product rankings for a year."""
    return reports.top_products(warehouse, year, n, reporting).orderBy(
        F.isnull("topquantity"), "sequence"
    )


def median_report(
    warehouse: Warehouse, year: int = REPORT_YEAR, reporting: Database | None = None
) -> DataFrame:
    """Overwrite and preview the median report for a year."""
    return medians.median_preview(reports.median_report(warehouse, year, reporting))


def append_consumption(
    warehouse: Warehouse, first_month: date, last_month: date, batch: int
) -> DataFrame:
    """Append a range of months to the closed-month consumption summary."""
    closed_month_lines = filter_months(
        warehouse.read(schemas.ORDER_LINES), months_between(first_month, last_month)
    )
    return (
        reports.append_consumption(warehouse, closed_month_lines, batch)
        .groupBy("batch")
        .count()
    )


def refresh_consumption(warehouse: Warehouse, etl_date: str) -> DataFrame:
    """Recompute the monthly summary partitions affected by one day's load."""
    return reports.refresh_monthly_consumption(warehouse, etl_date).filter(
        F.col("last_load") == etl_date
    )


def daily_consumption(warehouse: Warehouse) -> DataFrame:
    """Aggregate consumption by province and day, with the daily rank and month-to-date total."""
    return consumption.daily_consumption(
        warehouse.read(schemas.ORDER_LINES), *reports.read_geography(warehouse)
    )


def consumption_rollup(warehouse: Warehouse) -> DataFrame:
    """Roll up monthly consumption and distinct order counts to the province, region and national levels."""
    return consumption.consumption_rollup(
        warehouse.read(schemas.ORDER_LINES), *reports.read_geography(warehouse)
    )


def consumption_growth(warehouse: Warehouse) -> DataFrame:
    """Compute month-over-month and year-over-year consumption growth for each province."""
    return consumption.consumption_growth(
        warehouse.read(schemas.ORDER_LINES), *reports.read_geography(warehouse)
    )


def consumption_by_level_and_category(warehouse: Warehouse) -> DataFrame:
    """Aggregate yearly sales by buyer level and SKU category."""
    lines, headers, skus = features.read_purchase_inputs(warehouse)
    return buyers.consumption_by_level_and_category(
        lines, headers, warehouse.latest(schemas.DIM_USERS), skus
    )


def distinct_buyers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct buyers and orders per province by month, by year and over all time."""
    facts = warehouse.read(schemas.ORDER_LINES), warehouse.read(schemas.ORDER_HEADERS)
    return buyers.approx_distinct_buyers(
        *facts, warehouse.latest(schemas.DIM_PROVINCES)
    )


def buyer_retention(warehouse: Warehouse) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    return buyers.buyer_retention(
        warehouse.read(schemas.ORDER_LINES), warehouse.read(schemas.ORDER_HEADERS)
    )


def top_products_by_year(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """List each year's top products by quantity and by revenue side by side."""
    return products.top_products_by_year(warehouse.read(schemas.ORDER_LINES), n)


def top_products_by_province(
    warehouse: Warehouse, year: int = REPORT_YEAR, n: int = 10
) -> DataFrame:
    """List each province's top SKUs for a year with their national rank."""
    provinces = warehouse.latest(schemas.DIM_PROVINCES)
    return products.top_skus_by_province(
        reports.read_order_lines_for_year(warehouse, year), provinces, n
    )


def order_medians(warehouse: Warehouse, year: int = REPORT_YEAR) -> DataFrame:
    """Compute the median order total per province and per region for a year."""
    return medians.order_median_report(
        reports.read_order_lines_for_year(warehouse, year),
        *reports.read_geography(warehouse)
    )


def quartiles(warehouse: Warehouse) -> DataFrame:
    """Compute the quartiles of order line amounts by region and month."""
    return medians.monthly_amount_quartiles(
        warehouse.read(schemas.ORDER_LINES), warehouse.latest(schemas.DIM_REGIONS)
    )
