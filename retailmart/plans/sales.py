"""Plans for aggregating sales by geography and period, and validating the underlying order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.times import to_timestamp_column
from retailmart.jobs import facts, maintenance, reports
from retailmart.operators import buyers, consumption
from retailmart.operators.consumption import REPORT_YEAR
from retailmart.plans.dates import HISTORY_END
from retailmart.sources.schemas import (
    DIM_PROVINCES,
    DIM_SKUS,
    DIM_USERS,
    ORDER_HEADERS,
    ORDER_LINES,
)
from retailmart.sources.warehouse import get_export_table, create_scratch_warehouse


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_export_table(spark, data_dir, ORDER_LINES).read()


def _read_lines_and_geography(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _read_order_lines(spark, data_dir), *reports.read_geography(
        create_scratch_warehouse(spark, data_dir)
    )


def province_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly consumption per province, ranked within each month, and return the stored table."""
    return reports.province_consumption(create_scratch_warehouse(spark, data_dir))


def append_consumption(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Append the history as batch 1 and later months as batch 2, then replay batch 2 to show it is idempotent."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    order_lines = _read_order_lines(spark, data_dir)
    is_history = F.col("order_date") < to_timestamp_column(history_end)
    reports.append_consumption(warehouse, order_lines.filter(is_history), batch=1)
    reports.append_consumption(warehouse, order_lines.filter(~is_history), batch=2)
    return reports.append_consumption(
        warehouse, order_lines.filter(~is_history), batch=2
    )


def refresh_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary without the last load, apply that load incrementally, and flag the ``refreshed`` months."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    last_load = max(warehouse.table(ORDER_LINES).partitions(), default="")
    summary = reports.refresh_monthly_consumption(warehouse, last_load)
    return summary.withColumn(
        "refreshed", F.col("last_load").eqNullSafe(last_load)
    ).drop("last_load", "period")


def consumption_leaders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` monthly summary rows by order line count, with amounts truncated to integers."""
    return consumption.top_consumption_by_line_count(rank_in_month(spark, data_dir), n)


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by province and day, with a daily rank and a month-to-date total."""
    return consumption.daily_consumption(*_read_lines_and_geography(spark, data_dir))


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly consumption and distinct order counts at province, region and national level."""
    return consumption.consumption_rollup(*_read_lines_and_geography(spark, data_dir))


def consumption_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each province's monthly consumption."""
    return consumption.consumption_growth(*_read_lines_and_geography(spark, data_dir))


def consumption_by_level_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by the buyer's current level and the SKU's current category."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    fact_dfs = warehouse.read(ORDER_LINES), warehouse.read(ORDER_HEADERS)
    return buyers.consumption_by_level_and_category(
        *fact_dfs, warehouse.latest(DIM_USERS), warehouse.latest(DIM_SKUS)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyer and order counts per province."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    fact_dfs = warehouse.read(ORDER_LINES), warehouse.read(ORDER_HEADERS)
    return buyers.approx_distinct_buyers(*fact_dfs, warehouse.latest(DIM_PROVINCES))


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order lines and return the quarantined rows with their failure reasons."""
    _, quarantine = maintenance.validate_order_lines(
        create_scratch_warehouse(spark, data_dir)
    )
    return quarantine.read()


def filter_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the order lines for the given year."""
    return consumption.filter_year(_read_order_lines(spark, data_dir), year)


def add_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add order year and month columns to the order lines."""
    return consumption.add_year_month(_read_order_lines(spark, data_dir))


def join_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join province and region names onto the order lines, dropping unmatched lines."""
    return consumption.join_geography(*_read_lines_and_geography(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount and line count by month, province and region, including unknown provinces and regions."""
    return consumption.monthly_totals(_read_order_lines(spark, data_dir))


def rank_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals for known provinces and regions, with their names, ranked by amount within each month."""
    return consumption.province_consumption(*_read_lines_and_geography(spark, data_dir))


def whole_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals with amounts truncated to integers."""
    return consumption.truncate_amount(monthly_totals(spark, data_dir))


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a random surrogate key to each row of the monthly totals."""
    return consumption.add_surrogate_key(monthly_totals(spark, data_dir))


def load_order_lines(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: str = "20231231",
    second_cutoff: str = "20241207",
) -> DataFrame:
    """Load order lines by order month in three runs, interrupting the second and submitting the third twice."""
    monthly_lines = facts.MonthlyOrderLines(create_scratch_warehouse(spark, data_dir))
    monthly_lines.load(first_cutoff)
    partial_run = monthly_lines.next_run(second_cutoff)
    monthly_lines.write(
        partial_run,
        get_export_table(spark, data_dir, ORDER_LINES).read(
            partial_run.days[: len(partial_run.days) // 2]
        ),
    )
    for cutoff in (second_cutoff, None, None):
        monthly_lines.load(cutoff)
    return monthly_lines.read()


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines enriched with buyer, province and region names, and user and SKU versions as of order time."""
    return facts.enrich_order_lines(create_scratch_warehouse(spark, data_dir))


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by month of first purchase."""
    return buyers.buyer_retention(
        _read_order_lines(spark, data_dir),
        get_export_table(spark, data_dir, ORDER_HEADERS).read(),
    )
