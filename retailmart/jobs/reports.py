"""Build and write the sales reports. Each job returns its table as stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.jobs.run_log import RunLog
from retailmart.operators import consumption, medians, products
from retailmart.operators.consumption import REPORT_YEAR
from retailmart.operators.partitions import scan_partition
from retailmart.sources import schemas
from retailmart.sources.jdbc import Database, publish_jdbc
from retailmart.sources.schemas import TableSpec
from retailmart.sources.scratch import materialize
from retailmart.sources.warehouse import Warehouse


def read_geography(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the latest province and region snapshots. Joining to all snapshots would count each line once per day."""
    return warehouse.latest(schemas.DIM_PROVINCES), warehouse.latest(
        schemas.DIM_REGIONS
    )


def read_order_lines_for_year(warehouse: Warehouse, year: int) -> DataFrame:
    """Read the order lines for one calendar year."""
    return consumption.filter_year(warehouse.read(schemas.ORDER_LINES), year)


def stored_lines_of_year(warehouse: Warehouse, year: int) -> DataFrame:
    """Materialize the columns the yearly reports need from a year's order lines, so they share one full table scan."""
    return materialize(
        read_order_lines_for_year(warehouse, year).drop("order_date", "etl_date")
    )


def _publish(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, database: Database | None
) -> DataFrame:
    stored_df = warehouse.table(spec).overwrite(df)
    return stored_df if database is None else publish_jdbc(stored_df, database, spec)


def province_consumption(
    warehouse: Warehouse, database: Database | None = None
) -> DataFrame:
    """Overwrite the monthly consumption summary, and publish it to the reporting ``database`` if given."""
    summary = consumption.province_consumption(
        warehouse.read(schemas.ORDER_LINES), *read_geography(warehouse)
    )
    return _publish(
        warehouse,
        schemas.PROVINCE_CONSUMPTION,
        consumption.add_surrogate_key(summary),
        database,
    )


def top_products(
    warehouse: Warehouse,
    year: int = REPORT_YEAR,
    n: int = 10,
    database: Database | None = None,
    *,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the top product rankings for a year, and publish them to the reporting ``database`` if given.

    Pass ``lines`` to reuse an existing :func:`stored_lines_of_year` result.
    """
    if lines is None:
        lines = read_order_lines_for_year(warehouse, year)
    return _publish(
        warehouse, schemas.TOP_TEN, products.top_products(lines, n), database
    )


def median_report(
    warehouse: Warehouse,
    year: int = REPORT_YEAR,
    database: Database | None = None,
    *,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the median report for a year, and publish it to the reporting ``database`` if given.

    Pass ``lines`` to reuse an existing :func:`stored_lines_of_year` result.
    """
    if lines is None:
        lines = read_order_lines_for_year(warehouse, year)
    report = medians.median_report(lines, *read_geography(warehouse))
    return _publish(warehouse, schemas.NATION_MEDIAN, report, database)


def append_consumption(
    warehouse: Warehouse, closed_lines: DataFrame, batch: int
) -> DataFrame:
    """Append a summary of ``closed_lines`` to the closed-month consumption table, tagged with ``batch``.

    The input must contain all lines for the months it covers. Existing rows keep their values and keys, so
    resubmitting a batch is idempotent.
    """
    table = warehouse.table(schemas.CLOSED_CONSUMPTION)
    summary = consumption.province_consumption(
        closed_lines.dropna(subset="order_date"), *read_geography(warehouse)
    )
    table.append(
        consumption.add_surrogate_key(summary).withColumn("batch", F.lit(batch))
    )
    return table.read()


def _build_monthly_summary(
    warehouse: Warehouse, lines: DataFrame, last_load: str | None
) -> DataFrame:
    summary = consumption.province_consumption(lines, *read_geography(warehouse))
    period = F.expr(
        "if(year is null, 'undated', format_string('%04d%02d', year, month))"
    )
    return summary.withColumns({"last_load": F.lit(last_load), "period": period})


def refresh_monthly_consumption(warehouse: Warehouse, etl_date: str) -> DataFrame:
    """Recompute totals and ranks for only the months affected by one daily load, and set their ``last_load``.

    The summary is partitioned by month. The first call backfills it from earlier loads. Each affected month is
    recomputed from all of its lines rather than incremented, so reapplying a load is idempotent.
    """
    table = warehouse.table(schemas.CONSUMPTION_BY_MONTH)
    lines = warehouse.read(schemas.ORDER_LINES)
    log = RunLog(warehouse.folder(f"_runs/{table.spec.name}"))
    prior_lines = lines.filter(F.col("etl_date") < etl_date)
    log.run(
        first_build=lambda: table.replace_partitions(
            _build_monthly_summary(warehouse, prior_lines, None)
        )
    )
    load_totals = consumption.add_geography_names(
        consumption.monthly_totals(scan_partition(lines, etl_date)),
        *read_geography(warehouse),
    )
    affected_months = [
        tuple(row) for row in load_totals.select("year", "month").distinct().collect()
    ]
    table.replace_partitions(
        _build_monthly_summary(
            warehouse, consumption.filter_months(lines, affected_months), etl_date
        )
    )
    return table.read()
