"""Sales reports updated incrementally from a stream of order lines."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailmart.jobs.reports import read_geography
from retailmart.operators.consumption import (
    add_year_month,
    monthly_totals,
    build_ranked_summary,
)
from retailmart.operators.products import PRODUCT, leading_products, product_sales
from retailmart.session import with_settings
from retailmart.sources.schemas import (
    LIVE_CONSUMPTION,
    LIVE_PRODUCT_SALES,
    LIVE_TOP_PRODUCTS,
)
from retailmart.sources.scratch import materialize
from retailmart.sources.warehouse import Warehouse
from retailmart.streaming.batches import StreamCheckpoint
from retailmart.streaming.live_tables import LiveTable

_MONTH_COLUMNS = ("year", "month")
_STATE_STORE_PARTITIONS = "4"


def stream_province_consumption(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the ranked monthly consumption summary.

    The state store holds one row per month and location. That is small enough to retain indefinitely without a
    watermark, and to re-rank in full after every batch.
    """

    def write_summary(totals_df: DataFrame, _: int) -> None:
        warehouse.table(LIVE_CONSUMPTION).overwrite(
            build_ranked_summary(totals_df, *read_geography(warehouse))
        )

    checkpoint = StreamCheckpoint(warehouse, LIVE_CONSUMPTION.name)
    # Use few shuffle partitions, because the query commits one state store per partition after every batch.
    totals_df = with_settings(
        monthly_totals(lines), {"spark.sql.shuffle.partitions": _STATE_STORE_PARTITIONS}
    )
    return checkpoint.start(totals_df, write_summary, every, output_mode="complete")


def _aggregate_sales(rows: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(measure).alias(measure) for measure in ("quantity", "revenue")]
    return rows.groupBy(*_MONTH_COLUMNS, *PRODUCT).agg(
        *sum_exprs, F.max("last_batch").alias("last_batch")
    )


def stream_top_products(
    warehouse: Warehouse, lines: DataFrame, n: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain each month's top ``n`` products by quantity and by revenue.

    A refund can drop a product out of the top ``n``, so totals are needed for every product. They grow with the
    catalogue, so they are stored in a table rather than in executor state. A batch re-ranks only the months it affects.
    """
    totals_table = LiveTable(warehouse.table(LIVE_PRODUCT_SALES), _aggregate_sales)
    top_products_table = warehouse.table(LIVE_TOP_PRODUCTS)

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return product_sales(
            add_year_month(batch.dropna(subset="order_date")), _MONTH_COLUMNS
        )

    def update_top_products(sales_df: DataFrame, batch_id: int) -> None:
        totals_table.apply(sales_df, batch_id)
        months_by_year = sales_df.groupBy("year").agg(F.collect_set("month")).collect()
        is_affected = reduce(
            or_,
            (
                (F.col("year") == year) & F.col("month").isin(months)
                for year, months in months_by_year
            ),
            F.lit(False),
        )
        ranked_df = materialize(
            leading_products(totals_table.read().filter(is_affected), _MONTH_COLUMNS, n)
        )
        top_products_table.merge(
            ranked_df,
            lambda existing_df, new_df: existing_df.filter(~is_affected).unionByName(
                new_df
            ),
        )

    return StreamCheckpoint(warehouse, LIVE_TOP_PRODUCTS.name).start(
        lines, update_top_products, every, condense=aggregate_batch
    )
